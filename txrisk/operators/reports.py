"""Analyst and dashboard reports over the silver and gold layers.

All reports are aggregations that Spark runs map-side first (partial
aggregation), so a customer or day holding a large share of the rows is
combined inside each task before anything is shuffled. Top-k reports use
``orderBy().limit(k)``, which Spark plans as a per-partition top-k followed by
one small merge.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.config import FLAG_COLUMNS, RuleConfig
from txrisk.functions.draws import uniform_draw
from txrisk.functions.money import money_total
from txrisk.functions.parsing import iso_date
from txrisk.operators.scoring import DEFAULT_RULES, flag_count, lock_of, severity_of


def locked_col() -> F.Column:
    return F.col("`2FA_account_locked`")


def count_where(predicate) -> F.Column:
    """Aggregate: number of rows where ``predicate`` holds (NULL counts as no)."""
    return F.count(F.when(predicate, F.lit(1)))


def severity_summary(gold: DataFrame) -> DataFrame:
    """Per severity: alerts, distinct customers, locks and the exact total amount."""
    return (gold.groupBy("severity")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct("customer_id").alias("customers"),
                 count_where(locked_col()).alias("locked"),
                 money_total("amount").alias("total_amount")))


def alert_feed(gold: DataFrame, k: int = 100) -> DataFrame:
    """The latest k alerts, newest first, with their 1-based rank."""
    order = [F.col("transaction_timestamp").desc_nulls_last(),
             F.col("transaction_id").asc_nulls_last(),
             F.col("customer_id").asc_nulls_last()]
    top = gold.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def signal_breakdown(silver_rows: DataFrame) -> DataFrame:
    """Per severity and flag: the alerts that flag contributed to."""
    alerts = (silver_rows.withColumn("flag_count", flag_count())
              .where(F.col("flag_count") >= 1)
              .withColumn("severity", severity_of(F.col("flag_count"))))
    per_severity = alerts.groupBy("severity").agg(
        *[F.sum(F.col(f).cast("long")).alias(f) for f in FLAG_COLUMNS])
    return per_severity.unpivot("severity", list(FLAG_COLUMNS), "flag", "alerts")


def daily_alert_trend(gold: DataFrame) -> DataFrame:
    """Per event day and severity: alerts, locks and distinct customers."""
    return (gold.groupBy(F.to_date("transaction_timestamp").alias("day"), "severity")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 count_where(locked_col()).alias("locked"),
                 F.count_distinct("customer_id").alias("customers")))


def top_alerted_customers(gold: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the most alerts, ties broken by high alerts then id."""
    per_customer = (gold.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("alerts"),
                         count_where(F.col("severity") == "high").alias("high")))
    order = [F.col("alerts").desc(), F.col("high").desc(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "customer_id", "alerts", "high")


def customer_risk_profile(gold: DataFrame) -> DataFrame:
    """Per customer: alerts by severity, locks, alert amount, first and last alert."""
    return (gold.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 count_where(F.col("severity") == "low").alias("low"),
                 count_where(F.col("severity") == "medium").alias("medium"),
                 count_where(F.col("severity") == "high").alias("high"),
                 count_where(locked_col()).alias("locked"),
                 money_total("amount").alias("total_amount"),
                 F.min("transaction_timestamp").alias("first_alert"),
                 F.max("transaction_timestamp").alias("last_alert")))


def rolling_7d_alerts(gold: DataFrame) -> DataFrame:
    """Per customer and alert day: alerts that day and over the trailing 7 days.

    The window runs over one row per customer-day, so a customer's partition
    holds at most one row per calendar day however many alerts it has.
    """
    daily = (gold.where(F.col("customer_id").isNotNull() & F.col("transaction_timestamp").isNotNull())
             .groupBy("customer_id", F.to_date("transaction_timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("alerts_day"),
                  count_where(F.col("severity") == "high").alias("high_day")))
    week = (Window.partitionBy("customer_id").orderBy(F.unix_date("day"))
            .rangeBetween(-6, 0))
    return daily.select("customer_id", "day", "alerts_day",
                        F.sum("alerts_day").over(week).alias("alerts_7d"),
                        F.sum("high_day").over(week).alias("high_7d"))


def flag_pivot_by_day(silver_rows: DataFrame) -> DataFrame:
    """One row per event day: transactions and how often each flag fired."""
    return (silver_rows.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 *[F.sum(F.col(f).cast("long")).alias(f) for f in FLAG_COLUMNS]))


def flag_cooccurrence(silver_rows: DataFrame) -> DataFrame:
    """Rows where both flags of each pair fire; the upper half of a symmetric matrix."""
    pairs = list(combinations_with_replacement(sorted(FLAG_COLUMNS), 2))
    names = [f"{a}|{b}" for a, b in pairs]
    counts = silver_rows.agg(*[
        count_where((F.col(a) == 1) & (F.col(b) == 1)).alias(n)
        for (a, b), n in zip(pairs, names)])
    long_form = counts.unpivot([], names, "pair", "rows")
    return long_form.select(F.split("pair", r"\|")[0].alias("flag_a"),
                            F.split("pair", r"\|")[1].alias("flag_b"), "rows")


def alert_rate_by_spending_level(silver_rows: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Per spending level (NULL for unknown): transactions, alerts, locks, alert rate."""
    scored = silver_rows.withColumn("flag_count", flag_count())
    return (scored.groupBy("spending_level")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 count_where(F.col("flag_count") >= 1).alias("alerts"),
                 count_where(lock_of(F.col("flag_count"), rules)).alias("locked"))
            .withColumn("alert_rate", F.col("alerts") / F.col("transactions")))


def alert_rate_by_birth_decade(flagged: DataFrame) -> DataFrame:
    """Per birth decade of the customer: transactions, alerts and alert rate.

    ``flagged`` is the enriched, flagged join that carries ``birthdate``.
    """
    decade = (F.floor(F.year(iso_date("birthdate")) / 10) * 10).cast("int")
    return (flagged.withColumn("flag_count", flag_count())
            .groupBy(decade.alias("decade"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 count_where(F.col("flag_count") >= 1).alias("alerts"))
            .withColumn("alert_rate", F.col("alerts") / F.col("transactions")))


def volume_rollup_country_category(tx: DataFrame) -> DataFrame:
    """Counts and exact amounts by country and category, with subtotals and total."""
    rolled = (tx.rollup("country", "category")
              .agg(F.grouping_id().alias("gid"),
                   F.count(F.lit(1)).alias("transactions"),
                   money_total("amount").alias("total_amount")))
    level = (F.when(F.col("gid") == 0, "country_category")
             .when(F.col("gid") == 1, "country").otherwise("all"))
    return rolled.select(level.alias("level"), "country", "category", "transactions", "total_amount")


# Share of each severity's alerts that an analyst reviews.
REVIEW_RATES = {"high": 1.0, "medium": 0.2, "low": 0.05}


def review_sample(gold_with_lineage: DataFrame, seed: int,
                  rates: dict[str, float] | None = None) -> DataFrame:
    """Stratified Bernoulli sample of alerts, reproducible under any partitioning.

    Each alert is drawn from a hash of (seed, its line, its position among
    identical alerts of that line), so the same seed keeps the same alerts.
    Needs ``source_file`` and ``line_no`` next to the gold columns.
    """
    rates = rates or REVIEW_RATES
    rate = F.lit(0.0)
    for sev, p in rates.items():
        rate = F.when(F.col("severity") == sev, F.lit(p)).otherwise(rate)
    gold_cols = [c for c in gold_with_lineage.columns if c not in ("source_file", "line_no")]
    copy = F.row_number().over(Window.partitionBy("source_file", "line_no")
                               .orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in gold_cols]))
    drawn = gold_with_lineage.withColumn("_copy", copy)
    keep = uniform_draw(seed, "review", "source_file", "line_no", "_copy") < rate
    return drawn.where(keep).select(*[F.col(f"`{c}`") for c in gold_cols])
