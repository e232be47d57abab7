"""Silver rules and gold scoring.

Silver: a transaction is left-joined to the customer's spending level and
gets five 0/1 rule flags. A NULL input never raises a flag. Gold: the flags
are summed into a severity and an account-lock decision, and only rows with at
least one flag are kept.

Every function takes and returns a DataFrame and works the same on batch and
streaming input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.config import FLAG_COLUMNS, RuleConfig
from txrisk.functions.parsing import event_time, pin_count
from txrisk.operators.joins import size_checked_broadcast
from txrisk.schemas import GOLD_COLUMNS, SILVER_COLUMNS

DEFAULT_RULES = RuleConfig()


def type_feed(tx: DataFrame) -> DataFrame:
    """Type the raw text fields: event time (TIMESTAMP_NTZ) and PIN count (BIGINT)."""
    return tx.withColumns({
        "timestamp": event_time("timestamp"),
        "pin_mistakes": pin_count("pin_mistakes"),
    })


def enrich_customers(tx: DataFrame, customers: DataFrame,
                     extra: Sequence[str] = (), broadcast_max_rows: int | None = 5_000_000,
                     ) -> DataFrame:
    """Left equi-join on customer_id to the customer's spending level.

    Unknown and NULL ids keep one row with a NULL level; an id that appears
    twice in the customer table gives two rows. The customer table is first
    narrowed to the columns the rules read, then broadcast when its row count
    is within ``broadcast_max_rows``; beyond that the join shuffles on
    customer_id, and adaptive execution splits hot keys.
    """
    dim = customers.select("customer_id", "spending_level", *extra)
    if broadcast_max_rows is not None:
        dim = size_checked_broadcast(dim, broadcast_max_rows)
    return tx.join(dim, on="customer_id", how="left")


def rule_columns(rules: RuleConfig = DEFAULT_RULES) -> dict[str, Column]:
    """The five flags as named 0/1 columns over typed, enriched rows."""
    def flag(predicate: Column) -> Column:
        return F.when(predicate, F.lit(1)).otherwise(F.lit(0))

    limit = F.lit(rules.amount_base) * F.pow(F.col("spending_level"), F.lit(rules.amount_exponent))
    return {
        "flag_night_time": flag(F.hour("timestamp").between(rules.night_first_hour,
                                                            rules.night_last_hour)),
        "flag_high_amount": flag(F.col("amount") > limit),
        "flag_pin_mistake": flag(F.col("pin_mistakes") > F.lit(rules.pin_allowed)),
        "flag_category": flag(F.col("category").isin(*rules.risky_categories)),
        "flag_country": flag(F.col("country") != F.lit(rules.home_country)),
    }


def add_flags(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    return df.withColumns(rule_columns(rules))


def project_silver(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 14 silver columns, plus any lineage columns asked for in ``keep``."""
    return df.select(*SILVER_COLUMNS, *keep)


def silver(tx: DataFrame, customers: DataFrame, rules: RuleConfig = DEFAULT_RULES,
           keep: Sequence[str] = (), broadcast_max_rows: int | None = 5_000_000) -> DataFrame:
    """Bronze transactions to silver rows."""
    enriched = enrich_customers(type_feed(tx), customers, broadcast_max_rows=broadcast_max_rows)
    return project_silver(add_flags(enriched, rules), keep)


def flag_count() -> Column:
    """Unweighted sum of the five flags of one row."""
    total = F.lit(0)
    for name in FLAG_COLUMNS:
        total = total + F.col(name)
    return total


def severity_of(count: Column, rules: RuleConfig = DEFAULT_RULES) -> Column:
    """'none' for 0 flags, 'low' below ``medium_flags``, 'medium' below ``high_flags``, else 'high'."""
    return (F.when(count >= rules.high_flags, F.lit("high"))
            .when(count >= rules.medium_flags, F.lit("medium"))
            .when(count >= 1, F.lit("low"))
            .otherwise(F.lit("none")))


def lock_of(count: Column, rules: RuleConfig = DEFAULT_RULES) -> Column:
    """Account lock: true at ``lock_min_flags`` or more flags, never NULL."""
    return F.coalesce(count >= rules.lock_min_flags, F.lit(False))


def score(silver_rows: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Add flag_count, severity and 2FA_account_locked to silver rows."""
    return (silver_rows
            .withColumn("flag_count", flag_count())
            .withColumns({
                "severity": severity_of(F.col("flag_count"), rules),
                "2FA_account_locked": lock_of(F.col("flag_count"), rules),
            }))


def filter_flagged(scored: DataFrame) -> DataFrame:
    """Keep rows with at least one flag; 'none' never reaches gold."""
    return scored.where(F.col("flag_count") > 0)


def project_gold(scored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The nine gold columns; the silver timestamp becomes transaction_timestamp."""
    cols = [F.col("timestamp").alias("transaction_timestamp") if c == "transaction_timestamp"
            else F.col(f"`{c}`") for c in GOLD_COLUMNS]
    return scored.select(*cols, *keep)


def gold(silver_rows: DataFrame, rules: RuleConfig = DEFAULT_RULES,
         keep: Sequence[str] = ()) -> DataFrame:
    """Silver rows to gold alerts."""
    return project_gold(filter_flagged(score(silver_rows, rules)), keep)


def severity_level(gold_rows: DataFrame) -> DataFrame:
    """Add the numeric severity level: 1 low, 2 medium, 3 high."""
    level = (F.when(F.col("severity") == "low", F.lit(1))
             .when(F.col("severity") == "medium", F.lit(2))
             .when(F.col("severity") == "high", F.lit(3)))
    return gold_rows.withColumn("severity_level", level)
