"""Checks on the landed feed and the customer snapshot.

Repeats, reused ids, unknown and inactive customers, landing lateness and
snapshot validation. Anti-joins run against de-duplicated id lists, and
percentiles come from per-group histograms, so no group's values are ever
held in one task at once.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.parsing import iso_date, minutes_between
from txrisk.operators.joins import mark_likely_matches, size_checked_broadcast
from txrisk.schemas import CUSTOMER_FIELDS, FEED_FIELDS

ORDER_OF_LANDING = ("landed_at", "source_file", "line_no")


def dedupe_landed_rows(feed: DataFrame) -> DataFrame:
    """One row per transaction: rows equal in the nine transaction fields
    (NULL equal to NULL, NaN equal to NaN) collapse to the first landing.

    Few transactions land twice, so whole rows are moved only for those whose hash of the
    nine fields occurs again. A hash shared by chance costs a comparison, never a row.
    """
    # Adding 0.0 makes -0.0 equal to 0.0.
    same = F.xxhash64(*[F.col(c) + F.lit(0.0) if c == "amount" else F.col(c) for c in FEED_FIELDS])
    hashes = feed.select(same.alias("_same"))
    # All rows of a hash meet before they are counted; a set number of tasks keeps each one's counts few.
    tasks = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    again = hashes.repartition(tasks, "_same").groupBy("_same").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = mark_likely_matches(feed.withColumn("_same", same), again, ["_same"], "_again").drop("_same")
    once, repeated = marked.where(~F.col("_again")).drop("_again"), marked.where("_again").drop("_again")
    return once.unionByName(_first_landings(repeated))


def _first_landings(feed: DataFrame) -> DataFrame:
    """The first landing of every transaction, by moving all rows.

    The shuffled rows hold every value once: the fields are the key, the rest is what the
    minimum is taken of. The amount is in both, because equal keys may be 0.0 and -0.0.
    """
    own = [*ORDER_OF_LANDING, *[c for c in feed.columns if c not in (*ORDER_OF_LANDING, *FEED_FIELDS)], "amount"]
    return (feed.groupBy(*FEED_FIELDS).agg(F.min(F.struct(*own)).alias("_first"))
            .select(*[F.col("_first")[c].alias(c) if c in own else F.col(c) for c in feed.columns]))


def duplicate_transaction_ids(lines: DataFrame) -> DataFrame:
    """Transaction ids used on two or more distinct lines."""
    return (lines.groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("source_file").alias("files"),
                 F.count_distinct("customer_id").alias("customers"))
            .where(F.col("lines") >= 2))


def unknown_customer_rows(feed: DataFrame, customers: DataFrame,
                          broadcast_max_rows: int = 5_000_000) -> DataFrame:
    """Feed rows whose non-NULL customer id is not in the customer table."""
    known = size_checked_broadcast(customers.select("customer_id").distinct(), broadcast_max_rows)
    return (feed.where(F.col("customer_id").isNotNull())
            .join(known, "customer_id", "left_anti")
            .select("source_file", "line_no", "transaction_id", "customer_id"))


def inactive_customers(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Customer ids of the snapshot that no feed row names."""
    active = feed.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return customers.select("customer_id").distinct().join(active, "customer_id", "left_anti")


def with_ranks(hist: DataFrame, group: str, value: str, count: str) -> DataFrame:
    """A histogram with what ``nearest_rank`` needs: how many of a group's known
    values are at or below each one (``upto``), and how many there are (``known``)."""
    known = F.when(F.col(value).isNotNull(), F.col(count)).otherwise(0)
    running = (Window.partitionBy(group).orderBy(F.col(value).asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, 0))
    return hist.withColumns({"upto": F.sum(known).over(running),
                             "known": F.sum(known).over(Window.partitionBy(group))})


def nearest_rank(value: str, q: float) -> Column:
    """Aggregate: the smallest value with at least a share ``q`` of the group's known
    values at or below it; NULL without known values."""
    share = Fraction(str(q))
    reached = F.col("upto") * share.denominator >= F.col("known") * share.numerator
    return F.min(F.when(reached, F.col(value)))


def late_arrival_report(lines: DataFrame) -> DataFrame:
    """Per landing day: lines, timed lines, lines over an hour late, exact
    nearest-rank median and 99th percentile of lateness, and the maximum."""
    hist = (lines.groupBy(F.to_date("landed_at").alias("day"),
                          minutes_between("event_time", "landed_at").alias("lag"))
            .agg(F.count(F.lit(1)).alias("k")))

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("k"))), F.lit(0))

    return (with_ranks(hist, "day", "lag", "k").groupBy("day")
            .agg(F.sum("k").alias("lines"), total(F.col("lag").isNotNull()).alias("timed"),
                 total(F.col("lag") > 60).alias("late_1h"), nearest_rank("lag", 0.5).alias("p50"),
                 nearest_rank("lag", 0.99).alias("p99"), F.max("lag").alias("max_lag")))


# Issues a customer id can show in the snapshot.
CUSTOMER_ISSUES = ("repeated_id", "conflicting_versions", "missing_spending_level",
                   "bad_spending_level", "bad_birthdate", "unknown_country")


def customer_quality_report(customers: DataFrame, country_codes: DataFrame) -> DataFrame:
    """One row per customer id and issue found, with the number of rows showing it."""
    names = (country_codes.select(F.col("country_name").alias("country"))
             .distinct().withColumn("known", F.lit(True)))
    rows = customers.join(names, "country", "left").select(*CUSTOMER_FIELDS, "known")

    def count_of(predicate: Column) -> Column:
        return F.count(F.when(predicate, F.lit(1)))

    level = F.col("spending_level")
    per_id = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct(*[F.col(c) for c in CUSTOMER_FIELDS])).alias("versions"),
        count_of(level.isNull()).alias("missing_spending_level"),
        count_of(level.isNotNull() & ~level.isin(1, 2, 3)).alias("bad_spending_level"),
        count_of(iso_date("birthdate").isNull()).alias("bad_birthdate"),
        count_of(F.col("known").isNull()).alias("unknown_country"))
    issues = per_id.select(
        "customer_id",
        F.when(F.col("n") >= 2, F.col("n")).otherwise(0).alias("repeated_id"),
        F.when(F.col("versions") >= 2, F.col("n")).otherwise(0).alias("conflicting_versions"),
        "missing_spending_level", "bad_spending_level", "bad_birthdate", "unknown_country")
    return (issues.unpivot("customer_id", list(CUSTOMER_ISSUES), "issue", "rows")
            .where(F.col("rows") > 0))
