"""Cheap estimates at scale: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ sketches and quantiles use mergeable
quantile summaries (``approx_count_distinct``, ``percentile_approx``); both are
combined map-side, so a hot day, category or producer never gathers its
values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.parsing import is_finite, minutes_between

# Relative standard error of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def distinct_customers_daily(lines: DataFrame) -> DataFrame:
    """Per event day: exact line count and estimated distinct customers."""
    return (lines.groupBy(F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers_est")))


def amount_quantiles(feed: DataFrame) -> DataFrame:
    """Per category: finite amounts counted, estimated median, p90 and p99."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (feed.where(is_finite(F.col("amount")))
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("amounts"), q.alias("q"))
            .select("category", "amounts", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def producer_of(source_file: str = "source_file") -> F.Column:
    """The producer of a landed file: its path up to the last '/'."""
    return F.regexp_extract(F.col(source_file), r"^(.*)/[^/]*$", 1)


def landing_lag_quantiles(lines: DataFrame) -> DataFrame:
    """Per producer: timed lines and estimated p50, p95, p99 of landing lag in minutes."""
    lag = minutes_between("event_time", "landed_at")
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (lines.where(F.col("event_time").isNotNull())
            .select(producer_of().alias("producer"), lag.alias("lag"))
            .groupBy("producer")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("producer", "lines", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")))


def heavy_hitters(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers with more than ``share`` of all lines that name a customer.

    Counts per customer are combined map-side; the total is one scalar. The
    cut-off sits at 3/4 of ``share``, so every customer above ``share`` is
    reported and none below half of it.
    """
    named = lines.where(F.col("customer_id").isNotNull())
    counts = named.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines_est"))
    total = named.count()
    return counts.where(F.col("lines_est") > F.lit(0.75 * share * total))
