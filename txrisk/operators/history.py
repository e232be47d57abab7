"""Per-customer history over event time: bursts, repeats, hops and outliers.

These rules look back over a customer's own earlier lines, which the
single-row silver rules cannot see. A naive window partitioned by customer
would put a hot customer's whole history into one task, so the time series is
split:

* short look-backs (one hour, one day, two hours) use day buckets with a
  halo: the tail of each day is copied into the next day as context
  (``bucket_with_halo``), so each task holds at most one customer-day plus
  the halo;
* the 30-day amount history uses exact sums: running totals for the two days
  it covers in part, and a small customer-by-day table for the days between.

Input frames carry ``customer_id``, ``event_time`` (TIMESTAMP_NTZ) and the
line key ``source_file``, ``line_no``; NULL customers or times never count.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.parsing import is_finite, micros, normalized_country, pin_count
from txrisk.operators.joins import (
    MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, bucket_with_halo,
)

KEY = ("source_file", "line_no")


def _timed(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
            .withColumn("t_us", micros("event_time")))


def repeated_pin_failures(lines: DataFrame, window_hours: int = 24, min_pins: int = 2) -> DataFrame:
    """Failures (PIN mistakes >= ``min_pins``) with another failure of the same
    customer within the preceding ``window_hours`` (both ends inclusive)."""
    horizon = window_hours * MICROS_PER_HOUR
    failures = _timed(lines).where(pin_count("pin_mistakes") >= min_pins)
    bucketed = bucket_with_halo(failures, "t_us", horizon, max(horizon, MICROS_PER_DAY))
    w = Window.partitionBy("customer_id", "bucket").orderBy("t_us").rangeBetween(-horizon, 0)
    counted = bucketed.withColumn("prior_failures", F.count(F.lit(1)).over(w) - 1)
    return (counted.where(F.col("own") & (F.col("prior_failures") >= 1))
            .select(*KEY, "customer_id", "event_time", "prior_failures"))


def tx_velocity(lines: DataFrame, window_minutes: int = 60, more_than: int = 10) -> DataFrame:
    """Lines whose customer made more than ``more_than`` lines within
    (t - window, t], the line itself included."""
    horizon = window_minutes * MICROS_PER_MINUTE
    bucketed = bucket_with_halo(_timed(lines), "t_us", horizon)
    w = (Window.partitionBy("customer_id", "bucket").orderBy("t_us")
         .rangeBetween(-horizon + 1, 0))
    counted = bucketed.withColumn("tx_last_hour", F.count(F.lit(1)).over(w))
    return (counted.where(F.col("own") & (F.col("tx_last_hour") > more_than))
            .select(*KEY, "customer_id", "event_time", "tx_last_hour"))


def country_hops(lines: DataFrame, max_gap_minutes: int = 120) -> DataFrame:
    """Consecutive lines of a customer in different countries less than
    ``max_gap_minutes`` apart (impossible travel)."""
    horizon = max_gap_minutes * MICROS_PER_MINUTE
    timed = (_timed(lines).where(F.col("country").isNotNull())
             .withColumn("country_norm", normalized_country("country")))
    bucketed = bucket_with_halo(timed, "t_us", horizon)
    w = Window.partitionBy("customer_id", "bucket").orderBy("t_us", "source_file", "line_no")
    prev = F.lag(F.struct("t_us", "source_file", "line_no", "country_norm")).over(w)
    paired = bucketed.withColumn("prev", prev)
    gap = F.col("t_us") - F.col("prev.t_us")
    return (paired.where(F.col("own") & F.col("prev").isNotNull()
                         & (F.col("prev.country_norm") != F.col("country_norm"))
                         & (gap < horizon))
            .select("customer_id",
                    F.col("prev.source_file").alias("from_file"),
                    F.col("prev.line_no").alias("from_line"),
                    F.col("source_file").alias("to_file"),
                    F.col("line_no").alias("to_line"),
                    F.col("prev.country_norm").alias("from_country"),
                    F.col("country_norm").alias("to_country"),
                    F.floor(gap / MICROS_PER_MINUTE).cast("long").alias("gap_minutes")))


def first_country_use(lines: DataFrame) -> DataFrame:
    """Per customer and normalised country: the first line there and the line count."""
    timed = (lines.where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull()
                         & F.col("country").isNotNull())
             .withColumn("country", normalized_country("country")))
    first = F.min(F.struct("event_time", "source_file", "line_no"))
    return (timed.groupBy("customer_id", "country")
            .agg(first.alias("first"), F.count(F.lit(1)).alias("lines"))
            .select("customer_id", "country",
                    F.col("first.event_time").alias("first_seen"),
                    F.col("first.source_file").alias("first_file"),
                    F.col("first.line_no").alias("first_line"), "lines"))


def amount_outliers(lines: DataFrame, history_days: int = 30, min_history: int = 5,
                    sigmas: float = 3.0) -> DataFrame:
    """Lines whose amount exceeds mean + ``sigmas`` x sample stddev of the
    customer's own amounts in [t - history_days, t), given ``min_history`` of them.

    The history of a line on day d is the end of day d - history_days, the whole days
    in between, and the start of day d. Days ``history_days`` apart share a partition, where
    exact running totals of count, cents and squared cents give both ends; the whole days
    come from a customer-by-day table, as one more row at the start of each day.
    """
    span = history_days * MICROS_PER_DAY
    day = F.floor(F.col("t_us") / MICROS_PER_DAY).cast("long")
    data = (_timed(lines).where(is_finite(F.col("amount")))
            .select("customer_id", *KEY, "amount", "t_us", day.alias("day"),
                    F.round(F.col("amount") * 100).cast("long").alias("cents")))
    # Squared cents exceed 64 bits for large amounts, so only they are DECIMAL.
    square = F.col("cents").cast("decimal(38,0)") * F.col("cents").cast("decimal(38,0)")

    per_day = (data.groupBy("customer_id", "day")
               .agg(F.count(F.lit(1)).alias("n_d"), F.sum("cents").alias("s_d"), F.sum(square).alias("q_d")))
    recent = Window.partitionBy("customer_id").orderBy("day").rangeBetween(1 - history_days, 0)
    whole_days = F.struct(*[(F.sum(f"{c}_d").over(recent) - F.col(f"{c}_d")).cast(kind).alias(c)
                            for c, kind in (("n", "long"), ("s", "long"), ("q", "decimal(38,0)"))])
    day_starts = per_day.select("customer_id", "day", (F.col("day") * MICROS_PER_DAY).alias("t_us"),
                                whole_days.alias("whole_days"))

    both = data.unionByName(day_starts, allowMissingColumns=True).withColumn("slot", F.pmod("day", F.lit(history_days)))
    in_time = Window.partitionBy("customer_id", "slot").orderBy("t_us")

    def in_part_days(value: F.Column) -> F.Column:
        before, too_old = [F.coalesce(F.sum(value).over(in_time.rangeBetween(Window.unboundedPreceding, end)), F.lit(0))
                           for end in (-1, -span - 1)]
        return before - too_old

    whole = F.last("whole_days", ignorenulls=True).over(in_time.rangeBetween(Window.unboundedPreceding, 0))
    sums = both.select("customer_id", *KEY, "amount", whole.alias("whole"), in_part_days(F.when(F.col("cents").isNotNull(), 1).otherwise(0)).alias("n"),
                       in_part_days(F.col("cents")).alias("s"), in_part_days(square).alias("q"))
    hist = sums.where(F.col("amount").isNotNull()).select(
        "customer_id", *KEY, "amount",
        (F.col("n") + F.col("whole.n")).alias("prior_count"),
        (F.col("s") + F.col("whole.s")).alias("s1"),
        (F.col("q") + F.col("whole.q")).cast("decimal(38,0)").alias("s2"))
    n = F.col("prior_count")
    mean = F.col("s1").cast("double") / n / 100.0
    s1 = F.col("s1").cast("decimal(38,0)")
    spread = (n.cast("decimal(38,0)") * F.col("s2") - s1 * s1).cast("double")
    stddev = F.sqrt(F.greatest(spread, F.lit(0.0)) / (n * (n - 1))) / 100.0
    scored = hist.where(n >= min_history).withColumns({"prior_mean": mean, "prior_stddev": stddev})
    return (scored.where(F.col("amount") > F.col("prior_mean") + sigmas * F.col("prior_stddev"))
            .select(*KEY, "customer_id", "amount", "prior_count", "prior_mean", "prior_stddev"))


def spending_level_breach(lines: DataFrame, customers: DataFrame, quantile: float = 0.9,
                          min_lines: int = 10, base: float = 1000.0) -> DataFrame:
    """Customers whose nearest-rank ``quantile`` of positive amounts exceeds
    their level limit ``base`` x level^2.

    Only customers with exactly one distinct non-NULL level take part. The
    quantile is exact: counts per (customer, amount) form a histogram whose
    running total per customer finds the smallest amount with at least the
    quantile's share at or below it. A hot customer contributes one row per
    distinct amount, not one per line.
    """
    levels = (customers.where(F.col("spending_level").isNotNull())
              .groupBy("customer_id")
              .agg(F.count_distinct("spending_level").alias("levels"),
                   F.max("spending_level").alias("spending_level"))
              .where(F.col("levels") == 1).drop("levels"))
    amounts = lines.where(F.col("customer_id").isNotNull() & is_finite(F.col("amount"))
                          & (F.col("amount") > 0))
    hist = amounts.groupBy("customer_id", "amount").agg(F.count(F.lit(1)).alias("k"))
    per_customer = Window.partitionBy("customer_id")
    running = (Window.partitionBy("customer_id").orderBy("amount")
               .rowsBetween(Window.unboundedPreceding, 0))
    ranked = hist.withColumns({"cum": F.sum("k").over(running), "lines": F.sum("k").over(per_customer)})
    ratio = Fraction(str(quantile))
    num, den = ratio.numerator, ratio.denominator
    p = (ranked.where(F.col("cum") * den >= F.col("lines") * num)
         .groupBy("customer_id").agg(F.min("amount").alias("p90"), F.max("lines").alias("lines")))
    limit = F.lit(base) * F.pow(F.col("spending_level"), 2)
    return (p.where(F.col("lines") >= min_lines).join(levels, "customer_id")
            .withColumn("limit", limit)
            .where(F.col("p90") > F.col("limit"))
            .select("customer_id", "spending_level", "lines", "p90", "limit"))
