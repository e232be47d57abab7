"""Opt-in country rules: residence country and announced travel.

The default country flag compares with one home country. These rules
compare with the customer's own country of residence and clear the flag while
the customer has announced travel.

Travel notices are first merged into non-overlapping periods per customer.
The few periods of each customer who travels are then joined to the payments as one
row, so the exemption never multiplies payments and, up to a checked number of
travellers, moves none of them between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.parsing import normalized_country, trimmed
from txrisk.operators.joins import size_checked_broadcast

# Stand-in end for open-ended notices while merging (later than any real time).
OPEN_END = "9999-12-31 00:00:00"


def _merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or touching [s, e) spans within ``keys``, summing ``notices``."""
    ordered = Window.partitionBy(*keys).orderBy("s", "e")
    reach = F.max("e").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("new", F.when(reach.isNull() | (F.col("s") > reach), 1).otherwise(0))
    numbered = starts.withColumn("period", F.sum("new").over(
        ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(*keys, "period")
            .agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("notices").alias("notices"))
            .drop("period"))


def merge_travel_notices(notices: DataFrame) -> DataFrame:
    """Per customer, the union of its notices' [start, end) as maximal periods.

    Notices ending before they start are ignored; overlapping or touching
    notices merge; a NULL end means no end. Merging is associative, so it runs
    in two steps: first within (customer, month of start), then over the far
    fewer partial periods of each customer, which keeps a customer with very
    many notices from sorting them all in one task.
    """
    open_end = F.lit(OPEN_END).cast("timestamp_ntz")
    valid = (notices.where(F.col("travel_end").isNull() | (F.col("travel_end") >= F.col("travel_start")))
             .select("customer_id", F.col("travel_start").alias("s"),
                     F.coalesce("travel_end", open_end).alias("e"),
                     F.lit(1).cast("long").alias("notices"),
                     F.date_trunc("month", "travel_start").alias("month")))
    partial = _merge_spans(valid, ["customer_id", "month"]).drop("month")
    merged = _merge_spans(partial, ["customer_id"])
    return merged.select("customer_id", F.col("s").alias("period_start"),
                         F.when(F.col("e") != open_end, F.col("e")).alias("period_end"),
                         "notices")


def travel_exempt(rows: DataFrame, periods: DataFrame, ts: str = "timestamp",
                  broadcast_max_rows: int = 5_000_000) -> DataFrame:
    """Add ``exempt``: the row's customer was travelling at ``ts``."""
    span = F.struct("period_start", "period_end")
    travellers = size_checked_broadcast(
        periods.groupBy(F.col("customer_id").alias("_traveller")).agg(F.collect_list(span).alias("_periods")),
        broadcast_max_rows)
    t = F.col(ts)
    travelling = F.exists("_periods", lambda p: (p["period_start"] <= t)
                          & (p["period_end"].isNull() | (t < p["period_end"])))
    return (rows.join(travellers, F.col("customer_id") == F.col("_traveller"), "left")
            .withColumn("exempt", F.coalesce(travelling, F.lit(False)))
            .drop("_traveller", "_periods"))


def residence_codes(customers_country: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Attach ``residence_code``: the code whose name equals the trimmed
    customer country, case-insensitively (of several such codes, the first in order)."""
    codes = (country_codes.groupBy(F.lower("country_name").alias("_name"))
             .agg(F.min("country_code").alias("residence_code")))
    return (customers_country.withColumn("_name", F.lower(trimmed("customer_country")))
            .join(codes, "_name", "left").drop("_name"))


def residence_flag() -> F.Column:
    """1 when the trimmed, upper-cased transaction country differs from the residence code."""
    differs = (F.col("residence_code").isNotNull() & F.col("country").isNotNull()
               & (normalized_country("country") != F.col("residence_code")))
    return F.when(differs, F.lit(1)).otherwise(F.lit(0))
