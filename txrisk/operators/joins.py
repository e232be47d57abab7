"""Join helpers: size-checked broadcast and time-bucketed partitioning.

A broadcast copies one side to every executor, so it is only safe for a side
whose size has been measured. ``size_checked_broadcast`` counts the rows of the
(already narrowed) side and hints a broadcast only within the bound; beyond
it the join stays a shuffle join and adaptive execution handles skew.

``bucket_with_halo`` splits a per-key time series into (key, time bucket)
groups so that no single hot key ends up in one task. A row that later rows
of the next bucket may look back at is copied there as context.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def size_checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it now holds at most ``max_rows`` rows, else ``df``.

    The rows are counted on every call, because a table may have grown since the last.
    """
    if df.isStreaming or df.count() > max_rows:
        return df
    return F.broadcast(df)


def mark_likely_matches(rows: DataFrame, wanted: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``rows`` with a BOOLEAN column ``name``: true for all whose ``keys`` are in ``wanted``, and few others.

    Every key of ``wanted`` sets one of 2^28 bits, which take 32 MB however many keys there
    are. The keys are moved before their bits are put together, so no task sends bits of its own."""
    bit = F.pmod(F.xxhash64(*keys), F.lit(1 << 28))
    block, place = F.shiftright(bit, 15), bit.bitwiseAND(F.lit((1 << 15) - 1))
    blocks = (wanted.select(block.alias("_block"), place.alias("_place")).repartition("_block")
              .groupBy("_block").agg(F.bitmap_construct_agg("_place").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte.cast("long"), place.bitwiseAND(F.lit(7)).cast("int")) == 1
    return (rows.withColumn("_block", block).join(F.broadcast(blocks), "_block", "left")
            .withColumn(name, F.coalesce(is_set, F.lit(False))).drop("_block", "_bits"))


def drop_most_unmatched(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` without most of those whose ``keys`` are not in ``wanted``; none that matches is lost.

    Rows are dropped where they are read; the join that follows then shuffles little more
    than the rows it keeps."""
    return mark_likely_matches(rows, wanted, keys, "_likely").where("_likely").drop("_likely")


def bucket_with_halo(df: DataFrame, time_us: str | Column, horizon_us: int,
                     bucket_us: int = MICROS_PER_DAY) -> DataFrame:
    """Assign rows to time buckets, copying the last ``horizon_us`` of each
    bucket into the next one as context.

    Adds ``bucket`` (LONG) and ``own`` (BOOLEAN: the row belongs to the
    bucket rather than being context). Requires ``horizon_us <= bucket_us``.
    A window over (key, bucket) then sees every row within ``horizon_us``
    before each own row; keep only own rows in the result.
    """
    if horizon_us > bucket_us:
        raise ValueError("the look-back horizon must not exceed the bucket width")
    t = F.col(time_us) if isinstance(time_us, str) else time_us
    home = F.floor(t / F.lit(bucket_us)).cast("long")
    next_start = (home + 1) * F.lit(bucket_us)
    targets = F.when(t >= next_start - F.lit(horizon_us),
                     F.array(F.struct(home.alias("bucket"), F.lit(True).alias("own")),
                             F.struct((home + 1).alias("bucket"), F.lit(False).alias("own"))))
    targets = targets.otherwise(F.array(F.struct(home.alias("bucket"), F.lit(True).alias("own"))))
    return (df.withColumn("_target", F.explode(targets))
              .withColumns({"bucket": F.col("_target.bucket"), "own": F.col("_target.own")})
              .drop("_target"))
