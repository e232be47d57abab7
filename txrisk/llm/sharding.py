"""Shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their text, then by id, so equal texts are
neighbours. A sample, weighted by size and row count, gives the splitters of
many small ranges; the exact size of every range then tells which ranges hold a
shard boundary, and only those few are subdivided row by row. A boundary that
would cut a small group of equal texts moves to the group's start; groups larger
than ``whole_group`` of a shard (a hot text) are divided like any other rows.

The driver holds the sample (about 100 rows per range) and one total per range;
the number of ranges is one per ``range_rows`` rows, 16 per shard at least.

Rows: a NULL text has no bytes and counts as an empty text. NULL and repeated
ids are placed like any other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.storage import materialize

OVERHEAD = 8
_FIRST_ID = -2**63


def count_splitters(keys: np.ndarray, ids: np.ndarray, splitters: list[tuple[int, int]]) -> np.ndarray:
    """For each row, the number of splitters at or before it in (key, id) order."""
    split_keys = np.array([k for k, _ in splitters], np.int64)
    split_ids = np.array([i for _, i in splitters], np.int64)
    places, after = (np.searchsorted(split_keys, keys, side) for side in ("left", "right"))
    tied = after > places
    for key in np.unique(keys[tied]):
        rows, (low, high) = keys == key, np.searchsorted(split_keys, [key, key + 1 if key < 2**63 - 1 else key])
        high = len(split_keys) if key == 2**63 - 1 else high
        places[rows] = low + np.searchsorted(split_ids[low:high], ids[rows], "right")
    return places


def _with_place(rows: DataFrame, name: str, splitters: list[tuple[int, int]]) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = count_splitters(batch["text_key"].to_numpy(), batch["order_id"].to_numpy(), splitters)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int32())],
                                             [*batch.schema.names, name])

    return rows.mapInArrow(place, f"{', '.join(f'`{c}` {t}' for c, t in rows.dtypes)}, {name} int")


def _splitters(rows: DataFrame, n_rows: int, n_bytes: int, ranges: int) -> list[tuple[int, int]]:
    """Quantile boundaries of a sample in which a row's chance follows its size and count."""
    wanted = 100 * ranges
    weight = (F.col("size") / n_bytes + 1 / n_rows) / 2
    draw = F.pmod(F.xxhash64("order_id", "text_key", F.lit("splitter")), F.lit(1 << 40)) / (1 << 40)
    sample = sorted(rows.where(draw < weight * wanted)
                    .select("text_key", "order_id", F.greatest(weight, F.lit(1 / wanted))).collect())
    sums = np.array(list(accumulate(w for _, _, w in sample)))
    picks = np.searchsorted(sums, np.arange(1, ranges) / ranges * (sums[-1] if len(sums) else 0))
    return sorted({(sample[i][0], sample[i][1]) for i in picks if i < len(sample)})


def _cuts(ranged: DataFrame, splitters: list[tuple[int, int]], shards: int, n_bytes: int,
          whole_group: float) -> list[tuple[int, int]]:
    """The first row of each shard but the first, as (text_key, order_id)."""
    sizes = dict(ranged.groupBy("range").agg(F.sum("size")).collect())
    ends = list(accumulate(sizes.get(r, 0) for r in range(len(splitters) + 1)))
    goals = []
    for shard in range(1, shards):
        goal = n_bytes * shard / shards
        at = min(int(np.searchsorted(ends, goal, "right")), len(splitters))
        goals.append((shard, at, float(goal - ends[at] + sizes.get(at, 0))))
    running = F.sum("size").over(Window.partitionBy("range").orderBy("text_key", "order_id")
                                 .rowsBetween(Window.unboundedPreceding, 0))
    goal_rows = F.broadcast(ranged.sparkSession.createDataFrame(goals, "cut int, range int, goal double"))
    firsts = dict(ranged.where(F.col("range").isin({at for _, at, _ in goals}))
                  .withColumn("middle", running - F.col("size") / 2).join(goal_rows, "range")
                  .where("middle > goal").groupBy("cut").agg(F.min(F.struct("text_key", "order_id"))).collect())
    cuts = [tuple(firsts[cut]) if cut in firsts else splitters[at] for cut, at, _ in goals
            if cut in firsts or at < len(splitters)]
    groups = dict(ranged.where(F.col("text_key").isin([k for k, _ in cuts])).groupBy("text_key")
                  .agg(F.sum("size")).collect()) if cuts else {}
    small = whole_group * n_bytes / shards
    return sorted((k, _FIRST_ID if groups.get(k, 0) <= small else i) for k, i in cuts)


def shard_by_size(docs: DataFrame, shards: int = 24, range_rows: int = 1_000_000,
                  whole_group: float = 0.01) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0), slot (gapless from 0 in its shard) for each row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST_ID)).alias("order_id"),
        F.xxhash64(text).alias("text_key"), (F.octet_length(text) + F.lit(OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "sized")
    n_rows, n_bytes = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    splitters = _splitters(rows, max(n_rows, 1), max(n_bytes, 1), max(16 * shards, n_rows // range_rows))
    ranged = _with_place(rows, "range", splitters)
    placed = materialize(_with_place(ranged, "shard", _cuts(ranged, splitters, shards, n_bytes, whole_group)), "placed")

    counts = placed.groupBy("range", "shard").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = F.broadcast(counts.select("range", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    within = F.row_number().over(Window.partitionBy("range", "shard").orderBy("text_key", "order_id"))
    return (placed.withColumn("within", within).join(bases, ["range", "shard"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("within") - 1).alias("slot")))
