"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Signatures need two permutations only: the first scatters the hashed shingles
over a ring of 2^32 places, the second is read again and again at positions
shifted by one, and each shift gives one signature coordinate. Groups of
coordinates (bands) put similar documents into common buckets; with the default
30 bands of 5, a pair at similarity 0.8 misses every bucket with probability
7e-6. Links are confirmed on the full shingle sets.

Large groups: documents with equal sets are collapsed into one class first, by
a map-side combined minimum. Buckets that share a leader (the class met most
often) are one group, so a group is compared once however many bands agree.
Groups of more than ``block_rows`` classes are cut into blocks, each pair of
blocks being one task, and a task returns at most one link per member: no pairs
are listed and no group is gathered whole. For k classes in one group the work
grows with k squared over ``block_rows``.

Rows: NULL or blank texts have an empty set and no links. Rows without doc_id
come back unlinked and kept. Repeated rows share one component. An empty table
gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from txrisk.llm.storage import materialize, select_documents
from txrisk.llm.words import shingle_set
from txrisk.operators.components import connected_components

BANDS, BAND_ROWS = 30, 5
_BATCH_SHINGLES = 1 << 16


def _permute(ring: np.ndarray, spare: np.ndarray, first: int, second: int) -> None:
    """A permutation of the 32-bit ring, in place."""
    for shift, factor in ((16, first), (15, second)):
        np.right_shift(ring, np.uint32(shift), out=spare)
        ring ^= spare
        ring *= np.uint32(factor)
    np.right_shift(ring, np.uint32(16), out=spare)
    ring ^= spare


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Signature matrix, one row per coordinate, one column per (non-empty) set."""
    places = np.concatenate(sets).astype(np.uint32)
    spare, shifted = np.empty_like(places), np.empty_like(places)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    _permute(places, spare, 0x85EBCA6B, 0xC2B2AE35)
    out = np.empty((coordinates, len(sets)), np.uint32)
    for shift in range(coordinates):
        np.add(places, np.uint32(shift), out=shifted)
        _permute(shifted, spare, 0x7FEB352D, 0x846CA68B)
        np.minimum.reduceat(shifted, starts, out=out[shift])
    return out


def band_keys(sets: list[np.ndarray], bands: int, band_rows: int) -> np.ndarray:
    """One 64-bit bucket key for each set (row) and band (column)."""
    sketch = signatures(sets, bands * band_rows).reshape(bands, band_rows, len(sets)).astype(np.uint64)
    keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[:, None], len(sets), 1)
    for row in range(band_rows):
        keys = (keys ^ sketch[:, row]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.T.astype(np.int64)


def _in_parts(sets: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Split so that one part holds few enough shingles to stay in the CPU's cache."""
    part, held = [], 0
    for one in sets:
        part.append(one)
        held += len(one)
        if held >= _BATCH_SHINGLES:
            yield part
            part, held = [], 0
    if part:
        yield part


def sketch_documents(docs: DataFrame, words: int, bands: int, band_rows: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets, NULL if empty), keys (bucket keys)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch["text"]]
            filled = [s for s in sets if len(s)]
            rows = iter([r for part in _in_parts(filled) for r in band_keys(part, bands, band_rows)])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(rows) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "keys"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, keys array<long>"))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, shingles (the sorted set as packed 64-bit hashes)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([shingle_set(t.as_py(), words).tobytes() for t in batch["text"]], pa.binary())],
                ["doc_id", "shingles"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(pack, "doc_id long, shingles binary"))


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning set of links (positions) between sets whose similarity is at least ``percent``."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    column = np.cumsum(np.r_[True, flat[1:] != flat[:-1]]) - 1
    shared = np.bincount(column) > 1
    kept = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[kept]], owner[kept]
    common = np.zeros((n, n), np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        block = np.zeros((n, 4096), np.float32)
        block[owner[a:b], column[a:b] - first] = 1
        common += block @ block.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    links, left = [], np.ones(n, bool)
    for start in range(n):
        if not left[start]:
            continue
        left[start], reached = False, [start]
        while reached:
            new = np.flatnonzero(linked[reached.pop()] & left)
            left[new] = False
            reached += new.tolist()
            links += [(start, int(x)) for x in new]
    return links


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = BANDS,
                    band_rows: int = BAND_ROWS, block_rows: int = 256) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable over links),
    kept (the document stands for its component), for each row of ``docs``."""
    sketches = materialize(sketch_documents(docs, words, bands, band_rows), "sketches")
    classes = materialize(sketches.where("set_key is not null and doc_id is not null")
                          .groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "classes")
    members = (sketches.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
               .select("doc_id", F.explode("keys").alias("key")).distinct())
    crowded = materialize(members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    members = materialize(members.join(crowded, "key"), "members")

    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    leaders = materialize(members.join(met, "doc_id").groupBy("key")
                          .agg(F.max(F.struct("met", "doc_id"))["doc_id"].alias("leader")), "leaders")
    groups = materialize(members.join(leaders, "key").select("leader", "doc_id").distinct(), "groups")
    sizes = materialize(groups.groupBy("leader")
                        .agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks")), "group-sizes")
    sets = materialize(shingle_sets(select_documents(docs, groups, keep=True), words), "sets")

    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    blocks = (groups.join(sizes, "leader").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("leader", "doc_id", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))

    def link(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_pylist()
        links = link_sets([np.frombuffer(s.as_py(), np.uint64) for s in block["shingles"]], percent)
        return pa.table({"u": pa.array([ids[a] for a, _ in links], pa.int64()),
                         "v": pa.array([ids[b] for _, b in links], pa.int64())})

    links = blocks.join(sets, "doc_id").groupBy("leader", "a", "b").applyInArrow(link, "u long, v long")
    components = connected_components(links, "u", "v")
    homes = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first_id").alias("home"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(materialize(homes, "homes"), "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("home", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
