"""Exact top-k search by inner product over a pivot-distance index.

Largest inner product is nearest neighbour once every vector gets one more
component that lifts it to a common norm (queries get 0 there). Each vector is
keyed by its nearest pivot and its distance to it; neighbouring distances form
annuli. A query first scans the annulus it falls into, which bounds the distance
of its k-th best match, and then expands to exactly those annuli that the
triangle inequality leaves within the bound, so the result is exact.

The pivots are a bounded sample (``pivots`` rows); every vector is indexed. An
annulus is stored in blocks of about ``block_rows`` vectors dealt by a hash of
the id, so a very common vector is spread over many tasks, and queries stream
past a block in small batches.

Rows: vectors that are NULL or hold NULL, NaN or infinite components take no
part. Shorter vectors count as padded with zeros. Repeated rows are candidates
like any other, but a row with the query's own id never matches it. Scores are
64-bit integers. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.storage import materialize

_RINGS = 64
_QUERY_ROWS = 256
_NONE = np.iinfo(np.int64).min


class Annuli(NamedTuple):
    """Per annulus: its pivot, distance range, number of blocks and first block."""
    pivot: np.ndarray
    low: np.ndarray
    high: np.ndarray
    blocks: np.ndarray
    first: np.ndarray
    of_ring: np.ndarray


def quantized(vector: str, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: str) -> Column:
    """True for vectors whose components are all finite numbers."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """List column as a matrix, short rows padded with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if (sizes == dims).all():
        return values.reshape(-1, dims)
    out = np.zeros((len(sizes), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = values
    return out


def _distances(vectors: np.ndarray, lift: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each lifted vector to each lifted pivot."""
    points = np.c_[vectors.astype(float), lift]
    square = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _lift(vectors: np.ndarray, norm: float) -> np.ndarray:
    return np.sqrt(np.maximum(norm - (vectors.astype(float)**2).sum(1), 0))


def _annuli(rings: list, pivots: int, block_rows: int) -> Annuli:
    """Merge neighbouring rings of a pivot until each annulus fills half a block."""
    found, of_ring = [], np.zeros((pivots, _RINGS + 1), np.int64)
    for pivot, ring, n, low, high in sorted(rings):
        if found and found[-1][0] == pivot and found[-1][3] < block_rows / 2:
            found[-1] = [pivot, found[-1][1], high, found[-1][3] + n]
        else:
            found.append([pivot, low, high, n])
        of_ring[pivot, ring] = len(found) - 1
    pivot, low, high, n = (np.array(x) for x in zip(*found))
    blocks = -(-n // block_rows)
    return Annuli(pivot, low, high, blocks, np.cumsum(blocks) - blocks, of_ring)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, ties to the first position."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > least)
        picks = np.r_[above, np.flatnonzero(scores == least)[:k - len(above)]]
    else:
        picks = np.arange(len(scores))
    return picks[scores[picks] != _NONE]


def _scan_blocks(rows: DataFrame, k: int, dims: int, exact: type) -> DataFrame:
    """query_id, vec_id, score: the k best of a block for each query that probes it.
    ``rows``: block, probes (false: a vector of the block), id, vector."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, ids, matrix = None, [], None, None
        for batch in batches:
            blocks, probes = batch["block"].to_numpy(), batch["probes"].to_numpy(zero_copy_only=False)
            row_ids, vectors = batch["id"].to_numpy(), _matrix(batch["vector"], dims).astype(exact)
            edges = np.flatnonzero((blocks[1:] != blocks[:-1]) | (probes[1:] != probes[:-1])) + 1
            for a, b in zip([0, *edges], [*edges, len(blocks)]):
                if blocks[a] != block:
                    block, parts, ids = blocks[a], [], None
                if not probes[a]:
                    parts.append((row_ids[a:b], vectors[a:b]))
                    continue
                if ids is None:
                    ids, matrix = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
                    order = np.argsort(ids, kind="stable")
                    ids, matrix, parts = ids[order], matrix[order], []
                for start in range(a, b, _QUERY_ROWS):
                    queries = row_ids[start:min(b, start + _QUERY_ROWS)]
                    scores = (vectors[start:start + len(queries)] @ matrix.T).astype(np.int64)
                    own = np.searchsorted(ids, queries), np.searchsorted(ids, queries, "right")
                    for row, (first, last) in enumerate(zip(*own)):
                        scores[row, first:last] = _NONE
                    best = [_best(row, k) for row in scores]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(queries, [len(x) for x in best]), pa.int64()),
                        pa.array(np.concatenate([ids[x] for x in best]), pa.int64()),
                        pa.array(np.concatenate([s[x] for s, x in zip(scores, best)]), pa.int64())],
                        ["query_id", "vec_id", "score"])

    return (rows.repartition("block").sortWithinPartitions("block", "probes")
            .mapInArrow(scan, "query_id long, vec_id long, score long"))


def top_k(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, pivots: int = 16,
          block_rows: int = 8192) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k best matches of each row for which ``queries`` holds.

    ``vectors`` has vec_id and embedding; components are floor(scale * x)."""
    clean = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), quantized("embedding", scale).alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    dims, largest = clean.agg(F.max(F.size("vector")), F.max(norm)).first()
    if not dims:
        return clean.selectExpr("id query_id", "1 rank", "id vec_id", "id score").limit(0)
    exact = np.float64 if largest < 2**52 else np.int64
    sample = clean.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").collect()
    points = np.unique(np.array([list(r[0]) + [0] * (dims - len(r[0])) for r in sample], np.int64), axis=0)
    points = np.c_[points.astype(float), _lift(points, largest)]
    width = max(2 * largest**0.5 / _RINGS, 1e-9)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"], dims)
            away = _distances(rows, _lift(rows, largest), points)
            near = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(near, pa.int32()), pa.array(away[np.arange(len(near)), near])],
                [*batch.schema.names, "pivot", "distance"])

    index = materialize(clean.mapInArrow(key, "id long, vector array<long>, asks boolean, pivot int, distance double"),
                        "pivot-index")
    ring = F.least(F.floor(F.col("distance") / width), F.lit(_RINGS)).cast("int")
    annuli = _annuli([tuple(r) for r in index.groupBy("pivot", ring.alias("ring")).agg(
        F.count(F.lit(1)), F.min("distance"), F.max("distance")).collect()], len(points), block_rows)

    def probe(rows: DataFrame, first: bool) -> DataFrame:
        """One row per query and block to scan: the nearest annulus, or all others within ``bound``."""
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                wanted = []
                away = _distances(_matrix(batch["vector"], dims), np.zeros(len(batch)), points)
                bounds = batch["bound"].to_numpy(zero_copy_only=False)
                for own, bound in zip(away, bounds):
                    to_pivot = own[annuli.pivot]
                    least = np.maximum(0, np.maximum(annuli.low - to_pivot, to_pivot - annuli.high))
                    nearest = np.lexsort((to_pivot, least))[0]
                    picks = [nearest] if first else np.flatnonzero(least <= bound)
                    wanted.append([annuli.first[x] + b for x in picks if first or x != nearest
                                   for b in range(annuli.blocks[x])])
                yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(wanted, pa.list_(pa.int64()))],
                                                 ["id", "vector", "blocks"])

        return (rows.mapInArrow(choose, "id long, vector array<long>, blocks array<long>")
                .select(F.explode("blocks").alias("block"), F.lit(True).alias("probes"), "id", "vector"))

    places = F.broadcast(index.sparkSession.createDataFrame(
        [(int(p), r, int(annuli.first[a]), int(annuli.blocks[a])) for p in range(len(points))
         for r, a in enumerate(annuli.of_ring[p])], "pivot int, ring int, first long, blocks long"))
    stored = index.withColumn("ring", ring).join(places, ["pivot", "ring"]).select(
        (F.col("first") + F.pmod(F.xxhash64("id"), "blocks")).alias("block"), F.lit(False).alias("probes"), "id", "vector")
    asked = index.where("asks").select("id", "vector").distinct()

    near = materialize(_scan_blocks(stored.unionByName(probe(asked.withColumn("bound", F.lit(0.0)), True)),
                                    k, dims, exact), "nearest-annulus")
    worst = near.groupBy("query_id").agg(F.sort_array(F.collect_list("score"), False).alias("scores"))
    # The bound is widened a little, so rounding can only add annuli to scan.
    worst_square = norm + largest - 2 * F.try_element_at("scores", F.lit(k))
    bound = F.when(F.size("scores") >= k, F.sqrt(F.greatest(F.lit(0.0), worst_square)) * (1 + 1e-9) + 1e-3)
    rest = asked.join(worst, F.col("id") == F.col("query_id"), "left").select(
        "id", "vector", F.coalesce(bound, F.lit(float("inf"))).alias("bound"))
    found = near.unionByName(_scan_blocks(stored.unionByName(probe(rest, False)), k, dims, exact))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
