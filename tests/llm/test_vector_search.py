import math
import random

from pyspark.sql import functions as F

from txrisk.llm.vector_search import top_k

ROWS = "vec_id long, embedding array<float>, label int"


def brute_force(rows, k, every):
    ok = {i: [math.floor(256 * x) for x in v] for i, v in rows
          if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in ok if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(ok[q], v)), i) for i, v in ok.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def vectors(count, seed):
    rng = random.Random(seed)
    common = [rng.choice([-0.5, 0.25, 0.75]) for _ in range(6)]
    rows = [(i, common if i % 3 == 0 else [rng.gauss(0, 1 + i % 4) for _ in range(6)]) for i in range(count)]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], [0.0] * 6, [-0.0] * 6]
    return rows + [(count + i, v) for i, v in enumerate(odd)]


def test_matches_brute_force(spark):
    # The embeddings are floats, so the test values are rounded the same way first.
    rows = [(r.vec_id, r.embedding) for r in
            spark.createDataFrame([(i, v, 0) for i, v in vectors(700, 2)], ROWS).collect()]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], ROWS).withColumn("block", F.lit("x"))
    got = top_k(df, F.col("vec_id") % 7 == 0, block_rows=40, pivots=5).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 5, 7)


def test_fewer_rows_than_k_and_none(spark):
    rows = [(0, [0.5, 0.5]), (1, [0.1, 0.2]), (2, [0.1, 0.2])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], ROWS)
    assert sorted(map(tuple, top_k(df, F.col("vec_id") == 0).collect())) == brute_force(rows, 5, 3)
    assert top_k(df.limit(0), F.lit(True)).count() == 0


def test_a_repeated_query_row_is_asked_once(spark):
    rows = [(i, [0.1 * i, 1.0 - 0.05 * i]) for i in range(12)]
    once = spark.createDataFrame([(i, v, 0) for i, v in rows], ROWS)
    twice = once.unionByName(once.where("vec_id = 0"))
    got, want = (sorted(map(tuple, top_k(df, F.col("vec_id") == 0, k=5, pivots=3, block_rows=4).collect())) for df in (twice, once))
    assert got == want and len(got) == 5
