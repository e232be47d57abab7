import duckdb
import numpy as np

from tests.compare import assert_same_rows, rows_of
from tests.llm.rows import DOCUMENTS, ODD_TEXTS
from txrisk.llm.divergence import SOURCE_DIVERGENCE_SQL, shares, source_divergence
from txrisk.sources.tables import read_table


def test_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_rows(source_divergence(read_table(spark, folder, "documents")), SOURCE_DIVERGENCE_SQL, folder)


def test_odd_rows(spark):
    texts = (ODD_TEXTS + ["x1y2", "a long shared beginning", "supercalifragilistic É é", "supercalifragilist"]) * 3
    rows = [(None if i == 5 else i // 2, t, [None, "", "en", "de"][i % 4], ["a", None, "é", "b", ""][i % 5], 1)
            for i, t in enumerate(texts)]
    rows += [(99, None, "zz", "a", 0), (98, "lonely words", "zz", "b", 0), (97, "", "yy", "a", 0)]
    df = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'x' as term", "1 as n", "2 as part")
    con = duckdb.connect()
    con.register("documents", df.select("text", "lang", "source").toArrow())
    got = rows_of(map(tuple, source_divergence(df).collect()))
    assert got == rows_of(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())
    assert ("zz", "a", "pair", "b", 0, 1) in got and not any(r[0] == "yy" for r in got)
    assert source_divergence(df.limit(0)).count() == 0


def test_shares_are_exact():
    rng = np.random.default_rng(2)
    totals = rng.integers(1, 9 * 10**15, 500)
    counts = (totals * rng.random(500)).astype(np.int64)
    assert shares(counts, totals).tolist() == [1 + 10**9 * (c + 1) // t for c, t in zip(counts.tolist(), totals.tolist())]
