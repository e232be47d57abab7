"""Order-insensitive comparison of a Spark result with SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in values)


def _coarse(v):
    v = _norm(v)
    return round(v, 2) if isinstance(v, float) else v


def _close(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tol)
    return a == b


def _close_enough(got_rows, want_rows, tol: float) -> bool:
    """Rows match pairwise after sorting, floats within tolerance (rounding ties)."""
    if len(got_rows) != len(want_rows):
        return False
    def key(row):
        return repr(tuple(_coarse(x) for x in row))

    pairs = zip(sorted(got_rows, key=key), sorted(want_rows, key=key))
    return all(len(g) == len(w) and all(_close(x, y, tol) for x, y in zip(g, w)) for g, w in pairs)


def assert_same_rows(df, sql: str, data_dir: str, float_tol: float = 1e-6) -> None:
    spark_rows = [tuple(r) for r in df.collect()]
    con = duckdb_over(data_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    assert names == df.columns, (names, df.columns)
    got, want = rows_of(spark_rows), rows_of(duck_rows)
    if got != want and _close_enough(spark_rows, duck_rows, float_tol):
        return
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"{sum((want - got).values())} rows missing, e.g. {missing}; "
                             f"{sum((got - want).values())} unexpected, e.g. {extra}")
