"""Reproducible random draws that do not depend on partitioning.

``rand(seed)`` changes when the data is split differently. Here a draw is a
pure function of (seed, purpose, row key): the first 8 hex digits of
md5('<seed>:<purpose>:<key>') read as an integer and divided by 2^32, which
gives a uniform value in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(seed: int, purpose: str, *key: str | Column) -> Column:
    """Uniform [0, 1) value for the row identified by ``key``."""
    parts = [F.col(k) if isinstance(k, str) else k for k in key]
    key_text = F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts])
    digest = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), key_text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def uniform_int(seed: int, purpose: str, low: int, high: int, *key: str | Column) -> Column:
    """Uniform integer on [low, high] for the row identified by ``key``."""
    span = high - low + 1
    return (F.floor(uniform_draw(seed, purpose, *key) * F.lit(span)) + F.lit(low)).cast("bigint")
