"""Sets of 64-bit keys as one bitmap of fixed size, for tests in every task.

A key may seem to be in the set when another one has its bit; no key of the set is missed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27
_PAGE = 1 << 15


def build_bitmap(keys: DataFrame, key: Column) -> np.ndarray:
    """The bitmap (2^27 bits) of all values of the long column ``key``."""
    place = F.col("place")
    pages = (keys.select(F.pmod(key, F.lit(1 << BITS)).alias("place"))
             .groupBy(F.floor(place / _PAGE).cast("int").alias("page"))
             .agg(F.bitmap_construct_agg(place % _PAGE).alias("bits")))
    bitmap = np.zeros((1 << BITS) // 8, np.uint8)
    for page, bits in pages.toLocalIterator():
        bitmap[page * _PAGE // 8:(page + 1) * _PAGE // 8] = np.frombuffer(bits, np.uint8)
    return bitmap


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each unsigned key, whether its bit is set."""
    places = keys & np.uint64((1 << BITS) - 1)
    return (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0
