"""Words of whole texts and their hashed shingles.

A word is a run of bytes other than space and the control characters 9 to 13,
after lower-casing A-Z only; ``bytes.lower`` and ``bytes.split`` do exactly
that on UTF-8.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    runs = hashes[:n].copy()
    for offset in range(1, size):
        runs *= _STEP
        runs ^= runs >> np.uint64(29)
        runs += hashes[offset:offset + n]
    return runs


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; several times as fast as ``np.unique`` on integers."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer than ``size`` words is one shingle."""
    hashes = hash_words(words_of(text))
    if not len(hashes):
        return hashes
    return distinct(hash_runs(hashes, min(size, len(hashes))) + np.uint64(min(size, len(hashes)) % size))
