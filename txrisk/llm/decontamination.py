"""Benchmark items that occur in documents, also with some words edited.

Texts are compared as words, without case and ASCII punctuation. An item leaks
into a document if some passage lies within ``edits`` (a share of the item's
words) word insertions, deletions or replacements of it.

The CGK embedding turns edit distance into Hamming distance: two texts are walked
with common random bits that decide, per step and word, whether to move on, and
similar texts soon walk in step again. Windows as long as an item are embedded
next to the items, in a few independent walks; each repetition compares a few
sampled places of a walk, and the number of repetitions follows from the wanted
recall. Pairs that agree once are verified by the exact edit distance.

Only windows that can match are embedded: k edits destroy at most 3k of an item's
runs of three words, so a window must hold as many runs of items as are left, and
the first of them begins at most 3k words behind the window's start. These bounds
lose nothing and leave few windows of ordinary documents.

The items go to the tasks in blocks of at most ``block_words`` words, one pass
over the documents each. Items with fewer than ``least_words`` words are too
short to tell a leak from chance and take no part, like NULL ones. NULL and empty
documents hold nothing; repeated rows are reported once each.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.storage import select_documents

_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()))
_RUN = 3
_SAMPLED = 3
_WALKS = 8
# Share of places at which embeddings of texts within the edit limit agree, measured low.
_AGREEMENT = 0.45
_WINDOWS = 1 << 15
_TEXTS = 4096


def plain_words(text: bytes | None) -> list[bytes]:
    return text.translate(_PLAIN).split() if text else []


def embed(rows: np.ndarray, seed: int) -> np.ndarray:
    """CGK walk of each row of word numbers: the word met at each step, -1 behind the end.

    The walk passes two words in three steps, so three steps for two words reach the end."""
    at, places = np.zeros(len(rows), np.int64), np.arange(len(rows))
    padded = np.pad(rows, ((0, 0), (0, 1)), constant_values=-1)
    out = np.empty((rows.shape[1] * 3 // 2, len(rows)), np.int64)
    for step in range(len(out)):
        out[step] = padded[places, at]
        mixed = (out[step].astype(np.uint64) + np.uint64(seed * 65537 + step)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        at = np.minimum(at + (mixed >> np.uint64(63)).astype(np.int64), rows.shape[1])
    return out


def passage_distance(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Least word edits that turn the item into a part of the passage, and where that part ends."""
    steps = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    for number, word in enumerate(item, 1):
        changed = np.r_[number, np.minimum(row[:-1] + (passage != word), row[1:] + 1)]
        row = np.minimum.accumulate(changed - steps) + steps
    return int(row.min()), int(row.argmin())


class ItemIndex:
    """Benchmark items prepared for searching documents, in one task."""

    def __init__(self, items: list[tuple[int, list[bytes]]], edits: float, recall: float):
        self.words = {w: i for i, w in enumerate(sorted({w for _, words in items for w in words}), 1)}
        self.items = [(item, np.array([self.words[w] for w in words])) for item, words in items]
        self.base = len(self.words) + 2
        self.runs = np.unique(np.concatenate([self._run_codes(w) for _, w in self.items]))
        self.repeats = math.ceil(math.log(1 - recall) / math.log(1 - _AGREEMENT**_SAMPLED))
        self.sizes = []
        for size in sorted({len(w) for _, w in self.items}):
            own = [i for i, (_, w) in enumerate(self.items) if len(w) == size]
            self.sizes.append((size, math.floor(edits * size), own, list(self._keys(np.stack([self.items[i][1] for i in own])))))

    def _run_codes(self, numbers: np.ndarray) -> np.ndarray:
        count = max(0, len(numbers) - _RUN + 1)
        return sum(numbers[i:i + count] * self.base**i for i in range(_RUN))

    def _keys(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each repetition, the sampled places of each row's embedding as one number."""
        for walk in range(_WALKS):
            met = embed(rows, walk) + 1
            rng = np.random.default_rng([walk, len(met)])
            for _ in range(walk, self.repeats, _WALKS):
                places = rng.choice(len(met), _SAMPLED, replace=False)
                yield sum(met[place] * self.base**i for i, place in enumerate(places))

    def _candidates(self, numbers: np.ndarray) -> dict[int, set[int]]:
        """Starts of the windows that agree with an item in some repetition, by item."""
        codes = self._run_codes(numbers)
        shared = np.flatnonzero(self.runs[np.minimum(np.searchsorted(self.runs, codes), len(self.runs) - 1)] == codes)
        before, near = np.r_[-1, shared[:-1]], {}
        for size, limit, own, keys in self.sizes:
            # A matching window begins at a shared run, or so far before it as ``limit``
            # edits can break all runs, where no other shared run begins.
            held = np.searchsorted(shared, shared + size + limit - _RUN + 1) - np.arange(len(shared))
            full = held >= max(1, size - _RUN + 1 - _RUN * limit)
            starts = shared[full][:, None] - np.arange(_RUN * limit + 1)
            starts = np.unique(starts[starts > before[full][:, None]])
            padded = np.r_[numbers, np.full(size, -1)] if len(starts) else numbers
            for first in range(0, len(starts), _WINDOWS):
                part = starts[first:first + _WINDOWS]
                for item_keys, window_keys in zip(keys, self._keys(padded[part[:, None] + np.arange(size)])):
                    for place, key in zip(own, item_keys):
                        near.setdefault(place, set()).update(part[window_keys == key].tolist())
        return near

    def find(self, texts: list[bytes | None]) -> list[tuple[int, int, int, int, int]]:
        """(text, item id, edits, item words, last word of the passage) of each item in each text."""
        numbers, ends = [], []
        for text in texts:
            words = plain_words(text)
            numbers.append(np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words)))
            ends.append(len(words))
        ends, numbers = np.cumsum(ends), np.concatenate([*numbers, np.zeros(_RUN, np.int64)])
        best = {}
        for index, starts in self._candidates(numbers).items():
            item, own = self.items[index]
            limit = next(limit for size, limit, _, _ in self.sizes if size == len(own))
            # The window that agrees may begin up to ``slack`` words before or behind the passage.
            slack = _RUN * limit
            for start, end in _merged(sorted(starts), len(own) + limit + slack):
                # The windows may reach over several texts; each is verified by itself.
                for text in range(np.searchsorted(ends, start, "right"), np.searchsorted(ends, end - 1, "right") + 1):
                    if text == len(ends):
                        continue
                    low = ends[text - 1] if text else 0
                    first = max(low, start - slack)
                    edits, last = passage_distance(own, numbers[first:min(end, ends[text])])
                    if edits <= limit:
                        found = (edits, len(own), int(first - low) + last - 1)
                        best[text, item] = min(best.get((text, item), found), found)
        return [(int(text), item, *found) for (text, item), found in best.items()]


def _merged(starts: list[int], size: int) -> Iterator[tuple[int, int]]:
    """Overlapping windows of ``size`` words as (start, end) passages."""
    if not starts:
        return
    first = last = starts[0]
    for start in starts[1:]:
        if start > last + size:
            yield first, last + size
            first = start
        last = start
    yield first, last + size


def find_leaks(docs: DataFrame, items: DataFrame, edits: float = 0.2, recall: float = 0.99, least_words: int = 8,
               block_words: int = 2_000_000) -> DataFrame:
    """doc_id, item_id, edits, item_words, last_word (place in the document, from 0)
    for each document and each item that occurs in it."""
    words = F.size(F.split(F.coalesce("text", F.lit("")), r"\s+"))
    total = items.agg(F.sum(words)).first()[0] or 0
    blocks = total // block_words + 1
    schema = "doc_id long, item_id long, edits int, item_words int, last_word long"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select(
            F.col("item_id").cast("long"), F.col("text").cast("binary")).distinct().collect()
        cut = [(r.item_id, plain_words(r.text)) for r in rows]
        shipped = docs.sparkSession.sparkContext.broadcast([x for x in cut if len(x[1]) >= least_words])

        def search(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shipped.value, edits, recall) if shipped.value else None
            for batch in batches if index else ():
                hits = [(batch["doc_id"][start + text].as_py(), *hit) for start in range(0, batch.num_rows, _TEXTS)
                        for text, *hit in index.find(batch["text"].slice(start, _TEXTS).to_pylist())]
                columns = zip(*hits) if hits else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()))],
                    ["doc_id", "item_id", "edits", "item_words", "last_word"])

        leaks = texts.mapInArrow(search, schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents, with all their columns, in which no item occurs."""
    return select_documents(docs, find_leaks(docs, items, **options), keep=False)
