"""Cutting texts into segments that a tokenizer encodes independently, with caches.

Subword vocabularies whose pieces never run from a word into the following
space encode each segment alone to the same ids as within the text. Texts are
repetitive, so a worker remembers the segments it has met; the caches hold a
bounded number of entries, live as long as the worker and never change results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.piece_model import SPACE

MAX_ENTRIES = 1_000_000
_CHUNK = 2_000_000
_SEGMENT = re.compile("\n[^ \n]*| +[^ \n]*")


def segments(text: str | None) -> list[str]:
    """Runs of spaces with the word after them, and line feeds with the word after them.

    A space stands before the text, as the vocabulary's models add one; the
    visible space sign means a space to them."""
    return _SEGMENT.findall(" " + text.replace(SPACE, " ")) if text else []


class BoundedCache(dict):
    """A dict that starts over from its fixed entries once it holds too many."""

    def __init__(self, fixed: dict | None = None, most: int = MAX_ENTRIES):
        super().__init__(fixed or {})
        self.fixed, self.most = fixed or {}, most

    def make_room(self) -> None:
        if len(self) > self.most + len(self.fixed):
            self.clear()
            self.update(self.fixed)


def frequent_items(texts: DataFrame, cut: Callable[[object], list], share: float) -> tuple[DataFrame, int]:
    """Items (with partial counts) that hold at least ``share`` of all items of
    column ``text``, and the number of all items.

    Items are counted in chunks; an item with that share overall has half of it
    in chunks that report it, so none is missed, and at most 2 / share are
    returned whatever the size of the input."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> pa.RecordBatch:
            held = counts.total()
            kept = [(k, n) for k, n in counts.items() if n >= share / 2 * held]
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([None, *(k for k, _ in kept)], kind), pa.array([held, *(n for _, n in kept)], pa.int64())],
                ["item", "n"])

        counts, kind, met = Counter(), pa.string(), 0
        for batch in batches:
            kind = batch["text"].type
            for text in batch["text"]:
                items = cut(text.as_py())
                counts.update(items)
                met += len(items)
                if met >= _CHUNK:
                    met = 0
                    yield report()
        if counts:
            yield report()

    kind = dict(texts.dtypes)["text"]
    totals = texts.select("text").mapInArrow(count, f"item {kind}, n long").groupBy("item").agg(F.sum("n").alias("n"))
    rows = totals.checkpoint()
    total = (rows.where("item is null").select("n").first() or [0])[0]
    return rows.where(F.col("item").isNotNull() & (F.col("n") >= share / 2 * total)), total
