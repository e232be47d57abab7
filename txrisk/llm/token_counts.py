"""Token counts of whole texts for a SentencePiece model, without any shuffle.

Two tiers on the map side: a small table with the token counts of the frequent
segments goes to every executor (at most 2 / ``share`` entries, whatever the
corpus), and each worker encodes the segments it misses once and remembers them.
The counts are exactly those of encoding each text whole.

Rows: NULL and empty texts have no tokens. Repeated rows and NULL ids are
counted like any other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txrisk.llm.piece_model import read_model
from txrisk.llm.pieces import BoundedCache, frequent_items, segments


class PieceCounter(BoundedCache):
    """Token counts by segment; segments not yet met are encoded."""

    def __init__(self, model: bytes, fixed: dict[str, int] | None = None):
        super().__init__(fixed)
        self.model = SentencePieceProcessor(model_proto=model)
        self.splits = read_model(model).splits_at_spaces

    def __missing__(self, segment: str) -> int:
        if segment[0] == "\n":
            count = len(self.model.encode(segment)) - 1
        else:
            count = len(self.model.encode(segment[1:])) if len(segment) > 1 else 1
        self[segment] = count
        return count

    def count(self, text: str | None) -> int:
        if not self.splits:
            return len(self.model.encode(text or ""))
        self.make_room()
        return sum(map(self.__getitem__, segments(text)))


_counters: dict[tuple[int, int], PieceCounter] = {}


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096, share: float = 1e-5) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit for each row of ``docs``."""
    frequent, _ = frequent_items(docs, segments, share)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["item"], pa.array([counter[x.as_py()] for x in batch["item"]], pa.int64())], ["item", "n"])

    table = dict(frequent.select("item").mapInArrow(measure, "item string, n long").collect())
    shipped = docs.sparkSession.sparkContext.broadcast((model, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shipped.value[0]), id(shipped.value)
        if key not in _counters:
            _counters.clear()
            _counters[key] = PieceCounter(*shipped.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"],
                 pa.array([_counters[key].count(t.as_py()) for t in batch["text"]], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
