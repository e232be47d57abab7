"""SentencePiece encoding and decoding on the tokenizers library.

The model file is parsed and rebuilt there: normaliser, visible space sign,
vocabulary with scores (as merge ranks for BPE models, as they are for unigram
ones), byte fallback and decoder. Batches are encoded by the library's threads.

Parity with the SentencePiece library is verified for every text: where the
vocabulary allows it, texts are cut into independent segments, and each segment
that a worker meets for the first time is encoded by both libraries; otherwise
both encode the whole text. Each text is also decoded again from its ids.

Rows: NULL and empty texts have no ids and decode to an empty text. Repeated
rows and NULL ids are encoded like any other; an empty table gives an empty
result.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from txrisk.llm.piece_model import BPE, BYTE, NORMAL, SPACE, UNKNOWN, USER_DEFINED, PieceModel, read_model
from txrisk.llm.pieces import segments

# Segments that a worker remembers with their ids, about 0.2 kB each.
_REMEMBERED = 250_000


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best-scored result first."""
    ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == NORMAL}
    joins = [(-pieces[i][1], i, cut) for text, i in ids.items() for cut in range(1, len(text))
             if text[:cut] in ids and text[cut:] in ids]
    return [(pieces[i][0][:cut], pieces[i][0][cut:]) for _, i, cut in sorted(joins)]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The tokenizers-library equivalent of a SentencePiece model."""
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == BPE:
        core = models.BPE({text: i for i, (text, _, _) in enumerate(model.pieces)}, _merges(model.pieces),
                          unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback,
                          cache_capacity=0)  # the codec remembers segments itself
    else:
        core = models.Unigram([(text, score) for text, score, _ in model.pieces], unknown, model.byte_fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(SPACE)] if model.add_space else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *([decoders.Strip(" ", 1, 0)] if model.add_space else [])])
    tokenizer.add_tokens([AddedToken(text, normalized=False) for text, _, kind in model.pieces if kind == USER_DEFINED])
    return tokenizer


class PieceCodec:
    """Encodes texts with the rebuilt tokenizer and decodes ids, in one worker."""

    def __init__(self, data: bytes):
        self.model = read_model(data)
        self.tokenizer = build_tokenizer(self.model)
        self.judge, self.splits = SentencePieceProcessor(model_proto=data), self.model.splits_at_spaces
        self.ids, self.differing = {}, set()
        self.bytes = [bytes([int(text[3:5], 16)]) if kind == BYTE else text.replace(SPACE, " ").encode() if kind == NORMAL
                      else b"" for text, _, kind in self.model.pieces]

    def _learn(self, parts: list[str]) -> None:
        """Encode segments by both libraries and remember the ids as packed 32-bit integers."""
        texts = [p if p[0] == "\n" else p[1:] for p in parts]
        own = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        judged = self.judge.encode(texts, num_threads=1)
        if own != judged:
            self.differing.update(part for part, a, b in zip(parts, own, judged) if a != b)
        self.ids.update(zip(parts, [array("i", ids).tobytes() for ids in own]))
        for part in [p for p in parts if p[0] == "\n"]:  # the space before the text is not part of it
            self.ids[part] = self.ids[part][4:]
        if " " in parts:
            self.ids[" "] = array("i", [self.judge.piece_to_id(SPACE)]).tobytes()

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[bool]]:
        """Ids of each text, and whether the SentencePiece library gives the same."""
        if not self.splits:
            own = [e.ids for e in self.tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]
            return [np.array(x, "<i4") for x in own], [a == b for a, b in zip(own, self.judge.encode([t or "" for t in texts]))]
        cut = [segments(t) for t in texts]
        parts = set(chain.from_iterable(cut))
        if len(self.ids) > _REMEMBERED:  # keep what these texts use: mostly the frequent ones
            self.ids = {part: self.ids[part] for part in parts if part in self.ids}
        new = [part for part in parts if part not in self.ids]
        if new:
            self._learn(new)
        return ([np.frombuffer(b"".join(map(self.ids.__getitem__, parts)), "<i4") for parts in cut],
                [self.differing.isdisjoint(parts) if self.differing else True for parts in cut])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; bytes that are no valid UTF-8 become U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")
        return re.sub("^ ", "", text) if self.model.add_space else text


@lru_cache(maxsize=1)
def worker_codec(data: bytes) -> PieceCodec:
    """The codec of this Python worker, which its tasks share."""
    return PieceCodec(data)


def encode_documents(docs: DataFrame, data: bytes, batch: int = 128) -> DataFrame:
    """doc_id, ids, n_tokens, same_ids (parity with the SentencePiece library) and
    same_text (the ids decode to the text) for each row of ``docs``."""
    shipped = docs.sparkSession.sparkContext.broadcast(data)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shipped.value)
        for rows in batches:
            for start in range(0, rows.num_rows, batch):
                part = rows.slice(start, batch)
                texts = part["text"].to_pylist()
                ids, same = codec.encode(texts)
                back = [codec.decode(i) == (t or "").replace(SPACE, " ") for i, t in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32())),
                    pa.array(np.diff(ends), pa.int64()), pa.array(same), pa.array(back)],
                    ["doc_id", "ids", "n_tokens", "same_ids", "same_text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, n_tokens long, same_ids boolean, same_text boolean")


def decode_documents(encoded: DataFrame, data: bytes) -> DataFrame:
    """doc_id, text for each row of doc_id, ids."""
    shipped = encoded.sparkSession.sparkContext.broadcast(data)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shipped.value)
        for rows in batches:
            texts = [codec.decode(np.array(i.as_py() or [], "<i4")) for i in rows["ids"]]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
