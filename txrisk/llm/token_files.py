"""Token ids of documents as flat binary files that a training loader memory-maps.

Documents are range-partitioned and sorted by id. Each task encodes its range
and streams it to a pair of files: the ids as unsigned 16- or 32-bit integers
(whichever holds the vocabulary), every document closed by an end id, and an
index of (document id, end offset) as 64-bit integers. Prefix sums over the
files' token totals give the place of each file in the whole sequence; these
totals, one row per file, are all that the driver sees.

Rows: NULL and empty texts consist of the end id alone. Rows without doc_id are
not written, as they have no place in the order; rows with the same id are
neighbours. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate, chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txrisk.llm.pieces import BoundedCache
from txrisk.llm.storage import fresh_name, materialize, open_folder
from txrisk.session import new_run_folder


class WordEncoder:
    """Packed ids of texts for a tokenizer that drops white space and ignores case.

    Words between ASCII white space encode alone as within a text, so each is
    encoded once per worker."""

    def __init__(self, definition: str):
        self.tokenizer, self.bare = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self.bare.normalizer = None
        pieces = self.tokenizer.get_vocab(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if max(pieces.values()) < 1 << 16 else "<u4")
        self.ends = np.zeros(max(pieces.values()) + 1, bool)
        self.ends[[i for piece, i in pieces.items() if piece.endswith("</w>")]] = True
        self.splits = self._splits()
        self.ids = BoundedCache()

    def _splits(self) -> bool:
        """Does this tokenizer ignore white space and case?"""
        return all(self._encode([a]) == self._encode([b]) for a, b in [
            ("Some Words, and\n more.", "some words, and more."), (" a\tb\v\f\r\nc ", "a b c")])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Plain words, also with a stop behind them, need no normalising: they are
        encoded as one text and parted at the pieces that close a word or a stop."""
        plain, closings = [], []
        for word in words:
            text = word.decode()
            stops = text[-1] in ".,"
            if text.islower() and text[:len(text) - stops].isalpha() and is_normalized("NFC", text):
                plain.append(text)
                closings.append(1 + stops)
        for start in range(0, len(plain), 512):
            part = plain[start:start + 512]
            ids = np.array(self.bare.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, self.dtype)
            ends, wanted = np.flatnonzero(self.ends[ids]) + 1, np.cumsum(closings[start:start + 512])
            if len(ends) == wanted[-1]:
                cuts = ends[wanted - 1].tolist()
                self.ids.update((w.encode(), ids[a:b].tobytes()) for w, a, b in zip(part, [0, *cuts], cuts))
        rest = [w for w in words if w not in self.ids]
        for word, ids in zip(rest, self._encode([w.decode() for w in rest])):
            self.ids[word] = np.array(ids, self.dtype).tobytes()

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        if not self.splits:
            return [np.array(i, self.dtype).tobytes() for i in self._encode([(t or b"").decode() for t in texts])]
        self.ids.make_room()
        # Special strings are matched in their own case only, so texts with one keep theirs.
        cut = [(t if b"<|" in t else t.lower()).split() if t else [] for t in texts]
        new = [word for word in set(chain.from_iterable(cut)) if word not in self.ids]
        if new:
            self._learn(new)
        return [b"".join(map(self.ids.__getitem__, words)) for words in cut]


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    if hash(definition) not in _encoders:
        _encoders.clear()
        _encoders[hash(definition)] = WordEncoder(definition)
    return _encoders[hash(definition)]


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str, batch: int = 256) -> DataFrame:
    """Write the files to ``folder``; return their manifest: part (file order), name,
    documents, tokens, width (bytes per id). Files are ``name`` + .ids and .index."""
    open_folder(folder)[0].create_dir(open_folder(folder)[1], recursive=True)
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (system, path), name = _encoder(shipped.value), open_folder(folder), fresh_name("tokens", "")
        close, documents, tokens = np.array([end_id], encoder.dtype).tobytes(), 0, 0
        with (system.open_output_stream(f"{path}/{name}.ids") as ids_file,
              system.open_output_stream(f"{path}/{name}.index") as index_file):
            for rows in batches:
                for start in range(0, rows.num_rows, batch):
                    part = rows.slice(start, batch)
                    encoded = encoder.encode(part["text"].to_pylist())
                    index = np.empty((len(encoded), 2), "<i8")
                    index[:, 0] = part["doc_id"]
                    index[:, 1] = tokens + np.cumsum([len(e) // encoder.dtype.itemsize + 1 for e in encoded])
                    ids_file.write(close.join([*encoded, b""]))
                    index_file.write(index.tobytes())
                    documents, tokens = documents + len(encoded), int(index[-1, 1])
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "name": [name],
                                          "documents": [documents], "tokens": [tokens],
                                          "width": [encoder.dtype.itemsize]})

    ordered = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return materialize(ordered.mapInArrow(write, "part long, name string, documents long, tokens long, width long"),
                       "token-manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the
    ids as little-endian unsigned 32-bit integers), read from the mapped files."""
    files = sorted(manifest.where("documents > 0").collect())
    starts = accumulate((f.tokens for f in files), initial=0)
    placed = [(f.name, f.width, start) for f, start in zip(files, starts)]
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not placed:
        return manifest.sparkSession.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for file in (row for rows in batches for row in rows.to_pylist()):
            with (system.open_input_file(f"{path}/{file['name']}.ids") as ids_file,
                  system.open_input_file(f"{path}/{file['name']}.index") as index_file):
                index = np.frombuffer(index_file.read_buffer(), "<i8").reshape(-1, 2)
                starts = np.r_[0, index[:-1, 1]]
                sums = [zlib.crc32(np.frombuffer(ids_file.read_buffer(int(b - a) * file["width"]), f"<u{file['width']}")
                                   .astype("<u4")) for a, b in zip(starts, index[:, 1])]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (
                index[:, 0], starts + file["start"], index[:, 1] - starts, sums)],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (manifest.sparkSession.createDataFrame(placed, "name string, width long, start long")
            .repartition(len(placed), "name").mapInArrow(read, schema))


def token_file_index(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Write the token files of ``docs`` to a fresh folder and return what they hold per document."""
    folder = new_run_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, definition, end_id, folder), folder)
