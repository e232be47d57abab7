"""Class-based bigram language model (Brown clustering by exchange).

A text's probability is the product, over its words and its end, of the chance
that the word's class follows the class before it and the chance of the word
within its class. Every training word that occurs ``least_count`` times is
clustered by itself; the contexts of rarer ones say too little, so they are
clustered in 256 families by their last two bytes. Exchange clustering moves half
of these units per round to the class that raises the likelihood most, given the
counts between classes.

All counts cover all training texts. The clustered words go to every task, with 16
bytes each, so their number is limited by a task's memory. Their neighbours are
stored in compressed blocks of about ``_BLOCK`` words, ordered by unit; a unit with
more neighbours has several blocks, whose results are added up. Rarer words are counted
by one shuffle, in which no word can be hot, and the same shuffle adds up what they
give to each text.

Words are runs of bytes other than white space, A-Z in lower case; each text's
end counts as one more. Rows: NULL texts are empty ones. Rows that share an id,
or have none, are parts of one document and give one result row. Without any
training text every word is as unlikely as an unknown one. An empty table gives
an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.storage import materialize
from txrisk.llm.words import distinct, hash_words, words_of

UNSEEN = 0.1
_FAMILIES = 256
_SMOOTHING = 20
_MOST_WORDS = 1 << 18
_MOST_CODES = 1 << 21
_BLOCK = 1 << 20
_UNITS = 1 << 13
_MOST_SUMMED = 1 << 31
_SIDES = ["after", "before"]


class Lexicon(NamedTuple):
    """Sorted hashes of the words clustered by themselves, and their training counts.
    Unit 0 is the end of a text, 1 to 256 are families, the rest these words."""
    hashes: np.ndarray
    counts: np.ndarray

    @property
    def size(self) -> int:
        return len(self.hashes) + _FAMILIES + 1

    def read(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hash and unit of each word."""
        hashes = hash_words(words)
        places = np.searchsorted(self.hashes, hashes)
        units = places + _FAMILIES + 1
        known = self.hashes.take(places, mode="clip") == hashes if len(self.hashes) else np.zeros(len(words), bool)
        rare = np.flatnonzero(~known)
        units[rare] = [family_of(words[i]) for i in rare.tolist()]
        return hashes, units


def family_of(word: bytes) -> int:
    return 1 + crc32(word[-2:]) % _FAMILIES


def build_lexicon(texts: DataFrame, least_count: int) -> Lexicon:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(hash_words(list(counts)).view(np.int64)),
                                               pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text.as_py()))
                if len(counts) > _MOST_WORDS:
                    yield report()
                    counts.clear()
        yield report()

    words = (texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least_count).toArrow())
    hashes = words["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(hashes[order], words["n"].to_numpy()[order])


class Blocks(NamedTuple):
    """Where the neighbours of each unit are stored: in ``parts`` blocks from ``first`` on."""
    first: np.ndarray
    parts: np.ndarray
    count: int

    @classmethod
    def of(cls, lexicon: Lexicon) -> Blocks:
        counts, fixed = lexicon.counts, np.arange(_FAMILIES + 1)
        count = int(counts.sum()) // _BLOCK + 1
        return cls(np.r_[fixed * count // len(fixed), (np.cumsum(counts) - counts) // _BLOCK],
                   np.r_[np.full(len(fixed), 1 + count // 64), 1 + counts // _BLOCK], count)


def pack(unit: np.ndarray, other: np.ndarray, n: np.ndarray) -> bytes:
    """Neighbours sorted by unit, compressed byte by byte: most of their high bytes are zero."""
    numbers = np.concatenate([np.diff(unit, prepend=0), other, n]).astype("<i4")
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    step, other, n = np.ascontiguousarray(planes.T).view("<i4").reshape(3, -1)
    return np.cumsum(step), other, n


def unit_contexts(texts: DataFrame, lexicon: Lexicon, blocks: Blocks) -> DataFrame:
    """Blocks of the units' neighbours: which unit followed (preceded) which one how often.
    Units with even numbers are in blocks with even numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> Iterator[pa.RecordBatch]:
            codes, n = _summed(np.concatenate(held))
            held.clear()
            pair = np.divmod(codes, lexicon.size)
            for side, (unit, other) in zip(_SIDES, (pair, pair[::-1])):
                block = (blocks.first[unit] + other % blocks.parts[unit]) % blocks.count * 2 + unit % 2
                order = np.argsort(block * lexicon.size + unit)
                block, columns = block[order], [c[order] for c in (unit, other, n)]
                cuts = np.r_[0, np.flatnonzero(np.diff(block)) + 1, len(block)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block[cuts[:-1]], pa.int64()), pa.array([side] * (len(cuts) - 1)),
                     pa.array([pack(*(c[i:j] for c in columns)) for i, j in zip(cuts, cuts[1:])], pa.binary())],
                    ["block", "side", "near"])

        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                units = lexicon.read(words_of(text.as_py()))[1]
                held.append(np.r_[0, units] * lexicon.size + np.r_[units, 0])
                size += len(units) + 1
                if size > _MOST_CODES:
                    yield from report()
                    size = 0
        if held:
            yield from report()

    def join(part: pa.Table) -> pa.Table:
        joined, sides = [], part["side"].to_pylist()
        for side in _SIDES:
            cells = [unpack(x.as_py()) for x, own in zip(part["near"], sides) if own == side]
            unit, other, n = map(np.concatenate, zip(*cells)) if cells else [np.zeros(0, np.int64)] * 3
            codes = unit * lexicon.size + other
            # Sums that 32 bits might not hold stay in the parts that came in.
            if n.sum() < _MOST_SUMMED:
                codes, n = _summed(codes, n)
            else:
                order = np.argsort(codes)
                codes, n = codes[order], n[order]
            joined.append(pack(*np.divmod(codes, lexicon.size), n))
        return pa.table([part["block"][:1], *(pa.array([x], pa.binary()) for x in joined)], ["block", *_SIDES])

    rows = texts.select("text").mapInArrow(count, "block long, side string, near binary")
    return materialize(rows.groupBy("block").applyInArrow(join, "block long, after binary, before binary"), "unit-contexts")


def _summed(codes: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct codes, and how often each occurs."""
    if n is None:
        codes = np.sort(codes)
    else:
        order = np.argsort(codes)
        codes, n = codes[order], n[order]
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][:len(codes)])
    if n is None:
        return codes[starts], np.diff(np.r_[starts, len(codes)])
    return codes[starts], np.add.reduceat(n, starts) if len(starts) else n


def class_pairs(contexts: DataFrame, classes: np.ndarray, count: int) -> np.ndarray:
    """How often each class follows each other one."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(count * count)
        for batch in batches:
            for near in batch["after"]:
                unit, other, n = unpack(near.as_py())
                sums += np.bincount(classes[unit] * count + classes[other], n, count * count)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["pair", "n"])

    table = np.zeros(count * count)
    for pair, n in contexts.select("after").mapInArrow(add, "pair long, n double").groupBy("pair").agg(F.sum("n")).collect():
        table[pair] = n
    return table.reshape(count, count)


def class_gains(sides: list[tuple[np.ndarray, np.ndarray, np.ndarray]], classes: np.ndarray,
                tie: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Units of a block, some thousand at a time, and how well each class fits the classes after and before them."""
    names, count = distinct(np.concatenate([unit for unit, _, _ in sides])), len(tie)
    for first in range(0, len(names), _UNITS):
        part = names[first:first + _UNITS]
        gain = np.zeros((len(part), count))
        for (unit, other, n), ties in zip(sides, (tie.T, tie)):
            own = slice(*np.searchsorted(unit, [part[0], part[-1] + 1]))
            met = np.searchsorted(part, unit[own]) * count + classes[other[own]]
            gain += np.bincount(met, n[own], gain.size).reshape(gain.shape) @ ties
        yield part, gain


def exchange_classes(contexts: DataFrame, lexicon: Lexicon, blocks: Blocks, count: int, rounds: int) -> np.ndarray:
    """Class of each unit; class 0 holds the text end alone. At first, the most frequent words are in different classes."""
    ranked = np.r_[np.argsort(-lexicon.counts, kind="stable") + _FAMILIES + 1, np.arange(1, _FAMILIES + 1)]
    classes = np.zeros(lexicon.size, np.int32)
    classes[ranked] = 1 + np.arange(len(ranked)) % (count - 1)
    split = np.flatnonzero(blocks.parts > 1)
    for turn in range(rounds):
        between = class_pairs(contexts, classes, count) + 0.5
        # How much likelier each class follows each other one than by chance.
        tie = np.log(between * between.sum() / np.outer(between.sum(1), between.sum(0)))

        def choose(batches: Iterator[pa.RecordBatch], classes=classes, tie=tie) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for near in zip(*(batch[side] for side in _SIDES)):
                    for units, gain in class_gains([unpack(x.as_py()) for x in near], classes, tie):
                        gain[:, 0] = -np.inf
                        parted = np.isin(units, split)
                        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (
                            units[~parted], gain[~parted].argmax(1), units[parted], gain[parted])], ["unit", "class", "parted", "gain"])

        classes, gains = classes.copy(), {}
        for row in contexts.where(F.col("block") % 2 == turn % 2).select(_SIDES).mapInArrow(
                choose, "unit binary, class binary, parted binary, gain binary").collect():
            classes[np.frombuffer(row["unit"], np.int64)] = np.frombuffer(row["class"], np.int64)
            for unit, gain in zip(np.frombuffer(row["parted"], np.int64).tolist(), np.frombuffer(row["gain"]).reshape(-1, count)):
                gains[unit] = gains.get(unit, 0) + gain
        for unit, gain in gains.items():
            classes[unit] = gain.argmax()
        classes[0] = 0
    return classes


def rare_word_sums(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Over the words too rare for the lexicon: per document the sum of log10(count + 0.1)
    and the known words, per family (doc rows have none) the distinct training words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                met = []
                for text in part["text"]:
                    hashes, units = lexicon.read(words_of(text.as_py()))
                    rare = units <= _FAMILIES
                    words, first, n = np.unique(hashes[rare], return_index=True, return_counts=True)
                    met.append((words.view(np.int64), units[rare][first], n))
                docs_of = pa.array(np.repeat(np.arange(len(met)), [len(m[0]) for m in met]))
                words, families, n = map(np.concatenate, zip(*met))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(docs_of), part["training"].take(docs_of), pa.array(words),
                     pa.array(families, pa.int32()), pa.array(n, pa.int32())], ["doc_id", "training", "word", "family", "n"])

    rows = docs.mapInArrow(cut, "doc_id long, training boolean, word long, family int, n int")
    same = Window.partitionBy("word")
    rows = (rows.withColumn("count", F.sum(F.when(F.col("training"), F.col("n")).otherwise(0)).over(same))
            .withColumn("texts", F.sum(F.col("training").cast("int")).over(same)))
    return materialize(rows.groupingSets([["doc_id"], ["family"]], "doc_id", "family").agg(
        F.grouping("family").alias("by_document"),
        F.sum(F.col("n") * F.log10(F.col("count") + UNSEEN)).alias("sum"),
        F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("known"),
        F.sum(F.when(F.col("training"), 1 / F.col("texts"))).alias("distinct")), "rare-words")


def score_texts(docs: DataFrame, training: Column, classes: int = 48, rounds: int = 8,
                least_count: int = 5) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score (unigram model) and score
    (class model), both log10 probabilities, learning from rows where ``training`` holds."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    lexicon = build_lexicon(docs.where("training"), least_count)
    blocks = Blocks.of(lexicon)
    contexts = unit_contexts(docs.where("training"), lexicon, blocks)
    class_of = exchange_classes(contexts, lexicon, blocks, classes, rounds)
    rare = rare_word_sums(docs, lexicon)

    between = class_pairs(contexts, class_of, classes)
    held, ends = between.sum(0), between[:, 0].sum()
    distinct = np.bincount(class_of[_FAMILIES + 1:], minlength=classes).astype(float)
    distinct[0] += ends > 0
    for family, words in rare.where("by_document = 0").select("family", "distinct").collect():
        distinct[class_of[family]] += round(words or 0)
    total, share = held.sum(), (held + 1) / (held.sum() + classes)
    follow = np.log10((between + _SMOOTHING * share) / (between.sum(1, keepdims=True) + _SMOOTHING))
    step = follow - np.log10(held + UNSEEN * (distinct + 1))
    known_sum = np.log10(lexicon.counts + UNSEEN)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                units = lexicon.read(words_of(text.as_py()))[1]
                path, common = np.r_[0, class_of[units], 0], units[units > _FAMILIES] - _FAMILIES - 1
                rows.append((len(units) + 1, len(common) + int(ends > 0),
                             float(known_sum[common].sum() + np.log10(ends + UNSEEN)), float(step[path[:-1], path[1:]].sum())))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64())))], ["doc_id", "n_tokens", "known", "sum", "steps"])

    local = docs.mapInArrow(score, "doc_id long, n_tokens long, known long, sum double, steps double")
    sums = (local.unionByName(rare.where("by_document = 1").select("doc_id", "known", "sum"), allowMissingColumns=True)
            .groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "known", "sum", "steps"))))
    unit = float(np.log10(total + UNSEEN * (distinct.sum() + 1)))
    return sums.select("doc_id", "n_tokens", F.col("known").alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
                       (F.col("sum") - F.col("n_tokens") * unit).alias("base_score"),
                       (F.col("sum") + F.col("steps")).alias("score"))
