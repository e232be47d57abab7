"""How the vocabulary of each source differs from the others of its language.

Terms are runs of letters, A-Z in lower case; all characters beyond ASCII count as
letters. A language keeps the terms that occur in ``least_docs`` of its documents.
They are found by iceberg refinement: first the documents of each short byte prefix
are counted, then those of its extensions, and an extension is only looked at if its
prefix was in enough documents. So names, numbers and misspellings that occur once
are dropped while they are still a few counts of hashed prefixes, and only what may
be kept is shuffled as text. Prefixes that pass go to all tasks as a bitmap of fixed
size. A false hit there costs a row; the last count is over the terms themselves.

With a group's occurrences of a term, its share is an integer in billionths,
smoothed by one; all arithmetic is exact. The distance of share p from share q is
floor((p - q)^2 / q). Each source is compared with every other one of its language
over all kept terms, and with the whole language term by term.

Tasks count before they shuffle, so a hot source or term is a few rows for each
task. The sources of a language go to every task: the result holds a row for each two.

Rows: each row is one document, also without doc_id or if repeated. NULL text, language
or source is ''. Groups without terms still have a row for each other source. An
empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from txrisk.llm.bitmaps import build_bitmap, in_bitmap
from txrisk.llm.storage import materialize
from txrisk.llm.words import distinct

PREFIX_BYTES = (4, 8, 16)
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b > 0x7F else 0x20 for b in range(256))
_MATRIX = 1 << 20


def document_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of some texts, and for each occurrence its text and its term."""
    cut = pc.ascii_split_whitespace(pa.array([t.as_py().translate(_LETTERS).strip() for t in texts], pa.binary()).cast(pa.string()))
    coded = cut.flatten().dictionary_encode()
    text, term = np.repeat(np.arange(len(cut)), pc.list_value_length(cut).to_numpy()), coded.indices.to_numpy()
    blank = pc.index(coded.dictionary, "").as_py()
    filled = term != blank
    return coded.dictionary, text[filled], term[filled]


def hash_prefixes(terms: pa.Array, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of each term; a shorter term includes its end."""
    terms = pa.concat_arrays([terms.cast(pa.binary())])
    places = np.frombuffer(terms.buffers()[1], np.int32)[:len(terms) + 1].astype(np.int64)
    data = np.r_[np.frombuffer(terms.buffers()[2] or b"", np.uint8), np.uint8(0)]
    hashes, ends = np.full(len(terms), 0xCBF29CE484222325, np.uint64), places[1:]
    for step in range(size):
        at = places[:-1] + step
        byte = data[np.minimum(at, ends)]
        byte[at == ends] = 0x20
        byte[at > ends] = 0
        hashes = (hashes ^ byte) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _seeds(langs: pa.Array) -> np.ndarray:
    return np.array([xxh3_64_intdigest(lang.encode()) for lang in langs.to_pylist()], np.uint64)


def refine_prefixes(docs: DataFrame, size: int, above: np.ndarray | None, above_size: int, least_docs: int) -> np.ndarray:
    """Bitmap of the prefixes of ``size`` bytes that are in enough documents of a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, text, term = document_terms(batch["text"])
            langs, hashes = batch["lang"].dictionary_encode(), hash_prefixes(terms, size)
            prefixes, first, prefix_of = np.unique(hashes, return_index=True, return_inverse=True)
            width = len(prefixes) + 1
            text, prefix = np.divmod(distinct(text * width + prefix_of[term]), width)
            found, n = np.unique(langs.indices.to_numpy()[text] * np.int64(width) + prefix, return_counts=True)
            seeds, prefix = _seeds(langs.dictionary)[found // width], found % width
            if above is not None:
                known = in_bitmap(above, hash_prefixes(terms, above_size)[first[prefix]] ^ seeds)
                seeds, prefix, n = seeds[known], prefix[known], n[known]
            yield pa.RecordBatch.from_arrays([pa.array((prefixes[prefix] ^ seeds).view(np.int64)), pa.array(n)], ["prefix", "docs"])

    found = (docs.select("lang", "text").mapInArrow(count, "prefix long, docs long").groupBy("prefix")
             .agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs))
    return build_bitmap(found, F.col("prefix"))


def kept_terms(docs: DataFrame, least_docs: int, prefix_bytes: tuple[int, ...] = PREFIX_BYTES) -> DataFrame:
    """lang, term and held (source and occurrences) of every term in enough documents of the language."""
    known, last = None, 0
    for size in prefix_bytes:
        known, last = refine_prefixes(docs, size, known, last, least_docs), size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, text, term = document_terms(batch["text"])
            langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
            width, many = len(terms) + 1, np.int64(len(sources.dictionary) + 1)
            group = langs.indices.to_numpy() * many + sources.indices.to_numpy()
            met, times = np.unique(text * width + term, return_counts=True)
            found, place = np.unique(group[met // width] * width + met % width, return_inverse=True)
            group, term = np.divmod(found, width)
            columns = [group // many, group % many, term, np.bincount(place, times, len(found)).astype(np.int64),
                       np.bincount(place, minlength=len(found))]
            if known is not None:
                kept = in_bitmap(known, hash_prefixes(terms, last)[term] ^ _seeds(langs.dictionary)[columns[0]])
                columns = [c[kept] for c in columns]
            yield pa.RecordBatch.from_arrays(
                [values.take(pa.array(c)) for values, c in zip((langs.dictionary, sources.dictionary, terms), columns)]
                + [pa.array(c) for c in columns[3:]], ["lang", "source", "term", "n", "docs"])

    counts = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return (counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("held"))
            .where(F.col("docs") >= least_docs).select("lang", "term", "held"))


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / total), exact for totals up to 9e15, by long division."""
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digit
    return 1 + whole


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _highest(values: np.ndarray, terms: pa.Array, count: int) -> list[tuple[int, str]]:
    """The ``count`` highest of the values that are not negative, ties to the earlier term."""
    places = np.flatnonzero(values >= 0)
    if len(places) > count:
        places = places[values[places] >= np.partition(values[places], -count)[-count]]
    found = zip(values[places].tolist(), terms.take(pa.array(places)).to_pylist())
    return sorted(found, key=lambda x: (-x[0], x[1].encode()))[:count]


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank (from 1 in each source and part).

    Part 'pair': value is the source's distance from the source ``item``, summed over all
    kept terms. Part 'term': the terms more frequent in the source than in its language,
    the ``top_terms`` farthest ones, with their distance."""
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    groups = materialize(docs.select("lang", "source").distinct(), "sources")
    terms = materialize(kept_terms(docs, least_docs), "terms")
    vocabulary = dict(terms.groupBy("lang").agg(F.count(F.lit(1))).collect())
    totals = terms.select("lang", F.explode("held").alias("h")).groupBy("lang", "h.source").agg(F.sum("h.n").alias("total"))
    sources = defaultdict(list)
    for lang, source, total in groups.join(totals, ["lang", "source"], "left").collect():
        sources[lang].append((source, total or 0))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(lang: str, part: str, found: list[tuple[str, str, int]]) -> pa.RecordBatch:
            source, item, value = zip(*found) if found else [()] * 3
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(source, pa.string()), pa.array([part] * len(found), pa.string()),
                 pa.array(item, pa.string()), pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])

        sums = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                names, totals = zip(*sources[lang])
                totals, size = np.array(totals, np.int64), vocabulary[lang]
                pairs = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                own, step = batch.filter(pc.equal(batch["lang"], lang)), _MATRIX // len(names) + 1
                for part in (own.slice(first, step) for first in range(0, own.num_rows, step)):
                    held = part["held"].flatten()
                    counts = np.zeros((part.num_rows, len(names)), np.int64)
                    counts[np.repeat(np.arange(part.num_rows), pc.list_value_length(part["held"]).to_numpy()),
                           pc.index_in(held.field("source"), pa.array(names)).to_numpy()] = held.field("n").to_numpy()
                    p, q = shares(counts, totals + size), shares(counts.sum(1), totals.sum() + size)
                    for other in range(len(names)):
                        pairs[:, other] += distance(p, p[:, other:other + 1]).sum(0)
                    above = np.where((counts > 0) & (p > q[:, None]), distance(p, q[:, None]), -1)
                    yield rows(lang, "term", [(name, term, value) for i, name in enumerate(names)
                                              for value, term in _highest(above[:, i], part["term"], top_terms)])
        for lang, pairs in sums.items():
            names = [name for name, _ in sources[lang]]
            yield rows(lang, "pair", [(names[a], names[b], int(pairs[a, b])) for a, b in np.ndindex(*pairs.shape) if a != b])

    found = materialize(terms.mapInArrow(compare, "lang string, source string, part string, item string, value long"), "distances")
    others = groups.withColumnRenamed("source", "item")
    pairs = (groups.join(others, "lang").where("source != item")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
             .unionByName(found.where("part = 'pair'"))
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    listed = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(listed)


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
),
found AS (SELECT doc, lang, source,
                 unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM found GROUP BY 1, 2 HAVING count(DISTINCT doc) >= 3),
vocabulary AS (SELECT lang, count(*) AS v FROM kept GROUP BY 1),
counts AS (SELECT lang, source, term, count(*) AS n FROM found JOIN kept USING (lang, term) GROUP BY 1, 2, 3),
groups AS (SELECT DISTINCT lang, source FROM docs),
totals AS (SELECT g.lang, g.source, coalesce(sum(n), 0) AS total FROM groups g LEFT JOIN counts c USING (lang, source) GROUP BY 1, 2),
p AS (SELECT t.lang, t.source, k.term, coalesce(c.n, 0) AS n,
             1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 1) // (t.total + v)::HUGEINT AS p
      FROM totals t JOIN kept k USING (lang) JOIN vocabulary USING (lang) LEFT JOIN counts c USING (lang, source, term)),
q AS (SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 1) // (total + v)::HUGEINT AS q
      FROM (SELECT lang, term, sum(n) AS n FROM counts GROUP BY 1, 2)
      JOIN (SELECT lang, sum(total) AS total FROM totals GROUP BY 1) USING (lang) JOIN vocabulary USING (lang)),
pairs AS (SELECT a.lang, a.source, b.source AS item, coalesce(x.value, 0) AS value
          FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
                     FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term GROUP BY 1, 2, 3) x
            ON x.lang = a.lang AND x.source = a.source AND x.item = b.source),
terms AS (SELECT lang, source, term AS item, (p - q) * (p - q) // q AS value FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (SELECT lang, source, 'pair' AS part, item, value FROM pairs UNION ALL SELECT lang, source, 'term', item, value FROM terms)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM ranked)
WHERE part = 'pair' OR rank <= 200
"""
