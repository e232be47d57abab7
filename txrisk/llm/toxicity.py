"""Toxicity scores by weak supervision.

1. Terms (words, and word beginnings for inflected forms) that are far more
   common in toxic than in other labelled documents are counted out by Spark.
2. Many voters look at each labelled document: lexicons of words, patterns of
   beginnings, a list of common insults, shouting, and the annotator's label.
3. A generative label model estimates by expectation-maximisation how often each
   voter fires on toxic and on clean documents, and how voters correlate beyond
   that; correlated voters share their weight. It gives posterior labels.
4. A linear classifier is trained on the posterior labels and scores every text
   by the terms that occur in it, wherever they stand.

Bounds: the labelled sample has at most ``most_labels`` documents, the model at
most ``most_terms`` terms; both fit on the driver. Scoring covers all documents
and only reads their text.

Rows: NULL and empty texts get the score of a text without any term. Labels that
are neither 0 nor 1 are ignored; without toxic labels every score is low.
Repeated rows are scored each; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.decontamination import plain_words
from txrisk.llm.storage import materialize

INSULTS = frozenset(b"idiot moron stupid dumb loser scum trash pathetic worthless disgusting clown fool jerk "
                    b"imbecile filthy vermin garbage hate".split())
_SHOUTING = re.compile(rb"!{3,}|(?:\b[A-Z]{4,}\b\W+){4}")
_BEGINNINGS = (4, 5, 6)
_VOTERS_OF_A_KIND = 6


def terms_of(text: bytes | None) -> set[bytes]:
    """Distinct words and, marked by a star, word beginnings."""
    words = set(plain_words(text))
    return words.union(*({w[:n] + b"*" for w in words if len(w) >= n} for n in _BEGINNINGS))


def telling_terms(sample: DataFrame, most_terms: int) -> list[bytes]:
    """Terms that mark toxic documents, the most telling first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                counts[toxic].update(terms_of(text.as_py()))
            terms = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.binary()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
                ["term", "clean", "toxic"])

    totals = dict(sample.groupBy("toxic").count().collect())
    odds = ((F.col("toxic") + 0.5) / (totals.get(1, 0) + 1)) / ((F.col("clean") + 0.5) / (totals.get(0, 0) + 1))
    gain = F.col("toxic") * F.log(odds)
    found = (sample.mapInArrow(count, "term binary, clean long, toxic long").groupBy("term")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= 2) & (odds > 4) & (gain > 5)).orderBy(gain.desc(), "term").limit(most_terms))
    return [bytes(r.term) for r in found.collect()]


def cast_votes(text: bytes, present: np.ndarray, voters: list[np.ndarray], label: int) -> list[int]:
    """The annotator, insults, shouting, and one vote for each group of terms."""
    return [label, int(not INSULTS.isdisjoint(plain_words(text))), int(bool(_SHOUTING.search(text))),
            *(int(present[group].any()) for group in voters)]


def posterior_labels(votes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability that each document (row) is toxic, given all votes; the first column starts the estimate."""
    toxic = np.clip(votes[:, 0].astype(float), 0.05, 0.95)
    for _ in range(rounds):
        share = np.clip(toxic.mean(), 1e-4, 1 - 1e-4)
        fires = [(votes.T @ side + 0.1) / (side.sum() + 0.2) for side in (toxic, 1 - toxic)]
        rest = votes - np.outer(toxic, fires[0]) - np.outer(1 - toxic, fires[1])
        spread = np.sqrt((rest**2).mean(0)) + 1e-6
        alike = np.clip(rest.T @ rest / len(votes) / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(1, alike.sum(1))
        says = np.where(votes == 1, np.log(fires[0] / fires[1]), np.log((1 - fires[0]) / (1 - fires[1])))
        toxic = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + says @ weight, -30, 30)))
    return toxic


def fit_linear(present: np.ndarray, target: np.ndarray, ridge: float = 0.3, rounds: int = 12) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; the last weight is the constant."""
    x = np.c_[present.astype(float), np.ones(len(present))]
    penalty = np.r_[np.full(x.shape[1] - 1, ridge), 1e-3]
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - target) + penalty * weights
        bend = (x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        weights -= np.linalg.solve(bend, slope)
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = 10_000, most_terms: int = 512) -> dict[bytes, float]:
    """Weights of the telling terms; the empty term holds the constant."""
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("long"))
              .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    sample = materialize(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-documents")
    terms = telling_terms(sample, most_terms)
    place = {term: i for i, term in enumerate(terms)}
    groups = [[i for i, t in enumerate(terms) if t.endswith(b"*") == beginning] for beginning in (False, True)]
    voters = [np.array(g[i::_VOTERS_OF_A_KIND]) for g in groups for i in range(_VOTERS_OF_A_KIND) if g[i::_VOTERS_OF_A_KIND]]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                present = np.zeros(len(place), bool)
                present[[place[t] for t in terms_of(text) if t in place]] = True
                rows.append((np.packbits(present).tobytes(), bytes(cast_votes(text, present, voters, label))))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*rows)] if rows else
                                             [pa.array([], pa.binary())] * 2, ["present", "votes"])

    rows = sorted(map(tuple, sample.mapInArrow(look, "present binary, votes binary").collect()))
    if not rows or not terms:
        return {b"": -3.0}
    present = np.unpackbits(np.array([list(p) for p, _ in rows], np.uint8), axis=1)[:, :len(terms)]
    weights = fit_linear(present, posterior_labels(np.array([list(v) for _, v in rows])))
    return {**dict(zip(terms, weights.tolist())), b"": float(weights[-1])}


def score_toxicity(docs: DataFrame, weights: dict[bytes, float]) -> DataFrame:
    """doc_id, score (0 to 1, higher for toxic texts), predicted (1 from 0.5 on) for each row of ``docs``."""
    shipped = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        constant = shipped.value[b""]
        whole = {t: w for t, w in shipped.value.items() if t and not t.endswith(b"*")}
        starts = {n: {t[:-1]: w for t, w in shipped.value.items() if t.endswith(b"*") and len(t) == n + 1}
                  for n in _BEGINNINGS}
        for batch in batches:
            sums = []
            for text in batch["text"]:
                words = set(plain_words(text.as_py()))
                hits = sum(whole[w] for w in words.intersection(whole))
                for n, known in starts.items():
                    if known:
                        hits += sum(known[s] for s in {w[:n] for w in words}.intersection(known))
                sums.append(constant + hits)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
