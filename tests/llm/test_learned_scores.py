import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, prose
from txrisk.llm import class_model
from txrisk.llm.class_model import score_texts
from txrisk.llm.toxicity import score_toxicity, train_toxicity


def test_unigram_score_and_counts_match_definition(spark):
    texts = ODD_TEXTS + [" ".join(prose(i, 60)) for i in range(60)]
    rows = {r.doc_id: r for r in score_texts(documents(spark, texts, extra=True), F.col("doc_id") % 5 != 0,
                                             classes=8, rounds=2).collect()}
    words = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for i, text in enumerate(words) if i % 5 for w in text)
    unit = math.log10(counts.total() + 0.1 * (len(counts) + 1))
    for i, text in enumerate(words):
        base = sum(math.log10(counts[w] + 0.1) - unit for w in text)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(text), sum(counts[w] > 0 for w in text))
        assert rows[i].train_tokens == counts.total() and math.isclose(rows[i].base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert rows[i].score < 0


def test_no_training_text_and_empty_table(spark):
    docs = documents(spark, ["a b", None])
    assert all(r.n_known == 0 for r in score_texts(docs, F.lit(False), classes=4, rounds=1).collect())
    assert score_texts(docs.limit(0), F.lit(True), classes=4, rounds=1).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts; a third hold one of four invented insults among ordinary words.
    insults = ["zorgat", "plimf", "vrakul", "wendigosh"]
    texts = [" ".join(prose(i, 40) + ([insults[i % 4], insults[i % 3]] if i % 3 == 0 else []) + prose(999 + i, 40))
             for i in range(240)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(161, None), (None, 1)],
                                   "doc_id long, toxic int")
    docs = documents(spark, texts, extra=True)
    rows = {r.doc_id: r for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    assert all(rows[i].predicted == int(i % 3 == 0) for i in range(160, 240))
    assert rows[240].predicted == rows[241].predicted == 0 and len(rows) == len(texts)
    quiet = score_toxicity(docs, train_toxicity(docs, labels.where("toxic = 0"))).agg(F.max("predicted")).first()[0]
    assert quiet == 0 and score_toxicity(docs.limit(0), {b"": 0.0}).count() == 0


def test_words_that_are_rare_in_the_corpus_are_clustered_by_their_contexts(spark, monkeypatch):
    # Made-up sentences: two kinds of words in turn, all with the same ending, each far below a thousandth of all words.
    rng = random.Random(4)
    kinds = [[f"{kind}{i}xx" for i in range(1500)] for kind in "ab"]
    texts = [" ".join(rng.choice(kinds[i % 2]) for i in range(100)) for _ in range(400)]
    docs = documents(spark, texts).select(F.col("text").cast("binary"))
    lexicon, found = class_model.build_lexicon(docs, 5), []
    for block, most in ((1 << 20, 1 << 31), (500, 1)):
        monkeypatch.setattr(class_model, "_BLOCK", block)
        monkeypatch.setattr(class_model, "_MOST_SUMMED", most)
        blocks = class_model.Blocks.of(lexicon)
        contexts = class_model.unit_contexts(docs, lexicon, blocks)
        found.append(class_model.exchange_classes(contexts, lexicon, blocks, 3, 12))
    assert (found[0] == found[1]).all()
    a, b = (Counter(found[0][lexicon.read([w.encode() for w in kind])[1]].tolist()).most_common(1)[0] for kind in kinds)
    assert lexicon.size > 2900 and a[0] != b[0] and min(a[1], b[1]) > 1400


def test_class_score_matches_definition(spark):
    texts = ODD_TEXTS + [" ".join(prose(i % 7, 30) + prose(50 + i, 30)) for i in range(60)]
    docs, training, count = documents(spark, texts), F.col("doc_id") % 5 != 0, 6
    learned = docs.where(training).select(F.col("text").cast("binary"))
    lexicon = class_model.build_lexicon(learned, 5)
    blocks = class_model.Blocks.of(lexicon)
    classes = class_model.exchange_classes(class_model.unit_contexts(learned, lexicon, blocks), lexicon, blocks, count, 3)

    def class_of(word):
        return int(classes[lexicon.read([word])[1][0]]) if word else 0

    words = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for i, text in enumerate(words) if i % 5 for w in text)
    follows = Counter((class_of(before), class_of(w)) for i, text in enumerate(words) if i % 5
                      for before, w in zip([None, *text], text))
    held, left, members = Counter(), Counter(), Counter(map(class_of, counts))
    for (before, after), n in follows.items():
        held[after] += n
        left[before] += n

    def chance(before, word):
        before, own = class_of(before), class_of(word)
        share = (held[own] + 1) / (held.total() + count)
        follow = (follows[before, own] + 20 * share) / (left[before] + 20)
        return follow * (counts[word] + 0.1) / (held[own] + 0.1 * (members[own] + 1))

    for row in score_texts(docs, training, classes=count, rounds=3).collect():
        text = words[row.doc_id]
        want = sum(math.log10(chance(before, w)) for before, w in zip([None, *text], text))
        assert math.isclose(row.score, want, rel_tol=1e-9)


def test_packed_neighbours_come_back():
    for rows in ([], [(0, 5, 1), (0, 2**31 - 1, 7), (70000, 0, 2**31 - 1)]):
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        assert (np.stack(class_model.unpack(class_model.pack(*columns))) == columns).all()
