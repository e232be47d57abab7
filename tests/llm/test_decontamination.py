import random
from itertools import combinations

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, prose
from txrisk.llm.decontamination import ItemIndex, find_leaks, passage_distance, without_leaks


def edits_between(item, passage):
    """Least edits from the item to any part of the passage, from the definition."""
    row = [0] * (len(passage) + 1)
    for i, word in enumerate(item, 1):
        row = [new := i] + [new := min(row[j] + (word != other), row[j + 1] + 1, new + 1) for j, other in enumerate(passage)]
    return min(row)


def test_passage_distance_matches_definition():
    rng = random.Random(3)
    for _ in range(200):
        item, passage = ([rng.randrange(4) for _ in range(rng.randrange(1, 9))] for _ in range(2))
        assert passage_distance(np.array(item), np.array(passage))[0] == edits_between(item, passage)


def test_finds_edited_passages_and_leaves_others(spark):
    rng = random.Random(9)
    items = [prose(1000 + i, rng.randint(8, 50)) for i in range(30)]
    texts, want = list(ODD_TEXTS), set()
    for i, item in enumerate(items):
        passage = list(item)
        for _ in range(len(item) // 5):
            at = rng.randrange(len(passage))
            passage[at:at + rng.randrange(2)] = [f"changed{rng.randrange(99)}"]
        around = prose(5000 + i, rng.choice([0, 5, 200]))
        if edits_between(item, passage) <= len(item) // 5:
            want.add((len(texts), i))
        texts.append(" ".join(around + [w.upper() + "," for w in passage] + around))
        texts.append(" ".join(item[:len(item) // 2]))
        texts.append(" ".join(item[len(item) // 2:]))
        texts.append(" ".join(prose(9000 + i, 150)))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(98, None), (99, "a a")],
                                      "item_id long, text string")
    docs = documents(spark, texts, extra=True)
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert got <= want and len(got) >= 0.95 * len(want)
    kept = without_leaks(docs, benchmark, block_words=300)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= set(range(len(texts))) - {d for d, _ in want}
    assert find_leaks(docs.limit(0), benchmark).count() == find_leaks(docs, benchmark.limit(0)).count() == 0


def test_finds_items_whichever_words_are_replaced():
    for size, edits in ((8, 1), (10, 2), (15, 3)):
        item = [f"word{i}".encode() for i in range(size)]
        index, chosen, missed = ItemIndex([(7, item)], 0.2, 0.99), list(combinations(range(size), edits)), []
        for places in chosen:
            passage = [b"before"] * 30 + [b"other" if i in places else word for i, word in enumerate(item)] + [b"after"] * 30
            if [(i, n) for _, i, n, _, _ in index.find([b" ".join(passage)])] != [(7, edits)]:
                missed.append(places)
        assert len(missed) <= 0.01 * len(chosen), (size, missed)
