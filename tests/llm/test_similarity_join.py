import numpy as np

from tests.llm.rows import DOCUMENTS, ODD_TEXTS, documents, edited, prose
from tests.llm.test_near_duplicates import brute_force
from txrisk.llm.similarity_join import join_similar, link_sets, overlap, sign_sets, stack_bitmaps


def test_components_match_all_pairs(spark):
    base, passage = prose(1, 120), " ".join(prose(2, 60))
    texts = ODD_TEXTS + [" ".join(base)] * 3 + [" ".join(edited(base, s, s % 9)) for s in range(60)]
    texts += [" ".join(prose(s, 40)) for s in range(20)] + [f"{passage} {' '.join(prose(s, 5 + s))}" for s in range(40, 80)]
    texts += [" ".join(prose(7, n)) for n in range(6, 60)]
    want = [row[:3] for row in brute_force(texts, 5, 80)]
    for block_members in (1 << 21, 700):
        got = join_similar(documents(spark, texts, extra=True), block_members=block_members).collect()
        assert sorted(map(tuple, got)) == want


def test_rows_without_id_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b c d e f", None, None, 1), (3, "a b c d e f", None, None, 1),
                                  (2, "A b c d e f", None, None, 1), (2, "A b c d e f", None, None, 1)], DOCUMENTS)
    assert sorted(map(tuple, join_similar(rows).collect()), key=str) == [(2, 2, 2), (2, 2, 2), (3, 2, 2), (None, 2, None)]
    assert join_similar(rows.limit(0)).count() == 0


def test_bitmaps_bound_the_overlap_and_links_span():
    rng = np.random.default_rng(3)
    pool = np.unique(rng.integers(0, 2**63, 400).astype(np.uint64))
    sets = [np.sort(rng.choice(pool, n, replace=False)) for n in rng.integers(1, 390, 60)]
    own = [sign_sets([s], 2)[0] for s in sets]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            shared, signed = len(np.intersect1d(a, b)), stack_bitmaps([own[i], own[j]])
            assert overlap(a, b) == shared <= len(a) - int(np.bitwise_count(signed[0] & ~signed[1]).sum())
    family = [np.delete(pool, [i, i + 1]) for i in range(30)]
    sizes, signed = np.full(30, len(family[0])), sign_sets(family, 16)
    assert len(link_sets(sizes, signed, 80, np.zeros(30, bool), family)) == 29
    assert link_sets(sizes, signed, 80, np.ones(30, bool), family) == []
