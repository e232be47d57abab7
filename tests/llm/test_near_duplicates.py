import re

from tests.llm.rows import DOCUMENTS, ODD_TEXTS, documents, edited, prose
from txrisk.llm.near_duplicates import link_sets, near_duplicates
from txrisk.llm.words import shingle_set


def brute_force(texts, size, percent):
    """Components over all pairs, from the definition."""
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets, home = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and home[i] != home[j]:
                low, high = sorted((home[i], home[j]))
                home = [low if h == high else h for h in home]
    return [(i, len(s), home[i], home[i] == i) for i, s in enumerate(sets)]


def test_components_match_all_pairs(spark):
    base = prose(1, 120)
    texts = ODD_TEXTS + [" ".join(base)] * 3 + [" ".join(edited(base, s, s % 9)) for s in range(60)]
    texts += [" ".join(prose(s, 40)) for s in range(20)]
    for size in (4, 5):
        got = near_duplicates(documents(spark, texts, extra=True), words=size, block_rows=16).collect()
        assert sorted(map(tuple, got)) == brute_force(texts, size, 80)


def test_rows_without_id_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b c d e f", None, None, 1), (3, "a b c d e f", None, None, 1)], DOCUMENTS)
    got = {tuple(r) for r in near_duplicates(rows).collect()}
    assert got == {(None, 2, None, True), (3, 2, 3, True)}
    assert near_duplicates(rows.limit(0)).count() == 0


def test_links_span_each_component():
    sets = [shingle_set(" ".join(edited(prose(5, 80), s, s % 3)).encode(), 3) for s in range(12)]
    links = link_sets(sets, 80)
    assert {b for _, b in links} == set(range(1, 12)) and len(links) == 11
