from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm.rows import DOCUMENTS
from txrisk.llm.manifest import build_manifest, proof_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    texts = [None if v is None else str(v) for v in (row[0], row[3], row[2], row[4], row[1])]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def paths(nodes):
    """Root over ``nodes``, and for each node the other digests of its runs."""
    homes, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for i, home in enumerate(homes):
            proofs[i] += "".join(runs[home // 16][:home % 16] + runs[home // 16][home % 16 + 1:])
        nodes, homes = [digest(*run) for run in runs], [home // 16 for home in homes]
    return nodes[0], proofs


def expected(rows):
    """doc_id, leaf, subroot, root and proof digest of each row, from the definition."""
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for s in sources]
    trees = [paths([leaf_of(r) for r in part]) for part in own]
    root, tops = paths([t[0] for t in trees])
    return sorted(((r[0], leaf_of(r), subroot, root, digest(proof, top))
                   for part, (subroot, proofs), top in zip(own, trees, tops) for r, proof in zip(part, proofs)), key=str)


def manifest_rows(df):
    return sorted(map(tuple, build_manifest(df).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof"))).collect()), key=str)


def test_matches_the_definition(spark):
    ids = [*range(-3, 300), 2**40, 2**63 - 1, -2**63, *range(10**6, 10**6 + 70)]
    rows = [(i, f"Text {i} é", "en", "big", 9) for i in ids]
    rows += [(7 * i, None if i % 2 else "", None, f"s{i % 19}", None) for i in range(40)]
    rows += [(5, "alone", "de", None, 5), (5, "b", "de", "repeats", 1), (5, "a", "de", "repeats", 1), (5, "a", "de", "repeats", 1),
             (None, "no id", "de", "repeats", 5), (None, "no id either", "de", "repeats", 5), (9, "x", "de", "repeats", 1)]
    df = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'x' as tree", "1 as slot")
    assert manifest_rows(df) == expected(rows)


def test_one_row_and_none(spark):
    rows = [(3, "one", "en", "s", 3)]
    assert manifest_rows(spark.createDataFrame(rows, DOCUMENTS)) == expected(rows)
    assert build_manifest(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_changed_texts_are_found(spark):
    rows = [(i, f"{'Text' if i % 3 else 'text'} {i}", "en", f"s{i % 2}", 9) for i in range(100)]
    got = build_manifest(spark.createDataFrame(rows, DOCUMENTS), delivered=F.lower("text")).collect()
    assert {r.doc_id for r in got if not r.verified} == {i for i in range(100) if i % 3}
    assert all(r.folded_root == r.root for r in got if r.verified) and len({r.root for r in got}) == 1
