"""Merkle manifest of a document collection, and checks of delivered rows against it.

Every document is a leaf. The leaves of a source, ascending by doc_id, are hashed in
runs of 16, level by level, to the source's root; the roots of the sources, in
order, are hashed likewise to the root of the collection. A document's proof lists
the other digests of its runs, so one document can be checked without the others.

A leaf's place needs no sort of the documents. Each source has a bitmap of its ids,
kept as the 64-bit words that are not empty; tasks build parts of it, which are merged
by ``bit_or``. A directory of popcounts, summed over runs of up to 2^15 neighbours on
each of four levels, gives the leaves before each word, and the bits below an id's own
bit give the rest. From there on, nodes meet by the slot they belong to, 16 at a time,
so no group grows with a source.

Rows: a NULL id comes before all others. Rows that share source and id are placed by
their digests; only the words that hold such rows are sorted, in one task for each.
A NULL source is a source of its own, before the others. NULL and empty texts have
different leaves. An empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.storage import materialize
from txrisk.operators.synth import assign_positions

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 16
_DIRECTORY_LEVELS, _DIRECTORY_BITS = 4, 15
_NO_PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 over all values, each with its length, so that no two rows read the same."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t))
                             for t in texts)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the other digests of its runs."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf's run to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def _leaves_before(words: DataFrame) -> DataFrame:
    """tree, word, base: how many leaves of the tree lie in earlier words."""
    nodes, levels = words.select("tree", F.col("word").alias("node"), "n"), []
    for _ in range(_DIRECTORY_LEVELS):
        nodes = nodes.withColumn("parent", F.shiftright("node", _DIRECTORY_BITS))
        before = (Window.partitionBy("tree", "parent").orderBy("node")
                  .rowsBetween(Window.unboundedPreceding, -1))
        levels.append(nodes.select("tree", "parent", "node", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
        nodes = nodes.groupBy("tree", F.col("parent").alias("node")).agg(F.sum("n").alias("n"))

    def descend(above: DataFrame, level: DataFrame) -> DataFrame:
        above = above.select("tree", F.col("node").alias("parent"), F.col("base").alias("above"))
        return level.join(above, ["tree", "parent"]).select("tree", "node", (F.col("base") + F.col("above")).alias("base"))

    return reduce(descend, reversed(levels)).withColumnRenamed("node", "word")


def place_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, doc_id, leaf and others) with slot, from 0 in each tree, and the tree's size."""
    bit = F.coalesce(F.col("doc_id").bitwiseAND(F.lit(63)), F.lit(0)).cast("int")
    leaves = leaves.withColumns({
        "word": F.coalesce(F.shiftright("doc_id", 6) + F.lit((1 << 57) + 1), F.lit(0)), "bit": bit})
    words = materialize(leaves.groupBy("tree", "word").agg(
        F.expr("bit_or(shiftleft(1L, bit))").alias("mask"), F.count(F.lit(1)).alias("n")), "id-bitmaps")
    sizes = words.groupBy("tree").agg(F.sum("n").alias("size"))
    words = materialize(words.join(_leaves_before(words), ["tree", "word"]).join(sizes, "tree"), "directory")

    found, repeats = leaves.join(words, ["tree", "word"]), F.col("n") > F.bit_count("mask")
    lower = F.bit_count(F.col("mask").bitwiseAND(F.bitwise_not(F.expr("shiftleft(-1L, bit)"))))
    in_order = F.row_number().over(Window.partitionBy("tree", "word").orderBy("doc_id", "leaf")) - 1
    return (found.where(~repeats).withColumn("slot", F.col("base") + lower)
            .unionByName(found.where(repeats).withColumn("slot", F.col("base") + in_order))
            .drop("word", "bit", "mask", "n", "base"))


def _hash_runs(nodes: DataFrame) -> list[DataFrame]:
    """The runs of each level, from the leaves up, until every tree has one node left."""
    levels = []
    while True:
        run = F.floor(F.col("slot") / RUN).alias("run")
        runs = nodes.groupBy("tree", run).agg(
            F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("slot", "hash", "item"))).alias("nodes"))
        joined = F.sha2(F.array_join(F.col("nodes.hash"), ""), 256)
        runs = materialize(runs.withColumn("hash", F.when(F.col("size") > 1, joined).otherwise(F.col("nodes")[0]["hash"])), "runs")
        levels.append(runs)
        if (runs.agg(F.max("size")).first()[0] or 0) <= RUN:
            return levels
        nodes = runs.select("tree", F.col("run").alias("slot"), F.ceil(F.col("size") / RUN).alias("size"), "hash",
                            F.lit(None).cast("int").alias("item"))


def _prove(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """tree, item, hash, proof and the columns of ``roots`` (tree, proof and others), for each leaf."""
    above = roots.withColumn("run", F.lit(0).cast("long"))
    carried = [c for c in roots.columns if c not in ("tree", "proof")]
    for runs in reversed(levels):
        hashes, at = F.col("nodes.hash"), F.col("at")
        step = F.struct(F.array_join(F.slice(hashes, F.lit(1), at), "").alias("left"),
                        F.array_join(F.slice(hashes, at + 2, F.lit(RUN)), "").alias("right"))
        above = (runs.drop("hash").join(above, ["tree", "run"])
                 .select("*", F.posexplode("nodes").alias("at", "node"))
                 .select("tree", F.col("node.slot").alias("run"), F.col("node.item").alias("item"),
                         F.col("node.hash").alias("hash"), *carried,
                         F.when(F.col("size") > 1, F.concat(F.array(step), "proof")).otherwise(F.col("proof")).alias("proof")))
        carried = [c for c in carried if c not in ("item", "hash")]
    return above.drop("run")


def build_manifest(docs: DataFrame, delivered: Column | None = None) -> DataFrame:
    """doc_id, source, leaf, subroot, root, proof, folded_root and verified for each row.

    ``delivered`` is the text to check against the manifest, by default the row's own;
    ``folded_root`` follows from it and the proof, and ``verified`` tells whether it is ``root``."""
    own = [F.col(name) for name in FIELDS]
    leaves = materialize(docs.select(
        F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")).alias("tree"),
        F.col("doc_id").cast("long"), leaf_digest(own).alias("leaf"),
        leaf_digest([*own[:-1], own[-1] if delivered is None else delivered]).alias("check")), "leaves")
    levels = _hash_runs(place_leaves(leaves).select(
        "tree", "slot", "size", F.col("leaf").alias("hash"), F.struct("doc_id", "check").alias("item")))

    subroots = assign_positions(levels[-1].select("tree", "hash"), ["tree"])
    top = _hash_runs(subroots.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("slot"),
                                     F.lit(subroots.count()).cast("long").alias("size"), "hash", F.col("tree").alias("item")))
    root = top[-1].select("tree", F.col("hash").alias("root"), F.array().cast(_NO_PROOF).alias("proof"))
    roots = materialize(_prove(top, root).select(
        F.col("item").alias("tree"), F.col("hash").alias("subroot"), "root", "proof"), "source-roots")
    folded = fold_proof(F.col("item.check"), F.col("proof"))
    return (_prove(levels, roots).withColumn("folded_root", folded)
            .select("item.doc_id", F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("source"),
                    F.col("hash").alias("leaf"), "subroot", "root", "proof", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
