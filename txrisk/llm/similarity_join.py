"""Exact join of all documents whose word n-grams overlap enough, as components.

Two sets with a Jaccard similarity of ``percent`` share a member among the first
n - ceil(percent * n) + 1 of each, in any order that is the same for both. The order puts
n-grams that many documents hold last, so passages in common use seldom lead to a
comparison, and most n-grams put first occur nowhere else. Documents that share such a
first member form a group. A group is cut into tiles by size: sets of similar size are
in the same band or in neighbouring ones. Tiles first hold only a bitmap of each set's hashed
members, which bounds the overlap of any two from above. Sets that may be similar to
another one, few as a rule, then form smaller groups, whose tiles hold the sorted sets
for the exact check. Nothing is estimated: no link is missed.

Large groups: equal sets are one class. Tiles with many n-grams are cut into blocks, one
task each. Every block also holds the tile's first set, so a family of near copies is
joined through it without comparing all of its members; only the sets not reached that
way meet the other blocks. A search leaves out sets that are linked already, so a block
gives at most one link for each set, never all pairs.

Rows: NULL or blank texts have an empty set and no links; a text of fewer words than an
n-gram is one n-gram. Rows without doc_id come back unlinked. Repeated rows share one
component. An empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from txrisk.llm.bitmaps import build_bitmap, in_bitmap
from txrisk.llm.storage import materialize, select_documents
from txrisk.llm.words import distinct, shingle_set
from txrisk.operators.components import connected_components

_COUNTED = 1 << 22
_TILE = ["leader", "band", "block"]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))


def describe_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, size and set_key (equal for equal sets, NULL if empty) of each document; rows
    with ``common`` hold n-grams that one task met in more than one document."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(ids: pa.Array, sets: list[np.ndarray], common: list[np.ndarray | None]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                ids, pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array(common, pa.list_(pa.int64()))], ["doc_id", "size", "set_key", "common"])

        def report() -> pa.RecordBatch:
            met = np.sort(np.concatenate(held))
            again = met[1:][met[1:] == met[:-1]]
            return rows(pa.nulls(1, pa.int64()), [met[:0]], [distinct(again).view(np.int64)])

        held, size = [], 0
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch["text"]]
            yield rows(batch["doc_id"], sets, [None] * len(sets))
            held += sets
            size += sum(map(len, sets))
            if size > _COUNTED:
                yield report()
                held, size = [], 0
        if size:
            yield report()

    return _texts(docs).mapInArrow(describe, "doc_id long, size long, set_key binary, common array<long>")


def first_members(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """doc_id, size, keys (the members by which a similar set must be met, common ones last) and bitmap."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bitmaps, sizes = [], [], []
            for text in batch["text"]:
                members = shingle_set(text.as_py(), words)
                count = len(members) + percent * -len(members) // 100 + 1 if len(members) else 0
                often = in_bitmap(common, members)
                keys.append(np.r_[members[~often][:count], members[often][:max(0, count - int((~often).sum()))]].view(np.int64))
                bitmaps.append(sign_sets([members], 2).tobytes())
                sizes.append(len(members))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
                ["doc_id", "size", "keys", "bitmap"])

    return _texts(docs).mapInArrow(choose, "doc_id long, size long, keys array<long>, bitmap binary")


def shared_keys(keyed: DataFrame) -> DataFrame:
    """doc_id, size and key, for the keys that more than one document has, and few others."""
    often = build_bitmap(keyed.select(F.explode("keys").alias("key")).groupBy("key").count().where("count > 1"), F.col("key"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"].flatten()
            kept = in_bitmap(often, keys.to_numpy().view(np.uint64))
            owner = pa.array(np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["keys"]).to_numpy())[kept])
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(owner), batch["size"].take(owner), keys.filter(pa.array(kept))],
                                             ["doc_id", "size", "key"])

    return keyed.select("doc_id", "size", "keys").mapInArrow(choose, "doc_id long, size long, key long")


def member_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and data (the sorted set as packed 64-bit hashes)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [shingle_set(t.as_py(), words).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "data"])

    return _texts(docs).mapInArrow(pack, "doc_id long, data binary")


def sign_sets(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One bitmap for each set, with at least ``bits`` bits for each member of the largest."""
    words = 1 << (max(1, bits * max(map(len, sets))) - 1 >> 6).bit_length()
    signed = np.zeros((len(sets), words), np.uint64)
    for row, members in zip(signed, sets):
        np.bitwise_or.at(row, (members >> np.uint64(6)) % np.uint64(words), np.uint64(1) << (members & np.uint64(63)))
    return signed


def stack_bitmaps(bitmaps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps of different lengths as one matrix; longer ones are folded."""
    words = min(map(len, bitmaps))
    return np.stack([np.bitwise_or.reduce(b.reshape(-1, words)) for b in bitmaps])


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Members that two sorted sets share."""
    places = np.searchsorted(b, a)
    return int((b.take(places, mode="clip") == a).sum())


def link_sets(sizes: np.ndarray, signed: np.ndarray, percent: int, met: np.ndarray,
              sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """A spanning set of links (positions) between similar sets; without ``sets``, between those
    that their bitmaps allow to be similar. Two that are both marked in ``met`` are not compared."""
    bits = np.bitwise_count(signed).sum(1, dtype=np.int64)
    links, left = [], np.ones(len(sizes), bool)
    for start in np.argsort(met, kind="stable").tolist():
        reached = [start] if left[start] else []
        left[start] = False
        while reached:
            one = reached.pop()
            others = np.flatnonzero(left & ~met if met[one] else left)
            both = np.bitwise_count(signed[others] & signed[one]).sum(1, dtype=np.int64)
            # A bit that only one set has stands for at least one member that the other lacks.
            most = np.minimum(sizes[others] - bits[others] + both, sizes[one] - bits[one] + both)
            near = others[(100 + percent) * most >= percent * (sizes[others] + sizes[one])].tolist()
            if sets is not None:
                near = [o for o in near if (100 + percent) * overlap(sets[one], sets[o]) >= percent * (sizes[one] + sizes[o])]
            left[near] = False
            reached += near
            links += [(one, other) for other in near]
    return links


def cut_tiles(groups: DataFrame, percent: int, block_members: int) -> DataFrame:
    """leader, band, block, doc_id, size, met and others, for each set and tile. A tile holds the
    sets of its band and, marked as ``met``, those of the next one, which have a tile of their own."""
    band = F.floor(F.log("size") / F.log(F.lit(100 / percent))).cast("int")
    own = groups.select("leader", band.alias("band"), "doc_id", "size", F.lit(False).alias("met"))
    larger = (own.select("leader", (F.col("band") - 1).alias("band"), "doc_id", "size", F.lit(True).alias("met"))
              .join(own.select("leader", "band").distinct(), ["leader", "band"], "left_semi"))
    rows = own.unionByName(larger)
    tiles = rows.groupBy("leader", "band").agg(
        F.count(F.lit(1)).alias("sets"), F.ceil(F.sum("size") / block_members).cast("int").alias("blocks"),
        F.min(F.when(~F.col("met"), F.col("doc_id"))).alias("first")).where("sets > 1")
    home = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    return rows.join(tiles, ["leader", "band"]).select(
        "leader", "band", "doc_id", "size", "met", "blocks", "first",
        F.explode(F.when(F.col("doc_id") == F.col("first"), every).otherwise(F.array(home))).alias("block"))


def components_within(groups: DataFrame, held: DataFrame, exact: bool, percent: int, block_members: int) -> DataFrame:
    """node and component over the links inside each group (leader, doc_id, size).

    ``held`` has doc_id and data: the sorted set if ``exact``, else its bitmap."""
    def link(block: pa.Table) -> pa.Table:
        ids, sizes, met = block["doc_id"].to_pylist(), block["size"].to_numpy(), block["met"].to_numpy()
        data, links = [np.frombuffer(d.as_py(), np.uint64) for d in block["data"]], []
        if len(ids) > 1:
            signed = sign_sets(data, 16) if exact else stack_bitmaps(data)
            links = link_sets(sizes, signed, percent, met, data if exact else None)
        return pa.table({"u": pa.array([ids[a] for a, _ in links], pa.int64()),
                         "v": pa.array([ids[b] for _, b in links], pa.int64())})

    def links_of(rows: DataFrame) -> DataFrame:
        return materialize(rows.select(*_TILE, "doc_id", "size", "met").join(held, "doc_id").groupBy(_TILE)
                           .applyInArrow(link, "u long, v long"), "links")

    tiles = materialize(cut_tiles(groups, percent, block_members), "tiles")
    links, parted = links_of(tiles), tiles.where("blocks > 1")
    if parted.isEmpty():
        return connected_components(links, "u", "v")
    homes = materialize(connected_components(links, "u", "v"), "first-components")
    first_homes = homes.select(F.col("node").alias("first"), F.col("component").alias("first_home"))
    apart = (parted.join(homes.withColumnRenamed("node", "doc_id"), "doc_id", "left").join(first_homes, "first", "left")
             .where("doc_id != first and coalesce(component != first_home, true)"))
    visits = (apart.withColumn("home", F.col("block")).withColumn("met", F.lit(False))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("block != home"))
    hosts = parted.withColumn("met", F.lit(True)).join(visits.select(_TILE).distinct(), _TILE, "left_semi")
    columns = [*_TILE, "doc_id", "size", "met"]
    return connected_components(links.unionByName(links_of(hosts.select(columns).unionByName(visits.select(columns)))), "u", "v")


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80, block_members: int = 1 << 21) -> DataFrame:
    """doc_id, n_shingles (size of the set) and component_id (smallest doc_id reachable over
    links) for each row of ``docs``; links join sets whose similarity is at least ``percent``."""
    described = materialize(describe_sets(docs, words), "described-sets")
    common = build_bitmap(described.select(F.explode("common").alias("key")), F.col("key"))
    described = described.where("common is null").drop("common")
    classes = materialize(described.where("set_key is not null and doc_id is not null")
                          .groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "set-classes")
    keyed = materialize(first_members(docs, words, percent, common), "first-members")
    firsts = select_documents(keyed, classes.select(F.col("first_id").alias("doc_id")), keep=True)
    met = materialize(shared_keys(firsts), "shared-keys")
    shared = met.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    groups = materialize(met.join(shared, "key").select("leader", "doc_id", "size").distinct(), "set-groups")
    bitmaps = select_documents(keyed, groups, keep=True).select("doc_id", F.col("bitmap").alias("data"))
    possible = components_within(groups, bitmaps, False, percent, 16 * block_members)

    groups = materialize(possible.withColumnRenamed("node", "doc_id").join(groups.select("doc_id", "size").distinct(), "doc_id")
                         .withColumnRenamed("component", "leader"), "possible-groups")
    sets = materialize(member_sets(select_documents(docs, groups, keep=True), words), "member-sets")
    components = components_within(groups, sets, True, percent, block_members)
    homes = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first_id").alias("home"))
    return (described.join(materialize(homes, "set-homes"), "set_key", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("home", "doc_id")).alias("component_id")))
