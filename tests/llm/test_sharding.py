import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, prose
from txrisk.llm.sharding import count_splitters, shard_by_size


def test_shards_are_near_equal_gapless_and_keep_copies_together(spark):
    rng = random.Random(4)
    texts = [t for t in ODD_TEXTS if len(t or "") < 100] + ["one very common text"] * 900
    texts += [" ".join(prose(i % 1500, rng.randint(1, 60))) for i in range(2500)]
    rows = shard_by_size(documents(spark, texts, extra=True), shards=6).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[data].add(r.shard)
    assert set(sizes) == set(range(6))
    assert max(sizes.values()) - min(sizes.values()) < 0.03 * sum(sizes.values()) / 6 + 700
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [k for k, shards in homes.items() if len(shards) > 1] in ([], [b"one very common text"])


def test_few_rows_and_none(spark):
    few = shard_by_size(documents(spark, ["a", None, "a"]), shards=24).collect()
    assert len(few) == 3 and all(0 <= r.shard < 24 for r in few)
    assert shard_by_size(documents(spark, [])).count() == 0


def test_splitter_count_orders_by_key_then_id():
    rng = np.random.default_rng(1)
    keys, ids = rng.integers(0, 6, 300), rng.integers(0, 50, 300)
    splitters = sorted({(int(a), int(b)) for a, b in zip(rng.integers(0, 6, 20), rng.integers(0, 50, 20))})
    want = [sum(s <= (k, i) for s in splitters) for k, i in zip(keys, ids)]
    assert count_splitters(keys, ids, splitters).tolist() == want
