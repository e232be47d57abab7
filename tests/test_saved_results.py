import pytest

from tests.compare import assert_same_rows
from txrisk.config import LayerConfig
from txrisk.operators import estimates
from txrisk.plans import accounts, learning, quality
from txrisk.streaming.layers import Layers


def test_scores_come_from_the_trained_model(spark, small_dir, monkeypatch):
    learning.train_fraud_classifier(spark, small_dir)
    monkeypatch.delattr(learning, "train")
    scores = learning.score_with_classifier(spark, small_dir)
    first, again = (sorted(map(tuple, scores.collect())) for _ in range(2))
    assert first == again and len(first) == 5050
    assert all(0 <= p <= 1 for *_, p in first)


def test_customer_files_keep_fixed_types(spark, scratch):
    # Made-up customers: keys in another order, unknown keys, and values that look like numbers.
    with open(f"{scratch}/customers.json", "w") as out:
        out.write('{"phone_number": "0612", "customer_id": 1, "other": 5}\n'
                  '{"customer_id": 1, "birthdate": "1990-01-01", "City": "x", "city": " "}\n')
    layers = Layers(spark, LayerConfig(root=f"{scratch}/layers", bronze_db="bronze_customer_files")).init()
    layers.load_customer_files(f"{scratch}/customers.json")
    rows = layers.load_customer_files(f"{scratch}/customers.json")
    got = {(r.customer_id, r.phone_number, r.birthdate, r.city) for r in rows.collect()}
    assert got == {(1, "0612", None, None), (1, None, "1990-01-01", " ")} and rows.count() == 2
    assert dict(rows.dtypes)["spending_level"] == "bigint"


def test_a_stopped_lock_merge_can_be_repeated(spark, scratch, monkeypatch):
    gold = spark.sql("select 1L customer_id, timestamp_ntz'2025-01-01 00:00:00' transaction_timestamp, "
                     "true `2FA_account_locked`")
    checks = spark.sql("select 1L customer_id, timestamp_ntz'2025-01-02 00:00:00' verified_at, 'passed' outcome")
    state = accounts.merge_lock_batch(spark, scratch, None, "first", gold, checks)
    # A merge that wrote its customers and stopped before its batch list.
    with monkeypatch.context() as stop:
        stop.setattr(type(gold), "coalesce", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            accounts.merge_lock_batch(spark, scratch, state, "second", gold, checks)
    state = accounts.merge_lock_batch(spark, scratch, state, "second", gold, checks)
    assert accounts.merge_lock_batch(spark, scratch, state, "second", gold, checks) == state
    assert accounts.read_lock_state(spark, state).first().locks == 2


def test_a_lock_merge_leaves_the_buckets_of_other_customers(spark, scratch):
    locks = spark.range(500).selectExpr("id customer_id", "timestamp_ntz'2025-01-01 00:00:00' transaction_timestamp",
                                        "true `2FA_account_locked`")
    checks = spark.sql("select 7L customer_id, timestamp_ntz'2025-01-02 00:00:00' verified_at, 'passed' outcome")
    first = accounts.merge_lock_batch(spark, scratch, None, "first", locks, checks.limit(0), buckets=40)
    second = accounts.merge_lock_batch(spark, scratch, first, "second", locks.where("customer_id = 8"), checks)
    before, after = (accounts.bucket_folders(spark, state) for state in (first, second))
    assert len(before) == 40 == len(after)
    assert 1 <= len(before.items() - after.items()) <= 2
    rows = {r.customer_id: (r.locks, r.ver_t is not None) for r in accounts.read_lock_state(spark, second).collect()}
    assert rows == {i: (1 + (i == 8), i == 7) for i in range(500)}
    # The earlier state still reads as it was, and a batch without rows changes no bucket.
    assert accounts.read_lock_state(spark, first).where("locks != 1 or ver_t is not null").isEmpty()
    third = accounts.merge_lock_batch(spark, scratch, second, "third", locks.limit(0), checks.limit(0))
    assert accounts.bucket_folders(spark, third) == after


def test_heavy_hitters_are_those_above_the_share(spark, small_dir):
    exact = """
    WITH c AS (SELECT customer_id, count(DISTINCT (source_file, line_no)) AS lines_est FROM payment_feed
               WHERE customer_id IS NOT NULL GROUP BY 1)
    SELECT * FROM c WHERE lines_est > 0.0075 * (SELECT sum(lines_est) FROM c)"""
    assert_same_rows(quality.approx_top_customers(spark, small_dir), exact, small_dir)


def test_estimates_stay_near_the_exact_values(spark):
    rows = spark.range(20_000).selectExpr("'A' category", "double(id) amount", "id % 5000 customer_id",
                                          "timestamp_ntz'2025-01-01 10:00:00' event_time",
                                          "timestamp_ntz'2025-01-01 10:07:30' landed_at", "'in/box/f.json' source_file")
    amounts = estimates.amount_quantiles(rows).first()
    assert [amounts.p50, amounts.p90, amounts.p99] == pytest.approx([10_000, 18_000, 19_800], abs=10)
    day = estimates.distinct_customers_daily(rows).first()
    assert day.lines == 20_000 and day.customers_est == pytest.approx(5000, rel=0.05)
    assert tuple(estimates.landing_lag_quantiles(rows).first()) == ("in/box", 20_000, 7, 7, 7)
