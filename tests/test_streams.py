import time

import pytest

from tests.compare import assert_same_rows
from txrisk.plans import accounts, inputs, streams
from txrisk.streaming import aggregates

CASES = [
    (streams.enrich_and_flag_stream, inputs.SILVER_SQL),
    (streams.score_alerts_stream, inputs.GOLD_SQL),
    (streams.rescore_history_batch, inputs.GOLD_SQL),
    (streams.load_customer_snapshot, "SELECT * FROM bank_customers"),
    (streams.hourly_alert_windows_stream, streams.HOURLY_ALERT_WINDOWS_STREAM_SQL),
    (streams.customer_spend_daily_stream, streams.CUSTOMER_SPEND_DAILY_STREAM_SQL),
    (streams.customer_velocity_windows_stream, streams.CUSTOMER_VELOCITY_WINDOWS_STREAM_SQL),
    (streams.lock_state_stream, accounts.ACCOUNT_LOCK_STATUS_SQL),
    (streams.customer_sessions_stream, streams.CUSTOMER_SESSIONS_STREAM_SQL),
    (streams.dedupe_feed_stream, streams.DEDUPE_FEED_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_streams_read_part_files_in_any_order(spark, small_dir, scratch):
    """A table stored as several part files, taken up out of landing order, gives the batch result."""
    feed = spark.read.parquet(f"{small_dir}/payment_feed.parquet")
    feed.repartitionByRange(4, feed["landed_at"].desc()).write.parquet(f"{scratch}/payment_feed.parquet")
    assert_same_rows(streams.customer_spend_daily_stream(spark, scratch), streams.CUSTOMER_SPEND_DAILY_STREAM_SQL, small_dir)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_resent_copies_in_any_order(spark, request, folder, scratch):
    """Files taken up newest first, one at a time, leave the same rows as in landing order."""
    data_dir = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{data_dir}/feed_lines.parquet")
    lines.repartitionByRange(3, lines["landed_at"].desc()).write.parquet(f"{scratch}/feed_lines.parquet")
    got = streams.dedupe_feed_stream(spark, scratch, max_files_per_trigger=1)
    assert_same_rows(got, streams.DEDUPE_FEED_STREAM_SQL, data_dir)


def test_late_first_copy_withdraws_a_later_one(spark, scratch):
    """Made-up copies landing at 0, 100 and 10 hours, then one at 60, taken up in that order."""
    line = '{"transaction_id": "TX0001", "customer_id": 1, "amount": 2.5}'
    for part, hour in enumerate((0, 100, 10, 60)):
        (spark.createDataFrame([(f"f{hour}", 1, line)], "source_file string, line_no int, line string")
         .selectExpr("source_file", "line_no", f"timestamp_ntz'2025-03-01 00:00:00' + interval {hour} hours as landed_at", "line")
         .coalesce(1).write.mode("append").parquet(f"{scratch}/feed_lines.parquet"))
        time.sleep(0.05)  # the stream takes files in the order of their modification times
    got = streams.dedupe_feed_stream(spark, scratch, max_files_per_trigger=1)
    assert sorted(r.source_file for r in got.collect()) == ["f0", "f60"]


def test_late_line_joins_two_sessions(spark, scratch):
    """Made-up payments at 10:00, 10:50 and 10:25, taken up in that order, are one session."""
    for part, minute in enumerate(("00", "50", "25")):
        (spark.createDataFrame([(f"f{part}", 1, 7, f"2025-03-01 10:{minute}", 2.5)],
                               "source_file string, line_no int, customer_id long, timestamp string, amount double")
         .coalesce(1).write.mode("append").parquet(f"{scratch}/payment_feed.parquet"))
        time.sleep(0.05)  # the stream takes files in the order of their modification times
    got = streams.customer_sessions_stream(spark, scratch, max_files_per_trigger=1).collect()
    assert [(r.customer_id, r.session_start.minute, r.session_end.minute, r.lines, float(r.total_amount)) for r in got] == [(7, 0, 50, 3, 7.5)]


def test_daily_spend_shares_states_and_counts_copies_once(spark, small_dir, scratch):
    """Made-up payments; a copy comes with a later micro-batch, and amounts exceed 64 bits of cents together."""
    big = 9e17
    for part, lines in enumerate(([(1, big), (2, big)], [(1, big), (3, 0.05), (4, float("nan"))])):
        (spark.createDataFrame([("f", line, 7, "2025-03-01 10:00", amount, True) for line, amount in lines],
                               "source_file string, line_no int, customer_id long, timestamp string, amount double, tx_succesful boolean")
         .coalesce(1).write.mode("append").parquet(f"{scratch}/payment_feed.parquet"))
        time.sleep(0.05)  # the stream takes files in the order of their modification times
    got = streams.customer_spend_daily_stream(spark, scratch, max_files_per_trigger=1).collect()
    assert [(r.customer_id, str(r.day), r.lines, r.succeeded, str(r.total_amount), r.max_amount) for r in got] == [
        (7, "2025-03-01", 4, 4, "1800000000000000000.05", big)]
    plan = aggregates.daily_spend(streams.stream_table(spark, small_dir, "payment_feed"))._jdf.queryExecution().analyzed().toString()
    assert "_group" in plan and "Deduplicate" not in plan
