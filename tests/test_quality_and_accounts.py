import re

import pytest

from tests.compare import assert_same_rows
from txrisk.operators.feed_checks import dedupe_landed_rows
from txrisk.operators.joins import drop_most_unmatched
from txrisk.plans import accounts, outcomes, quality, travel

CASES = [
    (quality.dedupe_landed_rows, quality.DEDUPE_LANDED_ROWS_SQL),
    (quality.duplicate_transaction_ids, quality.DUPLICATE_TRANSACTION_IDS_SQL),
    (quality.unknown_customer_transactions, quality.UNKNOWN_CUSTOMER_TRANSACTIONS_SQL),
    (quality.inactive_customers, quality.INACTIVE_CUSTOMERS_SQL),
    (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    (quality.customer_quality_report, quality.CUSTOMER_QUALITY_REPORT_SQL),
    (outcomes.rule_hit_quality, outcomes.RULE_HIT_QUALITY_SQL),
    (outcomes.severity_vs_outcome, outcomes.SEVERITY_VS_OUTCOME_SQL),
    (outcomes.detection_by_pattern, outcomes.DETECTION_BY_PATTERN_SQL),
    (outcomes.amount_threshold_sweep, outcomes.AMOUNT_THRESHOLD_SWEEP_SQL),
    (accounts.account_lock_status, accounts.ACCOUNT_LOCK_STATUS_SQL),
    (accounts.lock_to_verification_latency, accounts.LOCK_TO_VERIFICATION_LATENCY_SQL),
    (accounts.verification_contact_list, accounts.VERIFICATION_CONTACT_LIST_SQL),
    (accounts.verification_funnel, accounts.VERIFICATION_FUNNEL_SQL),
    (accounts.account_lock_merge, accounts.ACCOUNT_LOCK_STATUS_SQL),
    (travel.travel_notice_merge, travel.TRAVEL_NOTICE_MERGE_SQL),
    (travel.flag_country_residence, travel.FLAG_COUNTRY_RESIDENCE_SQL),
    (travel.travel_mode_exemption, travel.TRAVEL_MODE_EXEMPTION_SQL),
    (travel.score_with_optional_rules, travel.SCORE_WITH_OPTIONAL_RULES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_unmatched_rows_are_dropped_before_a_join(spark):
    rows = spark.range(100_000).selectExpr("concat('f', id % 1000) AS source_file", "cast(id AS int) AS line_no")
    wanted = rows.where("line_no % 50 = 7")
    kept = drop_most_unmatched(rows, wanted, ["source_file", "line_no"])
    assert wanted.exceptAll(kept).count() == 0 and kept.count() < 2_100


def test_dedupe_moves_each_value_once(spark, small_dir, capsys):
    quality.dedupe_landed_rows(spark, small_dir).explain()
    functions = re.findall(r"functions=\[(.*)\]", capsys.readouterr().out)
    assert functions and not any("city" in f or "pin_mistakes" in f for f in functions)


def test_zero_amounts_of_either_sign_are_one_transaction(spark):
    rows = [("TX0001", 1, "A", "NL", "FUEL", amount, "2025-02-01 10:00", "0", True, name, 1, None)
            for amount, name in ((0.0, "b"), (-0.0, "a"))]
    feed = spark.createDataFrame(rows, "transaction_id string, customer_id long, city string, country string, category string, "
                                 "amount double, timestamp string, pin_mistakes string, tx_succesful boolean, "
                                 "source_file string, line_no int, landed_at timestamp_ntz")
    kept = dedupe_landed_rows(feed).collect()
    assert [(r.source_file, str(r.amount)) for r in kept] == [("a", "-0.0")]


def test_reviewed_lines_move_only_the_columns_that_rules_read(spark, small_dir, capsys):
    for job in (outcomes.rule_hit_quality, outcomes.severity_vs_outcome, outcomes.detection_by_pattern):
        job(spark, small_dir).explain()
        plan = capsys.readouterr().out
        assert "spending_level" in plan and "city" not in plan and "tx_succesful" not in plan


def test_travel_periods_are_joined_without_sorting_payments(spark, small_dir, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        travel.travel_mode_exemption(spark, small_dir).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_only_transactions_landed_twice_are_moved_whole(spark):
    """Made-up payments: two are equal but for the sign of zero, two in not-a-number, and one stands alone."""
    rows = spark.createDataFrame(
        [("TX1", 0.0, "a", 1), ("TX1", -0.0, "b", 1), ("TX2", float("nan"), "b", 2), ("TX2", float("nan"), "a", 2), ("TX3", 1.5, "b", 3)],
        "transaction_id string, amount double, source_file string, line_no int").selectExpr(
        "transaction_id", "7L as customer_id", "'x' as city", "'NL' as country", "cast(null as string) as category", "amount",
        "'' as timestamp", "'0' as pin_mistakes", "true as tx_succesful", "source_file", "line_no", "timestamp_ntz'2025-03-01' as landed_at")
    first = dedupe_landed_rows(rows)
    assert sorted((r.transaction_id, r.source_file) for r in first.collect()) == [("TX1", "a"), ("TX2", "a"), ("TX3", "b")]
    moved = first._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in moved and "RepartitionByExpression [_same" in moved


def test_reviews_are_joined_to_lines_once(spark, small_dir):
    """Picking the reviewed lines and giving them their verdict takes one join, besides bits and customers."""
    plan = outcomes.scored_reviewed_lines(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bJoin ", plan)) == 3
