import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from txrisk.config import RuleConfig
from txrisk.operators.scoring import lock_of, severity_of
from txrisk.plans import dashboard, inputs

CASES = [
    (dashboard.enrich_and_flag, inputs.SILVER_SQL),
    (dashboard.score_alerts, inputs.GOLD_SQL),
    (dashboard.severity_level, dashboard.SEVERITY_LEVEL_SQL),
    (dashboard.severity_summary, dashboard.SEVERITY_SUMMARY_SQL),
    (dashboard.signal_breakdown, dashboard.SIGNAL_BREAKDOWN_SQL),
    (dashboard.daily_alert_trend, dashboard.DAILY_ALERT_TREND_SQL),
    (dashboard.top_alerted_customers, dashboard.TOP_ALERTED_CUSTOMERS_SQL),
    (dashboard.customer_risk_profile, dashboard.CUSTOMER_RISK_PROFILE_SQL),
    (dashboard.rolling_7d_alerts, dashboard.ROLLING_7D_ALERTS_SQL),
    (dashboard.flag_pivot_by_day, dashboard.FLAG_PIVOT_BY_DAY_SQL),
    (dashboard.flag_cooccurrence, dashboard.FLAG_COOCCURRENCE_SQL),
    (dashboard.alert_rate_by_spending_level, dashboard.ALERT_RATE_BY_SPENDING_LEVEL_SQL),
    (dashboard.alert_rate_by_birth_decade, dashboard.ALERT_RATE_BY_BIRTH_DECADE_SQL),
    (dashboard.volume_rollup_country_category, dashboard.VOLUME_ROLLUP_COUNTRY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_alert_feed_lists_the_latest_alerts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = inputs.GOLD_SQL.rstrip().rstrip(";")
    top = dashboard.alert_feed(spark, data_dir).select("rank", "transaction_timestamp", "transaction_id", "customer_id")
    assert_same_rows(top, f"""
        SELECT CAST(row_number() OVER latest AS INT) AS rank, transaction_timestamp, transaction_id, customer_id FROM ({sql})
        WINDOW latest AS (ORDER BY transaction_timestamp DESC NULLS LAST, transaction_id, customer_id NULLS LAST)
        ORDER BY rank LIMIT 100""", data_dir)


def test_severity_and_lock_follow_the_thresholds(spark):
    rules, count = RuleConfig(medium_flags=3, high_flags=5, lock_min_flags=4), F.col("id")
    rows = spark.range(6).select(severity_of(count, rules), lock_of(count, rules)).collect()
    assert [tuple(r) for r in rows] == [("none", False), ("low", False), ("low", False), ("medium", False), ("medium", True), ("high", True)]
