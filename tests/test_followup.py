import pytest

from tests.compare import assert_same_rows
from txrisk.plans import followup

CASES = [
    (followup.alert_latency_report, followup.ALERT_LATENCY_REPORT_SQL),
    (followup.repeat_offender_customers, followup.REPEAT_OFFENDER_CUSTOMERS_SQL),
    (followup.alert_review_backlog, followup.ALERT_REVIEW_BACKLOG_SQL),
    (followup.travel_exemption_savings, followup.TRAVEL_EXEMPTION_SAVINGS_SQL),
    (followup.payments_while_locked, followup.PAYMENTS_WHILE_LOCKED_SQL),
    (followup.customer_case_timeline, followup.CUSTOMER_CASE_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)
