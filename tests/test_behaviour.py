import pytest

from tests.compare import assert_same_rows
from txrisk.plans import behaviour

CASES = [
    (behaviour.repeated_pin_failures, behaviour.REPEATED_PIN_FAILURES_SQL),
    (behaviour.tx_velocity_per_customer, behaviour.TX_VELOCITY_PER_CUSTOMER_SQL),
    (behaviour.country_hop_sequences, behaviour.COUNTRY_HOP_SEQUENCES_SQL),
    (behaviour.amount_outlier_vs_history, behaviour.AMOUNT_OUTLIER_VS_HISTORY_SQL),
    (behaviour.new_country_for_customer, behaviour.NEW_COUNTRY_FOR_CUSTOMER_SQL),
    (behaviour.spending_level_breach, behaviour.SPENDING_LEVEL_BREACH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_amount_history_needs_no_join(spark, small_dir):
    """Each payment meets its history in one pass, without a copy of it to join back."""
    plan = behaviour.amount_outlier_vs_history(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
