import pytest
from txrisk.functions.parsing import event_time


def test_event_time_ends_with_the_text(spark):
    rows = spark.createDataFrame([("2025-02-01 10:00",), ("2025-02-01 10:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(event_time("t")).collect()] == [False, True]
