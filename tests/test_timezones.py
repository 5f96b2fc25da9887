"""Reports give the same instants and calendar groups in any session time zone."""

import pytest

from salesflow.plans import reports
from tests.frames import assert_same_rows, spark_rows

NAMES = ["sales_by_month", "daily_sales_moving_average", "customer_rfm", "late_arrival_by_file", "invoice_upsert"]


def _instants(rows):
    return [tuple(v.timestamp() if hasattr(v, "hour") else v for v in r) for r in rows]


@pytest.mark.parametrize("name", NAMES)
def test_same_results_in_another_session_zone(spark, sf_small, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ["UTC", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            cols, rows = spark_rows(getattr(reports, name)(spark, sf_small))
            results.append((cols, _instants(rows)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_rows(results[0], results[1])
