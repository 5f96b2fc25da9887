"""The twenty-row edge-case fixture through standardize, validate and the summaries."""

import math

import pytest
from pyspark.sql import functions as F

from salesflow.operators import quality, summaries
from salesflow.operators.standardize import standardize
from tests.fixtures import GOLDEN_AS_OF, golden_raw


@pytest.fixture(scope="module")
def std(spark):
    return standardize(golden_raw(spark), keep=["source_file", "landed_at"]).cache()


@pytest.fixture(scope="module")
def clean(std):
    return quality.validate(std, GOLDEN_AS_OF).cache()


def _keys(df):
    return sorted((r.invoice_id or "NULL") for r in df.select("invoice_id").collect())


def test_rule_hits(spark, std):
    rules = quality.invoice_rules()
    flagged = quality.flag_rows(std, GOLDEN_AS_OF, rules)
    stats = quality.key_stats(flagged, rules)
    hits = quality.violations(quality.attach_key_rows(flagged, stats), rules)
    by_rule = {r: sorted((x.invoice_id or "NULL") for x in hits.where(F.col("rule") == r).collect()) for r in quality.RULE_NAMES}
    assert by_rule["null_invoice"] == ["NULL", "NULL"]
    assert by_rule["null_rows"] == ["A04", "A07", "A08"]
    assert by_rule["duplicate_invoice"] == ["B01", "B01", "NULL", "NULL"]
    assert by_rule["wrong_discount"] == ["B03", "B04", "B07"]
    assert by_rule["negative_values"] == ["B02", "B04", "B08", "B09"]
    assert by_rule["future_date"] == ["B05"]
    assert by_rule["return_consistency"] == ["B06"]
    assert _keys(quality.duplicate_keys(stats)) == ["B01", "NULL"]
    rejected = quality.rejected_keys(stats, rules)
    assert _keys(rejected) == ["B01", "B02", "B03", "B04", "B05", "B06", "B07", "B08", "B09", "NULL"]
    reasons = {r.invoice_id: r.reasons for r in rejected.collect()}
    assert reasons["B04"] == ["negative_values", "wrong_discount"]
    assert reasons[None] == ["duplicate_invoice"]


def test_clean_rows(clean):
    got = {r.invoice_id: r for r in clean.collect()}
    assert sorted(got) == [f"A0{i}" for i in range(1, 9)]
    expect = {
        "A01": (2, False, 1, 10.0),
        "A02": (4, False, 2, 3.0),
        "A03": (1, False, 3, 42.0),
        "A04": (2, False, -1, 44.0),
        "A05": (3, False, -1, None),
        "A06": (2, False, 1, 11.0),
        "A07": (None, True, 1, None),
        "A08": (1, None, 1, 2.0),
    }
    for key, (qty, ret, prio, total) in expect.items():
        row = got[key]
        assert (row.quantity, row.is_returned, row.order_priority) == (qty, ret, prio), key
        assert (row.invoice_total is None and total is None) or math.isclose(row.invoice_total, total), key


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_summaries(clean):
    assert _rows(summaries.sales_by_category(clean), ["category", "total_sales", "total_quantity"]) == sorted(
        [("Home", 26.0, 9), ("Tech", 86.0, 3), (None, None, 3)], key=str
    )
    assert _rows(summaries.customer_order_value(clean), ["customer_id", "avg_order_value", "num_orders", "total_revenue"]) == sorted(
        [("C1", 6.5, 2, 13.0), ("C2", 26.5, 3, 53.0), ("C3", 2.0, 2, 2.0), (None, 44.0, 1, 44.0)], key=str
    )
    assert _rows(summaries.sales_by_month(clean), ["year", "month", "monthly_sales", "avg_order_value"]) == sorted(
        [(2024, 1, 13.0, 6.5), (2024, 2, 86.0, 43.0), (2024, 6, 11.0, 11.0), (None, None, 2.0, 2.0)], key=str
    )
    assert _rows(summaries.sales_by_product(clean), ["product_sku", "total_quantity_sold", "total_sales"]) == sorted(
        [("S1", 8, 24.0), ("S2", 3, 86.0), ("S3", 4, 2.0)], key=str
    )
    returns = {r.product_sku: r for r in summaries.returns_by_product(clean).collect()}
    assert (returns["S1"].returns, returns["S1"].total_orders, returns["S1"].return_rate) == (0, 3, 0.0)
    assert (returns["S2"].returns, returns["S2"].total_orders) == (1, 3)
    assert math.isclose(returns["S2"].return_rate, 1 / 3)


def test_gold_grouping_sets_equal_single_summaries(clean):
    tables = summaries.split_gold(summaries.gold_summaries(clean))
    singles = {
        "total_sales_by_category": summaries.sales_by_category(clean),
        "avg_order_by_customer": summaries.customer_order_value(clean),
        "sales_by_month": summaries.sales_by_month(clean).select("year", "month", "monthly_sales", "avg_order_value"),
        "sales_by_product": summaries.sales_by_product(clean),
        "returns_by_product": summaries.returns_by_product(clean),
    }
    for name, single in singles.items():
        cols = single.columns
        assert tables[name].columns == cols, name
        assert _rows(tables[name], cols) == _rows(single, cols), name


def test_exempt_returns_keep_negative_quantity_returns(std):
    clean = quality.validate(std, GOLDEN_AS_OF, quality.invoice_rules(exempt_returned_quantity=True))
    assert "B02" in _keys(clean)


def test_validation_is_independent_of_partitioning(std):
    a = _keys(quality.validate(std, GOLDEN_AS_OF))
    b = _keys(quality.validate(std.repartition(7), GOLDEN_AS_OF))
    assert a == b


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_same_results_with_ansi_on_and_off(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        clean = quality.validate(standardize(golden_raw(spark)), GOLDEN_AS_OF)
        got = sorted((r.invoice_id, r.quantity, r.invoice_total) for r in clean.collect())
        sums = _rows(summaries.sales_by_category(clean), ["category", "total_sales", "total_quantity"])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert [g[0] for g in got] == [f"A0{i}" for i in range(1, 9)]
    assert [g[1] for g in got] == [2, 4, 1, 2, 3, 2, None, 1]
    assert sums == sorted([("Home", 26.0, 9), ("Tech", 86.0, 3), (None, None, 3)], key=str)
