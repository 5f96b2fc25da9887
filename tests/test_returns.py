"""Settled returns against a queue of purchases, and filled labels against SQL."""

import os
import random
from datetime import datetime, timedelta

import pytest

from salesflow.operators import filling, returns
from salesflow.plans import corrections
from salesflow.session import work_dir
from salesflow.sinks.files import overwrite_parquet
from tests.frames import assert_same_rows, duck_rows, spark_rows


def test_returns_take_the_earliest_units_left(spark):
    # Made-up invoices of few customers and products, many at the same time.
    draw, rows = random.Random(4), []
    for i in range(600):
        back = draw.choice([True, False, False, None])
        units = -draw.randint(1, 9) if back else draw.randint(0, 9)
        customer = draw.choice(["7", "7.0", "x", "x.0", None])
        rows.append((f"i{i:03}", customer, draw.choice("ab"), datetime(2025, 1, 1) + timedelta(hours=draw.randrange(60)), units, i / 4, back))
    expected, stock = [], {}
    for invoice, customer, sku, _, units, price, back in sorted(rows, key=lambda r: (r[3], bool(r[6]), r[0])):
        queue = stock.setdefault(("7" if customer == "7.0" else customer, sku), [])
        if customer is None:
            continue
        if not back:
            queue.append([invoice, units, price])
            continue
        need = -units
        for purchase in queue:
            taken = min(need, purchase[1])
            if taken:
                expected.append((invoice, purchase[0], taken, purchase[2]))
            need, purchase[1] = need - taken, purchase[1] - taken
        if need:
            expected.append((invoice, None, need, None))
    df = spark.createDataFrame(rows, "invoice_id string, customer_id string, product_sku string, invoice_ts timestamp, quantity int, unit_price float, is_returned boolean")
    found = returns.settle_returns(df)
    assert_same_rows(spark_rows(found), (["return_id", "purchase_id", "units", "purchase_price"], expected))
    assert any(r[1] is None for r in expected) and returns.settle_returns(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_settled_returns_against_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(spark_rows(corrections.job_settle_returns(spark, path)), duck_rows(path, returns.SETTLED_RETURNS_SQL))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filled_labels_against_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    filled = corrections.job_fill_missing(spark, path)
    assert_same_rows(spark_rows(filled), duck_rows(path, filling.FILLED_LABELS_SQL))
    assert filled.where("size(filled) > 0").count() > 0
    again = work_dir(spark, "again")
    overwrite_parquet(filled, again)
    corrections.fill_missing_job(spark, again)
    assert spark.read.parquet(again).where("size(filled) > 0").count() == 0
