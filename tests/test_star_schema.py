"""Keys of the star schema over several runs, and restated sales against SQL."""

import datetime as dt
import os

import pytest

from salesflow.plans import backfill, star_schema
from salesflow.plans.inputs import clean_rows, raw_rows
from tests.frames import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_invoice_finds_its_customer_and_product(spark, data_root, folder, monkeypatch):
    roots = []
    monkeypatch.setattr(star_schema, "work_dir", lambda *a, make=star_schema.work_dir: roots.append(make(*a)) or roots[-1])
    path = os.path.join(data_root, folder)
    invoices = star_schema.job_star_schema(spark, path)
    facts = ["invoice_id", "invoice_ts", "quantity", "invoice_total"]
    for table, (key, name, _) in star_schema.DIMENSIONS.items():
        rows = spark.read.parquet(f"{roots[0]}/{table}")
        assert rows.count() == rows.select(key).distinct().count() == rows.select(name).distinct().count()
        invoices, facts = invoices.join(rows.select(key, name), key), [*facts, name]
    assert_same_rows(spark_rows(invoices.select(*facts)), spark_rows(clean_rows(spark, path).select(*facts)))


def test_keys_stay_when_ids_come_and_go(spark, scratch, monkeypatch):
    monkeypatch.setattr(star_schema, "SERIES", 4)
    ids = lambda *numbers: spark.createDataFrame([(f"c{i}",) for i in numbers] * 2 + [(None,)], "customer_id string")
    keys = lambda frame: {r[0]: r[1] for r in frame.collect()}
    first = keys(star_schema.assign_keys(ids(*range(20)), f"{scratch}/keys", "customer_key"))
    second = keys(star_schema.assign_keys(ids(*range(10, 50)), f"{scratch}/keys", "customer_key"))
    third = keys(star_schema.assign_keys(ids(3), f"{scratch}/keys", "customer_key"))
    assert len(first) == 20 and len(second) == 50 == len(set(second.values())) and 0 not in second.values()
    assert first.items() <= second.items() and third == second


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restated_sales_against_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    dates = [str(date) for date in backfill.quarter_starts(raw_rows(spark, path))]
    found = backfill.sales_restatements(spark, path).cache()
    expected = [row for pair in zip(dates, dates[1:]) for row in duck_rows(path, backfill.restatements_sql(*pair))[1]]
    assert_same_rows(spark_rows(found), (found.columns, expected))
    assert {r[0] for r in found.select("reason").distinct().collect()} >= {"landed", "repeated"}


def test_reasons_of_restated_sales(spark):
    # Made-up invoices: "a" is in every report, "b" falls due later, "c" lands later and "d" is repeated at last.
    one, two, three = dates = [dt.date(2025, month, 1) for month in (1, 4, 7)]
    sold, totals = dt.datetime(2024, 12, 5), {"a": 1.0, "b": 2.0, "c": 4.0, "d": None}
    reports = {one: "ad", two: "abd", three: "abc"}
    clean = spark.createDataFrame([(date, i, sold, totals[i]) for date, ids in reports.items() for i in ids], "run_date date, invoice_id string, invoice_ts timestamp, invoice_total double")
    landed = spark.createDataFrame([(i, dt.datetime(2025, 5, 1) if i == "c" else sold) for i in "abcdd"], "invoice_id string, landed_at timestamp")
    found = {tuple(r) for r in backfill.restatements(clean, landed, dates).collect()}
    assert found == {(two, 2024, 12, "due", 1, 2.0), (three, 2024, 12, "landed", 1, 4.0), (three, 2024, 12, "repeated", 1, 0.0)}
