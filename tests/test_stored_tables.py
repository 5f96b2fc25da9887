"""Jobs that keep stored invoice tables current, replay past dates and erase customers."""

import os

import pytest
from pyspark.sql import functions as F

from salesflow.operators import summaries
from salesflow.plans import backfill, erasure, incremental, jobs, refresh
from salesflow.plans.inputs import raw_rows
from salesflow.session import work_dir
from salesflow.sinks.files import overwrite_parquet, rule_path
from tests.frames import assert_same_rows, duck_rows, spark_rows

AS_OF = "2026-01-01 00:00:00"
MEASURES = summaries.SUMMARY_MEASURES_SQL


def measures(spark, tables):
    return spark_rows(summaries.summary_measures(refresh.current_summaries(spark, tables)))


def only_first_call(function):
    """The function, which stops the run instead when it is called again."""
    calls = []

    def call(*args):
        calls.append(args)
        if len(calls) > 1:
            raise RuntimeError("stopped here")
        return function(*args)

    return call


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_tables_equal_those_of_one_run(spark, data_root, folder, monkeypatch):
    path = os.path.join(data_root, folder)
    raw, tables = raw_rows(spark, path), refresh.CurrentTables(work_dir(spark, "refresh"))
    first = raw.where(F.col("landed_at") <= raw.agg(F.percentile_approx("landed_at", 0.7)).scalar())
    refresh.refresh_job(spark, first, tables, "2025-03-01 00:00:00")  # later runs find more invoices due
    for step in ("replace_partitions", "overwrite_parquet"):  # with the clean table alone, then with no summary table written
        with monkeypatch.context() as patch:
            patch.setattr(refresh, step, only_first_call(getattr(refresh, step)))
            with pytest.raises(RuntimeError):
                refresh.refresh_job(spark, raw, tables, AS_OF)
    assert refresh.refresh_job(spark, raw, tables, AS_OF)
    assert_same_rows(measures(spark, tables), duck_rows(path, MEASURES))
    clean = spark.read.parquet(tables.clean)
    assert clean.count() == clean.select("invoice_id").distinct().count() > 0

    runs = incremental.committed_ingests(spark, tables.log)
    assert refresh.refresh_job(spark, raw, tables, AS_OF) == [] and incremental.committed_ingests(spark, tables.log) == runs
    with pytest.raises(ValueError):
        refresh.refresh_job(spark, raw, tables, "2025-12-31 00:00:00")


def test_refresh_of_an_empty_feed(spark, sf_small):
    tables = refresh.CurrentTables(work_dir(spark, "refresh"))
    raw = raw_rows(spark, sf_small)
    refresh.refresh_job(spark, raw.limit(0), tables, AS_OF)
    assert measures(spark, tables)[1] == []
    refresh.refresh_job(spark, raw, tables, AS_OF)
    assert_same_rows(measures(spark, tables), duck_rows(sf_small, MEASURES))


def test_replayed_dates_report_what_was_known_then(spark, data_root):
    path = os.path.join(data_root, "odd")
    layout, raw = jobs.Layout(work_dir(spark, "backfill")), raw_rows(spark, path)
    late, early = (backfill.quarter_starts(raw)[i] for i in (7, 3))
    counts = backfill.backfill_job(spark, raw, layout, [late, early])
    before = spark_rows(backfill.read_dated_summary(spark, layout, "sales_by_month").where(F.col("run_date") == late))
    assert backfill.backfill_job(spark, raw, layout, [early]) == {early: counts[early]}
    found = backfill.read_dated_summary(spark, layout, "sales_by_month")
    assert_same_rows(spark_rows(found.where(F.col("run_date") == late)), before)
    for date in (late, early):
        mine = found.where(F.col("run_date") == date).drop("run_date")
        assert_same_rows(spark_rows(mine), duck_rows(path, backfill.sales_by_month_sql(str(date))))
        assert spark.read.parquet(rule_path(layout.quarantine, str(date), "future_date")).count() == counts[date]["future_date"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erased_rows_against_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(spark_rows(erasure.job_erase_customers(spark, path)), duck_rows(path, erasure.ERASED_CUSTOMERS_SQL))


def test_a_stopped_erasure_goes_on(spark, scratch, monkeypatch):
    # Made-up customers; "7" and "7.0" are the same one.
    rows = [("a", "7", 1), ("b", "7.0", 2), ("c", "70", 3), ("d", None, 4), ("e", "x.0", 5)]
    one, two = f"{scratch}/one", f"{scratch}/two"
    for path in (one, two):
        overwrite_parquet(spark.createDataFrame(rows, "invoice_id string, customer_id string, n int"), path)
    asked = spark.createDataFrame([("7.0",), ("7",)], "customer_id string")
    write = overwrite_parquet

    def stop_half_way(df, path, *rest):
        if path == two:
            write(df.limit(0), path)  # what is left when the replacement itself breaks off
            raise RuntimeError("stopped here")
        return write(df, path, *rest)

    run = lambda: erasure.erase_job(spark, {"one": one, "two": two}, asked, f"{scratch}/journal", one, f"{scratch}/gold")
    monkeypatch.setattr(jobs, "aggregate_job", lambda *_: {})
    with monkeypatch.context() as patch:
        patch.setattr(erasure, "overwrite_parquet", stop_half_way)
        with pytest.raises(RuntimeError):
            run()
    assert sorted(tuple(r) for r in run().collect()) == [("one", 5, 2), ("two", 5, 2)]
    for path in (one, two):
        assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(i, None if i in "ab" else c, n) for i, c, n in rows]
    again = erasure.erase_job(spark, {"one": one}, asked, f"{scratch}/second", one, f"{scratch}/gold")
    assert again.first().erased_rows == 0
