"""Corrections of stored invoices, over the landed tables and a few hand-made rows."""

import os

import pytest

from salesflow.operators import corrections
from salesflow.operators.profiling import label_variants
from salesflow.operators.standardize import standardize
from salesflow.plans import corrections as jobs
from salesflow.plans.inputs import raw_rows, standardized_rows
from salesflow.schema import FEED_COLUMNS, STANDARD_COLUMNS
from salesflow.session import work_dir
from salesflow.sinks.files import overwrite_parquet
from tests.frames import assert_same_rows, duck_rows, spark_rows

AS_OF = "2026-01-01 00:00:00"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.job_recover_duplicates, corrections.RECOVERED_DUPLICATES_SQL),
    (jobs.job_withdraw_rejected, corrections.WITHDRAWN_INVOICES_SQL),
])
def test_against_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(spark_rows(job(spark, tables)), duck_rows(tables, sql))


def test_recovered_invoices_are_added_once(spark, sf_small):
    std, clean = standardized_rows(spark, sf_small, landing=True), work_dir(spark, "clean")
    overwrite_parquet(std.select(*STANDARD_COLUMNS).limit(0), clean)
    found = jobs.recover_duplicates_job(spark, std, clean, AS_OF).count()
    jobs.recover_duplicates_job(spark, std, clean, AS_OF)
    assert spark.read.parquet(clean).count() == found > 0


def test_withdrawal_leaves_all_other_rows(spark):
    rows = [("a", "2025-01", 1), ("b", "2025-01", 2), ("c", "2025-02", 3), (None, "none", 4)]
    target = work_dir(spark, "published")
    table = spark.createDataFrame(rows, "invoice_id string, invoice_month string, invoice_total int").selectExpr("*", "timestamp'2025-01-01' invoice_ts")
    overwrite_parquet(table, target, partition_by=["invoice_month"])
    rejected = spark.createDataFrame([("a", ["x"]), ("c", ["y"]), (None, ["z"])], "invoice_id string, reasons array<string>")
    assert {r.invoice_id for r in jobs.withdraw_job(spark, rejected, target).collect()} == {"a", "c"}
    spark.catalog.refreshByPath(target)
    assert {r.invoice_id for r in spark.read.parquet(target).collect()} == {"b", None}
    assert jobs.withdraw_job(spark, rejected, target).count() == 0


def test_labels_take_their_most_frequent_spelling(spark, sf_small):
    rows = [("Toys", "Returned", "12.0"), ("Toys", " returned", "12"), (" toys", "NOT RETURNED ", "x.0"), ("b", "?", None), ("B", None, "1.00"), (None, "", "")]
    made = [dict.fromkeys(FEED_COLUMNS) | {"InvoiceNo": str(i), "Category": c, "ReturnStatus": s, "CustomerID": n} for i, (c, s, n) in enumerate(rows)]
    raw = spark.createDataFrame(made, ", ".join(f"{c} string" for c in FEED_COLUMNS))
    found = standardize(corrections.conform_labels(raw, corrections.respellings(raw))).orderBy("invoice_id").collect()
    assert [r.category for r in found] == ["Toys", "Toys", "Toys", "B", "B", None]
    assert [r.is_returned for r in found] == [True, True, False, None, None, None]
    assert [r.customer_id for r in found] == ["12", "12", "x.0", None, "1.00", ""]

    landed = raw_rows(spark, sf_small)
    conformed = corrections.conform_labels(landed, corrections.respellings(landed))
    assert conformed.count() == landed.count()
    assert label_variants(conformed, corrections.LABEL_COLUMNS).isEmpty()
