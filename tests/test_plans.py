"""Physical plan shape: pruned scans, no Python in the hot path, one scan for gold."""

import os

from salesflow.operators import quality, summaries
from salesflow.operators.standardize import standardize
from salesflow.plans import reports
from salesflow.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_has_no_python_and_pushes_filters(spark, sf_mid):
    plan = _plan(reports.sales_by_category(spark, sf_mid))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "IsNotNull(InvoiceNo)" in plan


def test_scan_reads_only_needed_columns(spark, sf_mid):
    plan = _plan(reports.sales_by_category(spark, sf_mid))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("Description" not in s and "Country" not in s for s in read_schemas)


def test_no_round_robin_when_input_has_many_splits(spark, sf_mid, scratch):
    many = os.path.join(scratch, "many")
    read_table(spark, sf_mid, "invoice_raw").repartition(16).write.parquet(many)
    clean = quality.validate(standardize(spark.read.parquet(many)), "2026-01-01 00:00:00")
    assert "RoundRobinPartitioning" not in _plan(summaries.sales_by_category(clean))


def test_gold_summaries_scan_clean_table_once(spark, sf_mid, scratch):
    path = os.path.join(scratch, "clean")
    quality.validate(standardize(read_table(spark, sf_mid, "invoice_raw")), "2026-01-01 00:00:00").write.parquet(path)
    plan = _plan(summaries.gold_summaries(spark.read.parquet(path)))
    assert plan.count("FileScan parquet") == 1 and "Expand" in plan
