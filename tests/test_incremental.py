"""Incremental ingest adds every landed file exactly once across runs and stops."""

import os

from pyspark.sql import functions as F

from salesflow.plans import incremental
from tests.fixtures import golden_raw


def test_runs_and_restarts_add_each_row_once(spark, scratch):
    raw = golden_raw(spark)
    table, log = os.path.join(scratch, "t"), os.path.join(scratch, "log")
    first = raw.where(F.col("source_file") == "invoices_20240601_s00.csv")
    assert incremental.ingest_new_files(spark, first, table, log) == 1
    incremental.stage(spark, raw, table, log)  # stopped before commit
    assert incremental.read_ingested(spark, table, log).count() == first.count()
    assert incremental.ingest_new_files(spark, raw, table, log) == 2
    assert incremental.ingest_new_files(spark, raw, table, log) == 3  # nothing new
    out = incremental.read_ingested(spark, table, log)
    assert out.count() == raw.count() == 20
    assert out.groupBy("source_file").count().count() == 3
