"""The jobs run end to end on a table folder, reporting what they wrote.

Each function runs a job over the folder's landed invoice table in a fresh
work folder under the session's checkpoint folder and returns the written
output read back (or one row count per written dataset), so that a run can
be inspected like any other report.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesflow.plans import jobs
from salesflow.plans.inputs import raw_rows, report_as_of
from salesflow.session import work_dir
from salesflow.sinks.tables import create_table_like


def _counts(spark: SparkSession, pairs, name_col: str) -> DataFrame:
    schema = T.StructType([T.StructField(name_col, T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame([(k, int(v)) for k, v in pairs], schema)


def _fresh_database(spark: SparkSession, layout: jobs.Layout) -> str:
    database = f"salesflow_{uuid.uuid4().hex[:12]}"
    jobs.ensure_database(spark, database, f"{layout.root}/warehouse")
    return database


def _standardized(spark: SparkSession, tables_dir: str, layout: jobs.Layout) -> None:
    jobs.standardize_job(spark, raw_rows(spark, tables_dir), layout.standardized)


def _validated(spark: SparkSession, tables_dir: str, layout: jobs.Layout) -> dict[str, int]:
    _standardized(spark, tables_dir, layout)
    return jobs.validate_job(spark, layout.standardized, layout.clean, layout.quarantine, report_as_of(spark))


def job_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize the landed rows and return the written table."""
    layout = jobs.Layout(work_dir(spark, "job_standardize"))
    _standardized(spark, tables_dir, layout)
    return spark.read.parquet(layout.standardized)


def job_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize and validate; return the written clean table."""
    layout = jobs.Layout(work_dir(spark, "job_validate"))
    _validated(spark, tables_dir, layout)
    return spark.read.parquet(layout.clean)


def job_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize, validate and aggregate; rows written per summary table."""
    layout = jobs.Layout(work_dir(spark, "job_aggregate"))
    _validated(spark, tables_dir, layout)
    counts = jobs.aggregate_job(spark, layout.clean, layout.gold("").rstrip("/"))
    return _counts(spark, counts.items(), "table_name")


def job_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the pipeline into fresh warehouse tables; rows per target table."""
    layout = jobs.Layout(work_dir(spark, "job_publish"))
    _validated(spark, tables_dir, layout)
    gold_root = layout.gold("").rstrip("/")
    jobs.aggregate_job(spark, layout.clean, gold_root)
    counts = jobs.publish_job(spark, layout.clean, gold_root, _fresh_database(spark, layout))
    return _counts(spark, counts.items(), "target_table")


def job_publish_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load clean rows and summaries into the schemas that the warehouse mapping names."""
    layout = jobs.Layout(work_dir(spark, "job_publish_warehouse"))
    _validated(spark, tables_dir, layout)
    gold_root = layout.gold("").rstrip("/")
    jobs.aggregate_job(spark, layout.clean, gold_root)
    for name, df in jobs.warehouse_sources(spark, layout.clean, gold_root).items():
        table = jobs.WAREHOUSE_TABLES[name]
        jobs.ensure_database(spark, table.split(".")[0], f"{layout.root}/{table.split('.')[0]}")
        create_table_like(spark, table, df.schema)
    counts = jobs.publish_warehouse_job(spark, layout.clean, gold_root, {})
    rows = [(name, *jobs.WAREHOUSE_TABLES[name].split("."), n) for name, n in counts.items()]
    return spark.createDataFrame(rows, "dataset string, target_schema string, target_table string, row_count long")


def job_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled entry point: all four stages; rows per written dataset."""
    layout = jobs.Layout(work_dir(spark, "job_daily_run"))
    pairs = jobs.daily_run(
        spark, raw_rows(spark, tables_dir), layout, _fresh_database(spark, layout), report_as_of(spark)
    )
    return _counts(spark, pairs, "dataset")
