"""Jobs that correct stored invoice tables.

Each job finds its rows, stages them, and then changes the stored table; a
stopped job is simply run again, and a repeated run changes nothing more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators import corrections, filling, quality, returns, versions
from salesflow.plans import jobs
from salesflow.plans.inputs import PUBLISHED_TABLE, clean_rows, raw_rows, report_as_of, standardized_rows
from salesflow.schema import LANDING_COLUMNS, STANDARD_COLUMNS
from salesflow.session import stage, work_dir
from salesflow.sinks.files import overwrite_parquet, upsert_parquet
from salesflow.sources.tables import read_table


def conform_job(spark: SparkSession, raw: DataFrame, out_path: str) -> int:
    """Write the standardized table with one spelling per label; returns rows written."""
    spellings = stage(corrections.respellings(raw), "respellings")
    return jobs.standardize_job(spark, corrections.conform_labels(raw, spellings), out_path)


def recover_duplicates_job(spark: SparkSession, standardized: DataFrame, clean_path: str, as_of: str) -> DataFrame:
    """Add invoices that were rejected as duplicates alone to the clean table; returns them.

    ``standardized`` carries ``landed_at``. Invoices that the clean table
    already has are not added again.
    """
    recovered = stage(corrections.recoverable_duplicates(standardized, as_of), "recovered")
    present = spark.read.parquet(clean_path).select("invoice_id")
    stage(recovered.join(present, "invoice_id", "left_anti").select(*STANDARD_COLUMNS), "added").write.mode("append").parquet(clean_path)
    return recovered


def withdraw_job(spark: SparkSession, rejected: DataFrame, published_path: str) -> DataFrame:
    """Remove rejected invoices from the published table; returns them with their reasons.

    The table is partitioned by ``invoice_month``; only months that lose
    invoices are rewritten.
    """
    withdrawn = stage(corrections.published_rejects(spark.read.parquet(published_path), rejected), "withdrawn")

    def without(gone: DataFrame, stored: DataFrame) -> DataFrame:
        return stored.join(gone.select("invoice_id"), "invoice_id", "left_anti")

    if not withdrawn.isEmpty():
        upsert_parquet(spark, withdrawn, published_path, without, partition_col="invoice_month")
    return withdrawn.select("invoice_id", "reasons", "invoice_ts", "invoice_total")


def fill_missing_job(spark: SparkSession, standardized_path: str) -> None:
    """Replace the standardized table by one whose missing labels are filled where other rows tell them.

    The rows are staged first. A run that stops while it replaces the table
    leaves it incomplete; standardize again, then fill.
    """
    overwrite_parquet(stage(filling.fill_missing(spark.read.parquet(standardized_path)), "filled"), standardized_path)


def job_fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize, fill missing categories, descriptions and countries; return the written table."""
    out = work_dir(spark, "job_fill_missing")
    jobs.standardize_job(spark, raw_rows(spark, tables_dir), out)
    fill_missing_job(spark, out)
    return spark.read.parquet(out)


def job_settle_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchases that returned units came from, and what was paid for them."""
    return returns.settle_returns(clean_rows(spark, tables_dir, exempt_returned_quantity=True))


def job_conform_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize with one spelling per label and customer number; return the written table."""
    out = work_dir(spark, "job_conform_labels")
    conform_job(spark, raw_rows(spark, tables_dir), out)
    return spark.read.parquet(out)


def job_recover_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, then add invoices that merely landed twice to the clean table; return those."""
    layout, as_of = jobs.Layout(work_dir(spark, "job_recover_duplicates")), report_as_of(spark)
    jobs.standardize_job(spark, raw_rows(spark, tables_dir), layout.standardized, keep=LANDING_COLUMNS)
    jobs.validate_job(spark, layout.standardized, layout.clean, layout.quarantine, as_of)
    return recover_duplicates_job(spark, spark.read.parquet(layout.standardized), layout.clean, as_of)


def job_withdraw_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take invoices that validation rejects out of a copy of the published table; return those."""
    target = work_dir(spark, "invoice_published")
    overwrite_parquet(versions.with_invoice_month(read_table(spark, tables_dir, PUBLISHED_TABLE)), target, partition_by=["invoice_month"])
    flagged = quality.flag_rows(standardized_rows(spark, tables_dir), report_as_of(spark))
    return withdraw_job(spark, quality.rejected_keys(quality.key_stats(flagged)), target)
