"""Incremental standardize: append only newly landed files, exactly once.

Each run is one ingest with a sequence number. It has two phases:

1. *stage*: standardize the rows of files not yet recorded in the ingest
   log and write them to ``<table>/ingest_id=<n>``, replacing anything a
   stopped attempt with the same number left there;
2. *commit*: write the names of those files to ``<log>/ingest_id=<n>``.

The log is the commit point. Readers take only committed ingests, and the
next run's number is one more than the last committed one, so a run stopped
anywhere is simply run again: a staged but uncommitted ingest is rewritten,
and a committed one is never repeated. Repeated rows inside the feed are
kept; only whole files are deduplicated, by name.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.standardize import standardize
from salesflow.schema import LANDING_COLUMNS
from salesflow.sinks.files import overwrite_parquet


def _log(spark: SparkSession, log_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(log_path)
    except AnalysisException:  # no ingest committed yet
        return None


def committed_ingests(spark: SparkSession, log_path: str) -> list[int]:
    """Committed ingest numbers (one per run, so the list stays short)."""
    log = _log(spark, log_path)
    if log is None:
        return []
    return sorted(r["ingest_id"] for r in log.select("ingest_id").distinct().collect())


def pending_rows(spark: SparkSession, landed: DataFrame, log_path: str) -> DataFrame:
    """Landed rows of files not yet recorded in the log."""
    log = _log(spark, log_path)
    if log is None:
        return landed
    return landed.join(log.select("source_file").distinct(), "source_file", "left_anti")


def stage(spark: SparkSession, landed: DataFrame, table_path: str, log_path: str) -> tuple[int, DataFrame]:
    """Write the pending rows as the next ingest; returns (number, its files)."""
    done = committed_ingests(spark, log_path)
    ingest_id = (done[-1] + 1) if done else 1
    pending = pending_rows(spark, landed, log_path)
    overwrite_parquet(standardize(pending, keep=LANDING_COLUMNS), f"{table_path}/ingest_id={ingest_id}")
    return ingest_id, pending.select("source_file").distinct()


def commit(ingest_id: int, files: DataFrame, log_path: str) -> None:
    """Record the staged ingest's files; this makes the ingest visible.

    The names go to one file, which appears whole or not at all.
    """
    overwrite_parquet(files.coalesce(1), f"{log_path}/ingest_id={ingest_id}")


def ingest_new_files(spark: SparkSession, landed: DataFrame, table_path: str, log_path: str) -> int:
    """Stage and commit newly landed files; returns the ingest number."""
    ingest_id, files = stage(spark, landed, table_path, log_path)
    commit(ingest_id, files, log_path)
    return ingest_id


def read_ingested(spark: SparkSession, table_path: str, log_path: str) -> DataFrame:
    """The appended table: rows of committed ingests only."""
    done = committed_ingests(spark, log_path)
    table = spark.read.parquet(table_path)
    return table.where(F.col("ingest_id").isin(done)).drop("ingest_id")
