"""Keep the clean table and the summaries current as files land.

A run reads new files in full, and of earlier rows only invoice number and
month. New rows can add an invoice, and can also withdraw one by repeating its
number. Both change certain months only, so the clean table is stored by month
and just those months are written again. Summaries are kept in parts, one for
each month, from which the published tables are added up: a sum that held a
withdrawn value is thus computed anew, not corrected by subtraction.

A run commits by recording its files in the log, as its last step. All other
steps follow from the landed rows alone and replace what they wrote before, so
a stopped run is simply run again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.calendar import utc_instant
from salesflow.operators import quality, summaries
from salesflow.operators.standardize import standardize
from salesflow.operators.versions import with_invoice_month
from salesflow.plans import incremental
from salesflow.schema import STANDARD_COLUMNS
from salesflow.session import stage
from salesflow.sinks.files import overwrite_parquet, replace_partitions

MONTH = "invoice_month"


@dataclass(frozen=True)
class CurrentTables:
    """Where the refreshed datasets live, under one root folder."""

    root: str

    @property
    def standardized(self) -> str:
        return f"{self.root}/standardized"

    @property
    def log(self) -> str:
        return f"{self.root}/refreshes"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def parts(self) -> str:
        return f"{self.root}/summary_parts"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"


def _last_clock(spark: SparkSession, tables: CurrentTables) -> str | None:
    if not incremental.committed_ingests(spark, tables.log):
        return None
    return spark.read.parquet(tables.log).agg(F.max("as_of")).first()[0]


def refresh_job(spark: SparkSession, landed: DataFrame, tables: CurrentTables, as_of: str) -> list[str]:
    """Bring the tables up to date with ``landed``; returns the months that changed.

    ``as_of`` is a UTC time as text, ``YYYY-MM-DD HH:MM:SS``, and must not lie
    before that of an earlier run. Invoices dated after an earlier run's clock
    are added once they are due. Without new files or due invoices nothing is
    written.
    """
    done, before = incremental.committed_ingests(spark, tables.log), _last_clock(spark, tables)
    if before and as_of < before:
        raise ValueError(f"the tables are as of {before} already, which is later than {as_of}")
    pending = incremental.pending_rows(spark, landed, tables.log)
    if before == as_of and pending.isEmpty():
        return []
    run = done[-1] + 1 if done else 1
    overwrite_parquet(with_invoice_month(standardize(pending)), f"{tables.standardized}/ingest_id={run}")
    seen = spark.read.parquet(tables.standardized).where(F.col("ingest_id").isin([*done, run]))
    changed = F.col("ingest_id") == run
    if before:
        changed |= (F.col("invoice_ts") > utc_instant(before)) & (F.col("invoice_ts") <= utc_instant(as_of))
    arrived = seen.where(changed & F.col("invoice_id").isNotNull())

    keys = arrived.select("invoice_id").distinct()
    places = stage(seen.select("invoice_id", MONTH).join(keys, "invoice_id", "left_semi").groupBy("invoice_id", MONTH).count(), "changed-invoices")
    added = quality.clean_rows(quality.flag_rows(arrived, as_of), places.groupBy("invoice_id").agg(F.sum("count").alias("rows")))
    months = sorted(r[0] for r in places.select(MONTH).distinct().collect())  # bounded by the calendar
    if months or not done:
        _replace_months(spark, added.select(*STANDARD_COLUMNS, MONTH), places, tables, months or ["none"], first=not done)
        _write_summaries(spark, tables)
    files = pending.select("source_file").distinct().unionByName(spark.createDataFrame([(None,)], "source_file string"))
    incremental.commit(run, files.withColumn("as_of", F.lit(as_of)), tables.log)
    return months


def _replace_months(spark: SparkSession, added: DataFrame, changed: DataFrame, tables: CurrentTables, months: list[str], first: bool) -> None:
    """Write the clean rows and the summary parts of some months anew."""
    rows = added
    if not first:
        stored = spark.read.parquet(tables.clean).where(F.col(MONTH).isin(months))
        rows = stored.join(changed.select("invoice_id").distinct(), "invoice_id", "left_anti").select(*added.columns).unionByName(added)
    rows = stage(rows, "clean-months")
    replace_partitions(rows, tables.clean, MONTH, months)
    replace_partitions(stage(summaries.gold_summaries(rows, [MONTH]), "summary-parts"), tables.parts, MONTH, months)


def _write_summaries(spark: SparkSession, tables: CurrentTables) -> None:
    """Add the parts of all months up to the five published tables."""
    whole = summaries.combine_summaries(spark.read.parquet(tables.parts)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, table in summaries.split_gold(whole).items():
            overwrite_parquet(table, tables.gold(name))
    finally:
        whole.unpersist()


def current_summaries(spark: SparkSession, tables: CurrentTables) -> dict[str, DataFrame]:
    """The five summary tables as last refreshed."""
    return {name: spark.read.parquet(tables.gold(name)) for name in summaries.GOLD_TABLES}
