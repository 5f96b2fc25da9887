"""The pipeline's jobs: standardize, validate, aggregate and publish.

Each job reads its input dataset, runs its operators and writes its outputs,
replacing what a previous run wrote; jobs are linked only by paths, so each
can run (and be rerun) alone. ``daily_run`` chains the four for one run
date. Every job returns the row counts of what it wrote, read back from the
written data (Parquet row counts come from file footers, so this is cheap).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from salesflow.operators import quality, summaries
from salesflow.operators.standardize import standardize
from salesflow.schema import STANDARD_COLUMNS, STANDARD_SCHEMA
from salesflow.sinks.files import overwrite_parquet, write_quarantine
from salesflow.sinks.tables import Connection, publish_tables, replace_warehouse_rows

GOLD_NAMES = list(summaries.GOLD_TABLES)
CLEAN_TARGET = "invoices"
WAREHOUSE_TABLES = {"clean": "sales.invoices"} | {f"gold.{name}": f"insights.{name}" for name in GOLD_NAMES}


@dataclass(frozen=True)
class Layout:
    """Where the pipeline's datasets live, under one root folder."""

    root: str

    @property
    def standardized(self) -> str:
        return f"{self.root}/silver/standardized"

    @property
    def clean(self) -> str:
        return f"{self.root}/silver/clean"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"


def run_date_of(as_of: str) -> str:
    """The calendar date of an ``as_of`` text, used as the default run date."""
    return dt.datetime.fromisoformat(as_of.replace("Z", "")).date().isoformat()


def standardize_job(spark: SparkSession, raw: DataFrame, out_path: str, keep: Sequence[str] = ()) -> int:
    """Write the standardized rows of ``raw`` to ``out_path``; returns rows written."""
    overwrite_parquet(standardize(raw, keep=keep), out_path)
    return spark.read.parquet(out_path).count()


def validate_job(
    spark: SparkSession,
    standardized_path: str,
    clean_path: str,
    quarantine_root: str,
    as_of: str,
    run_date: str | None = None,
    rules: Sequence[quality.Rule] | None = None,
) -> dict[str, int]:
    """Quarantine each rule's hits under the run date, then write the clean table.

    Three passes over the standardized table, none cached: a map-only pass
    writes the row-rule violations partitioned by rule; a narrow per-key
    aggregate gives the duplicate keys; the clean table is the surviving
    rows without those of repeated keys. Returns rows per output:
    ``clean`` and each rule name.
    """
    standardized = spark.read.parquet(standardized_path)
    return validate_rows(spark, standardized, clean_path, quarantine_root, as_of, run_date, rules)


def validate_rows(
    spark: SparkSession,
    standardized: DataFrame,
    clean_path: str,
    quarantine_root: str,
    as_of: str,
    run_date: str | None = None,
    rules: Sequence[quality.Rule] | None = None,
) -> dict[str, int]:
    """``validate_job`` over any standardized rows; they are read three times."""
    rules = list(rules) if rules is not None else quality.invoice_rules()
    run_date = run_date or run_date_of(as_of)
    flagged = quality.flag_rows(standardized.select(*STANDARD_COLUMNS), as_of, rules)
    stats = quality.key_stats(flagged, rules)
    clean = quality.clean_rows(flagged, stats)
    return store_validated(spark, flagged, quality.duplicate_keys(stats), clean, clean_path, quarantine_root, run_date, rules)


def store_validated(
    spark: SparkSession,
    flagged: DataFrame,
    repeated: DataFrame,
    clean: DataFrame,
    clean_path: str,
    quarantine_root: str,
    run_date: str,
    rules: Sequence[quality.Rule],
) -> dict[str, int]:
    """Write the quarantine sets, of which ``repeated`` is the one of repeated keys, then the clean table."""
    row_hits = quality.violations(flagged, quality.row_rules(rules))
    key_sets = {r.name: repeated for r in rules if r.key_level}
    counts = write_quarantine(
        spark, row_hits, key_sets, quarantine_root, run_date, [r.name for r in rules], STANDARD_SCHEMA
    )
    overwrite_parquet(clean.select(*STANDARD_COLUMNS), clean_path)
    return {"clean": spark.read.parquet(clean_path).count(), **counts}


def aggregate_job(spark: SparkSession, clean_path: str, gold_root: str) -> dict[str, int]:
    """Write the five summary tables from one scan of the clean table.

    The GROUPING SETS aggregate is persisted (its size is the number of
    groups, not rows); one small job counts the groups of every table from
    it, which also fills the cache, and each table is then written from the
    cache. The cache is released at the end. Returns rows per table.
    """
    grouped = summaries.gold_summaries(spark.read.parquet(clean_path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_gid = {r["gid"]: r["count"] for r in grouped.groupBy("gid").count().collect()}
        counts = {}
        for name, df in summaries.split_gold(grouped).items():
            overwrite_parquet(df, f"{gold_root.rstrip('/')}/{name}")
            counts[name] = per_gid.get(summaries.gold_gid(name), 0)
        return counts
    finally:
        grouped.unpersist()


def publish_job(spark: SparkSession, clean_path: str, gold_root: str, database: str) -> dict[str, int]:
    """Replace the rows of the six warehouse tables of ``database``."""
    sources = {CLEAN_TARGET: spark.read.parquet(clean_path)}
    for name in GOLD_NAMES:
        sources[name] = spark.read.parquet(f"{gold_root.rstrip('/')}/{name}")
    return publish_tables(spark, sources, database)


def warehouse_sources(spark: SparkSession, clean_path: str, gold_root: str) -> dict[str, DataFrame]:
    """The datasets that a warehouse takes, by name."""
    gold = {f"gold.{name}": spark.read.parquet(f"{gold_root.rstrip('/')}/{name}") for name in GOLD_NAMES}
    return {"clean": spark.read.parquet(clean_path), **gold}


def publish_warehouse_job(
    spark: SparkSession, clean_path: str, gold_root: str, targets: dict[str, str], connection: Connection | None = None
) -> dict[str, int]:
    """Load the clean table and the summaries into existing warehouse tables.

    ``targets`` overrides the schema and table of datasets in
    ``WAREHOUSE_TABLES``. Returns rows per dataset.
    """
    return replace_warehouse_rows(spark, warehouse_sources(spark, clean_path, gold_root), WAREHOUSE_TABLES | targets, connection)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")


def daily_run(
    spark: SparkSession,
    raw: DataFrame,
    layout: Layout,
    database: str,
    as_of: str,
    run_date: str | None = None,
) -> list[tuple[str, int]]:
    """Standardize, validate, aggregate and publish for one run date.

    Stages run in order, each reading the previous one's output; the first
    failure stops the run (its exception propagates). Returns
    (dataset, rows) for every dataset written.
    """
    run_date = run_date or run_date_of(as_of)
    out: list[tuple[str, int]] = []
    out.append(("standardized", standardize_job(spark, raw, layout.standardized)))
    validated = validate_job(spark, layout.standardized, layout.clean, layout.quarantine, as_of, run_date)
    out.append(("clean", validated.pop("clean")))
    out += [(f"quarantine.{rule}", n) for rule, n in validated.items()]
    gold_root = layout.gold("").rstrip("/")
    out += [(f"gold.{name}", n) for name, n in aggregate_job(spark, layout.clean, gold_root).items()]
    out += [(f"warehouse.{name}", n) for name, n in publish_job(spark, layout.clean, gold_root, database).items()]
    return out


def _job_sql():
    from salesflow.operators.quality import JOB_VALIDATE_SQL, RULE_HIT_COUNTS_SQL
    from salesflow.operators.standardize import JOB_STANDARDIZE_SQL
    from salesflow.operators.summaries import JOB_AGGREGATE_SQL

    quarantine = f"SELECT rule, quarantine_rows AS row_count FROM ({RULE_HIT_COUNTS_SQL})"
    gold = f"SELECT table_name, row_count FROM ({JOB_AGGREGATE_SQL})"
    clean = f"SELECT count(*) FROM ({JOB_VALIDATE_SQL})"
    publish = f"SELECT 'invoices' AS target_table, ({clean}) AS row_count UNION ALL {gold}"
    daily = (
        f"SELECT 'standardized' AS dataset, (SELECT count(*) FROM ({JOB_STANDARDIZE_SQL})) AS row_count"
        f" UNION ALL SELECT 'clean', ({clean})"
        f" UNION ALL SELECT 'quarantine.' || rule, row_count FROM ({quarantine})"
        f" UNION ALL SELECT 'gold.' || table_name, row_count FROM ({gold})"
        f" UNION ALL SELECT 'warehouse.' || target_table, row_count FROM ({publish})"
    )
    return quarantine, publish, daily


# DuckDB cross-check SQL for the job reports, test as_of.
JOB_VALIDATE_RERUN_SQL, JOB_PUBLISH_SQL, JOB_DAILY_RUN_SQL = _job_sql()
