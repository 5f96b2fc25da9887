"""Invoice inputs of the reports, derived lazily from the landed table.

Reports are declared over the landed rows (``invoice_raw``): the
standardized and clean rows are DataFrame expressions, not materialized
copies, so Catalyst prunes every report down to the columns and rows it
needs and pushes filters to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators.quality import invoice_rules, validate
from salesflow.operators.standardize import standardize, with_net_amount
from salesflow.schema import LANDING_COLUMNS
from salesflow.sources.tables import read_table

RAW_TABLE = "invoice_raw"
PUBLISHED_TABLE = "invoice_published"
CSV_LINES_TABLE = "invoice_csv_lines"

# Reporting cut-off of the bundled reports: rows dated after it are future
# dated. Override per session with the ``salesflow.as_of`` setting.
DEFAULT_AS_OF = "2026-01-01 00:00:00"


def report_as_of(spark: SparkSession) -> str:
    return spark.conf.get("salesflow.as_of", DEFAULT_AS_OF)


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed rows."""
    return read_table(spark, tables_dir, RAW_TABLE)


def standardized_rows(spark: SparkSession, tables_dir: str, landing: bool = False) -> DataFrame:
    """Standardized rows of the landed table, optionally with file columns."""
    return standardize(raw_rows(spark, tables_dir), keep=LANDING_COLUMNS if landing else ())


def clean_rows(
    spark: SparkSession,
    tables_dir: str,
    as_of: str | None = None,
    net: bool = False,
    exempt_returned_quantity: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Validated rows; ``net`` adds a ``net_amount`` column, ``keep`` landing columns."""
    as_of = as_of or report_as_of(spark)
    raw = raw_rows(spark, tables_dir)
    std = with_net_amount(raw, keep=keep) if net else standardize(raw, keep=keep)
    extra = (("net_amount",) if net else ()) + tuple(keep)
    rules = invoice_rules(exempt_returned_quantity=exempt_returned_quantity)
    return validate(std, as_of, rules, keep=extra)
