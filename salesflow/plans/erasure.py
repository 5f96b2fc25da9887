"""Erase customers' numbers from stored invoice tables, keeping the invoices.

A dataset is first copied without the numbers, under the journal of the
request, and then replaced by its copy. The journal notes when a copy is
complete and when a dataset is done. So a stopped erasure goes on where it
stopped, also if it stopped half way through replacing a dataset, and a
dataset without any of the numbers is only read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.calendar import utc_instant
from salesflow.operators import quality, summaries
from salesflow.plans import jobs
from salesflow.plans.inputs import PUBLISHED_TABLE, raw_rows, report_as_of
from salesflow.session import work_dir
from salesflow.sinks.files import overwrite_parquet, rule_path
from salesflow.sources.tables import read_table


def same_customer(number: Column) -> Column:
    """A customer number without a trailing '.0', which some senders add."""
    return F.regexp_replace(number, r"\A([0-9]+)\.0\z", "$1")


def inactive_customers(standardized: DataFrame, since: str) -> DataFrame:
    """Customers without an invoice dated ``since`` (UTC) or later."""
    recent = F.coalesce(F.max(F.col("invoice_ts") >= utc_instant(since)), F.lit(False))
    named = standardized.where(F.col("customer_id").isNotNull()).groupBy(same_customer(F.col("customer_id")).alias("customer_id"))
    return named.agg(recent.alias("recent")).where(~F.col("recent")).select("customer_id")


def without_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """All ``rows``, with ``customer_id`` NULL and ``erased`` true for the given customers.

    Rows without a customer stay out of the join.
    """
    asked = customers.select(same_customer(F.col("customer_id")).alias("_customer"), F.lit(True).alias("_asked")).distinct()
    named = rows.where(F.col("customer_id").isNotNull()).join(asked, same_customer(F.col("customer_id")) == F.col("_customer"), "left")
    erased = F.coalesce("_asked", F.lit(False))
    named = named.withColumns({"customer_id": F.when(~erased, F.col("customer_id")), "erased": erased})
    return named.select(*rows.columns, "erased").unionByName(rows.where(F.col("customer_id").isNull()).withColumn("erased", F.lit(False)))


def _noted(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # not reached yet
        return None


def erase_dataset(spark: SparkSession, path: str, customers: DataFrame, journal: str) -> DataFrame:
    """Erase customers from one dataset; returns its ``row_count`` and ``erased_rows``."""
    copy, done = f"{journal}/copy", f"{journal}/done"
    if _noted(spark, done) is None:
        if _noted(spark, f"{journal}/copied") is None:
            overwrite_parquet(without_customers(spark.read.parquet(path), customers), copy)
            counts = spark.read.parquet(copy).agg(F.count("*").alias("row_count"), F.count_if("erased").alias("erased_rows"))
            overwrite_parquet(counts, f"{journal}/copied")
        counts = spark.read.parquet(f"{journal}/copied")
        if counts.first().erased_rows:
            overwrite_parquet(spark.read.parquet(copy).drop("erased"), path)
        overwrite_parquet(counts, done)
    return spark.read.parquet(done)


def erase_job(spark: SparkSession, datasets: dict[str, str], customers: DataFrame, journal: str, clean_path: str, gold_root: str) -> DataFrame:
    """Erase customers from all ``datasets`` (name to path), then from the summaries.

    ``journal`` is a folder of this request alone; running the job again with
    it completes a stopped erasure. ``customers`` are stored there first, since
    they may be found from the datasets themselves. Returns ``dataset``,
    ``row_count`` and ``erased_rows``.
    """
    if _noted(spark, f"{journal}/customers") is None:
        overwrite_parquet(customers.select("customer_id"), f"{journal}/customers")
    asked = spark.read.parquet(f"{journal}/customers")
    counts = [(name, *erase_dataset(spark, path, asked, f"{journal}/{name}").first()) for name, path in datasets.items()]
    if any(erased for _, _, erased in counts):
        jobs.aggregate_job(spark, clean_path, gold_root)
    return spark.createDataFrame(counts, "dataset string, row_count long, erased_rows long")


def job_erase_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the pipeline, then erase all customers without an invoice since 2025 from what it stored."""
    layout, as_of = jobs.Layout(work_dir(spark, "job_erase_customers")), report_as_of(spark)
    published = f"{layout.root}/published"
    jobs.standardize_job(spark, raw_rows(spark, tables_dir), layout.standardized)
    jobs.validate_job(spark, layout.standardized, layout.clean, layout.quarantine, as_of)
    jobs.aggregate_job(spark, layout.clean, layout.gold("").rstrip("/"))
    overwrite_parquet(read_table(spark, tables_dir, PUBLISHED_TABLE), published)
    rules = [rule.name for rule in quality.invoice_rules() if not rule.key_level]
    sets = {f"quarantine.{rule}": rule_path(layout.quarantine, jobs.run_date_of(as_of), rule) for rule in rules}
    datasets = {"standardized": layout.standardized, "clean": layout.clean, **sets, "published": published}
    inactive = inactive_customers(spark.read.parquet(layout.standardized), "2025-01-01 00:00:00")
    return erase_job(spark, datasets, inactive, f"{layout.root}/erasure", layout.clean, layout.gold("").rstrip("/"))


_SETS = "UNION ALL ".join(
    f"SELECT '{name}' AS dataset, customer_id FROM {source} "
    for name, source in [
        ("standardized", "standardized"),
        ("clean", "clean"),
        *((f"quarantine.{r.name}", f"violations WHERE rule = '{r.name}'") for r in quality.invoice_rules() if not r.key_level),
        ("published", "invoice_published"),
    ]
)

# DuckDB cross-check SQL: rows per dataset, and those of customers without an invoice since 2025.
ERASED_CUSTOMERS_SQL = f"""
{quality.clean_invoices_cte(summaries.TEST_AS_OF)},
violations AS ({quality.RULE_VIOLATIONS_SQL}),
inactive AS (
  SELECT regexp_replace(customer_id, '^([0-9]+)\\.0$', '\\1') AS customer FROM standardized WHERE customer_id IS NOT NULL
  GROUP BY 1 HAVING NOT coalesce(bool_or(invoice_ts >= TIMESTAMP '2025-01-01 00:00:00'), false)
)
SELECT dataset, count(*) AS row_count,
       count(*) FILTER (WHERE regexp_replace(customer_id, '^([0-9]+)\\.0$', '\\1') IN (SELECT customer FROM inactive)) AS erased_rows
FROM ({_SETS}) GROUP BY dataset
"""
