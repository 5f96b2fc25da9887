"""Replay the pipeline for past run dates.

Each run date sees only what had landed before it began, and is judged by its
own clock. Its quarantine sets, clean table and summaries are stored under the
date and replace only what an earlier replay of the same date left. Dates can
thus run in any order, and again after a correction.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.calendar import utc_date, utc_instant, utc_month, utc_year
from salesflow.operators import quality
from salesflow.operators.quality import clean_invoices_cte
from salesflow.operators.repeated import perhaps_with_keys, without_keys
from salesflow.operators.summaries import SALES_BY_MONTH_SQL, TEST_AS_OF
from salesflow.plans import jobs
from salesflow.plans.inputs import raw_rows
from salesflow.schema import LANDING_COLUMNS
from salesflow.session import stage, work_dir
from salesflow.sinks.files import run_date_path


def quarter_starts(landed: DataFrame) -> list[dt.date]:
    """The first days of all quarters that directly follow one in which rows landed."""
    following = F.add_months(F.trunc(utc_date(F.col("landed_at")), "quarter"), 3)
    return [r[0] for r in landed.select(following.alias("run_date")).distinct().orderBy("run_date").collect()]


def repeated_since(landed: DataFrame) -> DataFrame:
    """Each repeated ``InvoiceNo`` (NULL included) and when its second row landed, ``repeated_at``."""
    in_time = Window.partitionBy("InvoiceNo").orderBy("landed_at")
    second = landed.select("InvoiceNo", "landed_at", F.row_number().over(in_time).alias("place")).where("place = 2")
    return second.select("InvoiceNo", F.col("landed_at").alias("repeated_at"))


def validate_dates(spark: SparkSession, landed: DataFrame, layout: jobs.Layout, run_dates: Iterable[dt.date]) -> Iterator[tuple[dt.date, str, dict[str, int]]]:
    """Validate what had landed by each run date; yields the date, its clean table and rows per output.

    Rows are standardized once for all dates: how a row is read does not
    depend on the date. They also carry the time since when their invoice
    number is repeated, so that no date has to compare rows with each other.
    """
    repeated = stage(repeated_since(landed), "repeated")
    numbered = repeated.where("InvoiceNo is not null")
    numbers = numbered.select("InvoiceNo")
    once = without_keys(landed, ["InvoiceNo"], numbers).withColumn("repeated_at", F.lit(None).cast(repeated.schema["repeated_at"].dataType))
    dated = once.unionByName(perhaps_with_keys(landed, ["InvoiceNo"], numbers).join(numbered, "InvoiceNo", "left"))
    jobs.standardize_job(spark, dated, layout.standardized, keep=[*LANDING_COLUMNS, "repeated_at"])
    standardized, rules = spark.read.parquet(layout.standardized), quality.invoice_rules()
    for date in run_dates:
        start, clean_path = utc_instant(f"{date} 00:00:00"), run_date_path(layout.clean, str(date))
        flagged = quality.flag_rows(standardized.where(F.col("landed_at") < start), start, rules)
        once = F.col("repeated_at").isNull() | (F.col("repeated_at") >= start)
        clean = flagged.where(F.col("invoice_id").isNotNull() & ~F.col("row_reject") & once)
        keys = repeated.where(F.col("repeated_at") < start).select(F.col("InvoiceNo").alias("invoice_id"))
        yield date, clean_path, jobs.store_validated(spark, flagged, keys, clean, clean_path, layout.quarantine, str(date), rules)


def backfill_job(spark: SparkSession, landed: DataFrame, layout: jobs.Layout, run_dates: Iterable[dt.date]) -> dict[dt.date, dict[str, int]]:
    """Validate and summarize what had landed by each run date; returns rows per output."""
    gold = layout.gold("").rstrip("/")
    validated = validate_dates(spark, landed, layout, run_dates)
    return {date: rows | jobs.aggregate_job(spark, clean, run_date_path(gold, str(date))) for date, clean, rows in validated}


def read_dated_summary(spark: SparkSession, layout: jobs.Layout, table: str) -> DataFrame:
    """One summary table of all replayed dates, with its ``run_date``."""
    root = layout.gold("").rstrip("/")
    return spark.read.option("basePath", root).parquet(f"{root}/run_date=*/{table}")


def job_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by month as they would have been reported at the start of each quarter."""
    layout, landed = jobs.Layout(work_dir(spark, "job_backfill")), raw_rows(spark, tables_dir)
    backfill_job(spark, landed, layout, quarter_starts(landed))
    return read_dated_summary(spark, layout, "sales_by_month").select("run_date", "year", "month", "monthly_sales", "avg_order_value")


def restatements(clean: DataFrame, landed: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Why each month's sales differ from those reported on the run date before.

    ``clean`` has the clean invoices of all ``run_dates``, ``landed`` the
    standardized rows with ``landed_at``. An invoice appears once, when it has
    landed and is due, and may go once, when its number is repeated; between
    these dates it is in every clean table. One row per invoice thus tells all.
    """
    dates = F.array(*(F.lit(date) for date in sorted(run_dates)))
    stays = clean.groupBy("invoice_id").agg(
        F.min("run_date").alias("first"), F.max("run_date").alias("last"),
        F.first("invoice_ts").alias("invoice_ts"), F.first("invoice_total").alias("total"),
    )
    arrived = landed.groupBy("invoice_id").agg(F.min("landed_at").alias("landed_at"))
    place = lambda name: F.array_position(dates, F.col(name)).cast("int")
    date = lambda at: F.get(dates, at - 1)
    known = F.unix_seconds("landed_at") < F.unix_date(date(place("first") - 1)).cast("long") * 86_400
    event = lambda run_date, reason, change: F.struct(run_date.alias("run_date"), reason.alias("reason"), change.alias("change"))
    came = F.when(place("first") > 1, event(F.col("first"), F.when(known, "due").otherwise("landed"), F.col("total")))
    went = F.when(place("last") < F.size(dates), event(date(place("last") + 1), F.lit("repeated"), -F.col("total")))
    events = stays.join(arrived, "invoice_id").select("invoice_ts", F.inline(F.array_compact(F.array(came, went))))
    return events.groupBy("run_date", utc_year(F.col("invoice_ts")).alias("year"), utc_month(F.col("invoice_ts")).alias("month"), "reason").agg(
        F.count(F.lit(1)).alias("invoices"), F.coalesce(F.sum("change"), F.lit(0.0)).alias("sales_change"))


def sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why monthly sales changed from each quarter's report to the next."""
    layout, landed = jobs.Layout(work_dir(spark, "sales_restatements")), raw_rows(spark, tables_dir)
    run_dates = quarter_starts(landed)
    if not run_dates:
        run_dates = [dt.date(1970, 1, 1)]  # nothing landed: one empty report
    backfill_job(spark, landed, layout, run_dates)
    return restatements(spark.read.parquet(layout.clean), spark.read.parquet(layout.standardized), run_dates)


def restatements_sql(earlier: str, later: str) -> str:
    """DuckDB cross-check SQL: changes of monthly sales between two run dates."""

    def clean(date: str) -> str:
        seen = f"(SELECT * FROM invoice_raw WHERE landed_at < TIMESTAMPTZ '{date} 00:00:00+00')"
        return "(" + clean_invoices_cte(f"{date} 00:00:00").replace("invoice_raw", seen) + "SELECT invoice_id, invoice_ts, invoice_total, landed_at FROM clean)"

    return f"""
    SELECT DATE '{later}' AS run_date, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, reason,
           count(*) AS invoices, coalesce(sum(change), 0) AS sales_change
    FROM (SELECT coalesce(b.invoice_ts, a.invoice_ts) AS ts, coalesce(b.invoice_total, -a.invoice_total) AS change,
                 CASE WHEN b.invoice_id IS NULL THEN 'repeated'
                      WHEN b.landed_at < TIMESTAMPTZ '{earlier} 00:00:00+00' THEN 'due' ELSE 'landed' END AS reason
          FROM {clean(earlier)} a FULL JOIN {clean(later)} b ON a.invoice_id = b.invoice_id
          WHERE a.invoice_id IS NULL OR b.invoice_id IS NULL)
    GROUP BY ALL"""


def sales_by_month_sql(run_date: str) -> str:
    """DuckDB cross-check SQL: sales by month as reported on one date."""
    seen = f"(SELECT * FROM invoice_raw WHERE landed_at < TIMESTAMPTZ '{run_date} 00:00:00+00')"
    return SALES_BY_MONTH_SQL.replace("invoice_raw", seen).replace(TEST_AS_OF, f"{run_date} 00:00:00")
