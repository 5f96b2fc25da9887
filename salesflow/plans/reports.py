"""Reports over a table folder: each is a function of (spark, tables_dir).

Every report reads the landed invoice table of the folder and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import baskets, customers, models, products, profiling, quality, summaries, timeseries, versions
from salesflow.operators.standardize import standard_columns
from salesflow.plans.inputs import PUBLISHED_TABLE, clean_rows, raw_rows, report_as_of, standardized_rows
from salesflow.session import work_dir
from salesflow.sinks.files import overwrite_parquet, upsert_parquet
from salesflow.sources.tables import read_table
from salesflow.schema import CONVERTED_COLUMNS, STANDARD_COLUMNS


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice value and units per category over clean invoices."""
    return summaries.sales_by_category(clean_rows(spark, tables_dir))


def customer_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and total invoice value and invoices per customer."""
    return summaries.customer_order_value(clean_rows(spark, tables_dir))


def sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice value and mean per UTC calendar month."""
    return summaries.sales_by_month(clean_rows(spark, tables_dir))


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and invoice value per product."""
    return summaries.sales_by_product(clean_rows(spark, tables_dir))


def returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned invoices, invoices and return rate per product, after validation."""
    return summaries.returns_by_product(clean_rows(spark, tables_dir))


def returns_by_product_unvalidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return counts and rates per product over every standardized row."""
    return summaries.returns_by_product(standardized_rows(spark, tables_dir))


def returns_by_product_exempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rates when validation lets returned invoices carry a negative quantity."""
    return summaries.returns_by_product(clean_rows(spark, tables_dir, exempt_returned_quantity=True))


def net_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net invoice value (price after discount) and units per category."""
    return summaries.net_sales_by_category(clean_rows(spark, tables_dir, net=True))


def sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice value, invoices and distinct customers per country."""
    return summaries.sales_by_country(clean_rows(spark, tables_dir))


def sales_by_channel_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice value, invoices and mean discount per channel and payment method."""
    return summaries.sales_by_channel_payment(clean_rows(spark, tables_dir))


def carrier_warehouse_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments, returns and mean shipping cost per carrier and warehouse, unvalidated."""
    return summaries.carrier_warehouse_returns(standardized_rows(spark, tables_dir))


# ---- validation reports -------------------------------------------------


def _flagged(spark: SparkSession, tables_dir: str, landing: bool = False):

    rules = quality.invoice_rules()
    flagged = quality.flag_rows(standardized_rows(spark, tables_dir, landing=landing), report_as_of(spark), rules)
    return flagged, quality.key_stats(flagged, rules), rules


def rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (row, rule) hit with the offending standardized row."""
    flagged, stats, rules = _flagged(spark, tables_dir)
    return quality.violations(quality.attach_key_rows(flagged, stats), rules)


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows hitting each rule, rows in each quarantine set, and whether it rejects."""
    flagged, _stats, rules = _flagged(spark, tables_dir)
    return quality.rule_hit_counts(flagged, rules)


def rejected_invoice_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rejected invoice ids with the sorted names of the rules rejecting each."""

    _flagged_rows, stats, rules = _flagged(spark, tables_dir)
    return quality.rejected_keys(stats, rules)


def row_disposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every landed row: kept, rejected or dropped, and whether it warned."""
    flagged, stats, _rules = _flagged(spark, tables_dir, landing=True)
    return quality.dispositions(quality.attach_key_rows(flagged, stats)).select(
        "invoice_id", "source_file", "landed_at", "disposition", "warned"
    )


# ---- feed profiles ------------------------------------------------------


def duplicate_invoice_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated invoice ids with their copies, distinct versions and files."""
    return profiling.duplicate_invoice_keys(standardized_rows(spark, tables_dir, landing=True))


def repeated_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows repeated with identical feed content."""
    return profiling.repeated_feed_rows(raw_rows(spark, tables_dir))


def cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw texts that standardization could not convert, per column and text."""
    raw = raw_rows(spark, tables_dir)
    both = raw.select(*standard_columns(), *[F.col(c).alias(f"raw_{c}") for c, _ in CONVERTED_COLUMNS])
    return profiling.cast_failures(both)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, blanks, distinct values and lengths of every text column."""
    raw = raw_rows(spark, tables_dir)
    text_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    return profiling.column_profile(raw, text_cols)


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants of coded values differing only in case or edge spaces."""
    return profiling.label_variants(raw_rows(spark, tables_dir))


def sku_description_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes with more than one description form or category."""
    return profiling.sku_description_conflicts(raw_rows(spark, tables_dir))


def late_arrival_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: late, undated and ahead-dated rows, and the longest delay."""
    return profiling.late_arrival_by_file(standardized_rows(spark, tables_dir, landing=True))


# ---- calendar views -----------------------------------------------------


def monthly_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly invoice value with its running total."""
    return timeseries.monthly_running_total(summaries.sales_by_month(clean_rows(spark, tables_dir)))


def category_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of invoice value per category."""
    return timeseries.category_month_growth(clean_rows(spark, tables_dir))


def daily_sales_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily invoice value with its trailing seven-day average."""
    return timeseries.daily_sales_moving_average(clean_rows(spark, tables_dir))


def category_share_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of its month's invoice value."""
    return timeseries.category_share_of_month(clean_rows(spark, tables_dir))


def category_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice value by category and month with subtotals and a grand total."""
    return timeseries.category_month_rollup(clean_rows(spark, tables_dir))


def channel_country_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice value for every combination of sales channel and country."""
    return timeseries.channel_country_cube(clean_rows(spark, tables_dir))


def category_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A year-by-month grid of invoice value per category."""
    return timeseries.category_month_pivot(clean_rows(spark, tables_dir))


# ---- customers and products ---------------------------------------------


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer as of the run date."""
    return customers.customer_rfm(clean_rows(spark, tables_dir), quality.as_of_column(report_as_of(spark)))


def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer table: home country, first and last purchase, invoices, channels."""
    return customers.customer_dimension(clean_rows(spark, tables_dir))


def new_vs_returning_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-time versus returning customers and their value per month."""
    return customers.new_vs_returning_by_month(clean_rows(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-purchase cohort buying again in later months."""
    return customers.customer_cohort_retention(clean_rows(spark, tables_dir))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred customers with the greatest invoice value, ties kept."""
    return customers.top_customers_by_revenue(clean_rows(spark, tables_dir))


def top_products_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products of each month by invoice value, ties kept."""
    return products.top_products_by_month(clean_rows(spark, tables_dir))


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product table from the feed: usual description and category, first and last sale."""
    return products.product_dimension(standardized_rows(spark, tables_dir))


def invoice_total_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean invoices more than four deviations from their product's mean value."""
    return products.invoice_total_outliers(clean_rows(spark, tables_dir))


def heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding a large share of clean invoice rows."""
    return products.heavy_hitter_products(clean_rows(spark, tables_dir))


def approx_total_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice value per category."""
    return products.approx_total_quantiles(clean_rows(spark, tables_dir))


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buying customers per month."""
    return products.approx_distinct_customers_by_month(clean_rows(spark, tables_dir))


# ---- invoice versions ---------------------------------------------------


def latest_invoice_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently landed version of each invoice."""
    return versions.latest_invoice_version(standardized_rows(spark, tables_dir, landing=True))


def invoice_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the invoice version history (replacing it) and return it."""
    path = work_dir(spark, "invoice_version_history")
    overwrite_parquet(versions.invoice_version_history(standardized_rows(spark, tables_dir, landing=True)), path)
    return spark.read.parquet(path)


def invoice_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, changed and unchanged clean invoices against the published table."""
    return versions.invoice_change_set(clean_rows(spark, tables_dir), read_table(spark, tables_dir, PUBLISHED_TABLE))


def invoice_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge clean invoices into a month-partitioned working copy of the
    published table; return the table after the merge."""
    target = work_dir(spark, "invoice_published")
    published = versions.with_invoice_month(read_table(spark, tables_dir, PUBLISHED_TABLE))
    overwrite_parquet(published, target, partition_by=["invoice_month"])
    source = versions.with_invoice_month(clean_rows(spark, tables_dir))
    upsert_parquet(spark, source, target, versions.merge_invoices, partition_col="invoice_month")
    return spark.read.parquet(target).select(*STANDARD_COLUMNS)


def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought by at least one percent of customers (and two)."""
    return baskets.product_pairs(clean_rows(spark, tables_dir))


# ---- learned views --------------------------------------------------------


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five behavioural customer segments by recency, frequency and spend (k-means)."""
    rfm = customers.customer_rfm(clean_rows(spark, tables_dir), quality.as_of_column(report_as_of(spark)))
    return models.customer_segments(rfm)


def return_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return probability of later invoices from a model trained on earlier ones."""
    return models.return_propensity(
        standardized_rows(spark, tables_dir),
        quality.as_of_column(report_as_of(spark)),
        quality.as_of_column(spark.conf.get("salesflow.train_before", "2025-07-01 00:00:00")),
    )


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per category for the next quarter after the run date."""
    return models.demand_forecast(clean_rows(spark, tables_dir), quality.as_of_column(report_as_of(spark)))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten recommended products per customer from purchase history (ALS)."""
    return models.product_recommendations(clean_rows(spark, tables_dir))


# ---- monitoring -------------------------------------------------------------


def rule_hits_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day and row rule: rows landed, hits and their share."""
    rules = quality.row_rules(quality.invoice_rules())
    flagged = quality.flag_rows(standardized_rows(spark, tables_dir, landing=True), report_as_of(spark), rules)
    return profiling.rule_hits_by_landing_day(flagged, rules)


def price_changes_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: distinct prices, range, and first-to-last price change."""
    return products.price_changes_by_product(clean_rows(spark, tables_dir))


def late_file_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files with far more late or undated rows than the four weeks before."""
    return profiling.late_file_alerts(standardized_rows(spark, tables_dir, landing=True))


def double_billing_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases probably billed twice under different invoice numbers."""
    return profiling.double_billing_suspects(clean_rows(spark, tables_dir))


def demand_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand forecast's error over the last full quarter before the run date."""
    as_of = dt.datetime.fromisoformat(report_as_of(spark))
    quarter = as_of.year * 4 + (as_of.month - 1) // 3 - 1
    return models.demand_forecast_backtest(clean_rows(spark, tables_dir), dt.date(quarter // 4, quarter % 4 * 3 + 1, 1))
