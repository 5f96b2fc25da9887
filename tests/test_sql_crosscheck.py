"""Each report against its DuckDB cross-check SQL over the same tables."""

import pytest

from salesflow.operators import baskets, customers, products, profiling, quality, standardize, summaries, timeseries, versions
from salesflow.plans import job_reports, operator_reports, reports
from salesflow.plans import jobs as plan_jobs
from tests.frames import assert_same_rows, duck_rows, spark_rows

PAIRS = {
    "sales_by_category": (reports.sales_by_category, summaries.SALES_BY_CATEGORY_SQL),
    "customer_order_value": (reports.customer_order_value, summaries.CUSTOMER_ORDER_VALUE_SQL),
    "sales_by_month": (reports.sales_by_month, summaries.SALES_BY_MONTH_SQL),
    "sales_by_product": (reports.sales_by_product, summaries.SALES_BY_PRODUCT_SQL),
    "returns_by_product": (reports.returns_by_product, summaries.RETURNS_BY_PRODUCT_SQL),
    "returns_by_product_unvalidated": (reports.returns_by_product_unvalidated, summaries.RETURNS_BY_PRODUCT_UNVALIDATED_SQL),
    "returns_by_product_exempt": (reports.returns_by_product_exempt, summaries.RETURNS_BY_PRODUCT_EXEMPT_SQL),
    "net_sales_by_category": (reports.net_sales_by_category, summaries.NET_SALES_BY_CATEGORY_SQL),
    "sales_by_country": (reports.sales_by_country, summaries.SALES_BY_COUNTRY_SQL),
    "sales_by_channel_payment": (reports.sales_by_channel_payment, summaries.SALES_BY_CHANNEL_PAYMENT_SQL),
    "carrier_warehouse_returns": (reports.carrier_warehouse_returns, summaries.CARRIER_WAREHOUSE_RETURNS_SQL),
    "rule_violations": (reports.rule_violations, quality.RULE_VIOLATIONS_SQL),
    "rule_hit_counts": (reports.rule_hit_counts, quality.RULE_HIT_COUNTS_SQL),
    "rejected_invoice_keys": (reports.rejected_invoice_keys, quality.REJECTED_INVOICE_KEYS_SQL),
    "row_disposition": (reports.row_disposition, quality.ROW_DISPOSITION_SQL),
    "duplicate_invoice_keys": (reports.duplicate_invoice_keys, profiling.DUPLICATE_INVOICE_KEYS_SQL),
    "repeated_feed_rows": (reports.repeated_feed_rows, profiling.REPEATED_FEED_ROWS_SQL),
    "cast_failures": (reports.cast_failures, profiling.CAST_FAILURES_SQL),
    "column_profile": (reports.column_profile, profiling.COLUMN_PROFILE_SQL),
    "label_variants": (reports.label_variants, profiling.LABEL_VARIANTS_SQL),
    "sku_description_conflicts": (reports.sku_description_conflicts, profiling.SKU_DESCRIPTION_CONFLICTS_SQL),
    "late_arrival_by_file": (reports.late_arrival_by_file, profiling.LATE_ARRIVAL_BY_FILE_SQL),
    "monthly_running_total": (reports.monthly_running_total, timeseries.MONTHLY_RUNNING_TOTAL_SQL),
    "category_month_growth": (reports.category_month_growth, timeseries.CATEGORY_MONTH_GROWTH_SQL),
    "daily_sales_moving_average": (reports.daily_sales_moving_average, timeseries.DAILY_SALES_MOVING_AVERAGE_SQL),
    "category_share_of_month": (reports.category_share_of_month, timeseries.CATEGORY_SHARE_OF_MONTH_SQL),
    "category_month_rollup": (reports.category_month_rollup, timeseries.CATEGORY_MONTH_ROLLUP_SQL),
    "channel_country_cube": (reports.channel_country_cube, timeseries.CHANNEL_COUNTRY_CUBE_SQL),
    "category_month_pivot": (reports.category_month_pivot, timeseries.CATEGORY_MONTH_PIVOT_SQL),
    "customer_rfm": (reports.customer_rfm, customers.CUSTOMER_RFM_SQL),
    "customer_dimension": (reports.customer_dimension, customers.CUSTOMER_DIMENSION_SQL),
    "new_vs_returning_by_month": (reports.new_vs_returning_by_month, customers.NEW_VS_RETURNING_BY_MONTH_SQL),
    "customer_cohort_retention": (reports.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
    "top_customers_by_revenue": (reports.top_customers_by_revenue, customers.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "top_products_by_month": (reports.top_products_by_month, products.TOP_PRODUCTS_BY_MONTH_SQL),
    "product_dimension": (reports.product_dimension, products.PRODUCT_DIMENSION_SQL),
    "invoice_total_outliers": (reports.invoice_total_outliers, products.INVOICE_TOTAL_OUTLIERS_SQL),
    "product_pairs": (reports.product_pairs, baskets.PRODUCT_PAIRS_SQL),
    "latest_invoice_version": (reports.latest_invoice_version, versions.LATEST_INVOICE_VERSION_SQL),
    "invoice_version_history": (reports.invoice_version_history, versions.INVOICE_VERSION_HISTORY_SQL),
    "invoice_change_set": (reports.invoice_change_set, versions.INVOICE_CHANGE_SET_SQL),
    "invoice_upsert": (reports.invoice_upsert, versions.INVOICE_UPSERT_SQL),
    "job_standardize": (job_reports.job_standardize, standardize.JOB_STANDARDIZE_SQL),
    "job_validate": (job_reports.job_validate, quality.JOB_VALIDATE_SQL),
    "job_aggregate": (job_reports.job_aggregate, summaries.JOB_AGGREGATE_SQL),
    "job_publish": (job_reports.job_publish, plan_jobs.JOB_PUBLISH_SQL),
    "job_daily_run": (job_reports.job_daily_run, plan_jobs.JOB_DAILY_RUN_SQL),
    "rule_hits_by_landing_day": (reports.rule_hits_by_landing_day, profiling.RULE_HITS_BY_LANDING_DAY_SQL),
    "late_file_alerts": (reports.late_file_alerts, profiling.LATE_FILE_ALERTS_SQL),
    "double_billing_suspects": (reports.double_billing_suspects, profiling.DOUBLE_BILLING_SUSPECTS_SQL),
    "price_changes_by_product": (reports.price_changes_by_product, products.PRICE_CHANGES_BY_PRODUCT_SQL),
}

BLOCKS = ["parquet_scan", "parquet_overwrite", "quarantine_sink", "table_truncate_load", "rename_project",
          "cast_integer", "cast_timestamp", "cast_float", "decode_return_flag", "encode_priority", "invoice_total",
          "calendar_parts", "standardize", "rule_null_key", "rule_required", "rule_discount_range",
          "rule_negative_values", "rule_future_date", "rule_return_consistency", "rule_duplicate_key",
          "drop_null_keys", "rejected_keys_union", "rejected_keys_distinct", "exclude_rejected"]
PAIRS.update({f"block_{b}": (getattr(operator_reports, b), getattr(operator_reports, f"{b.upper()}_SQL")) for b in BLOCKS})

# A handful also run one scale up, where the dirty-value mix is richer.
MID = ["sales_by_month", "rule_violations", "row_disposition", "cast_failures", "customer_dimension",
       "product_pairs", "invoice_change_set", "job_validate"]


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_small(spark, sf_small, name):
    fn, sql = PAIRS[name]
    assert_same_rows(spark_rows(fn(spark, sf_small)), duck_rows(sf_small, sql))


@pytest.mark.parametrize("name", MID)
def test_mid(spark, sf_mid, name):
    fn, sql = PAIRS[name]
    assert_same_rows(spark_rows(fn(spark, sf_mid)), duck_rows(sf_mid, sql))


# The odd tables: NULLs, repeated rows and repeated keys in every table.
ODD = ["rule_violations", "row_disposition", "duplicate_invoice_keys", "repeated_feed_rows", "latest_invoice_version",
       "invoice_version_history", "cast_failures", "customer_dimension", "product_dimension", "invoice_change_set",
       "job_validate"]


@pytest.mark.parametrize("name", ODD)
def test_odd(spark, data_root, name):
    import os

    odd = os.path.join(data_root, "odd")
    fn, sql = PAIRS[name]
    assert_same_rows(spark_rows(fn(spark, odd)), duck_rows(odd, sql))
