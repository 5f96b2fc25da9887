"""One report per pipeline building block, over a table folder.

Each function runs a single operator of the pipeline (a reader, a writer, a
projection, a cast, a rule, the key union or exclusion) on the folder's
landed invoice table, so that every block can be inspected and checked on
its own. Writers write to a fresh folder under the checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions import parsing
from salesflow.functions.calendar import utc_month, utc_year
from salesflow.operators import quality
from salesflow.operators.standardize import invoice_total as total_expr
from salesflow.operators.standardize import standardize as standardize_rows
from salesflow.plans import jobs
from salesflow.plans.inputs import RAW_TABLE, raw_rows, report_as_of, standardized_rows
from salesflow.schema import STANDARD_COLUMNS, STANDARD_SCHEMA, TEXT_COPIES
from salesflow.session import work_dir
from salesflow.sinks.files import overwrite_parquet, read_quarantine, write_quarantine
from salesflow.sinks.tables import publish_tables
from salesflow.sources.tables import read_parquet, table_path


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed table as read from Parquet."""
    return read_parquet(spark, table_path(tables_dir, RAW_TABLE))


def parquet_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the standardized rows twice to one folder; the second replaces the first."""
    path = work_dir(spark, "overwrite")
    std = standardized_rows(spark, tables_dir)
    overwrite_parquet(std, path)
    overwrite_parquet(std, path)
    return spark.read.parquet(path)


def quarantine_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rule's hits for the run date; rows per (run_date, rule) read back."""
    root = work_dir(spark, "quarantine")
    as_of = report_as_of(spark)
    run_date = jobs.run_date_of(as_of)
    rules = quality.invoice_rules()
    flagged = quality.flag_rows(standardized_rows(spark, tables_dir), as_of, rules)
    stats = quality.key_stats(flagged, rules)
    write_quarantine(
        spark, quality.violations(flagged, quality.row_rules(rules)), {"duplicate_invoice": quality.duplicate_keys(stats)},
        root, run_date, quality.RULE_NAMES, STANDARD_SCHEMA,
    )
    rows = [(run_date, r, read_quarantine(spark, root, run_date, r).count()) for r in quality.RULE_NAMES]
    return spark.createDataFrame(rows, "run_date string, rule string, rows long")


def table_truncate_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the clean table into a catalog table twice; the table after the second load."""
    root = work_dir(spark, "warehouse")
    database = f"salesflow_{uuid.uuid4().hex[:12]}"
    jobs.ensure_database(spark, database, root)
    clean = quality.validate(standardized_rows(spark, tables_dir), report_as_of(spark))
    publish_tables(spark, {"invoices": clean}, database)
    publish_tables(spark, {"invoices": clean}, database)
    return spark.table(f"{database}.invoices")


def rename_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten text columns copied to their standardized names, values untouched."""
    return raw_rows(spark, tables_dir).select(*[F.col(a).alias(b) for a, b in TEXT_COPIES.items()])


def cast_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_rows(spark, tables_dir)
    return raw.select(F.col("Quantity").alias("raw_quantity"), parsing.to_int_truncated(F.col("Quantity")).alias("quantity"))


def cast_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_rows(spark, tables_dir)
    return raw.select(
        F.col("InvoiceDate").alias("raw_invoice_date"), parsing.to_utc_timestamp(F.col("InvoiceDate")).alias("invoice_ts")
    )


def cast_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_rows(spark, tables_dir)
    return raw.select(
        F.col("UnitPrice").alias("raw_unit_price"), parsing.to_float(F.col("UnitPrice")).alias("unit_price"),
        F.col("Discount").alias("raw_discount"), parsing.to_float(F.col("Discount")).alias("discount_rate"),
        F.col("ShippingCost").alias("raw_shipping_cost"), parsing.to_float(F.col("ShippingCost")).alias("shipping_cost"),
    )


def decode_return_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_rows(spark, tables_dir)
    return raw.select(
        F.col("ReturnStatus").alias("raw_return_status"), parsing.decode_return_flag(F.col("ReturnStatus")).alias("is_returned")
    )


def encode_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_rows(spark, tables_dir)
    return raw.select(
        F.col("OrderPriority").alias("raw_order_priority"), parsing.encode_priority(F.col("OrderPriority")).alias("order_priority")
    )


def invoice_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_rows(spark, tables_dir)
    return raw.select(
        F.col("UnitPrice").alias("raw_unit_price"),
        F.col("Quantity").alias("raw_quantity"),
        F.col("Discount").alias("raw_discount"),
        F.col("ShippingCost").alias("raw_shipping_cost"),
        total_expr(F.col("UnitPrice"), F.col("Quantity"), F.col("Discount"), F.col("ShippingCost")).alias("invoice_total"),
    )


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    std = standardized_rows(spark, tables_dir)
    ts = F.col("invoice_ts")
    return std.select("invoice_id", "invoice_ts", utc_year(ts).alias("year"), utc_month(ts).alias("month"))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 standardized columns of every landed row."""
    return standardize_rows(raw_rows(spark, tables_dir))


def _rule_rows(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    rules = quality.invoice_rules()
    flagged = quality.flag_rows(standardized_rows(spark, tables_dir), report_as_of(spark), rules)
    return flagged.where(F.col(quality.hit_column(rule))).select(*STANDARD_COLUMNS)


def rule_null_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_rows(spark, tables_dir, "null_invoice")


def rule_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_rows(spark, tables_dir, "null_rows")


def rule_discount_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_rows(spark, tables_dir, "wrong_discount")


def rule_negative_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_rows(spark, tables_dir, "negative_values")


def rule_future_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_rows(spark, tables_dir, "future_date")


def rule_return_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_rows(spark, tables_dir, "return_consistency")


def rule_duplicate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice ids on two or more rows (NULL counted as an id)."""
    flagged = quality.flag_rows(standardized_rows(spark, tables_dir), report_as_of(spark))
    return quality.duplicate_keys(quality.key_stats(flagged))


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardized_rows(spark, tables_dir).where(F.col("invoice_id").isNotNull())


def _keys(spark: SparkSession, tables_dir: str):
    rules = quality.invoice_rules()
    std = standardized_rows(spark, tables_dir)
    flagged = quality.flag_rows(std, report_as_of(spark), rules)
    return std, quality.rejected_key_list(flagged, quality.key_stats(flagged, rules), rules)


def rejected_keys_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected keys with repeats, one entry per rejecting hit."""
    return _keys(spark, tables_dir)[1]


def rejected_keys_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_keys(_keys(spark, tables_dir)[1])


def exclude_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without a rejected key, by an anti join with the distinct key list."""
    std, keys = _keys(spark, tables_dir)
    return quality.exclude_keys(std, quality.distinct_keys(keys))


def _sql():
    from salesflow.operators.quality import JOB_VALIDATE_SQL, RULE_HIT_COUNTS_SQL, RULE_VIOLATIONS_SQL
    from salesflow.operators.standardize import JOB_STANDARDIZE_SQL, STANDARDIZED_WITH_RAW_SQL

    raw = f"({STANDARDIZED_WITH_RAW_SQL})"
    cols = ", ".join(STANDARD_COLUMNS)
    rule_rows = {
        name: f"SELECT {cols} FROM ({RULE_VIOLATIONS_SQL}) WHERE rule = '{name}'"
        for name in ["null_invoice", "null_rows", "wrong_discount", "negative_values", "future_date",
                     "return_consistency"]
    }
    rejected_hits = (
        f"SELECT invoice_id FROM ({RULE_VIOLATIONS_SQL}) WHERE rule IN "
        "('wrong_discount', 'negative_values', 'future_date', 'return_consistency')"
    )
    duplicates = f"SELECT invoice_id FROM ({JOB_STANDARDIZE_SQL}) GROUP BY invoice_id HAVING count(*) > 1"
    union = f"{duplicates} UNION ALL {rejected_hits}"
    return {
        "parquet_scan": "SELECT * FROM invoice_raw",
        "parquet_overwrite": JOB_STANDARDIZE_SQL,
        "quarantine_sink": f"SELECT '2026-01-01' AS run_date, rule, quarantine_rows AS rows FROM ({RULE_HIT_COUNTS_SQL})",
        "table_truncate_load": JOB_VALIDATE_SQL,
        "rename_project": "SELECT " + ", ".join(f"{a} AS {b}" for a, b in TEXT_COPIES.items()) + " FROM invoice_raw",
        "cast_integer": f"SELECT raw_Quantity AS raw_quantity, quantity FROM {raw}",
        "cast_timestamp": f"SELECT raw_InvoiceDate AS raw_invoice_date, invoice_ts FROM {raw}",
        "cast_float": f"SELECT raw_UnitPrice AS raw_unit_price, unit_price, raw_Discount AS raw_discount, discount_rate,"
        f" raw_ShippingCost AS raw_shipping_cost, shipping_cost FROM {raw}",
        "decode_return_flag": f"SELECT raw_ReturnStatus AS raw_return_status, is_returned FROM {raw}",
        "encode_priority": f"SELECT raw_OrderPriority AS raw_order_priority, order_priority FROM {raw}",
        "invoice_total": "SELECT raw_UnitPrice AS raw_unit_price, raw_Quantity AS raw_quantity,"
        f" raw_Discount AS raw_discount, raw_ShippingCost AS raw_shipping_cost, invoice_total FROM {raw}",
        "calendar_parts": f"SELECT invoice_id, invoice_ts, CAST(year(invoice_ts) AS INTEGER) AS year,"
        f" CAST(month(invoice_ts) AS INTEGER) AS month FROM ({JOB_STANDARDIZE_SQL})",
        "standardize": JOB_STANDARDIZE_SQL,
        "rule_null_key": rule_rows["null_invoice"],
        "rule_required": rule_rows["null_rows"],
        "rule_discount_range": rule_rows["wrong_discount"],
        "rule_negative_values": rule_rows["negative_values"],
        "rule_future_date": rule_rows["future_date"],
        "rule_return_consistency": rule_rows["return_consistency"],
        "rule_duplicate_key": duplicates,
        "drop_null_keys": f"SELECT * FROM ({JOB_STANDARDIZE_SQL}) WHERE invoice_id IS NOT NULL",
        "rejected_keys_union": union,
        "rejected_keys_distinct": f"SELECT DISTINCT invoice_id FROM ({union})",
        "exclude_rejected": JOB_VALIDATE_SQL,
    }


# DuckDB cross-check SQL per block, over the raw table, test as_of.
_SQL = _sql()
PARQUET_SCAN_SQL = _SQL["parquet_scan"]
PARQUET_OVERWRITE_SQL = _SQL["parquet_overwrite"]
QUARANTINE_SINK_SQL = _SQL["quarantine_sink"]
TABLE_TRUNCATE_LOAD_SQL = _SQL["table_truncate_load"]
RENAME_PROJECT_SQL = _SQL["rename_project"]
CAST_INTEGER_SQL = _SQL["cast_integer"]
CAST_TIMESTAMP_SQL = _SQL["cast_timestamp"]
CAST_FLOAT_SQL = _SQL["cast_float"]
DECODE_RETURN_FLAG_SQL = _SQL["decode_return_flag"]
ENCODE_PRIORITY_SQL = _SQL["encode_priority"]
INVOICE_TOTAL_SQL = _SQL["invoice_total"]
CALENDAR_PARTS_SQL = _SQL["calendar_parts"]
STANDARDIZE_SQL = _SQL["standardize"]
RULE_NULL_KEY_SQL = _SQL["rule_null_key"]
RULE_REQUIRED_SQL = _SQL["rule_required"]
RULE_DISCOUNT_RANGE_SQL = _SQL["rule_discount_range"]
RULE_NEGATIVE_VALUES_SQL = _SQL["rule_negative_values"]
RULE_FUTURE_DATE_SQL = _SQL["rule_future_date"]
RULE_RETURN_CONSISTENCY_SQL = _SQL["rule_return_consistency"]
RULE_DUPLICATE_KEY_SQL = _SQL["rule_duplicate_key"]
DROP_NULL_KEYS_SQL = _SQL["drop_null_keys"]
REJECTED_KEYS_UNION_SQL = _SQL["rejected_keys_union"]
REJECTED_KEYS_DISTINCT_SQL = _SQL["rejected_keys_distinct"]
EXCLUDE_REJECTED_SQL = _SQL["exclude_rejected"]
