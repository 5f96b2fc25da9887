"""Standardize landed invoice rows into the typed invoice schema.

One projection turns the 17 text columns of the feed into the 18 typed
columns of the standardized table: identifiers and labels are copied as they
are, numbers and dates are read leniently (bad text becomes NULL), the return
status and order priority are decoded, and the invoice total is derived.
No row is dropped or added, so the operator is a single narrow ``select``
that Spark fuses with the scan.

The invoice total deliberately multiplies by the discount (the discount share
of the line, plus shipping), not by one minus the discount, and reads the raw
texts as doubles so that a fractional quantity keeps its fraction there while
``quantity`` itself is truncated. ``net_amount`` is the alternative that
charges the price after discount.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.parsing import (
    NUMBER_PATTERN,
    TIMESTAMP_PATTERN,
    decode_return_flag,
    encode_priority,
    to_double,
    to_float,
    to_int_truncated,
    to_utc_timestamp,
)
from salesflow.schema import FEED_COLUMNS, STANDARD_COLUMNS


def invoice_total(price: Column, quantity: Column, discount: Column, shipping: Column) -> Column:
    """``price × quantity × discount + shipping`` over the texts read as doubles."""
    return (to_double(price) * to_double(quantity)) * to_double(discount) + to_double(shipping)


def net_amount(price: Column, quantity: Column, discount: Column, shipping: Column) -> Column:
    """``price × quantity × (1 − discount) + shipping`` over the texts read as doubles."""
    return (to_double(price) * to_double(quantity)) * (F.lit(1.0) - to_double(discount)) + to_double(
        shipping
    )


def standard_columns(c=F.col) -> list[Column]:
    """The 18 standardized expressions over feed columns resolved by ``c``."""
    return [
        c("InvoiceNo").alias("invoice_id"),
        c("StockCode").alias("product_sku"),
        c("Description").alias("product_description"),
        c("Category").alias("category"),
        to_int_truncated(c("Quantity")).alias("quantity"),
        to_utc_timestamp(c("InvoiceDate")).alias("invoice_ts"),
        to_float(c("UnitPrice")).alias("unit_price"),
        c("CustomerID").alias("customer_id"),
        c("Country").alias("country"),
        to_float(c("Discount")).alias("discount_rate"),
        c("PaymentMethod").alias("payment_method"),
        to_float(c("ShippingCost")).alias("shipping_cost"),
        c("SalesChannel").alias("sales_channel"),
        decode_return_flag(c("ReturnStatus")).alias("is_returned"),
        c("ShipmentProvider").alias("shipment_provider"),
        c("WarehouseLocation").alias("warehouse_location"),
        encode_priority(c("OrderPriority")).alias("order_priority"),
        invoice_total(c("UnitPrice"), c("Quantity"), c("Discount"), c("ShippingCost")).alias(
            "invoice_total"
        ),
    ]


def standardize(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Typed invoice rows from landed text rows, bound by column name.

    ``keep`` names extra input columns (such as ``source_file`` and
    ``landed_at``) to carry through after the 18 standardized columns.
    Missing feed columns are treated as all NULL, as a header CSV reader
    would give for a file that lacks them.
    """
    present = set(raw.columns)
    missing = [name for name in FEED_COLUMNS if name not in present]
    if missing:
        raw = raw.withColumns({name: F.lit(None).cast("string") for name in missing})
    return raw.select(*standard_columns(), *[F.col(k) for k in keep])


def with_net_amount(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Standardized rows plus ``net_amount`` computed from the same texts."""
    return raw.select(
        *standard_columns(),
        net_amount(F.col("UnitPrice"), F.col("Quantity"), F.col("Discount"), F.col("ShippingCost")).alias(
            "net_amount"
        ),
        *[F.col(k) for k in keep],
    )


def _sql_double(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{NUMBER_PATTERN}') THEN TRY_CAST(trim({col}) AS DOUBLE) END"


def _sql_float(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{NUMBER_PATTERN}') THEN TRY_CAST(trim({col}) AS FLOAT) END"


def _sql_timestamp(col: str) -> str:
    p = TIMESTAMP_PATTERN
    return (
        f"CASE WHEN regexp_matches({col}, '{p}') THEN TRY_CAST("
        f"regexp_extract({col}, '{p}', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({col}, '{p}', 2), ''), '00:00') || "
        f"coalesce(nullif(regexp_extract({col}, '{p}', 3), ''), ':00') AS TIMESTAMP) END"
    )


def _standardized_sql(extra: str) -> str:
    return f"""
SELECT
  InvoiceNo AS invoice_id,
  StockCode AS product_sku,
  Description AS product_description,
  Category AS category,
  CASE WHEN NOT isnan(q) AND q > -2147483649 AND q < 2147483648 THEN CAST(trunc(q) AS INTEGER) END AS quantity,
  {_sql_timestamp("InvoiceDate")} AS invoice_ts,
  {_sql_float("UnitPrice")} AS unit_price,
  CustomerID AS customer_id,
  Country AS country,
  {_sql_float("Discount")} AS discount_rate,
  PaymentMethod AS payment_method,
  {_sql_float("ShippingCost")} AS shipping_cost,
  SalesChannel AS sales_channel,
  CASE ReturnStatus WHEN 'Returned' THEN true WHEN 'Not Returned' THEN false END AS is_returned,
  ShipmentProvider AS shipment_provider,
  WarehouseLocation AS warehouse_location,
  CASE OrderPriority WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 ELSE -1 END AS order_priority,
  (p * q) * d + s AS invoice_total,
  (p * q) * (1.0 - d) + s AS net_amount,
  {extra}
FROM (
  SELECT *,
    {_sql_double("Quantity")} AS q,
    {_sql_double("UnitPrice")} AS p,
    {_sql_double("Discount")} AS d,
    {_sql_double("ShippingCost")} AS s
  FROM invoice_raw
) parsed
"""


# DuckDB SQL over a view ``invoice_raw`` giving the standardized rows plus
# net_amount, source_file and landed_at. Tests compare ``standardize`` with it.
STANDARDIZED_INVOICES_SQL = _standardized_sql("source_file, landed_at")

# The same with the converted raw texts alongside, prefixed ``raw_``.
STANDARDIZED_WITH_RAW_SQL = _standardized_sql(
    "source_file, landed_at, "
    + ", ".join(f"{c} AS raw_{c}" for c in ["Quantity", "InvoiceDate", "UnitPrice", "Discount", "ShippingCost", "ReturnStatus", "OrderPriority"])
)

STANDARD_COLUMN_LIST = ", ".join(STANDARD_COLUMNS)

# The standardized table a standardize job writes: the 18 columns only.
JOB_STANDARDIZE_SQL = f"SELECT {STANDARD_COLUMN_LIST} FROM ({STANDARDIZED_INVOICES_SQL})"

# Standardized rows with their file columns, as the streaming job appends them.
STREAM_STANDARDIZE_SQL = f"SELECT {STANDARD_COLUMN_LIST}, source_file, landed_at FROM ({STANDARDIZED_INVOICES_SQL})"
