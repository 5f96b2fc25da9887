"""Sales summaries over invoice rows.

Each summary is one ``groupBy`` aggregation: Spark aggregates partially on the
map side, so the shuffle carries one row per group and task, whatever the
skew of the grouping key. NULL group values form their own group, sums and
means skip NULL values (NULL when all are NULL) and NaN propagates, which is
Spark's native semantics. Nothing is rounded or ordered.

``gold_summaries`` computes the five published summaries with a single
GROUPING SETS aggregate, so the clean table is scanned once for all five.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.calendar import utc_month, utc_year
from salesflow.operators.quality import clean_invoices_cte
from salesflow.operators.standardize import STANDARDIZED_INVOICES_SQL

TOTAL = "invoice_total"


def _returns(df_col_is_returned="is_returned"):
    return F.count_if(F.coalesce(F.col(df_col_is_returned), F.lit(False)))


def _rate(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))


def with_calendar(df: DataFrame) -> DataFrame:
    """Add UTC ``year`` and ``month`` of invoice_ts."""
    return df.withColumns({"year": utc_year(F.col("invoice_ts")), "month": utc_month(F.col("invoice_ts"))})


def sales_by_category(df: DataFrame) -> DataFrame:
    return df.groupBy("category").agg(
        F.sum(TOTAL).alias("total_sales"), F.sum("quantity").alias("total_quantity")
    )


def customer_order_value(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.avg(TOTAL).alias("avg_order_value"),
        F.count("invoice_id").alias("num_orders"),
        F.sum(TOTAL).alias("total_revenue"),
    )


def sales_by_month(df: DataFrame) -> DataFrame:
    return (
        with_calendar(df)
        .groupBy("year", "month")
        .agg(F.sum(TOTAL).alias("monthly_sales"), F.avg(TOTAL).alias("avg_order_value"))
    )


def sales_by_product(df: DataFrame) -> DataFrame:
    return df.groupBy("product_sku").agg(
        F.sum("quantity").alias("total_quantity_sold"), F.sum(TOTAL).alias("total_sales")
    )


def returns_by_product(df: DataFrame) -> DataFrame:
    """Returned rows (NULL flag counts as not returned), keyed rows, and their ratio."""
    return (
        df.groupBy("product_sku")
        .agg(_returns().alias("returns"), F.count("invoice_id").alias("total_orders"))
        .withColumn("return_rate", _rate("returns", "total_orders"))
    )


def net_sales_by_category(df_with_net: DataFrame) -> DataFrame:
    """Per category, the sum of net amounts (price after discount) and units."""
    return df_with_net.groupBy("category").agg(
        F.sum("net_amount").alias("net_sales"), F.sum("quantity").alias("total_quantity")
    )


def sales_by_country(df: DataFrame) -> DataFrame:
    """Invoice value, rows and distinct customers per country.

    The distinct count is planned by Spark as a two-level aggregate on
    (country, customer_id), both levels partial, so it stays shuffle-light.
    """
    return df.groupBy("country").agg(
        F.sum(TOTAL).alias("total_sales"),
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
    )


def sales_by_channel_payment(df: DataFrame) -> DataFrame:
    return df.groupBy("sales_channel", "payment_method").agg(
        F.sum(TOTAL).alias("total_sales"),
        F.count(F.lit(1)).alias("orders"),
        F.avg("discount_rate").cast("double").alias("avg_discount"),
    )


def carrier_warehouse_returns(df: DataFrame) -> DataFrame:
    """Shipments, returns, return rate and mean shipping per carrier and warehouse."""
    return (
        df.groupBy("shipment_provider", "warehouse_location")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            _returns().alias("returns"),
            F.avg("shipping_cost").cast("double").alias("avg_shipping"),
        )
        .withColumn("return_rate", _rate("returns", "shipments"))
        .select("shipment_provider", "warehouse_location", "shipments", "returns", "return_rate", "avg_shipping")
    )


# Published summary tables: name -> (grouping columns, output columns).
GOLD_TABLES = {
    "total_sales_by_category": (["category"], ["category", "total_sales", "total_quantity"]),
    "avg_order_by_customer": (
        ["customer_id"],
        ["customer_id", "avg_order_value", "num_orders", "total_revenue"],
    ),
    "sales_by_month": (["year", "month"], ["year", "month", "monthly_sales", "avg_order_value"]),
    "sales_by_product": (["product_sku"], ["product_sku", "total_quantity_sold", "total_sales"]),
    "returns_by_product": (["product_sku"], ["product_sku", "returns", "total_orders", "return_rate"]),
}


def gold_summaries(clean: DataFrame, parts: Sequence[str] = ()) -> DataFrame:
    """The five published summaries from one scan and one shuffle.

    A GROUPING SETS aggregate over (category), (customer_id), (year, month)
    and (product_sku) computes every measure once per group; each table is
    then a filter on the grouping id. The caller should persist the shared
    aggregate (its size is the number of groups, not rows) before writing
    several tables from it.

    ``parts`` names columns by which each group is further split;
    ``combine_summaries`` puts the parts together.
    """
    base = with_calendar(clean).select(
        *parts,
        "category", "customer_id", "year", "month", "product_sku", "invoice_id", "quantity", TOTAL, "is_returned"
    )
    sets = [["category"], ["customer_id"], ["year", "month"], ["product_sku"]]
    grouped = base.groupingSets(
        [[F.col(c) for c in (*parts, *s)] for s in sets], *parts, "category", "customer_id", "year", "month", "product_sku"
    ).agg(
        F.grouping_id().alias("gid"),
        F.sum(TOTAL).alias("sum_total"),
        F.avg(TOTAL).alias("avg_total"),
        F.count(TOTAL).alias("total_rows"),
        F.sum("quantity").alias("sum_quantity"),
        F.count("invoice_id").alias("keyed_rows"),
        _returns().alias("returns"),
    )
    return grouped


_GOLD_COLUMNS = ["category", "customer_id", "year", "month", "product_sku"]


def combine_summaries(parts: DataFrame) -> DataFrame:
    """``gold_summaries`` of all rows from those of separate parts of them."""
    sums = ["sum_total", "total_rows", "sum_quantity", "keyed_rows", "returns"]
    whole = parts.groupBy("gid", *_GOLD_COLUMNS).agg(*(F.sum(c).alias(c) for c in sums))
    return whole.withColumn("avg_total", F.when(F.col("total_rows") > 0, F.col("sum_total") / F.col("total_rows")))


def gid_of(cols) -> int:
    """The grouping id of a grouping set: bit (n-1-i) is set for every
    column i of the aggregate that is not grouped."""
    n = len(_GOLD_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(_GOLD_COLUMNS) if c not in cols)


def gold_gid(table: str) -> int:
    """The grouping id whose groups form a published summary table."""
    return gid_of(GOLD_TABLES[table][0])


def split_gold(grouped: DataFrame) -> dict[str, DataFrame]:
    """The five tables out of the ``gold_summaries`` aggregate."""

    g = F.col("gid")
    return {
        "total_sales_by_category": grouped.where(g == gid_of(["category"])).select(
            "category", F.col("sum_total").alias("total_sales"), F.col("sum_quantity").alias("total_quantity")
        ),
        "avg_order_by_customer": grouped.where(g == gid_of(["customer_id"])).select(
            "customer_id",
            F.col("avg_total").alias("avg_order_value"),
            F.col("keyed_rows").alias("num_orders"),
            F.col("sum_total").alias("total_revenue"),
        ),
        "sales_by_month": grouped.where(g == gid_of(["year", "month"])).select(
            "year", "month", F.col("sum_total").alias("monthly_sales"), F.col("avg_total").alias("avg_order_value")
        ),
        "sales_by_product": grouped.where(g == gid_of(["product_sku"])).select(
            "product_sku", F.col("sum_quantity").alias("total_quantity_sold"), F.col("sum_total").alias("total_sales")
        ),
        "returns_by_product": grouped.where(g == gid_of(["product_sku"])).select(
            "product_sku",
            "returns",
            F.col("keyed_rows").alias("total_orders"),
            _rate("returns", "keyed_rows").alias("return_rate"),
        ),
    }


def summary_measures(tables: dict[str, DataFrame]) -> DataFrame:
    """Every value of the published summaries as one row: table, group, measure, value.

    Months are groups named YYYY-MM.
    """
    found = []
    for name, table in tables.items():
        groups, columns = GOLD_TABLES[name]
        month = F.concat_ws("-", F.lpad(F.col("year").cast("string"), 4, "0"), F.lpad(F.col("month").cast("string"), 2, "0")) if "year" in groups else None
        key = F.col(groups[0]) if month is None else F.when(F.col("year").isNotNull(), month)
        values = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in columns if c not in groups))
        found.append(table.select(F.lit(name).alias("table_name"), key.alias("group_key"), F.inline(values)))
    return functools.reduce(DataFrame.unionByName, found)


# DuckDB cross-check SQL, over views of the raw tables, for the test as_of.
TEST_AS_OF = "2026-01-01 00:00:00"
_CLEAN = clean_invoices_cte(TEST_AS_OF)

SALES_BY_CATEGORY_SQL = _CLEAN + """
SELECT category, sum(invoice_total) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM clean GROUP BY category
"""

CUSTOMER_ORDER_VALUE_SQL = _CLEAN + """
SELECT customer_id, avg(invoice_total) AS avg_order_value, count(invoice_id) AS num_orders,
       sum(invoice_total) AS total_revenue
FROM clean GROUP BY customer_id
"""

SALES_BY_MONTH_SQL = _CLEAN + """
SELECT CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
       sum(invoice_total) AS monthly_sales, avg(invoice_total) AS avg_order_value
FROM clean GROUP BY 1, 2
"""

SALES_BY_PRODUCT_SQL = _CLEAN + """
SELECT product_sku, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, sum(invoice_total) AS total_sales
FROM clean GROUP BY product_sku
"""

RETURNS_BY_PRODUCT_SQL = _CLEAN + """
SELECT product_sku, count(*) FILTER (WHERE is_returned) AS returns, count(invoice_id) AS total_orders,
       CASE WHEN count(invoice_id) > 0
            THEN (count(*) FILTER (WHERE is_returned)) / count(invoice_id) END AS return_rate
FROM clean GROUP BY product_sku
"""

NET_SALES_BY_CATEGORY_SQL = _CLEAN + """
SELECT category, sum(net_amount) AS net_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM clean GROUP BY category
"""

SALES_BY_COUNTRY_SQL = _CLEAN + """
SELECT country, sum(invoice_total) AS total_sales, count(*) AS orders, count(DISTINCT customer_id) AS customers
FROM clean GROUP BY country
"""

SALES_BY_CHANNEL_PAYMENT_SQL = _CLEAN + """
SELECT sales_channel, payment_method, sum(invoice_total) AS total_sales, count(*) AS orders,
       avg(discount_rate) AS avg_discount
FROM clean GROUP BY sales_channel, payment_method
"""

CARRIER_WAREHOUSE_RETURNS_SQL = f"""
WITH standardized AS ({STANDARDIZED_INVOICES_SQL})
SELECT shipment_provider, warehouse_location, count(*) AS shipments,
       count(*) FILTER (WHERE is_returned) AS returns,
       (count(*) FILTER (WHERE is_returned)) / count(*) AS return_rate,
       avg(shipping_cost) AS avg_shipping
FROM standardized GROUP BY shipment_provider, warehouse_location
"""

RETURNS_BY_PRODUCT_UNVALIDATED_SQL = f"""
WITH standardized AS ({STANDARDIZED_INVOICES_SQL})
SELECT product_sku, count(*) FILTER (WHERE is_returned) AS returns, count(invoice_id) AS total_orders,
       CASE WHEN count(invoice_id) > 0
            THEN (count(*) FILTER (WHERE is_returned)) / count(invoice_id) END AS return_rate
FROM standardized GROUP BY product_sku
"""

# Clean invoices when returned ones may carry a negative quantity.
CLEAN_WITH_RETURNS_SQL = _CLEAN.replace(
    "WHERE quantity < 0 OR unit_price < 0",
    "WHERE (quantity < 0 AND NOT coalesce(is_returned, false)) OR unit_price < 0",
)

RETURNS_BY_PRODUCT_EXEMPT_SQL = CLEAN_WITH_RETURNS_SQL + """
SELECT product_sku, count(*) FILTER (WHERE is_returned) AS returns, count(invoice_id) AS total_orders,
       CASE WHEN count(invoice_id) > 0
            THEN (count(*) FILTER (WHERE is_returned)) / count(invoice_id) END AS return_rate
FROM clean GROUP BY product_sku
"""

JOB_AGGREGATE_SQL = _CLEAN + """,
c AS (SELECT *, year(invoice_ts) AS y, month(invoice_ts) AS m FROM clean)
SELECT 'total_sales_by_category' AS table_name, count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS row_count FROM c
UNION ALL SELECT 'avg_order_by_customer', count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM c
UNION ALL SELECT 'sales_by_month', (SELECT count(*) FROM (SELECT DISTINCT y, m FROM c)) FROM (SELECT 1)
UNION ALL SELECT 'sales_by_product', count(DISTINCT product_sku) + max(CASE WHEN product_sku IS NULL THEN 1 ELSE 0 END) FROM c
UNION ALL SELECT 'returns_by_product', count(DISTINCT product_sku) + max(CASE WHEN product_sku IS NULL THEN 1 ELSE 0 END) FROM c
"""


def _measures_sql() -> str:
    queries = {
        "total_sales_by_category": SALES_BY_CATEGORY_SQL,
        "avg_order_by_customer": CUSTOMER_ORDER_VALUE_SQL,
        "sales_by_month": SALES_BY_MONTH_SQL,
        "sales_by_product": SALES_BY_PRODUCT_SQL,
        "returns_by_product": RETURNS_BY_PRODUCT_SQL,
    }
    parts = []
    for name, (groups, columns) in GOLD_TABLES.items():
        key = groups[0] if len(groups) == 1 else "CASE WHEN year IS NOT NULL THEN format('{:04d}-{:02d}', year, month) END"
        parts += [
            f"SELECT '{name}' AS table_name, {key} AS group_key, '{c}' AS measure, CAST({c} AS DOUBLE) AS value FROM ({queries[name]})"
            for c in columns
            if c not in groups
        ]
    return " UNION ALL ".join(parts)


# DuckDB cross-check SQL: every value of the five summary tables, one row each.
SUMMARY_MEASURES_SQL = _measures_sql()
