"""Customer views: RFM, the customer dimension, first-time versus returning
buyers, cohort retention, and top customers by revenue.

Everything starts from per-customer (or per customer-month) aggregates, which
combine map-side, so the marketplace account that holds a tenth of all rows
costs no more than a small customer. Windows run over those aggregates,
partitioned by customer, where a partition holds one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.calendar import month_index, utc_month, utc_year

TOTAL = "invoice_total"
_MICROS_PER_DAY = 86_400_000_000


def customer_rfm(df: DataFrame, as_of) -> DataFrame:
    """Last purchase, whole days since it, distinct invoices and total value."""
    base = df.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())
    agg = base.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_purchase"),
        F.countDistinct("invoice_id").alias("frequency"),
        F.sum(TOTAL).alias("monetary"),
    )
    gap = F.unix_micros(as_of) - F.unix_micros(F.col("last_purchase"))
    recency = F.floor(gap / F.lit(_MICROS_PER_DAY)).cast("int")
    return agg.select("customer_id", "last_purchase", recency.alias("recency_days"), "frequency", "monetary")


def customer_dimension(df: DataFrame) -> DataFrame:
    """One row per customer: home country, first/last purchase, rows, channels.

    One GROUPING SETS pass counts (customer, country), (customer, channel)
    and customer rows together; a second aggregate per customer picks the
    most frequent country (ties to the smaller text) and counts channels.
    """
    base = df.where(F.col("customer_id").isNotNull())
    g = base.groupingSets(
        [["customer_id", "country"], ["customer_id", "sales_channel"], ["customer_id"]],
        "customer_id",
        "country",
        "sales_channel",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )
    # grouping_id bits: country=2, sales_channel=1 when not grouped.
    by_country = (F.col("gid") == 1) & F.col("country").isNotNull()
    by_channel = (F.col("gid") == 2) & F.col("sales_channel").isNotNull()
    whole = F.col("gid") == 3
    return g.groupBy("customer_id").agg(
        F.min_by(
            F.when(by_country, F.col("country")), F.when(by_country, F.struct(-F.col("n"), F.col("country")))
        ).alias("home_country"),
        F.max(F.when(whole, F.col("first_ts"))).alias("first_purchase"),
        F.max(F.when(whole, F.col("last_ts"))).alias("last_purchase"),
        F.max(F.when(whole, F.col("n"))).alias("orders"),
        F.count_if(by_channel).alias("channels"),
    )


def _customer_months(df: DataFrame) -> DataFrame:
    """(customer, month) aggregates with each customer's first month."""
    ts = F.col("invoice_ts")
    cm = (
        df.where(F.col("customer_id").isNotNull() & ts.isNotNull())
        .withColumns({"year": utc_year(ts), "month": utc_month(ts)})
        .groupBy("customer_id", "year", "month")
        .agg(F.sum(TOTAL).alias("sales"))
        .withColumn("m_idx", month_index(F.col("year"), F.col("month")))
    )
    return cm.withColumn("first_idx", F.min("m_idx").over(Window.partitionBy("customer_id")))


def new_vs_returning_by_month(df: DataFrame) -> DataFrame:
    """Per month: first-time and returning customers and their invoice value."""
    cm = _customer_months(df)
    is_new = F.col("m_idx") == F.col("first_idx")
    return cm.groupBy("year", "month").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.sum(F.when(is_new, F.col("sales"))).alias("new_sales"),
        F.sum(F.when(~is_new, F.col("sales"))).alias("returning_sales"),
    )


def customer_cohort_retention(df: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers active N months later."""
    cm = _customer_months(df).withColumn("months_since", (F.col("m_idx") - F.col("first_idx")).cast("int"))
    cohorts = cm.groupBy("first_idx", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("first_idx")
    )
    out = cohorts.withColumn("cohort_size", size)
    return out.select(
        (F.floor(F.col("first_idx") / 12)).cast("int").alias("cohort_year"),
        (F.pmod(F.col("first_idx"), F.lit(12)) + 1).cast("int").alias("cohort_month"),
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def top_customers_by_revenue(df: DataFrame, k: int = 100) -> DataFrame:
    """Customers ranked by total invoice value, ranks up to ``k``, ties kept.

    Spark cuts each partition to its own ``k`` first ranks before the final
    window, which so sees few rows rather than every customer.
    """
    per = (
        df.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(TOTAL).alias("revenue"), F.count(F.lit(1)).alias("orders"))
        .where(F.col("revenue").isNotNull() & ~F.isnan("revenue"))
    )
    rank = F.rank().over(Window.orderBy(F.col("revenue").desc()))
    return (
        per.withColumn("revenue_rank", rank.cast("int"))
        .where(F.col("revenue_rank") <= k)
        .select("customer_id", "revenue", "orders", "revenue_rank")
    )


def _clean_cte() -> str:
    from salesflow.operators.quality import clean_invoices_cte

    return clean_invoices_cte("2026-01-01 00:00:00") + ",\n"


# DuckDB cross-check SQL over the raw table, test as_of.
CUSTOMER_RFM_SQL = _clean_cte() + """
x AS (SELECT 1)
SELECT customer_id, max(invoice_ts) AS last_purchase,
       CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max(invoice_ts))) / 86400000000.0) AS INTEGER) AS recency_days,
       count(DISTINCT invoice_id) AS frequency, sum(invoice_total) AS monetary
FROM clean WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_DIMENSION_SQL = _clean_cte() + """
cc AS (SELECT customer_id, country, count(*) AS n FROM clean WHERE customer_id IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2),
home AS (SELECT customer_id, arg_min(country, (-n, country)) AS home_country FROM cc GROUP BY 1),
base AS (SELECT customer_id, min(invoice_ts) AS first_purchase, max(invoice_ts) AS last_purchase, count(*) AS orders,
                count(DISTINCT sales_channel) AS channels
         FROM clean WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT b.customer_id, h.home_country, b.first_purchase, b.last_purchase, b.orders, b.channels
FROM base b LEFT JOIN home h ON b.customer_id = h.customer_id
"""

_CM = """
cm AS (SELECT customer_id, year(invoice_ts) * 12 + month(invoice_ts) - 1 AS m_idx, sum(invoice_total) AS sales
       FROM clean WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY 1, 2),
f AS (SELECT customer_id, min(m_idx) AS first_idx FROM cm GROUP BY 1),
j AS (SELECT cm.*, f.first_idx FROM cm JOIN f USING (customer_id))
"""

NEW_VS_RETURNING_BY_MONTH_SQL = _clean_cte() + _CM + """
SELECT CAST(m_idx // 12 AS INTEGER) AS year, CAST(m_idx % 12 + 1 AS INTEGER) AS month,
       count(*) FILTER (WHERE m_idx = first_idx) AS new_customers,
       count(*) FILTER (WHERE m_idx <> first_idx) AS returning_customers,
       sum(sales) FILTER (WHERE m_idx = first_idx) AS new_sales,
       sum(sales) FILTER (WHERE m_idx <> first_idx) AS returning_sales
FROM j GROUP BY m_idx
"""

CUSTOMER_COHORT_RETENTION_SQL = _clean_cte() + _CM + """,
a AS (SELECT first_idx, CAST(m_idx - first_idx AS INTEGER) AS months_since, count(*) AS active_customers FROM j GROUP BY 1, 2),
s AS (SELECT first_idx, active_customers AS cohort_size FROM a WHERE months_since = 0)
SELECT CAST(a.first_idx // 12 AS INTEGER) AS cohort_year, CAST(a.first_idx % 12 + 1 AS INTEGER) AS cohort_month,
       a.months_since, a.active_customers, s.cohort_size, a.active_customers / s.cohort_size AS retention
FROM a JOIN s USING (first_idx)
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = _clean_cte() + """
r AS (SELECT customer_id, sum(invoice_total) AS revenue, count(*) AS orders FROM clean
      WHERE customer_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM r
           WHERE revenue IS NOT NULL AND NOT isnan(revenue))
SELECT customer_id, revenue, orders, revenue_rank FROM ranked WHERE revenue_rank <= 100
"""
