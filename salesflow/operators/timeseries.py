"""Calendar views of invoice value: running totals, growth, moving averages,
shares, roll-ups, cubes and pivots.

Each view first aggregates invoice rows to its calendar grain (partial
aggregation, one small shuffle). Windows then run over that aggregate,
whose size is the number of calendar units (and categories), not rows, so
a window over all months or days is cheap even when it lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.calendar import month_index, utc_date, utc_month, utc_year

TOTAL = "invoice_total"


def _calendar(df: DataFrame) -> DataFrame:
    ts = F.col("invoice_ts")
    return df.withColumns({"year": utc_year(ts), "month": utc_month(ts)})


def monthly_running_total(monthly: DataFrame) -> DataFrame:
    """Monthly sales with the running sum over this and earlier months.

    ``monthly`` is the sales-by-month summary; months with NULL year or month
    are left out. The window spans the whole (small) monthly table.
    """
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .select("year", "month", "monthly_sales")
        .withColumn("running_sales", F.sum("monthly_sales").over(w))
    )


def category_month_growth(df: DataFrame) -> DataFrame:
    """Sales per (category, month) with the previous calendar month's and growth."""
    monthly = (
        _calendar(df.where(F.col("category").isNotNull() & F.col("invoice_ts").isNotNull()))
        .groupBy("category", "year", "month")
        .agg(F.sum(TOTAL).alias("sales"))
        .withColumn("m_idx", month_index(F.col("year"), F.col("month")))
    )
    w = Window.partitionBy("category").orderBy("m_idx")
    prev_idx = F.lag("m_idx").over(w)
    prev_sales = F.when(prev_idx == F.col("m_idx") - 1, F.lag("sales").over(w))
    out = monthly.withColumn("prev_sales", prev_sales)
    growth = F.when(
        F.col("prev_sales").isNotNull() & F.col("sales").isNotNull() & (F.col("prev_sales") != 0),
        (F.col("sales") - F.col("prev_sales")) / F.col("prev_sales"),
    )
    return out.select("category", "year", "month", "sales", "prev_sales", growth.alias("growth"))


def daily_sales_moving_average(df: DataFrame, days: int = 7) -> DataFrame:
    """Daily sales with the trailing ``days``-day average (missing days count 0)."""
    daily = (
        df.where(F.col("invoice_ts").isNotNull())
        .withColumn("sales_date", utc_date(F.col("invoice_ts")))
        .groupBy("sales_date")
        .agg(F.sum(TOTAL).alias("daily_sales"))
        .withColumn("day_no", F.unix_date("sales_date"))
    )
    w = Window.orderBy("day_no").rangeBetween(-(days - 1), 0)
    window_sum = F.coalesce(F.sum("daily_sales").over(w), F.lit(0.0))
    return daily.select("sales_date", "daily_sales", (window_sum / F.lit(float(days))).alias("avg_7d"))


def category_share_of_month(df: DataFrame) -> DataFrame:
    """Each category's sales and share of its month's sales."""
    per = (
        _calendar(df.where(F.col("invoice_ts").isNotNull()))
        .groupBy("year", "month", "category")
        .agg(F.sum(TOTAL).alias("sales"))
    )
    month_sales = F.sum("sales").over(Window.partitionBy("year", "month"))
    out = per.withColumn("month_sales", month_sales)
    share = F.when(
        F.col("sales").isNotNull() & F.col("month_sales").isNotNull() & (F.col("month_sales") != 0),
        F.col("sales") / F.col("month_sales"),
    )
    return out.select("year", "month", "category", "sales", "month_sales", share.alias("share"))


def category_month_rollup(df: DataFrame) -> DataFrame:
    """Sales and rows per (category, month), per category, and overall.

    One GROUPING SETS aggregate; ``level`` is derived from the grouping id,
    so a NULL category or month is told apart from a subtotal.
    """
    g = (
        _calendar(df)
        .groupingSets([["category", "year", "month"], ["category"], []], "category", "year", "month")
        .agg(
            F.grouping_id().alias("gid"),
            F.sum(TOTAL).alias("total_sales"),
            F.count(F.lit(1)).alias("orders"),
        )
    )
    level = F.when(F.col("gid") == 0, "month").when(F.col("gid") == 3, "category").otherwise("all")
    return g.select(level.alias("level"), "category", "year", "month", "total_sales", "orders")


def channel_country_cube(df: DataFrame) -> DataFrame:
    """Sales and rows for every combination of channel and country, with subtotals."""
    return (
        df.cube("sales_channel", "country")
        .agg(
            (F.grouping("sales_channel") == 0).alias("by_channel"),
            (F.grouping("country") == 0).alias("by_country"),
            F.sum(TOTAL).alias("total_sales"),
            F.count(F.lit(1)).alias("orders"),
        )
        .select("by_channel", "by_country", "sales_channel", "country", "total_sales", "orders")
    )


def category_month_pivot(df: DataFrame) -> DataFrame:
    """Per (category, year): one column of sales per calendar month, m01..m12."""
    months = list(range(1, 13))
    pivoted = (
        _calendar(df.where(F.col("invoice_ts").isNotNull()))
        .groupBy("category", "year")
        .pivot("month", months)
        .agg(F.sum(TOTAL))
    )
    return pivoted.select("category", "year", *[F.col(str(m)).alias(f"m{m:02d}") for m in months])


def _clean_cte() -> str:
    from salesflow.operators.quality import clean_invoices_cte

    return clean_invoices_cte("2026-01-01 00:00:00") + ",\n"


_MONTHLY = "c AS (SELECT *, CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month FROM clean)\n"

# DuckDB cross-check SQL over the raw table, test as_of.
MONTHLY_RUNNING_TOTAL_SQL = _clean_cte() + _MONTHLY + """,
m AS (SELECT year, month, sum(invoice_total) AS monthly_sales FROM c WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT year, month, monthly_sales,
       sum(monthly_sales) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sales
FROM m
"""

CATEGORY_MONTH_GROWTH_SQL = _clean_cte() + _MONTHLY + """,
m AS (SELECT category, year, month, sum(invoice_total) AS sales FROM c
      WHERE category IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.category, a.year, a.month, a.sales, b.sales AS prev_sales,
       CASE WHEN b.sales IS NOT NULL AND a.sales IS NOT NULL AND b.sales <> 0
            THEN (a.sales - b.sales) / b.sales END AS growth
FROM m a LEFT JOIN m b ON a.category = b.category AND a.year * 12 + a.month - 1 = b.year * 12 + b.month
"""

DAILY_SALES_MOVING_AVERAGE_SQL = _clean_cte() + """
d AS (SELECT CAST(invoice_ts AS DATE) AS sales_date, sum(invoice_total) AS daily_sales
      FROM clean WHERE invoice_ts IS NOT NULL GROUP BY 1)
SELECT a.sales_date, a.daily_sales,
       coalesce((SELECT sum(b.daily_sales) FROM d b
                 WHERE b.sales_date BETWEEN a.sales_date - INTERVAL 6 DAY AND a.sales_date), 0) / 7.0 AS avg_7d
FROM d a
"""

CATEGORY_SHARE_OF_MONTH_SQL = _clean_cte() + _MONTHLY + """,
m AS (SELECT year, month, category, sum(invoice_total) AS sales FROM c WHERE invoice_ts IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT year, month, sum(sales) AS month_sales FROM m GROUP BY 1, 2)
SELECT m.year, m.month, m.category, m.sales, t.month_sales,
       CASE WHEN m.sales IS NOT NULL AND t.month_sales IS NOT NULL AND t.month_sales <> 0
            THEN m.sales / t.month_sales END AS share
FROM m JOIN t ON m.year = t.year AND m.month = t.month
"""

CATEGORY_MONTH_ROLLUP_SQL = _clean_cte() + _MONTHLY + """
SELECT 'month' AS level, category, year, month, sum(invoice_total) AS total_sales, count(*) AS orders
FROM c GROUP BY category, year, month
UNION ALL
SELECT 'category', category, NULL, NULL, sum(invoice_total), count(*) FROM c GROUP BY category
UNION ALL
SELECT 'all', NULL, NULL, NULL, sum(invoice_total), count(*) FROM c
"""

CHANNEL_COUNTRY_CUBE_SQL = _clean_cte() + """
x AS (SELECT 1)
SELECT true AS by_channel, true AS by_country, sales_channel, country, sum(invoice_total) AS total_sales, count(*) AS orders
FROM clean GROUP BY sales_channel, country
UNION ALL SELECT true, false, sales_channel, NULL, sum(invoice_total), count(*) FROM clean GROUP BY sales_channel
UNION ALL SELECT false, true, NULL, country, sum(invoice_total), count(*) FROM clean GROUP BY country
UNION ALL SELECT false, false, NULL, NULL, sum(invoice_total), count(*) FROM clean
"""

CATEGORY_MONTH_PIVOT_SQL = _clean_cte() + _MONTHLY + """
SELECT category, year, """ + ", ".join(
    f"sum(invoice_total) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13)
) + """
FROM c WHERE invoice_ts IS NOT NULL GROUP BY category, year
"""
