"""Product views: the product dimension, best sellers per month, invoice
value outliers, heavy hitters and value quantiles.

Per-product statistics are aggregates (combined map-side). Where rows must
meet their product's statistics (outliers), the statistics table, one row
per product, is joined back; Spark broadcasts it when its measured size is
under the broadcast threshold and otherwise shuffles, splitting a skewed
product's rows with adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.calendar import utc_month, utc_year

TOTAL = "invoice_total"


def _trimmed(c):
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def product_dimension(df: DataFrame) -> DataFrame:
    """Per product code: usual description and category, first and last sale, rows.

    One GROUPING SETS pass counts (sku, description form), (sku, category)
    and sku rows; a second per-sku aggregate picks the most frequent values
    (ties to the smaller text in binary order).
    """
    base = df.where(F.col("product_sku").isNotNull()).withColumn(
        "form", F.nullif(_trimmed(F.col("product_description")), F.lit(""))
    )
    g = base.groupingSets(
        [["product_sku", "form"], ["product_sku", "category"], ["product_sku"]], "product_sku", "form", "category"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )
    by_form = (F.col("gid") == 1) & F.col("form").isNotNull()
    by_category = (F.col("gid") == 2) & F.col("category").isNotNull()
    whole = F.col("gid") == 3

    def most_frequent(cond, value):
        return F.min_by(F.when(cond, value), F.when(cond, F.struct(-F.col("n"), value)))

    return g.groupBy("product_sku").agg(
        most_frequent(by_form, F.col("form")).alias("description"),
        most_frequent(by_category, F.col("category")).alias("category"),
        F.max(F.when(whole, F.col("first_ts"))).alias("first_sold"),
        F.max(F.when(whole, F.col("last_ts"))).alias("last_sold"),
        F.max(F.when(whole, F.col("n"))).alias("rows"),
    )


def top_products_by_month(df: DataFrame, k: int = 10) -> DataFrame:
    """The best-selling products of each UTC month by value, ranks up to k, ties kept.

    The window is partitioned by month over the (month, product) aggregate,
    so a partition holds at most one row per product.
    """
    ts = F.col("invoice_ts")
    per = (
        df.where(ts.isNotNull() & F.col("product_sku").isNotNull())
        .withColumns({"year": utc_year(ts), "month": utc_month(ts)})
        .groupBy("year", "month", "product_sku")
        .agg(F.sum(TOTAL).alias("sales"))
        .where(F.col("sales").isNotNull() & ~F.isnan("sales"))
    )
    rank = F.rank().over(Window.partitionBy("year", "month").orderBy(F.col("sales").desc()))
    return per.withColumn("sales_rank", rank.cast("int")).where(F.col("sales_rank") <= k)


def invoice_total_outliers(df: DataFrame, min_rows: int = 10, sigmas: float = 4.0) -> DataFrame:
    """Rows whose value lies more than ``sigmas`` population deviations from
    their product's mean (products with at least ``min_rows`` values)."""
    counted = df.where(
        F.col("product_sku").isNotNull() & F.col(TOTAL).isNotNull() & ~F.isnan(TOTAL)
    ).select("invoice_id", "product_sku", TOTAL)
    stats = (
        counted.groupBy("product_sku")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(TOTAL).alias("product_mean"),
            F.stddev_pop(TOTAL).alias("product_stddev"),
        )
        .where((F.col("n") >= min_rows) & (F.col("product_stddev") > 0))
        .drop("n")
    )
    joined = counted.join(stats, "product_sku")
    z = (F.col(TOTAL) - F.col("product_mean")) / F.col("product_stddev")
    return joined.where(
        F.abs(F.col(TOTAL) - F.col("product_mean")) > F.lit(sigmas) * F.col("product_stddev")
    ).select("invoice_id", "product_sku", TOTAL, "product_mean", "product_stddev", z.alias("z"))


def heavy_hitter_products(df: DataFrame, threshold: float = 0.0015) -> DataFrame:
    """Products whose share of keyed rows is at least ``threshold``.

    One scan: per-product counts combine map-side (each task keeps one
    counter per product it sees, like a frequent-items summary without
    eviction); the total is a scalar subquery over those counts. Shares are
    exact, so any threshold between the reporting bounds is safe.
    """
    counts = df.where(F.col("product_sku").isNotNull()).groupBy("product_sku").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = counts.agg(F.sum("n")).scalar()
    share = (F.col("n") / total).alias("est_share")
    return counts.select("product_sku", share).where(F.col("est_share") >= threshold)


def approx_total_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice value per category.

    Greenwald-Khanna summaries (``percentile_approx``) merge across tasks;
    the rank error is at most 1/accuracy of each category's rows.
    """
    vals = df.where(F.col(TOTAL).isNotNull() & ~F.isnan(TOTAL))
    q = F.percentile_approx(TOTAL, [0.5, 0.9, 0.99], accuracy)
    return vals.groupBy("category").agg(q.alias("q")).select(
        "category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_distinct_customers_by_month(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per UTC month."""
    ts = F.col("invoice_ts")
    return (
        df.where(ts.isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(utc_year(ts).alias("year"), utc_month(ts).alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
    )


def _clean_cte() -> str:
    from salesflow.operators.quality import clean_invoices_cte

    return clean_invoices_cte("2026-01-01 00:00:00") + ",\n"


def _std_cte() -> str:
    from salesflow.operators.standardize import STANDARDIZED_INVOICES_SQL

    return f"WITH standardized AS ({STANDARDIZED_INVOICES_SQL}),\n"


# DuckDB cross-check SQL over the raw table, test as_of.
PRODUCT_DIMENSION_SQL = _std_cte() + """
s AS (SELECT *, nullif(regexp_replace(product_description, '^\\s+|\\s+$', '', 'g'), '') AS form
      FROM standardized WHERE product_sku IS NOT NULL),
d AS (SELECT product_sku, arg_min(form, (-n, form)) AS description
      FROM (SELECT product_sku, form, count(*) AS n FROM s WHERE form IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
k AS (SELECT product_sku, arg_min(category, (-n, category)) AS category
      FROM (SELECT product_sku, category, count(*) AS n FROM s WHERE category IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
b AS (SELECT product_sku, min(invoice_ts) AS first_sold, max(invoice_ts) AS last_sold, count(*) AS rows FROM s GROUP BY 1)
SELECT b.product_sku, d.description, k.category, b.first_sold, b.last_sold, b.rows
FROM b LEFT JOIN d USING (product_sku) LEFT JOIN k USING (product_sku)
"""

TOP_PRODUCTS_BY_MONTH_SQL = _clean_cte() + """
m AS (SELECT CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month, product_sku,
             sum(invoice_total) AS sales
      FROM clean WHERE invoice_ts IS NOT NULL AND product_sku IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY sales DESC) AS INTEGER) AS sales_rank
      FROM m WHERE sales IS NOT NULL AND NOT isnan(sales))
SELECT * FROM r WHERE sales_rank <= 10
"""

INVOICE_TOTAL_OUTLIERS_SQL = _clean_cte() + """
c AS (SELECT invoice_id, product_sku, invoice_total FROM clean
      WHERE product_sku IS NOT NULL AND invoice_total IS NOT NULL AND NOT isnan(invoice_total)),
s AS (SELECT product_sku, avg(invoice_total) AS product_mean, stddev_pop(invoice_total) AS product_stddev
      FROM c GROUP BY 1 HAVING count(*) >= 10 AND stddev_pop(invoice_total) > 0)
SELECT c.invoice_id, c.product_sku, c.invoice_total, s.product_mean, s.product_stddev,
       (c.invoice_total - s.product_mean) / s.product_stddev AS z
FROM c JOIN s USING (product_sku)
WHERE abs(c.invoice_total - s.product_mean) > 4 * s.product_stddev
"""


def price_changes_by_product(df: DataFrame) -> DataFrame:
    """Per product: distinct unit prices, lowest and highest, and the first and
    last price by invoice time (ties to the lower price), with the change.

    Rows with NULL or NaN price, or without a date, are left out. One
    aggregate per product; ``min_by``/``max_by`` keep only one candidate per
    product and task, so a best-selling product costs no more than others.
    """
    base = df.where(
        F.col("product_sku").isNotNull()
        & F.col("invoice_ts").isNotNull()
        & F.col("unit_price").isNotNull()
        & ~F.isnan("unit_price")
    )
    first_key = F.struct(F.col("invoice_ts"), F.col("unit_price"))
    last_key = F.struct(F.col("invoice_ts"), -F.col("unit_price"))
    return (
        base.groupBy("product_sku")
        .agg(
            F.countDistinct("unit_price").alias("prices"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            F.min_by("unit_price", first_key).alias("first_price"),
            F.max_by("unit_price", last_key).alias("last_price"),
        )
        .withColumn(
            "change",
            F.when(
                F.col("first_price") != 0,
                (F.col("last_price") - F.col("first_price")).cast("double") / F.col("first_price"),
            ),
        )
    )


PRICE_CHANGES_BY_PRODUCT_SQL = _clean_cte() + """
p AS (SELECT * FROM clean WHERE product_sku IS NOT NULL AND invoice_ts IS NOT NULL
      AND unit_price IS NOT NULL AND NOT isnan(unit_price))
SELECT product_sku, count(DISTINCT unit_price) AS prices, min(unit_price) AS min_price, max(unit_price) AS max_price,
       arg_min(unit_price, (invoice_ts, unit_price)) AS first_price,
       arg_max(unit_price, (invoice_ts, -unit_price)) AS last_price,
       CASE WHEN arg_min(unit_price, (invoice_ts, unit_price)) <> 0
            THEN (CAST(arg_max(unit_price, (invoice_ts, -unit_price)) AS DOUBLE)
                  - arg_min(unit_price, (invoice_ts, unit_price))) / arg_min(unit_price, (invoice_ts, unit_price)) END AS change
FROM p GROUP BY product_sku
"""
