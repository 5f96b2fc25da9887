"""Settlement of returned units against the purchases they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.summaries import CLEAN_WITH_RETURNS_SQL

PAIR = ["customer", "product_sku"]


def settle_returns(df: DataFrame) -> DataFrame:
    """Which purchases the units of each return came from, earliest first.

    ``df`` has clean invoices, returns with their negative quantities. A return
    takes units only from purchases of the same customer and product before it.
    Returns ``return_id``, ``purchase_id``, ``units`` and ``purchase_price``;
    units without a purchase give a row with neither id nor price.

    Purchased and given-back units are numbered from 1 within a customer and
    product. Each purchase and each return then covers a range of numbers, and
    the ends of all ranges cut them into pieces that belong to one purchase
    and one return. No purchase is joined with a return, so a customer with
    very many of both costs two sorts.
    """
    returned = F.coalesce("is_returned", F.lit(False))
    rows = df.dropna(subset=["customer_id", "product_sku", "invoice_ts", "quantity"]).where(returned | (F.col("quantity") > 0)).select(
        F.regexp_replace("customer_id", r"\A([0-9]+)\.0\z", "$1").alias("customer"),
        "product_sku", "invoice_ts", "invoice_id", "unit_price", returned.alias("returned"),
        F.when(returned, -F.col("quantity").cast("long")).otherwise(0).alias("asked"),
        F.when(returned, 0).otherwise(F.col("quantity").cast("long")).alias("bought"),
    )
    in_time = Window.partitionBy(*PAIR).orderBy("invoice_ts", "returned", "invoice_id")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"all_asked": F.sum("asked").over(so_far), "all_bought": F.sum("bought").over(so_far)})
    rows = rows.withColumn("all_unmet", F.greatest(F.lit(0), F.max(F.col("all_asked") - F.col("all_bought")).over(so_far)))
    rows = rows.withColumn("unmet", F.col("all_unmet") - F.lag("all_unmet", 1, 0).over(in_time))
    given = F.col("returned") & (F.col("asked") > F.col("unmet"))
    rows = rows.withColumns({
        "end": F.when(F.col("returned"), F.col("all_asked") - F.col("all_unmet")).otherwise(F.col("all_bought")),
        "purchase": F.when(~F.col("returned"), F.struct("invoice_id", "unit_price")),
        "taker": F.when(given, F.col("invoice_id")),
    })
    # From the last number down, the range that a piece lies in is the one whose end came last.
    downwards = Window.partitionBy(*PAIR).orderBy(F.desc("end"))
    above = downwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source = F.last("purchase", ignorenulls=True).over(above)
    rows = rows.select(
        "invoice_id", "unmet", F.last("taker", ignorenulls=True).over(above).alias("taker"), source.alias("purchase"),
        (F.col("end") - F.lead("end", 1, 0).over(downwards)).alias("units"),
    )
    piece = lambda return_id, purchase_id, units, price: F.struct(
        return_id.alias("return_id"), purchase_id.alias("purchase_id"), units.alias("units"), price.alias("purchase_price"))
    matched = piece(F.col("taker"), F.col("purchase.invoice_id"), F.col("units"), F.col("purchase.unit_price"))
    left = piece(F.col("invoice_id"), F.lit(None).cast("string"), F.col("unmet"), F.lit(None).cast("float"))
    real = F.filter(F.array(matched, left), lambda p: (p["units"] > 0) & p["return_id"].isNotNull())
    return rows.select(F.inline(real))


# DuckDB cross-check SQL: ranges of units that overlap, joined.
SETTLED_RETURNS_SQL = CLEAN_WITH_RETURNS_SQL + r""",
moves AS (
  SELECT regexp_replace(customer_id, '^([0-9]+)\.0$', '\1') AS customer, product_sku, invoice_ts, invoice_id, unit_price,
         coalesce(is_returned, false) AS returned, abs(CAST(quantity AS BIGINT)) AS n
  FROM clean WHERE customer_id IS NOT NULL AND product_sku IS NOT NULL AND invoice_ts IS NOT NULL AND quantity IS NOT NULL
    AND (coalesce(is_returned, false) OR quantity > 0)),
sums AS (SELECT *, sum(n) FILTER (WHERE returned) OVER w AS asked, sum(n) FILTER (WHERE NOT returned) OVER w AS bought FROM moves
         WINDOW w AS (PARTITION BY customer, product_sku ORDER BY invoice_ts, returned, invoice_id ROWS UNBOUNDED PRECEDING)),
met AS (SELECT *, coalesce(asked, 0) - greatest(0, max(coalesce(asked, 0) - coalesce(bought, 0)) OVER w) AS given FROM sums
        WINDOW w AS (PARTITION BY customer, product_sku ORDER BY invoice_ts, returned, invoice_id ROWS UNBOUNDED PRECEDING)),
taken AS (SELECT *, coalesce(lag(given) OVER (PARTITION BY customer, product_sku ORDER BY invoice_ts, returned, invoice_id), 0) AS before FROM met)
SELECT r.invoice_id AS return_id, p.invoice_id AS purchase_id,
       CAST(least(r.given, p.bought) - greatest(r.before, p.bought - p.n) AS BIGINT) AS units, p.unit_price AS purchase_price
FROM taken r JOIN taken p ON r.customer = p.customer AND r.product_sku = p.product_sku AND r.returned AND NOT p.returned
 AND r.before < p.bought AND p.bought - p.n < r.given AND r.given > r.before
UNION ALL
SELECT invoice_id, NULL, CAST(n - (given - before) AS BIGINT), NULL FROM taken WHERE returned AND n > given - before
"""
