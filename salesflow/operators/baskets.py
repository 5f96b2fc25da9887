"""Products bought by many of the same customers (pair support), for cross-selling.

Counting pairs by expanding each customer's basket into all of its pairs
would make one large basket (the marketplace account buys most of the
catalogue) produce a quadratic number of rows in one task. Instead:

1. Only products bought by at least ``min_customers`` customers can be in a
   reported pair (support is anti-monotone), so the catalogue is pruned to
   those frequent products first.
2. Frequent products are numbered and cut into tiles, customers are hashed
   into blocks. For each block and pair of tiles, the 0/1 matrices X and Y of
   customers × products give the pair counts as XᵀY, a dense matrix product
   in numpy. Memory per task depends on the size of a tile and a block, not
   on the number of products or customers.
3. The per-block counts are summed by pair and filtered by the threshold.

The narrow (customer, product) table is staged once in the shared
checkpoint folder, so the counts that size the blocks do not recompute the
upstream validation.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.session import stage

TILE_PRODUCTS = 2_048
BLOCK_ROWS = 4_000_000
# Customers whose dense rows are held at once (float32: 32 MB for each tile).
CHUNK_CUSTOMERS = 4_096


def _tile_counts(tile: int):
    """Pair counts of one block of customers between two tiles of products."""

    def counts(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        _, first, second = key
        pdf = pdf.assign(row=pd.factorize(pdf["customer_id"])[0]).sort_values("row")
        rows, products = pdf["row"].to_numpy(), pdf["p"].to_numpy()
        total = np.zeros((tile, tile))
        for start in range(0, int(rows[-1]) + 1, CHUNK_CUSTOMERS):
            part = slice(*np.searchsorted(rows, [start, start + CHUNK_CUSTOMERS]))
            row, product = rows[part] - start, products[part]
            sides = []
            for number in (first, second):
                inside = product // tile == number
                side = np.zeros((row[-1] + 1, tile), dtype=np.float32)
                side[row[inside], product[inside] % tile] = 1.0
                sides.append(side)
            total += sides[0].T @ sides[1]
        a, b = np.nonzero(np.triu(total, k=1) if first == second else total)
        return pd.DataFrame({"a": a + first * tile, "b": b + second * tile, "n": total[a, b].astype(np.int64)})

    return counts


def product_pairs(
    df: DataFrame,
    min_share: float = 0.01,
    min_customers_floor: int = 2,
    tile_products: int = TILE_PRODUCTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Pairs of products bought by at least max(floor, ceil(min_share × N)) customers.

    N is the number of customers with at least one product. Returns
    product_a < product_b (binary text order), customers and support.
    """
    baskets = stage(
        df.where(F.col("customer_id").isNotNull() & F.col("product_sku").isNotNull())
        .select("customer_id", "product_sku")
        .distinct(),
        "baskets",
    )
    n_customers = baskets.select("customer_id").distinct().count()
    threshold = max(min_customers_floor, math.ceil(min_share * n_customers))
    frequent = stage(
        baskets.groupBy("product_sku")
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") >= threshold)
        .select("product_sku", "c", (F.row_number().over(Window.orderBy("product_sku")) - 1).alias("p")),
        "frequent_products",
    )
    n_products, n_rows = frequent.agg(F.count("*"), F.coalesce(F.sum("c"), F.lit(0))).first()
    tiles, blocks = n_products // tile_products + 1, n_rows // block_rows + 1
    own = F.floor(F.col("p") / tile_products).cast("int")
    incidence = (
        baskets.join(frequent, "product_sku")
        .select(
            "customer_id",
            "p",
            F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).alias("block"),
            own.alias("own"),
            F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other"),
        )
        .select("customer_id", "p", "block", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
    )
    counts = (
        incidence.groupBy("block", "first", "second")
        .applyInPandas(_tile_counts(tile_products), "a long, b long, n long")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("customers"))
        .where(F.col("customers") >= threshold)
    )
    names_a = frequent.select(F.col("p").alias("a"), F.col("product_sku").alias("product_a"))
    names_b = frequent.select(F.col("p").alias("b"), F.col("product_sku").alias("product_b"))
    return (
        counts.join(names_a, "a")
        .join(names_b, "b")
        .select(
            "product_a",
            "product_b",
            "customers",
            (F.col("customers") / F.lit(float(n_customers))).alias("support"),
        )
    )


def _clean_cte() -> str:
    from salesflow.operators.quality import clean_invoices_cte

    return clean_invoices_cte("2026-01-01 00:00:00") + ",\n"


# DuckDB cross-check SQL (a plain self-join, fine at test scale), test as_of.
PRODUCT_PAIRS_SQL = _clean_cte() + """
b AS (SELECT DISTINCT customer_id, product_sku FROM clean WHERE customer_id IS NOT NULL AND product_sku IS NOT NULL),
n AS (SELECT count(DISTINCT customer_id) AS n FROM b)
SELECT x.product_sku AS product_a, y.product_sku AS product_b, count(*) AS customers,
       count(*) / (SELECT n FROM n) AS support
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_sku < y.product_sku
GROUP BY 1, 2 HAVING count(*) >= greatest(2, ceil(0.01 * (SELECT n FROM n)))
"""
