"""Standardize binds by column name; key lists from outside the rules exclude rows."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from salesflow.operators import quality
from salesflow.operators.baskets import product_pairs
from salesflow.operators.standardize import standardize
from salesflow.schema import FEED_COLUMNS, STANDARD_COLUMNS
from tests.fixtures import GOLDEN_AS_OF, golden_raw


def test_binding_is_by_name_not_position(spark):
    raw = golden_raw(spark)
    shuffled = raw.select(*reversed(raw.columns), F.lit("extra").alias("Notes"))
    a = standardize(raw).collect()
    b = standardize(shuffled).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))


def test_missing_feed_column_is_null(spark):
    raw = golden_raw(spark).drop("ShippingCost")
    out = standardize(raw)
    assert out.columns == STANDARD_COLUMNS
    assert out.where(F.col("shipping_cost").isNotNull() | F.col("invoice_total").isNotNull()).count() == 0


def test_standardize_keeps_every_row(spark):
    raw = golden_raw(spark)
    doubled = raw.unionByName(raw)
    assert standardize(doubled).count() == 2 * raw.count() == 40
    assert set(FEED_COLUMNS) <= set(raw.columns)


def test_exclude_external_key_list(spark):
    std = standardize(golden_raw(spark))
    # A made-up list of disputed invoices, with a NULL and an unknown key.
    keys = spark.createDataFrame([("A01",), ("B01",), (None,), ("ZZZ",)], "invoice_id string")
    kept = {r.invoice_id for r in quality.exclude_keys(std, keys).collect()}
    assert "A01" not in kept and "B01" not in kept and None not in kept
    assert len(kept) == std.where(F.col("invoice_id").isNotNull()).select("invoice_id").distinct().count() - 2


def test_product_pairs_over_several_tiles_and_blocks_equal_a_brute_force(spark):
    # Made-up baskets; one customer buys everything.
    baskets = {f"c{c}": {f"p{p}" for p in range(11) if c == 0 or (c * 7 + p * p) % 3 == 0} for c in range(40)}
    rows = spark.createDataFrame([(c, p) for c, ps in baskets.items() for p in ps], "customer_id string, product_sku string")
    found = product_pairs(rows, min_share=0.05, tile_products=3, block_rows=50)
    counts = Counter(pair for ps in baskets.values() for pair in combinations(sorted(ps), 2))
    assert {(r.product_a, r.product_b): r.customers for r in found.collect()} == {k: n for k, n in counts.items() if n >= 2}


def test_rejected_key_list_then_exclusion_equals_validation(spark):
    std = standardize(golden_raw(spark))
    rules = quality.invoice_rules()
    flagged = quality.flag_rows(std, GOLDEN_AS_OF, rules)
    keys = quality.distinct_keys(quality.rejected_key_list(flagged, quality.key_stats(flagged, rules), rules))
    by_join = sorted(r.invoice_id for r in quality.exclude_keys(std, keys).collect())
    by_filter = sorted(r.invoice_id for r in quality.validate(std, GOLDEN_AS_OF, rules).collect())
    assert by_join == by_filter
    assert quality.rejected_key_list(flagged, quality.key_stats(flagged, rules), rules).count() == 11
