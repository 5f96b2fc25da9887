"""Results stay exact when one key holds a third of all rows (made-up rows)."""

from collections import defaultdict

from pyspark.sql import functions as F

from salesflow.operators import customers, profiling, quality, summaries
from salesflow.operators.standardize import standardize
from salesflow.schema import FEED_COLUMNS

AS_OF = "2026-01-01 00:00:00"


def _rows(n=300):
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rec = {
            "InvoiceNo": "HOT" if hot else f"I{i}",
            "StockCode": f"S{i % 7}",
            "Description": "Thing",
            "Category": f"K{i % 4}",
            "Quantity": str(1 + i % 5),
            "InvoiceDate": f"2024-{1 + i % 12:02d}-15 10:00",
            "UnitPrice": f"{1 + i % 9}.50",
            "CustomerID": "C-HOT" if i % 3 == 1 or hot else f"C{i % 17}",
            "Country": "FR",
            "Discount": "0.25",
            "PaymentMethod": "Card",
            "ShippingCost": "2.00",
            "SalesChannel": "Online",
            "ReturnStatus": "Not Returned",
            "ShipmentProvider": "DHL",
            "WarehouseLocation": "Paris",
            "OrderPriority": "Low",
        }
        rows.append(tuple(rec[c] for c in FEED_COLUMNS))
    return rows


def test_hot_invoice_and_customer(spark):
    raw = spark.createDataFrame(_rows(), ", ".join(f"{c} string" for c in FEED_COLUMNS)).repartition(6)
    std = standardize(raw)
    clean = quality.validate(std, AS_OF)
    kept = {r.invoice_id for r in clean.collect()}
    assert "HOT" not in kept and len(kept) == 200
    dup = profiling.duplicate_invoice_keys(std.withColumn("source_file", F.lit("f")))
    hot = dup.where("invoice_id = 'HOT'").first()
    assert dup.count() == 1 and hot.copies == 100 and hot.files == 1
    expect = defaultdict(float)
    for r in clean.collect():
        expect[r.customer_id] += r.invoice_total
    got = {r.customer_id: r.total_revenue for r in summaries.customer_order_value(clean).collect()}
    assert got.keys() == expect.keys()
    assert all(abs(got[k] - expect[k]) < 1e-9 for k in expect)
    top = customers.top_customers_by_revenue(clean, k=1).collect()
    assert len(top) == 1 and top[0].customer_id == "C-HOT" and top[0].orders == 100
