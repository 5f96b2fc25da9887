"""Column names and types of the invoice tables.

The landed feed (bronze) is text only, one column per CSV header name. The
standardized table (silver) has 18 typed columns in a fixed order; the clean
table has the same columns. Everything downstream refers to these names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 feed columns of a landed invoice file, in the sender's header spelling.
FEED_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Category",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
    "Discount",
    "PaymentMethod",
    "ShippingCost",
    "SalesChannel",
    "ReturnStatus",
    "ShipmentProvider",
    "WarehouseLocation",
    "OrderPriority",
]

# Columns added when a file lands: its name and its landing time.
LANDING_COLUMNS = ["source_file", "landed_at"]

# The standardized invoice row: name and Spark type, in output order.
STANDARD_FIELDS = [
    ("invoice_id", T.StringType()),
    ("product_sku", T.StringType()),
    ("product_description", T.StringType()),
    ("category", T.StringType()),
    ("quantity", T.IntegerType()),
    ("invoice_ts", T.TimestampType()),
    ("unit_price", T.FloatType()),
    ("customer_id", T.StringType()),
    ("country", T.StringType()),
    ("discount_rate", T.FloatType()),
    ("payment_method", T.StringType()),
    ("shipping_cost", T.FloatType()),
    ("sales_channel", T.StringType()),
    ("is_returned", T.BooleanType()),
    ("shipment_provider", T.StringType()),
    ("warehouse_location", T.StringType()),
    ("order_priority", T.IntegerType()),
    ("invoice_total", T.DoubleType()),
]

STANDARD_COLUMNS = [name for name, _ in STANDARD_FIELDS]

STANDARD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STANDARD_FIELDS])

# Feed columns copied to the standardized row without any change of value.
TEXT_COPIES = {
    "InvoiceNo": "invoice_id",
    "StockCode": "product_sku",
    "Description": "product_description",
    "Category": "category",
    "CustomerID": "customer_id",
    "Country": "country",
    "PaymentMethod": "payment_method",
    "SalesChannel": "sales_channel",
    "ShipmentProvider": "shipment_provider",
    "WarehouseLocation": "warehouse_location",
}

# Coded feed columns whose values are labels from a small vocabulary.
CODED_FEED_COLUMNS = [
    "Category",
    "Country",
    "PaymentMethod",
    "SalesChannel",
    "ReturnStatus",
    "ShipmentProvider",
    "WarehouseLocation",
    "OrderPriority",
]

# Feed columns that standardization converts, and the typed column each becomes.
CONVERTED_COLUMNS = [
    ("Quantity", "quantity"),
    ("InvoiceDate", "invoice_ts"),
    ("UnitPrice", "unit_price"),
    ("Discount", "discount_rate"),
    ("ShippingCost", "shipping_cost"),
    ("ReturnStatus", "is_returned"),
    ("OrderPriority", "order_priority"),
]

