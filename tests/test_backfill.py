"""When invoice numbers of landed rows became repeated ones."""

import datetime as dt

from pyspark.sql import functions as F

from salesflow.plans import backfill


def test_numbers_are_repeated_since_their_second_row(spark):
    days = [("once", 1), ("later", 9), ("later", 2), ("later", 5), ("together", 3), ("together", 3), (None, 4), (None, 7)]
    rows = spark.createDataFrame(days, "InvoiceNo string, day int")
    landed = rows.select("InvoiceNo", F.make_date(F.lit(2025), F.lit(1), "day").cast("timestamp").alias("landed_at"))
    found = {(r.InvoiceNo, r.repeated_at.date()) for r in backfill.repeated_since(landed).collect()}
    assert found == {("later", dt.date(2025, 1, 5)), ("together", dt.date(2025, 1, 3)), (None, dt.date(2025, 1, 7))}
