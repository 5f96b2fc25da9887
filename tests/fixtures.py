"""Small invoice inputs built by the tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from salesflow.schema import FEED_COLUMNS

# Twenty edge-case feed rows (header order = FEED_COLUMNS). Rows starting
# with A survive validation at as_of 2024-06-01; the others do not.
GOLDEN_CSV = """\
A01,S1,Mug,Home,2,2024-01-05 10:00,10.00,C1,FR,0.25,Card,5.00,Online,Not Returned,DHL,Paris,Low
A02,S1,Mug,Home,4,2024-01-20 11:30,10.00,C1,FR,0,Card,3.00,Online,Not Returned,DHL,Paris,Medium
A03,S2,Lamp,Tech,1,2024-02-01 09:00,40.00,C2,DE,1,Cash,2.00,Store,Not Returned,UPS,Berlin,High
A04,S2,Lamp,Tech,2,2024-02-02 09:00,40.00,,DE,0.5,Cash,4.00,Store,Not Returned,UPS,Berlin,Urgent
A05,S3,Pen,,3,2024-02-03 09:00,2.00,C3,ES,0.5,Card,,Online,Not Returned,DHL,,
A06,S1,Mug,Home,2.5,2024-06-01 00:00,8.00,C2,FR,0.5,Card,1.00,Online,Not Returned,DHL,Paris,Low
A07,S2,Lamp,Tech,n/a,2024-01-09 08:00,40.00,C2,DE,0.5,Cash,2.00,Store,Returned,UPS,Berlin,Low
A08,S3,Pen,Home,1,not a date,2.00,C3,ES,0.5,Card,1.00,Online,returned,DHL,Madrid,Low
B01,S1,Mug,Home,1,2024-03-01 10:00,10.00,C1,FR,0.5,Card,1.00,Online,Not Returned,DHL,Paris,Low
B01,S2,Lamp,Tech,1,2024-03-01 10:00,40.00,C1,FR,0.5,Card,1.00,Online,Not Returned,DHL,Paris,Low
B02,S1,Mug,Home,-1,2024-03-02 10:00,10.00,C1,FR,0.5,Card,1.00,Online,Returned,DHL,Paris,Low
B03,S1,Mug,Home,1,2024-03-03 10:00,10.00,C1,FR,1.5,Card,1.00,Online,Not Returned,DHL,Paris,Low
B04,S1,Mug,Home,1,2024-03-04 10:00,10.00,C1,FR,-0.25,Card,1.00,Online,Not Returned,DHL,Paris,Low
B05,S1,Mug,Home,1,2024-06-01 00:01,10.00,C1,FR,0.5,Card,1.00,Online,Not Returned,DHL,Paris,Low
B06,S1,Mug,Home,0,2024-03-06 10:00,10.00,C1,FR,0.5,Card,1.00,Online,Returned,DHL,Paris,Low
B07,S1,Mug,Home,1,2024-03-07 10:00,10.00,C1,FR,NaN,Card,1.00,Online,Not Returned,DHL,Paris,Low
B08,S1,Mug,Home,1,2024-03-08 10:00,-10.00,C1,FR,0.5,Card,1.00,Online,Not Returned,DHL,Paris,Low
B09,S1,Mug,Home,1,2024-03-09 10:00,10.00,C1,FR,0.5,Card,-1.00,Online,Not Returned,DHL,Paris,Low
,S1,Mug,Home,1,2024-03-10 10:00,10.00,C1,FR,0.5,Card,1.00,Online,Not Returned,DHL,Paris,Low
,S2,Lamp,Tech,1,2024-03-11 10:00,40.00,C2,DE,0.5,Cash,1.00,Store,Not Returned,UPS,Berlin,Low
"""

GOLDEN_AS_OF = "2024-06-01 00:00:00"


def golden_rows() -> list[tuple]:
    """The golden rows as a header CSV reader gives them: empty cells are NULL."""
    rows = []
    for i, line in enumerate(GOLDEN_CSV.strip().splitlines()):
        cells = [c if c != "" else None for c in line.split(",")]
        landed = dt.datetime(2024, 6, 1, 2, 0, tzinfo=dt.timezone.utc) + dt.timedelta(hours=i % 3)
        rows.append(tuple(cells) + (f"invoices_2024060{1 + i % 3}_s00.csv", landed))
    return rows


def golden_raw(spark):
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", source_file string, landed_at timestamp"
    return spark.createDataFrame(golden_rows(), schema)
