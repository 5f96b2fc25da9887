import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from salesflow.functions import parsing as P
from salesflow.functions.calendar import utc_date, utc_month, utc_year

NUMBERS = [
    (" 4", 4.0, 4),
    ("2.5", 2.5, 2),
    ("-2.5", -2.5, -2),
    ("99999999999", 99999999999.0, None),
    ("NaN", "nan", None),
    ("1e3", 1000.0, 1000),
    ("4d", None, None),
    ("0x10", None, None),
    (" 0.5 ", 0.5, 0),
    ("1,000", None, None),
    ("£4.50", None, None),
    ("10%", None, None),
    ("free", None, None),
    ("", None, None),
    (None, None, None),
    ("2147483647.9", 2147483647.9, 2147483647),
    ("-2147483648.9", -2147483648.9, -2147483648),
    ("2147483648", 2147483648.0, None),
]


def test_numbers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBERS], "t string")
    got = df.select(P.to_double(F.col("t")).alias("d"), P.to_int_truncated(F.col("t")).alias("i")).collect()
    for (text, want_d, want_i), row in zip(NUMBERS, got):
        if want_d == "nan":
            assert math.isnan(row.d), text
        else:
            assert row.d == want_d, text
        assert row.i == want_i, text


def test_float_rounds_once_from_text(spark):
    row = spark.createDataFrame([("0.1",)], "t string").select(P.to_float(F.col("t")).alias("f")).first()
    import numpy as np

    assert row.f == float(np.float32(0.1))


TIMES = [
    ("2023-01-01 10:00", dt.datetime(2023, 1, 1, 10, 0)),
    ("2023-01-01T10:00:00", dt.datetime(2023, 1, 1, 10, 0)),
    ("2023-01-01 10:00:07.25", dt.datetime(2023, 1, 1, 10, 0, 7, 250000)),
    ("2023-01-01", dt.datetime(2023, 1, 1)),
    ("2023-03-12 02:30", dt.datetime(2023, 3, 12, 2, 30)),
    ("06/01/2023 13:45", None),
    ("0000-00-00 00:00", None),
    ("2023-02-30 10:00", None),
    ("2023-01-01 10:61", None),
    (" 2023-01-01 10:00", None),
    ("not recorded", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamps_are_utc_whatever_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
        got = df.select(
            F.unix_micros(P.to_utc_timestamp(F.col("t"))).alias("us"),
            utc_year(P.to_utc_timestamp(F.col("t"))).alias("y"),
            utc_month(P.to_utc_timestamp(F.col("t"))).alias("m"),
            utc_date(P.to_utc_timestamp(F.col("t"))).alias("d"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    epoch = dt.datetime(1970, 1, 1)
    for (text, want), row in zip(TIMES, got):
        if want is None:
            assert row.us is None, text
        else:
            assert row.us == (want - epoch) // dt.timedelta(microseconds=1), text
            assert (row.y, row.m, row.d) == (want.year, want.month, want.date()), text


def test_codes_are_exact_and_case_sensitive(spark):
    labels = ["Returned", "Not Returned", "returned", "Returned ", "N/A", None]
    df = spark.createDataFrame([(x, y) for x, y in zip(labels, ["Low", "Medium", "High", "HIGH", " Medium", None])],
                               "r string, p string")
    got = df.select(P.decode_return_flag(F.col("r")).alias("r"), P.encode_priority(F.col("p")).alias("p")).collect()
    assert [r.r for r in got] == [True, False, None, None, None, None]
    assert [r.p for r in got] == [1, 2, 3, -1, -1, -1]
