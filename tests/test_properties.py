"""Validation against a brute-force reading of the rules on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesflow.operators import quality
from salesflow.operators.standardize import standardize
from salesflow.schema import FEED_COLUMNS

AS_OF = "2024-06-01 00:00:00"
AS_OF_DT = dt.datetime(2024, 6, 1)

# Made-up feed texts, odd ones included.
NUMS = st.sampled_from(["1", "2", "-1", "0", "2.5", "NaN", "n/a", "", None, "1.5", "-0.25", " 3", "99999999999"])
DATES = st.sampled_from(["2024-01-01 10:00", "2024-06-01 00:00", "2024-06-01 00:01", "not a date", None])
FLAGS = st.sampled_from(["Returned", "Not Returned", "returned", None])
IDS = st.sampled_from(["I1", "I2", "I3", "I4", "I5", None])
ROW = st.tuples(IDS, NUMS, DATES, NUMS, NUMS, NUMS, FLAGS)


def _raw(spark, rows):
    full = []
    for inv, qty, date, price, disc, ship, flag in rows:
        rec = dict.fromkeys(FEED_COLUMNS, "x")
        rec.update(InvoiceNo=inv, Quantity=qty, InvoiceDate=date, UnitPrice=price, Discount=disc,
                   ShippingCost=ship, ReturnStatus=flag, OrderPriority="Low")
        full.append(tuple(rec[c] for c in FEED_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in FEED_COLUMNS))


def _lt(a, b):
    return a is not None and a == a and a < b


def _gt(a, b):
    return a is not None and (a != a or a > b)


def _brute_force(std_rows):
    counts = {}
    for r in std_rows:
        counts[r.invoice_id] = counts.get(r.invoice_id, 0) + 1
    rejected = {k for k, n in counts.items() if n > 1}
    for r in std_rows:
        bad = (
            _lt(r.discount_rate, 0) or _gt(r.discount_rate, 1)
            or _lt(r.quantity, 0) or _lt(r.unit_price, 0) or _lt(r.shipping_cost, 0)
            or (r.invoice_ts is not None and r.invoice_ts.replace(tzinfo=None) > AS_OF_DT)
            or (r.is_returned is True and r.quantity is not None and r.quantity >= 0)
        )
        if bad:
            rejected.add(r.invoice_id)
    return sorted(r.invoice_id for r in std_rows if r.invoice_id is not None and r.invoice_id not in rejected)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25))
def test_clean_rows_match_brute_force(spark, rows):
    std = standardize(_raw(spark, rows))
    clean = quality.validate(std, AS_OF)
    got = sorted(r.invoice_id for r in clean.collect())
    assert got == _brute_force(std.collect())
    assert len(got) == len(set(got)) and None not in got
    flagged = quality.flag_rows(std, AS_OF)
    disp = quality.dispositions(quality.attach_key_rows(flagged, quality.key_stats(flagged)))
    counts = {r.disposition: r["count"] for r in disp.groupBy("disposition").count().collect()}
    assert counts.get("clean", 0) == len(got)
    assert sum(counts.values()) == len(rows)
