"""UTC calendar parts of timestamps, independent of the session time zone.

``year(ts)`` and ``month(ts)`` follow ``spark.sql.session.timeZone``. Sales
are reported in UTC calendar units, so these helpers derive the UTC date from
the epoch instead, which also keeps the result stable across clusters whose
default zones differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC (floor of epoch seconds by day)."""
    secs = F.unix_seconds(ts)
    days = (secs - F.pmod(secs, F.lit(_SECONDS_PER_DAY))) / F.lit(_SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0; differences give whole calendar months."""
    return year * F.lit(12) + month - F.lit(1)


def utc_instant(text: str) -> Column:
    """A literal instant given as UTC text, e.g. ``'2026-01-01 00:00:00'``."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")
