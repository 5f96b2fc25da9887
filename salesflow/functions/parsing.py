"""Lenient conversion of feed text into typed values.

Every function here maps a text Column to a typed Column with built-in
expressions only, so whole-stage code generation covers them. Text that is
not a value of the target type becomes NULL; nothing raises, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific number with optional sign and surrounding white
# space, or one of the special literals NaN and (signed) Infinity.
NUMBER_PATTERN = (
    r"^\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    r"|(?i:nan)|[+-]?(?i:inf|infinity))\s*$"
)

# A calendar date YYYY-MM-DD, optionally followed by a space or T and
# HH:MM, optionally :SS and a fraction of a second.
TIMESTAMP_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:[.][0-9]+)?)?)?\z"

RETURN_FLAGS = {"Returned": True, "Not Returned": False}

# Order priority labels and their numeric code; anything else is -1.
PRIORITY_CODES = {"Low": 1, "Medium": 2, "High": 3}
UNKNOWN_PRIORITY = -1


def _numeric_text(text: Column) -> Column:
    """The text when it spells a number, else NULL.

    Spark's text-to-number cast already ignores surrounding white space; the
    pattern rejects the other forms that cast would accept (such as ``4d``).
    """
    return F.when(text.rlike(NUMBER_PATTERN), text)


def to_double(text: Column) -> Column:
    """Text to double: numbers with surrounding spaces, NaN and Infinity; else NULL."""
    return _numeric_text(text).try_cast("double")


def to_float(text: Column) -> Column:
    """Text to a 32-bit float, rounded once from the decimal text."""
    return _numeric_text(text).try_cast("float")


def to_int_truncated(text: Column) -> Column:
    """Integer part of a number, truncated toward zero.

    NULL for NaN, infinities and values whose integer part lies outside the
    32-bit range.
    """
    return to_double(text).try_cast("int")


def to_utc_timestamp(text: Column) -> Column:
    """Read ``YYYY-MM-DD[( |T)HH:MM[:SS[.f]]]`` as a UTC instant; else NULL.

    One pattern test gates the text; Spark's zone-free ``timestamp_ntz``
    cast then reads it (impossible dates and times such as month 13,
    February 30 or minute 61 give NULL), and the epoch is computed from the
    date and time-of-day parts, so the result never depends on the session
    time zone, daylight-saving gaps included.
    """
    ntz = F.when(text.rlike(TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")
    day_micros = F.unix_date(F.to_date(ntz)).cast("long") * F.lit(86_400_000_000)
    time_micros = (
        F.hour(ntz).cast("long") * F.lit(3_600_000_000)
        + F.minute(ntz).cast("long") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), ntz) * F.lit(1_000_000)).cast("long")
    )
    return F.timestamp_micros(day_micros + time_micros)


def decode_return_flag(text: Column) -> Column:
    """Exact, case-sensitive decoding of the return status; else NULL."""
    expr = F.lit(None).cast("boolean")
    for label, flag in reversed(list(RETURN_FLAGS.items())):
        expr = F.when(text == F.lit(label), F.lit(flag)).otherwise(expr)
    return expr


def encode_priority(text: Column) -> Column:
    """Exact priority label to its code; anything else, NULL included, to -1."""
    expr = F.lit(UNKNOWN_PRIORITY)
    for label, code in reversed(list(PRIORITY_CODES.items())):
        expr = F.when(text == F.lit(label), F.lit(code)).otherwise(expr)
    return expr
