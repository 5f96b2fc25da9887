"""Profiles of the landed feed: repeated keys and rows, cast failures, text
columns, label variants, product code conflicts and late arrivals.

All are aggregations over the feed; hot keys are combined map-side by
partial aggregation, distinct counts are planned by Spark as two-level
aggregates, and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.calendar import utc_date
from salesflow.operators.quality import hit_column
from salesflow.operators.repeated import perhaps_with_keys, repeated_values
from salesflow.schema import CODED_FEED_COLUMNS, CONVERTED_COLUMNS, FEED_COLUMNS, STANDARD_COLUMNS


def duplicate_invoice_keys(std_with_files: DataFrame) -> DataFrame:
    """Invoice ids on two or more rows (NULL is one value): copies, distinct
    versions over the 18 standardized columns, and distinct landed files.

    A narrow count finds the repeated ids first; only rows that may have one
    reach the two distinct counts, whose plan expands each row once per
    distinct aggregate.
    """
    repeated = std_with_files.groupBy("invoice_id").count().where(F.col("count") > 1).select("invoice_id")
    candidates = perhaps_with_keys(std_with_files, ["invoice_id"], repeated)
    return (
        candidates.groupBy("invoice_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(F.struct(*STANDARD_COLUMNS)).alias("distinct_rows"),
            F.countDistinct("source_file").alias("files"),
        )
        .where(F.col("copies") > 1)
    )


def repeated_feed_rows(raw: DataFrame) -> DataFrame:
    """Feed contents (17 columns, NULL equal to NULL) found on two or more rows.

    Rows are compared in full only if another row has the same hash.
    """
    hashed = raw.withColumn("value_hash", F.xxhash64(*FEED_COLUMNS))
    candidates = perhaps_with_keys(hashed, ["value_hash"], repeated_values(raw, FEED_COLUMNS))
    return (
        candidates.groupBy(*FEED_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("source_file").alias("files"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .where(F.col("copies") > 1)
    )


def cast_failures(raw_and_std: DataFrame) -> DataFrame:
    """Per (column, raw text): rows whose non-NULL text did not convert.

    Expects each converted raw column as ``raw_<name>`` next to its
    standardized result. A failure is a NULL result, or -1 for the order
    priority.
    """
    entries = []
    for raw_col, std_col in CONVERTED_COLUMNS:
        raw_text = F.col(f"raw_{raw_col}")
        failed = F.col(std_col) == F.lit(-1) if std_col == "order_priority" else F.col(std_col).isNull()
        entries.append(
            F.when(
                raw_text.isNotNull() & failed,
                F.struct(F.lit(raw_col).alias("column_name"), raw_text.alias("raw_value")),
            )
        )
    return (
        raw_and_std.select(F.explode(F.array_compact(F.array(*entries))).alias("f"))
        .groupBy("f.column_name", "f.raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def column_profile(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: NULL rows, blank rows, distinct values, min/max length.

    The table is unpivoted to (column_name, value) and profiled with one
    grouped aggregate, so every column shares one scan and one shuffle; the
    distinct count per column is exact.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    long = raw.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")
    return long.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("null_rows"),
        F.count_if(F.trim("value") == "").alias("blank_rows"),
        F.countDistinct("value").alias("distinct_values"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"),
    )


def canonical_text(c: Column) -> Column:
    """Text without surrounding white space, lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def label_variants(raw: DataFrame, columns: Sequence[str] = tuple(CODED_FEED_COLUMNS)) -> DataFrame:
    """Raw values of coded columns that share a canonical form with another value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
    counted = (
        raw.select(F.explode(pairs).alias("p"))
        .select("p.column_name", "p.raw_value")
        .where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", canonical_text(F.col("raw_value")))
    )
    spellings = counted.groupBy("column_name", "canonical").agg(F.count(F.lit(1)).alias("spellings"))
    return (
        counted.join(spellings.where(F.col("spellings") > 1), ["column_name", "canonical"], "left_semi")
        .select("column_name", "raw_value", "canonical", "rows")
    )


def sku_description_conflicts(raw: DataFrame) -> DataFrame:
    """Product codes seen with two or more description forms or categories."""
    form = canonical_text(F.col("Description"))
    return (
        raw.where(F.col("StockCode").isNotNull())
        .groupBy(F.col("StockCode").alias("product_sku"))
        .agg(
            F.countDistinct(F.when(form != F.lit(""), form)).alias("descriptions"),
            F.countDistinct("Category").alias("categories"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where((F.col("descriptions") >= 2) | (F.col("categories") >= 2))
    )


def late_arrival_by_file(std_with_files: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per landed file: rows, undated rows, rows landing late, rows dated ahead."""
    delay_secs = F.unix_micros("landed_at") - F.unix_micros("invoice_ts")
    delay_hours = delay_secs.cast("double") / F.lit(3_600_000_000.0)
    return std_with_files.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("invoice_ts").isNull()).alias("undated_rows"),
        F.count_if(delay_secs > F.lit(late_hours * 3_600_000_000)).alias("late_rows"),
        F.count_if(F.col("invoice_ts") > F.col("landed_at")).alias("ahead_rows"),
        F.max(F.when(F.col("invoice_ts") <= F.col("landed_at"), delay_hours)).alias("max_delay_hours"),
    )


def _std_cte() -> str:
    from salesflow.operators.standardize import STANDARDIZED_INVOICES_SQL

    return f"WITH standardized AS ({STANDARDIZED_INVOICES_SQL})\n"


_STD = ", ".join(STANDARD_COLUMNS)
_FEED = ", ".join(FEED_COLUMNS)

# DuckDB cross-check SQL over the raw table.
DUPLICATE_INVOICE_KEYS_SQL = _std_cte() + f"""
SELECT invoice_id, count(*) AS copies, count(DISTINCT ({_STD})) AS distinct_rows,
       count(DISTINCT source_file) AS files
FROM standardized GROUP BY invoice_id HAVING count(*) > 1
"""

REPEATED_FEED_ROWS_SQL = f"""
SELECT {_FEED}, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM invoice_raw GROUP BY ALL HAVING count(*) > 1
"""

def _cast_failures_sql() -> str:
    from salesflow.operators.standardize import STANDARDIZED_WITH_RAW_SQL

    parts = []
    for raw, std in CONVERTED_COLUMNS:
        failed = f"{std} = -1" if std == "order_priority" else f"{std} IS NULL"
        parts.append(
            f"SELECT '{raw}' AS column_name, raw_{raw} AS raw_value, count(*) AS rows FROM s "
            f"WHERE raw_{raw} IS NOT NULL AND {failed} GROUP BY raw_{raw}"
        )
    return f"WITH s AS ({STANDARDIZED_WITH_RAW_SQL})\n" + "\nUNION ALL\n".join(parts)


CAST_FAILURES_SQL = _cast_failures_sql()

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE regexp_matches({c}, '^ *$')) AS blank_rows, "
    f"count(DISTINCT {c}) AS distinct_values, CAST(min(length({c})) AS INTEGER) AS min_length, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM invoice_raw"
    for c in FEED_COLUMNS + ["source_file"]
)

LABEL_VARIANTS_SQL = "WITH vals AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, count(*) AS rows FROM invoice_raw WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in CODED_FEED_COLUMNS
) + """),
canon AS (SELECT *, lower(regexp_replace(raw_value, '^\\s+|\\s+$', '', 'g')) AS canonical FROM vals)
SELECT column_name, raw_value, canonical, rows FROM canon c
WHERE (SELECT count(*) FROM canon d WHERE d.column_name = c.column_name AND d.canonical = c.canonical) > 1
"""

SKU_DESCRIPTION_CONFLICTS_SQL = """
SELECT StockCode AS product_sku,
       count(DISTINCT nullif(lower(regexp_replace(Description, '^\\s+|\\s+$', '', 'g')), '')) AS descriptions,
       count(DISTINCT Category) AS categories, count(*) AS rows
FROM invoice_raw WHERE StockCode IS NOT NULL GROUP BY StockCode
HAVING count(DISTINCT nullif(lower(regexp_replace(Description, '^\\s+|\\s+$', '', 'g')), '')) >= 2
    OR count(DISTINCT Category) >= 2
"""

LATE_ARRIVAL_BY_FILE_SQL = _std_cte() + """
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE invoice_ts IS NULL) AS undated_rows,
       count(*) FILTER (WHERE landed_at > CAST(invoice_ts AS TIMESTAMPTZ) + INTERVAL 48 HOUR) AS late_rows,
       count(*) FILTER (WHERE CAST(invoice_ts AS TIMESTAMPTZ) > landed_at) AS ahead_rows,
       max(CASE WHEN CAST(invoice_ts AS TIMESTAMPTZ) <= landed_at
           THEN epoch(landed_at) / 3600.0 - epoch(CAST(invoice_ts AS TIMESTAMPTZ)) / 3600.0 END) AS max_delay_hours
FROM standardized GROUP BY source_file
"""


def rule_hits_by_landing_day(flagged_with_landing: DataFrame, rules) -> DataFrame:
    """Per UTC landing day and row rule: rows landed that day, hits and their share.

    Expects ``flag_rows`` output with ``landed_at``. A day's rows and every
    rule's hits come from one aggregate per day; the rules are then unpacked
    into rows, so each day yields one row per rule (zero hits included).
    """
    day = utc_date(F.col("landed_at")).alias("landing_date")
    per_day = flagged_with_landing.groupBy(day).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(hit_column(r.name))).alias(r.name) for r in rules],
    )
    entries = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(r.name).alias("hits")) for r in rules])
    return per_day.select("landing_date", "rows", F.explode(entries).alias("e")).select(
        "landing_date",
        "e.rule",
        "rows",
        "e.hits",
        (F.col("e.hits") / F.col("rows")).alias("share"),
    )


def _rule_hits_by_landing_day_sql() -> str:
    from salesflow.operators.standardize import STANDARDIZED_INVOICES_SQL

    flags = {
        "null_invoice": "invoice_id IS NULL",
        "null_rows": "product_sku IS NULL OR quantity IS NULL OR invoice_ts IS NULL OR unit_price IS NULL"
        " OR customer_id IS NULL OR discount_rate IS NULL OR is_returned IS NULL OR shipment_provider IS NULL",
        "wrong_discount": "discount_rate < 0 OR discount_rate > 1",
        "negative_values": "quantity < 0 OR unit_price < 0 OR discount_rate < 0 OR shipping_cost < 0",
        "future_date": "invoice_ts > TIMESTAMP '2026-01-01 00:00:00'",
        "return_consistency": "is_returned AND quantity >= 0",
    }
    cols = ",\n  ".join(f"coalesce({cond}, false) AS {name}" for name, cond in flags.items())
    parts = "\nUNION ALL\n".join(
        f"SELECT landing_date, '{name}' AS rule, count(*) AS rows, count(*) FILTER (WHERE {name}) AS hits,"
        f" (count(*) FILTER (WHERE {name})) / count(*) AS share FROM f GROUP BY landing_date"
        for name in flags
    )
    return (
        f"WITH s AS ({STANDARDIZED_INVOICES_SQL}),\n"
        f"f AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date,\n  {cols}\nFROM s)\n{parts}"
    )


RULE_HITS_BY_LANDING_DAY_SQL = _rule_hits_by_landing_day_sql()


def late_file_alerts(std_with_files: DataFrame, late_hours: int = 48, days: int = 28) -> DataFrame:
    """Landed files whose share of late or undated rows is far above the usual.

    The usual share is that of all rows landed on the ``days`` days before.
    A file is listed if its own exceeds it by more than three standard
    deviations of a share among as many rows, so small files need a larger
    excess. The window runs over one row for each landing day.
    """
    late = F.unix_micros("landed_at") - F.unix_micros("invoice_ts") > late_hours * 3_600_000_000
    files = std_with_files.groupBy(utc_date(F.col("landed_at")).alias("landing_day"), "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("invoice_ts").isNull()).alias("undated_rows"),
    )
    before = Window.orderBy(F.unix_date("landing_day")).rangeBetween(-days, -1)
    usual = (
        files.groupBy("landing_day")
        .agg(F.sum("rows").alias("n"), F.sum(F.col("late_rows") + F.col("undated_rows")).alias("bad"))
        .select("landing_day", (F.sum("bad").over(before) / F.sum("n").over(before)).alias("usual_share"))
    )
    deviation = F.sqrt(F.col("usual_share") * (1 - F.col("usual_share")) / F.col("rows"))
    return (
        files.join(usual, "landing_day")
        .withColumn("share", (F.col("late_rows") + F.col("undated_rows")) / F.col("rows"))
        .withColumn("alert_limit", F.col("usual_share") + 3 * deviation)
        .where(F.col("share") > F.col("alert_limit") + 1e-9)
        .select("landing_day", "source_file", "rows", "late_rows", "undated_rows", "share", "usual_share", "alert_limit")
    )


LATE_FILE_ALERTS_SQL = _std_cte() + """,
f AS (SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day, source_file, count(*) AS rows,
             count(*) FILTER (landed_at > invoice_ts + INTERVAL 48 HOUR) AS late_rows,
             count(*) FILTER (invoice_ts IS NULL) AS undated_rows
      FROM standardized GROUP BY ALL),
s AS (SELECT f.*, (late_rows + undated_rows) / rows AS share,
             (SELECT sum(g.late_rows + g.undated_rows) / sum(g.rows) FROM f g
               WHERE g.landing_day BETWEEN f.landing_day - 28 AND f.landing_day - 1) AS usual_share
      FROM f)
SELECT landing_day, source_file, rows, late_rows, undated_rows, share, usual_share,
       usual_share + 3 * sqrt(usual_share * (1 - usual_share) / rows) AS alert_limit
FROM s WHERE share > usual_share + 3 * sqrt(usual_share * (1 - usual_share) / rows) + 1e-9
"""


def double_billing_suspects(clean: DataFrame, hours: int = 24) -> DataFrame:
    """Invoices that repeat a customer's purchase under another number within ``hours``.

    Each is compared with the one directly before it of the same customer,
    product, quantity and price.
    """
    terms = ["customer_id", "product_sku", "quantity", "unit_price"]
    known = clean.dropna(subset=[*terms, "invoice_ts"]).where(~F.isnan("unit_price"))
    order = Window.partitionBy(*terms).orderBy("invoice_ts", "invoice_id")
    apart = F.unix_micros("invoice_ts") - F.unix_micros(F.lag("invoice_ts").over(order))
    return (
        known.select("invoice_id", F.lag("invoice_id").over(order).alias("previous_invoice_id"), *terms, "invoice_ts", (apart / 3_600_000_000).alias("hours_apart"))
        .where(F.col("hours_apart") <= hours)
    )


def _clean_cte() -> str:
    from salesflow.operators.quality import clean_invoices_cte

    return clean_invoices_cte("2026-01-01 00:00:00")


DOUBLE_BILLING_SUSPECTS_SQL = _clean_cte() + """,
k AS (SELECT *, lag(invoice_id) OVER w AS previous_invoice_id, lag(invoice_ts) OVER w AS previous_ts
      FROM clean WHERE customer_id IS NOT NULL AND product_sku IS NOT NULL AND quantity IS NOT NULL
        AND unit_price IS NOT NULL AND invoice_ts IS NOT NULL AND NOT isnan(unit_price)
      WINDOW w AS (PARTITION BY customer_id, product_sku, quantity, unit_price ORDER BY invoice_ts, invoice_id))
SELECT invoice_id, previous_invoice_id, customer_id, product_sku, quantity, unit_price, invoice_ts,
       (epoch_us(invoice_ts) - epoch_us(previous_ts)) / 3600000000 AS hours_apart
FROM k WHERE invoice_ts <= previous_ts + INTERVAL 24 HOUR
"""
