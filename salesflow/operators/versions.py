"""Invoice versions: latest landed version, version history, change sets
against the published table, and the merge (upsert) into it.

A resent or corrected invoice lands again in a later file. Versions are told
apart by landing time. Per-invoice statistics are aggregates, so an invoice
that lands in many files costs a few counters, and rows meet them through
equi-joins on the invoice id (skewed ids are split by adaptive skew-join
handling). An invoice that landed on one row only has one version, so its row is
neither shuffled nor joined. History windows run over distinct (invoice, landing) pairs,
which are bounded by the number of landed files per invoice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.calendar import utc_month_start
from salesflow.operators.repeated import perhaps_with_keys, without_keys
from salesflow.schema import STANDARD_COLUMNS


def _landed_once_or_more(std_with_landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with an id: those that surely are their invoice's only one, and all others."""
    keyed = std_with_landing.where(F.col("invoice_id").isNotNull())
    repeated = keyed.groupBy("invoice_id").count().where("count > 1").select("invoice_id")
    once = without_keys(keyed, ["invoice_id"], repeated).where(F.col("landed_at").isNotNull())
    return once, perhaps_with_keys(keyed, ["invoice_id"], repeated)


def latest_invoice_version(std_with_landing: DataFrame) -> DataFrame:
    """Distinct rows of each invoice's latest landing, with its number of landings."""
    once, keyed = _landed_once_or_more(std_with_landing)
    stats = keyed.groupBy("invoice_id").agg(
        F.max("landed_at").alias("latest"), F.countDistinct("landed_at").alias("versions")
    )
    distinct_rows = keyed.select(*STANDARD_COLUMNS, "landed_at").distinct()
    latest = distinct_rows.join(stats, "invoice_id").where(F.col("landed_at") == F.col("latest"))
    columns = [*STANDARD_COLUMNS, "landed_at", "versions"]
    return once.withColumn("versions", F.lit(1).cast("long")).select(*columns).unionByName(latest.select(*columns))


def invoice_version_history(std_with_landing: DataFrame) -> DataFrame:
    """Every distinct landed version with ``valid_from``/``valid_to`` and ``is_current``."""
    once, keyed = _landed_once_or_more(std_with_landing)
    landings = keyed.select("invoice_id", "landed_at").distinct()
    w = Window.partitionBy("invoice_id").orderBy("landed_at")
    intervals = landings.select(
        "invoice_id", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(w).alias("valid_to")
    )
    versions = keyed.select(*STANDARD_COLUMNS, F.col("landed_at").alias("valid_from")).distinct()
    only = once.select(*STANDARD_COLUMNS, F.col("landed_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    return only.unionByName(versions.join(intervals, ["invoice_id", "valid_from"])).select(
        *STANDARD_COLUMNS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def _same(a: str, b: str):
    return F.col(a).eqNullSafe(F.col(b))


def invoice_change_set(source: DataFrame, target: DataFrame) -> DataFrame:
    """Classify source invoices as 'insert', 'update' or 'same' against ``target``.

    NULL equals NULL and NaN equals NaN (Spark's null-safe equality), floats
    and text compare exactly.
    """
    others = [c for c in STANDARD_COLUMNS if c != "invoice_id"]
    tgt = target.select(
        F.col("invoice_id"), F.lit(True).alias("_found"), *[F.col(c).alias(f"_t_{c}") for c in others]
    )
    joined = source.select(*STANDARD_COLUMNS).join(tgt, "invoice_id", "left")
    unchanged = F.lit(True)
    for c in others:
        unchanged = unchanged & _same(c, f"_t_{c}")
    change = F.when(F.col("_found").isNull(), "insert").when(unchanged, "same").otherwise("update")
    return joined.select("invoice_id", change.alias("change"))


def merge_invoices(source: DataFrame, target: DataFrame) -> DataFrame:
    """The target after merging ``source`` by invoice id.

    Source rows replace target rows with the same id or are added; every
    other target row is kept; nothing is deleted. The plan is one anti join
    and a union, so merging the same source twice gives the same table.
    Columns of the target beyond the 18 (such as a partition column) are
    kept, and must also be present in the source.
    """
    cols = STANDARD_COLUMNS + [c for c in target.columns if c not in STANDARD_COLUMNS]
    src = source.select(*cols)
    kept = target.select(*cols).join(src.select("invoice_id"), "invoice_id", "left_anti")
    return src.unionByName(kept)


def with_invoice_month(df: DataFrame) -> DataFrame:
    """Add ``invoice_month`` ('YYYY-MM' in UTC, 'none' without a date): the
    partition column of a merged invoice table, so that a merge rewrites only
    the months it touches."""
    month = F.date_format(utc_month_start(F.col("invoice_ts")), "yyyy-MM")
    return df.withColumn("invoice_month", F.coalesce(month, F.lit("none")))


def _std_cte() -> str:
    from salesflow.operators.standardize import STANDARDIZED_INVOICES_SQL

    return f"WITH standardized AS ({STANDARDIZED_INVOICES_SQL}),\n"


def _clean_cte() -> str:
    from salesflow.operators.quality import clean_invoices_cte

    return clean_invoices_cte("2026-01-01 00:00:00") + ",\n"


_C = ", ".join(STANDARD_COLUMNS)

# DuckDB cross-check SQL over the raw and published tables, test as_of.
LATEST_INVOICE_VERSION_SQL = _std_cte() + f"""
k AS (SELECT * FROM standardized WHERE invoice_id IS NOT NULL),
s AS (SELECT invoice_id, max(landed_at) AS latest, count(DISTINCT landed_at) AS versions FROM k GROUP BY 1)
SELECT DISTINCT {", ".join("k." + c for c in STANDARD_COLUMNS)}, k.landed_at, s.versions
FROM k JOIN s ON k.invoice_id = s.invoice_id AND k.landed_at = s.latest
"""

INVOICE_VERSION_HISTORY_SQL = _std_cte() + f"""
k AS (SELECT DISTINCT {_C}, landed_at FROM standardized WHERE invoice_id IS NOT NULL),
l AS (SELECT invoice_id, landed_at, lead(landed_at) OVER (PARTITION BY invoice_id ORDER BY landed_at) AS valid_to
      FROM (SELECT DISTINCT invoice_id, landed_at FROM k))
SELECT {", ".join("k." + c for c in STANDARD_COLUMNS)}, k.landed_at AS valid_from, l.valid_to, l.valid_to IS NULL AS is_current
FROM k JOIN l ON k.invoice_id = l.invoice_id AND k.landed_at = l.landed_at
"""

INVOICE_CHANGE_SET_SQL = _clean_cte() + """
x AS (SELECT 1)
SELECT c.invoice_id,
       CASE WHEN p.invoice_id IS NULL THEN 'insert'
            WHEN """ + " AND ".join(
    f"c.{col} IS NOT DISTINCT FROM p.{col}" for col in STANDARD_COLUMNS if col != "invoice_id"
) + """ THEN 'same' ELSE 'update' END AS change
FROM clean c LEFT JOIN invoice_published p ON c.invoice_id = p.invoice_id
"""

INVOICE_UPSERT_SQL = _clean_cte() + f"""
x AS (SELECT 1)
SELECT {_C} FROM clean
UNION ALL
SELECT {_C} FROM invoice_published p WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.invoice_id = p.invoice_id)
"""
