"""Corrections of stored invoices: one spelling per label, recovered
duplicates and withdrawn rejects.

Each operator returns the rows that change or replace others; the jobs in
``plans.corrections`` apply them to the stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.parsing import PRIORITY_CODES, RETURN_FLAGS
from salesflow.operators.profiling import canonical_text, label_variants
from salesflow.operators.quality import REJECTED_INVOICE_KEYS_SQL, flag_rows
from salesflow.operators.repeated import perhaps_with_keys
from salesflow.operators.standardize import STANDARDIZED_INVOICES_SQL
from salesflow.schema import STANDARD_COLUMNS

# Feed columns whose labels are stored as they came.
LABEL_COLUMNS = ["Category", "Country", "PaymentMethod", "SalesChannel", "ShipmentProvider", "WarehouseLocation"]


def respellings(raw: DataFrame) -> DataFrame:
    """``column_name``, ``raw_value`` and the more frequent ``spelling`` to use instead.

    Of values that differ in case or edge spaces only, the one on most rows
    wins; ties go to the smaller text.
    """
    variants = label_variants(raw, LABEL_COLUMNS)
    form = ["column_name", "canonical"]
    usual = variants.groupBy(*form).agg(F.min_by("raw_value", F.struct(-F.col("rows"), "raw_value")).alias("spelling"))
    return variants.join(usual, form).where("raw_value <> spelling").select("column_name", "raw_value", "spelling")


def conform_labels(raw: DataFrame, spellings: DataFrame) -> DataFrame:
    """Landed rows with one spelling per label and customer number.

    ``spellings`` comes from ``respellings``. Return states and priorities take
    the exact spelling that standardization decodes.
    """
    for name in LABEL_COLUMNS:
        better = spellings.where(F.col("column_name") == name).select(F.col("raw_value").alias("_raw"), F.col("spelling").alias("_spelling"))
        raw = raw.join(better, F.col(name) == F.col("_raw"), "left").withColumn(name, F.coalesce("_spelling", name)).drop("_raw", "_spelling")

    def exact(name: str, labels) -> Column:
        form = canonical_text(F.col(name))
        return F.coalesce(*(F.when(form == label.lower(), F.lit(label)) for label in labels), F.col(name))

    return raw.withColumns(
        {
            "ReturnStatus": exact("ReturnStatus", RETURN_FLAGS),
            "OrderPriority": exact("OrderPriority", PRIORITY_CODES),
            "CustomerID": F.regexp_replace("CustomerID", r"\A([0-9]+)\.0\z", "$1"),
        }
    )


def recoverable_duplicates(std_with_landing: DataFrame, as_of) -> DataFrame:
    """Invoices rejected only because they landed more than once.

    The rows of an invoice's last landing must all be equal, and break no
    other rejecting rule. Earlier landings don't count.
    """
    keyed = std_with_landing.where(F.col("invoice_id").isNotNull())
    repeated = (
        keyed.groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("landed_at").alias("latest"))
        .where("copies > 1")
        .select("invoice_id", "latest")
    )
    candidates = perhaps_with_keys(keyed, ["invoice_id"], repeated.select("invoice_id"))
    last = candidates.join(repeated, "invoice_id").where(F.col("landed_at").eqNullSafe(F.col("latest"))).select(*STANDARD_COLUMNS).distinct()
    only = last.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("versions"), F.first(F.struct(*STANDARD_COLUMNS)).alias("invoice"))
    return flag_rows(only.where("versions = 1").select("invoice.*"), as_of).where(~F.col("row_reject")).select(*STANDARD_COLUMNS)


def published_rejects(published: DataFrame, rejected: DataFrame) -> DataFrame:
    """Published rows whose invoice id is among ``rejected``, with the ``reasons``."""
    return published.join(rejected.where(F.col("invoice_id").isNotNull()), "invoice_id")


_STANDARD = ", ".join(STANDARD_COLUMNS)

# DuckDB cross-check SQL over the raw and published tables, test as_of.
RECOVERED_DUPLICATES_SQL = f"""
WITH standardized AS ({STANDARDIZED_INVOICES_SQL}),
repeated AS (SELECT invoice_id, max(landed_at) AS latest FROM standardized
             WHERE invoice_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
newest AS (SELECT DISTINCT {", ".join("s." + c for c in STANDARD_COLUMNS)}
           FROM standardized s JOIN repeated r ON s.invoice_id = r.invoice_id AND s.landed_at = r.latest)
SELECT {_STANDARD} FROM newest
WHERE invoice_id IN (SELECT invoice_id FROM newest GROUP BY 1 HAVING count(*) = 1)
  AND NOT coalesce(discount_rate < 0 OR discount_rate > 1, false)
  AND NOT coalesce(quantity < 0, false) AND NOT coalesce(unit_price < 0, false) AND NOT coalesce(shipping_cost < 0, false)
  AND NOT coalesce(invoice_ts > TIMESTAMP '2026-01-01 00:00:00', false)
  AND NOT coalesce(is_returned AND quantity >= 0, false)
"""

WITHDRAWN_INVOICES_SQL = f"""
SELECT p.invoice_id, r.reasons, p.invoice_ts, p.invoice_total
FROM invoice_published p JOIN ({REJECTED_INVOICE_KEYS_SQL}) r ON p.invoice_id = r.invoice_id
"""
