"""Missing labels, filled from other rows of the same product or customer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.operators.standardize import STANDARDIZED_INVOICES_SQL
from salesflow.schema import STANDARD_COLUMNS

# Column to fill -> the column whose other rows tell its value.
SOURCES = {"category": "product_sku", "country": "customer_id", "product_description": "product_sku"}


def missing(name: str) -> Column:
    """NULL, empty or only spaces."""
    return F.coalesce(F.trim(F.col(name)) == "", F.lit(True))


def usual_values(df: DataFrame, name: str, key: str) -> DataFrame:
    """Each key's value of ``name`` on most rows; ties go to the smaller text."""
    counts = df.where(~missing(name) & ~missing(key)).groupBy(key, name).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(key).agg(F.min_by(name, F.struct(-F.col("n"), name)).alias("usual"))


def fill_missing(df: DataFrame) -> DataFrame:
    """Standardized rows with their missing labels filled, and the names of the columns ``filled``.

    Only rows that miss a value and have its key are joined with the usual
    values; all others pass through without a shuffle.
    """
    df = df.select(*STANDARD_COLUMNS)
    open_row = reduce(lambda a, b: a | b, (missing(name) & ~missing(key) for name, key in SOURCES.items()))
    rows = df.where(open_row).withColumn("filled", F.array().cast("array<string>"))
    for name, key in SOURCES.items():
        found = missing(name) & F.col("usual").isNotNull()
        rows = rows.join(usual_values(df, name, key), key, "left").withColumn("filled", F.when(found, F.array_append("filled", F.lit(name))).otherwise(F.col("filled")))
        rows = rows.withColumn(name, F.when(found, F.col("usual")).otherwise(F.col(name))).drop("usual")
    whole = df.where(~open_row).withColumn("filled", F.array().cast("array<string>"))
    return whole.unionByName(rows)


def _fill_sql() -> str:
    usual = lambda name, key: (
        f"(SELECT {key} AS k, {name} AS v FROM std WHERE trim({name}) <> '' AND trim({key}) <> '' GROUP BY 1, 2"
        f" QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {name}) = 1)"
    )
    found = {name: f"(coalesce(trim(s.{name}), '') = '' AND u_{name}.v IS NOT NULL)" for name in SOURCES}
    columns = ", ".join(f"CASE WHEN {found[c]} THEN u_{c}.v ELSE s.{c} END AS {c}" if c in SOURCES else f"s.{c}" for c in STANDARD_COLUMNS)
    names = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in found.items())
    joins = " ".join(f"LEFT JOIN {usual(name, key)} u_{name} ON s.{key} = u_{name}.k" for name, key in SOURCES.items())
    return f"WITH std AS ({STANDARDIZED_INVOICES_SQL}) SELECT {columns}, list_filter([{names}], lambda x: x IS NOT NULL) AS filled FROM std s {joins}"


# DuckDB cross-check SQL over the raw table.
FILLED_LABELS_SQL = _fill_sql()
