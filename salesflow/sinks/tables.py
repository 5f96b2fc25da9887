"""Table sinks: replace a table's rows while keeping its definition.

A target table is checked before anything is written: its columns must
match the source by name and type (order may differ; the source is
reordered to the target's order because ``insertInto`` binds by position).
A mismatched target is left untouched and reported; the other targets are
still loaded. Replacement is ``INSERT OVERWRITE`` for catalog tables and a
truncating overwrite for JDBC tables, both of which keep the table's
definition. Loading several tables is not atomic across tables: rerunning
the load replaces every target again, which is how a stopped load is
finished.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class PublishError(RuntimeError):
    """Raised after a load in which some targets were left untouched."""

    def __init__(self, mismatched: Mapping[str, str]):
        self.mismatched = dict(mismatched)
        super().__init__("targets left untouched: " + "; ".join(f"{k}: {v}" for k, v in mismatched.items()))


# Decimal digits of the whole-number types.
DIGITS = {T.ByteType(): 3, T.ShortType(): 5, T.IntegerType(): 10, T.LongType(): 19}


def holds(target: T.DataType, source: T.DataType) -> bool:
    """Whether ``target`` keeps every value of ``source`` unchanged."""
    if target == source or isinstance(source, T.FloatType) and isinstance(target, T.DoubleType):
        return True
    digits = DIGITS.get(source)
    if digits is None:
        return False
    if isinstance(target, T.DecimalType):
        return target.precision - target.scale >= digits
    return DIGITS.get(target, 0) > digits or isinstance(target, T.DoubleType) and digits <= 10


def schema_mismatch(
    target: T.StructType, source: T.StructType, fits: Callable[[T.DataType, T.DataType], bool] = operator.eq
) -> str | None:
    """Why ``source`` cannot replace ``target``'s rows, or None if it can."""
    tgt = {f.name.lower(): f.dataType for f in target.fields}
    src = {f.name.lower(): f.dataType for f in source.fields}
    if set(tgt) != set(src):
        missing = sorted(set(tgt) - set(src))
        extra = sorted(set(src) - set(tgt))
        return f"columns differ (target only: {missing}, source only: {extra})"
    wrong = [n for n in tgt if not fits(tgt[n], src[n])]
    if wrong:
        return "types differ: " + ", ".join(f"{n} {src[n].simpleString()} vs {tgt[n].simpleString()}" for n in wrong)
    return None


def _aligned(df: DataFrame, target: T.StructType) -> DataFrame:
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[df[by_lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in target.fields])


def create_table_like(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Create a Parquet catalog table with ``schema`` if it does not exist."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, source="parquet", schema=schema)


def replace_catalog_rows(spark: SparkSession, df: DataFrame, name: str) -> int:
    """Replace the rows of catalog table ``name``; returns its row count after."""
    target = spark.table(name).schema
    why = schema_mismatch(target, df.schema)
    if why:
        raise PublishError({name: why})
    _aligned(df, target).write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)
    return spark.table(name).count()


@dataclass(frozen=True)
class Connection:
    """A database reached over JDBC: its URL and driver properties."""

    url: str
    properties: Mapping[str, str]


def replace_warehouse_rows(
    spark: SparkSession, sources: Mapping[str, DataFrame], targets: Mapping[str, str], connection: Connection | None = None
) -> dict[str, int]:
    """Replace the rows of each source's target, a ``schema.table``; returns rows per source.

    Targets are tables of the database behind ``connection``, or else of the
    session's catalog. If one doesn't match its source, or two sources share
    one, a ``PublishError`` is raised and no target is changed. A column may
    have a wider type than its source.
    """

    def read(name: str) -> DataFrame:
        if connection is None:
            return spark.table(targets[name])
        return spark.read.jdbc(connection.url, targets[name], properties=dict(connection.properties))

    schemas = {name: read(name).schema for name in sources}
    wrong = {name: why for name, df in sources.items() if (why := schema_mismatch(schemas[name], df.schema, holds))}
    used = Counter(targets[name].lower() for name in sources)
    wrong |= {name: f"shares {targets[name]}" for name in sources if used[targets[name].lower()] > 1}
    if wrong:
        raise PublishError(wrong)
    for name, df in sources.items():
        rows = _aligned(df, schemas[name]).write
        if connection is None:
            rows.insertInto(targets[name], overwrite=True)
        else:
            rows.mode("overwrite").option("truncate", "true").jdbc(connection.url, targets[name], properties=dict(connection.properties))
    return {name: read(name).count() for name in sources}


def publish_tables(
    spark: SparkSession, sources: Mapping[str, DataFrame], database: str, create_missing: bool = True
) -> dict[str, int]:
    """Load every source into ``database.<name>``; returns rows per target.

    Every matching target is replaced; mismatched targets are skipped and a
    ``PublishError`` naming them is raised once the others are loaded.
    """
    loaded: dict[str, int] = {}
    mismatched: dict[str, str] = {}
    for name, df in sources.items():
        qualified = f"{database}.{name}"
        if create_missing:
            create_table_like(spark, qualified, df.schema)
        try:
            loaded[name] = replace_catalog_rows(spark, df, qualified)
        except PublishError as err:
            mismatched.update({name: v for v in err.mismatched.values()})
    if mismatched:
        raise PublishError(mismatched)
    return loaded
