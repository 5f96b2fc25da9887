"""Read the Parquet tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files). Reads are lazy: column pruning and
filter push-down reach the scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """A Parquet dataset; ``partitions`` optionally spreads rows round-robin.

    The round-robin spread costs a full shuffle and is off by default: Spark
    already splits Parquet input by ``spark.sql.files.maxPartitionBytes``.
    """
    df = spark.read.parquet(path)
    return df.repartition(partitions) if partitions else df
