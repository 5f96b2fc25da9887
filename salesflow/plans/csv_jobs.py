"""Jobs over folders of landed header CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators.standardize import standardize
from salesflow.session import work_dir
from salesflow.sinks.files import overwrite_parquet
from salesflow.sources import csv_files


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of text fields bound by each file's header, with file and line number."""
    return csv_files.read_csv_folder(spark, folder)


def standardize_folder(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Standardize every data line of the folder and write the typed table.

    Returns the written table (the 18 standardized columns plus source_file
    and line_no) read back.
    """
    out_path = out_path or work_dir(spark, "standardized_csv")
    overwrite_parquet(standardize(scan_folder(spark, folder), keep=["source_file", "line_no"]), out_path)
    return spark.read.parquet(out_path)


def quarantine_malformed(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the lines whose field count differs from their header's; return them."""
    out_path = out_path or work_dir(spark, "malformed_lines")
    lines = csv_files.read_lines(spark, folder)
    overwrite_parquet(csv_files.malformed_lines(csv_files.numbered_data_lines(lines)), out_path)
    return spark.read.parquet(out_path)
