"""Read a folder of landed header CSV files, binding fields by each file's header.

Spark's CSV reader binds every file of a folder to one schema by position,
so files whose senders order (or extend) their columns differently would be
mixed up. This reader keeps Spark's parallel file scan but binds per file:

1. Each file is read as text and split into numbered lines, so line numbers
   survive; a file is the unit of work (daily landing files are small).
2. Line 1 of a file is its header. It is parsed once, before the lines
   become rows, so that a row carries its header but not its whole file.
3. Fields are split under RFC 4180 quoting with a regular expression
   (commas inside quotes do not split, a doubled quote is one quote) and
   bound to the feed column names by their position in the file's header.

All steps are built-in expressions; no Python runs per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.schema import FEED_COLUMNS

# The Unicode byte-order mark some senders put before the header line.
BOM = "\ufeff"

# One CSV field, starting at the line start or after a comma: either a quoted
# field (doubled quotes inside) or a run of non-comma characters. The
# possessive repeats keep long quoted fields from exhausting the stack.
FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def split_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a CSV line, as an array."""
    return F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field value: quotes removed and doubled quotes undone; empty gives NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(value != "", value)


def parse_fields(line: Column) -> Column:
    """Field values of a CSV line (RFC 4180), empty fields as NULL."""
    return F.transform(split_fields(line), unquote)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file in ``folder``: (source_file, line_no, line, header_line, header).

    ``header`` has the field values of ``header_line``, the file's first line.
    Files are read whole (one row per file) and split on line breaks, which
    keeps each line's 1-based position.
    """
    files = spark.read.text(folder, wholetext=True).select(
        F.url_decode(F.replace(F.regexp_extract("_metadata.file_path", r"([^/]+)$", 1), F.lit("+"), F.lit("%2B"))).alias("source_file"),
        _without_bom(F.regexp_extract("value", r"^[^\n]*?(?=\r?\n|$)", 0)).alias("header_line"),
        F.split("value", r"\r?\n").alias("lines"),
    )
    parsed = files.select("source_file", "header_line", parse_fields(F.col("header_line")).alias("header"), "lines")
    lines = parsed.select("source_file", "header_line", "header", F.posexplode("lines").alias("pos", "line"))
    return lines.select("source_file", (F.col("pos") + 1).cast("long").alias("line_no"), "line", "header_line", "header")


def _without_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^" + BOM, "")


def numbered_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines, with ``raw_fields``: the line's fields with their quoting.

    Line 1, blank lines and repeats of the header are dropped.
    """
    data = lines.where(F.col("line_no") > 1)
    data = data.where((F.trim(F.col("line")) != "") & (_without_bom(F.col("line")) != F.col("header_line")))
    return data.withColumn("raw_fields", split_fields(F.col("line")))


def bind_by_header(data: DataFrame, columns: Sequence[str] = tuple(FEED_COLUMNS)) -> DataFrame:
    """Bind parsed fields to ``columns`` by their position in the file's header.

    Columns missing from a header, and fields missing at the end of a short
    line, are NULL; fields beyond the header are ignored.
    """
    place = {name: F.nullif(F.array_position("header", F.lit(name)), F.lit(0)).cast("int") for name in columns}
    values = data.select(F.transform("raw_fields", unquote).alias("fields"), "header", "source_file", "line_no")
    return values.select(*(F.try_element_at("fields", place[name]).alias(name) for name in columns), "source_file", "line_no")


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 feed columns of every data line of every file, plus file and line number."""
    return bind_by_header(numbered_data_lines(read_lines(spark, folder)))


def malformed_lines(data: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's."""
    expected = F.size(F.col("header"))
    found = F.size(F.col("raw_fields"))
    return data.where(expected != found).select(
        "source_file", "line_no", expected.alias("expected"), found.alias("found")
    )
