"""Structured Streaming jobs over a landing folder of invoice files.

Files land whole in a folder; Spark's file source picks up new files in
modification-time order, records every processed file in its checkpoint and
never reprocesses one, so a stopped job resumes where it stopped.

* ``standardize_stream`` appends standardized rows through the Parquet file
  sink, whose commit log makes each batch visible exactly once, even when a
  batch is interrupted and replayed.
* ``first_invoice_stream`` keeps per-invoice state (first landed row and the
  number of copies) in Spark's state store and writes every batch's changed
  keys to an update log, one folder per batch id; replaying a batch rewrites
  the same folder, so the log is exactly-once. ``read_update_log`` resolves
  the latest value per key with one aggregation, starting from the newest
  snapshot that ``compact_update_log`` wrote.
* ``sales_by_month_stream`` counts on-time and late rows per calendar month,
  where a row is late when it lands more than a week after its month ends.
  The batch in which the landing clock passes a month's close emits that month,
  once, to a dataset of its own.
* ``rule_counts_by_file_stream`` checks each landed file against the row
  rules; a file arrives whole in one batch, so its counts need no state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from salesflow.functions.calendar import utc_month, utc_month_start, utc_year
from salesflow.operators import quality
from salesflow.operators.standardize import standardize
from salesflow.schema import LANDING_COLUMNS, STANDARD_COLUMNS
from salesflow.sinks.files import overwrite_parquet

PARTITIONS = "spark.sql.shuffle.partitions"
MONTH_PARTITIONS = 4


def landed_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """New files of ``landing_dir`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def _run(writer, available_now: bool = True, path: str | None = None):
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    query = writer.start(path) if path else writer.start()
    return query


def standardize_stream(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Append standardized rows (plus file columns) to the table at ``out_path``.

    Returns the started query; with ``available_now`` it stops by itself once
    every landed file is processed.
    """
    writer = (
        standardize(stream, keep=LANDING_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now, out_path)


def _log_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def _base_root(path: str) -> str:
    return path.rstrip("/") + "_base"


def _latest_base(spark: SparkSession, path: str) -> int | None:
    """The newest compacted snapshot's batch id, if any (one value per compaction)."""
    try:
        ids = spark.read.parquet(_base_root(path)).select("upto").distinct().collect()
    except AnalysisException:  # never compacted
        return None
    return max(r["upto"] for r in ids) if ids else None


def read_update_log(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Latest row per key of an update log written by these streaming jobs.

    Reads the newest compacted snapshot (if any) and only the batches after
    it (partition pruning on ``batch_id``), then keeps each key's row from
    the latest batch with one aggregation.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    base_id = _latest_base(spark, path)
    if base_id is not None:
        base = (
            spark.read.parquet(_base_root(path))
            .where(F.col("upto") == base_id)
            .withColumnRenamed("upto", "batch_id")
            .select(*log.columns)
        )
        log = base.unionByName(log.where(F.col("batch_id") > base_id))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact_update_log(spark: SparkSession, path: str, keys: Sequence[str]) -> int:
    """Write the resolved log up to its newest batch as a snapshot; returns that batch id.

    The snapshot goes to a new folder ``<log>_base/upto=<batch id>``; batch
    folders are left in place (a retention job may remove those at or below
    the snapshot), and readers start from the newest snapshot. Run it while
    the stream is stopped, or on a schedule between batches.
    """
    upto = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    if upto is None or upto == _latest_base(spark, path):
        return upto  # nothing new since the last snapshot
    overwrite_parquet(read_update_log(spark, path, keys), f"{_base_root(path)}/upto={upto}")
    return upto


def first_invoice_stream(stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True):
    """Keep the first landed row of each invoice and count its copies.

    The first row is the one with the smallest landing time (ties broken by
    file name, then row content); copies counts every row of the invoice.
    """
    std = standardize(stream.where(F.col("InvoiceNo").isNotNull()), keep=LANDING_COLUMNS)
    ordered = F.struct("landed_at", "source_file", *[c for c in STANDARD_COLUMNS if c != "invoice_id"])
    agg = std.groupBy("invoice_id").agg(F.min(ordered).alias("first"), F.count(F.lit(1)).alias("copies"))
    out = agg.select(
        "invoice_id",
        *[F.col(f"first.{c}").alias(c) for c in STANDARD_COLUMNS if c != "invoice_id"],
        F.col("first.source_file").alias("source_file"),
        F.col("first.landed_at").alias("landed_at"),
        "copies",
    )
    writer = (
        out.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_log_batch(log_path))
    )
    return _run(writer, available_now)


def month_close(ts) -> F.Column:
    """The instant a UTC month closes: seven days after the next month starts."""
    close_day = F.date_add(F.add_months(utc_month_start(ts), 1), 7)
    return F.timestamp_seconds(F.unix_date(close_day).cast("long") * F.lit(86_400))


def _closing_months(spark: SparkSession, log_path: str, batch_id: int) -> DataFrame:
    """Months of the log whose close the landing clock has passed, without those that earlier batches emitted.

    The clock is the latest landing time of any row so far. The log has one row
    per month and batch, so all of this is small.
    """
    months = read_update_log(spark, log_path, ["year", "month"])
    closed = months.where(F.col("closes_at") < months.agg(F.max("landed_until")).scalar())
    try:
        emitted = spark.read.parquet(_closed_root(log_path)).where(F.col("batch_id") < batch_id)
    except AnalysisException:  # no month has closed yet
        return closed
    return closed.join(emitted, ["year", "month"], "left_anti")


def _closed_root(log_path: str) -> str:
    return log_path.rstrip("/") + "_closed"


def sales_by_month_stream(stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True):
    """Monthly on-time sales, on-time rows and late rows from the landing stream.

    Lateness is decided per row at arrival (landing time after the month's
    close), so late rows are counted but never summed. State holds one row
    per month, in few partitions: each one reports to the driver in every
    batch, however little it holds. After each batch, months that have closed are emitted with their
    final sales, for ``closed_months``; a replayed batch emits the same ones.
    """
    std = standardize(stream, keep=LANDING_COLUMNS).where(F.col("invoice_ts").isNotNull())
    ts = F.col("invoice_ts")
    rows = std.select(
        utc_year(ts).alias("year"),
        utc_month(ts).alias("month"),
        month_close(ts).alias("closes_at"),
        (F.col("landed_at") > month_close(ts)).alias("late"),
        "landed_at",
        "invoice_total",
    )
    summable = ~F.col("late") & F.col("invoice_total").isNotNull() & ~F.isnan("invoice_total")
    agg = rows.groupBy("year", "month").agg(
        F.sum(F.when(summable, F.col("invoice_total"))).alias("monthly_sales"),
        F.count_if(~F.col("late")).alias("on_time_rows"),
        F.count_if(F.col("late")).alias("late_rows"),
        F.max("closes_at").alias("closes_at"),
        F.max("landed_at").alias("landed_until"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _log_batch(log_path)(batch, batch_id)
        closing = _closing_months(batch.sparkSession, log_path, batch_id)
        _log_batch(_closed_root(log_path))(closing.select(*SALES_COLUMNS, "closes_at").coalesce(1), batch_id)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    # A stream keeps the settings that it starts with, and its state the number of partitions.
    spark = stream.sparkSession
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(before), MONTH_PARTITIONS)))
    try:
        return _run(writer, available_now)
    finally:
        spark.conf.set(PARTITIONS, before)


SALES_COLUMNS = ["year", "month", "monthly_sales", "on_time_rows", "late_rows"]


def monthly_sales(spark: SparkSession, log_path: str) -> DataFrame:
    """Current monthly figures of the sales log, one row per month."""
    return read_update_log(spark, log_path, ["year", "month"]).select(*SALES_COLUMNS)


def closed_months(spark: SparkSession, log_path: str) -> DataFrame:
    """Months that the stream has emitted, as they stood when they closed, with the ``batch_id`` that did it.

    Rows that land later raise ``late_rows`` in ``monthly_sales`` alone.
    """
    return spark.read.parquet(_closed_root(log_path))


def _per_file_counts(flagged_batch: DataFrame, rules) -> DataFrame:
    hits = F.array_compact(F.array(*[F.when(F.col(quality.hit_column(r.name)), F.lit(r.name)) for r in rules]))
    return (
        flagged_batch.select("source_file", F.explode(hits).alias("rule"))
        .groupBy("source_file", "rule")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def rule_counts_by_file_stream(
    stream: DataFrame, out_path: str, checkpoint: str, as_of, available_now: bool = True
):
    """Hits per (landed file, row rule), written as each batch of files is processed."""
    rules = [r for r in quality.invoice_rules() if not r.key_level]
    flagged = quality.flag_rows(standardize(stream, keep=["source_file"]), as_of, rules)
    log = _log_batch(out_path)
    writer = flagged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: log(_per_file_counts(batch, rules), batch_id)
    )
    return _run(writer, available_now)


def _std_sql() -> str:
    from salesflow.operators.standardize import STANDARDIZED_INVOICES_SQL

    return STANDARDIZED_INVOICES_SQL


# DuckDB cross-check SQL for the final results of the streams, test as_of.
STREAM_SALES_BY_MONTH_SQL = f"""
WITH s AS ({_std_sql()}),
r AS (SELECT CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month, invoice_total,
             landed_at > CAST(date_trunc('month', invoice_ts) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMPTZ) AS late
      FROM s WHERE invoice_ts IS NOT NULL)
SELECT year, month,
       sum(invoice_total) FILTER (WHERE NOT late AND invoice_total IS NOT NULL AND NOT isnan(invoice_total)) AS monthly_sales,
       count(*) FILTER (WHERE NOT late) AS on_time_rows, count(*) FILTER (WHERE late) AS late_rows
FROM r GROUP BY year, month
"""


def _rule_counts_sql() -> str:
    from salesflow.operators.quality import RULE_VIOLATIONS_SQL

    return (
        "SELECT source_file, rule, count(*) AS hits FROM ("
        + RULE_VIOLATIONS_SQL.replace("SELECT rule, ", "SELECT source_file, rule, ").replace(" FROM v", " FROM v WHERE rule <> 'duplicate_invoice'")
        + ") GROUP BY source_file, rule"
    )


STREAM_RULE_COUNTS_BY_FILE_SQL = _rule_counts_sql()
