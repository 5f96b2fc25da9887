"""File sinks: whole-dataset overwrite and dated quarantine sets.

Quarantine layout::

    <root>/run_date=<YYYY-MM-DD>/rule=<rule name>/part-*.parquet

All row rules of a run are written by one partitioned write of the
violation rows (a single pass over the input, one output folder per rule);
the duplicate-key set, which holds keys only, and empty sets for rules
without hits are written next to them. The run-date folder is replaced as a
whole on every run, so a rerun for the same date leaves exactly what one
uninterrupted run writes, while other dates are never touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from salesflow.session import stage


def overwrite_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the dataset at ``path`` with ``df``.

    A partitioned write is rebalanced by its partition columns first, so each
    partition folder gets a few advisory-sized files (adaptive execution
    splits large partitions and merges small ones) instead of one file per
    input task and partition.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def run_date_path(root: str, run_date: str) -> str:
    return f"{root.rstrip('/')}/run_date={run_date}"


def rule_path(root: str, run_date: str, rule: str) -> str:
    return f"{run_date_path(root, run_date)}/rule={rule}"


def write_quarantine(
    spark: SparkSession,
    violations: DataFrame,
    key_sets: dict[str, DataFrame],
    root: str,
    run_date: str,
    rule_names: Sequence[str],
    row_schema: T.StructType,
) -> dict[str, int]:
    """Write one run date's quarantine sets, replacing that date only.

    ``violations`` has a ``rule`` column plus the row columns; ``key_sets``
    maps key-level rules to their key DataFrames. Every rule in
    ``rule_names`` ends with a readable set, empty when it has no hits.
    Returns rule name -> rows in its set, read back from what was written.
    """
    date_dir = run_date_path(root, run_date)
    row_rules = [r for r in rule_names if r not in key_sets]
    hits = violations.where(violations.rule.isin(row_rules))
    overwrite_parquet(hits, date_dir, partition_by=["rule"])
    counts = {r: 0 for r in rule_names}
    try:
        written = spark.read.option("basePath", date_dir).parquet(date_dir).groupBy("rule").count().collect()
    except AnalysisException:  # no row rule had a hit: only the commit marker exists
        written = []
    for row in written:
        counts[row["rule"]] = row["count"]
    for rule in row_rules:
        if counts[rule] == 0:
            overwrite_parquet(spark.createDataFrame([], row_schema), rule_path(root, run_date, rule))
    for rule, keys in key_sets.items():
        path = overwrite_parquet(keys, rule_path(root, run_date, rule))
        counts[rule] = spark.read.parquet(path).count()
    return counts


def read_quarantine(spark: SparkSession, root: str, run_date: str, rule: str) -> DataFrame:
    """One rule's set for one run date."""
    return spark.read.parquet(rule_path(root, run_date, rule))


def replace_partitions(rows: DataFrame, target_path: str, partition_col: str, parts: Sequence[str]) -> None:
    """Let ``rows`` be all rows of the named partitions of a dataset; others stay untouched.

    ``rows`` must not read the dataset. A partition without rows is emptied.
    Running a stopped replacement again completes it.
    """
    spark = rows.sparkSession
    kept = {r[0] for r in rows.select(partition_col).distinct().collect()}
    gone = sorted(set(parts) - kept)  # an overwrite leaves partitions without new rows as they are
    try:
        stored = {r[0] for r in spark.read.parquet(target_path).select(partition_col).distinct().collect()}
        gone = [part for part in gone if part in stored]
    except AnalysisException:  # no dataset yet: one empty partition gives it its columns
        gone = [] if kept else gone[:1]
    for part in gone:
        overwrite_parquet(spark.createDataFrame([], rows.drop(partition_col).schema), f"{target_path}/{partition_col}={part}")
    (
        rows.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(target_path)
    )


def upsert_parquet(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    merge,
    key: str = "invoice_id",
    partition_col: str | None = None,
) -> int:
    """Merge ``source`` into the Parquet table at ``target_path`` in place.

    ``merge(source, target)`` returns the merged rows. Without
    ``partition_col`` the whole table is rewritten. With it (the target is
    partitioned by that column, which ``source`` also carries), only the
    partitions the merge touches are rewritten: those of the source rows and
    those holding target rows whose key the source replaces. They are found
    from a key-only scan of the target, read with partition pruning, merged,
    and replaced with a dynamic partition overwrite; all other partitions
    are never read or written. A touched partition that ends without rows is
    emptied.

    The merged rows are staged as Parquet in the session's (shared)
    checkpoint folder first, so the rewrite no longer reads the files it
    replaces and a lost executor rereads the staged rows. Returns the
    table's row count after the merge.
    """
    target = spark.read.parquet(target_path)
    if partition_col is None:
        merged = stage(merge(source, target), "merge")
        overwrite_parquet(merged, target_path)
        return spark.read.parquet(target_path).count()
    source = stage(source, "merge_source")  # used twice below; computed once
    replaced = target.select(key, partition_col).join(source.select(key), key, "left_semi")
    touched = source.select(partition_col).unionByName(replaced.select(partition_col)).distinct()
    parts = [r[0] for r in touched.collect()]  # one value per partition, bounded by the layout
    affected = target.where(F.col(partition_col).isin(parts))
    merged = stage(merge(source, affected).select(*target.columns), "merge")
    replace_partitions(merged, target_path, partition_col, parts)
    return spark.read.parquet(target_path).count()


def quarantine_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rows per run date and rule of the quarantine sets under ``root``, and the change since the run before.

    Sets without rows count 0: they are known by their files alone.
    """
    sets = ["run_date", "rule"]
    known = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(root).select(*sets).distinct()
    counts = spark.read.parquet(root).groupBy(*sets).agg(F.count(F.lit(1)).alias("row_count"))
    before = F.lag("row_count").over(Window.partitionBy("rule").orderBy("run_date"))
    return known.join(counts, sets, "left").fillna(0, ["row_count"]).withColumn("change", F.col("row_count") - before)
