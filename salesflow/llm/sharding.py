"""Shuffle a table uniformly into shards whose row counts differ by at most one.

A communication matrix says how many rows each block of the table sends to
each shard. Its entries are drawn from the multivariate hypergeometric law, so
row and column sums are exact and the outcome is distributed like one uniform
permutation of all rows. Each block permutes its rows locally to decide which
of them go where; after the exchange each shard permutes what it received.

A block is a fixed range of rows of one stored file, so a task that runs again
after a lost executor makes the same decisions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.session import stage

BLOCK_ROWS = 1 << 16
WORK = ("_file", "_row", "_shard", "_piece", "_key")


def hypergeometric(draw: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn out of ``good + bad`` are good ones.

    Beyond numpy's limit of a billion rows, the law is summed up from its most
    likely value, over 40 standard deviations to either side.
    """
    if max(good, bad) < 10**9:
        return int(draw.hypergeometric(good, bad, n))
    low, high = max(0, n - bad), min(n, good)
    mode = min(max((n + 1) * (good + 1) // (good + bad + 2), low), high)
    reach = 40 + 40 * int((n * (good / (good + bad)) * (bad / (good + bad))) ** 0.5)
    up = np.arange(mode, min(high, mode + reach), dtype=float)
    down = np.arange(mode, max(low, mode - reach), -1, dtype=float)
    rising = np.cumprod((good - up) * (n - up) / ((up + 1) * (bad - n + up + 1)))
    falling = np.cumprod(down * (bad - n + down) / ((good - down + 1) * (n - down + 1)))
    law = np.cumsum(np.concatenate([falling[::-1], [1.0], rising]))
    return mode - len(down) + int(np.searchsorted(law, draw.random() * law[-1], side="right"))


def deal(draw: np.random.Generator, room: np.ndarray, n: int) -> np.ndarray:
    """How many of a block's ``n`` rows go to each shard, given the room left there."""
    left = int(room.sum())
    if left < 10**9:
        return draw.multivariate_hypergeometric(room, n, method="marginals")
    dealt = np.zeros_like(room)
    for shard, good in enumerate(room.tolist()):
        left -= good
        dealt[shard] = hypergeometric(draw, good, left, n)
        n -= int(dealt[shard])
    return dealt


def communication_matrix(block_rows: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard, with exact block and shard sizes."""
    total = int(block_rows.sum())
    room = np.full(shards, total // shards, np.int64)
    room[: total % shards] += 1
    draw = np.random.default_rng(seed)
    matrix = np.zeros((len(block_rows), shards), np.int64)
    for i, n in enumerate(block_rows.tolist()):
        matrix[i] = deal(draw, room, n)
        room -= matrix[i]
    return matrix


def shuffle_table(spark: SparkSession, path: str, shards: int, seed: int = 0, piece_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every row of the Parquet table at ``path`` with its ``shard`` and its ``slot`` there.

    Shards are numbered from 0; slots are gapless from 0 in each shard. NULLs,
    repeated rows and empty texts are rows like any other; an empty table
    gives an empty result. Columns of the table named ``shard`` or ``slot``
    are replaced. The driver holds one row of counts for each 65,536 rows.
    """
    table = spark.read.parquet(path)
    kept = [c for c in table.columns if c.lower() not in ("shard", "slot")]
    rows = table.select(*(F.col(f"`{c}`") for c in kept), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    blocks = rows.groupBy("_file", F.floor(F.col("_row") / BLOCK_ROWS).alias("block")).count().toPandas().sort_values(["_file", "block"], ignore_index=True)
    if blocks.empty:
        return rows.select(*kept, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    matrix = communication_matrix(blocks["count"].to_numpy(), shards, seed)
    number = {key: i for i, key in enumerate(zip(blocks["_file"], blocks["block"], strict=True))}

    @F.pandas_udf("int")
    def shard_of(file: pd.Series, row: pd.Series) -> pd.Series:
        block, out = row // BLOCK_ROWS, np.empty(len(row), np.int32)
        for key, at in row.groupby([file, block], sort=False).indices.items():
            i = number[key]
            order = np.repeat(np.arange(shards, dtype=np.int32), matrix[i])
            np.random.default_rng([seed, i]).shuffle(order)
            out[at] = order[row.to_numpy()[at] % BLOCK_ROWS]
        return pd.Series(out)

    pieces = max(1, round(len(blocks) and int(blocks["count"].sum()) / shards / piece_rows))
    key = F.xxhash64("_file", "_row", F.lit(seed))
    dealt = rows.withColumns({"_shard": shard_of("_file", "_row"), "_key": key, "_piece": F.pmod(key, F.lit(pieces)).cast("int")})
    before = Window.partitionBy("_shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("_shard", "_piece").count() if pieces > 1 else None
    rank = (F.row_number().over(Window.partitionBy("_shard", "_piece").orderBy("_key", "_file", "_row")) - 1).cast("long")
    placed = dealt.withColumn("slot", rank)
    if sizes is not None:
        starts = stage(sizes.select("_shard", "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")), "shard-pieces")
        placed = placed.join(starts, ["_shard", "_piece"]).withColumn("slot", F.col("slot") + F.col("_start")).drop("_start")
    return placed.withColumnRenamed("_shard", "shard").select(*kept, "shard", "slot")


def shuffle_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``shuffle_table`` for rows that are not a stored table; it stores them first."""
    from salesflow.session import work_dir

    path = work_dir(rows.sparkSession, "shard-rows")
    rows.write.parquet(path)
    return shuffle_table(rows.sparkSession, path, shards, seed)


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 40 shards for parallel training readers.

    ``size`` is the stored size of a document: its UTF-8 bytes plus 16.
    """
    placed = shuffle_table(spark, f"{tables}/documents.parquet", 40)
    text = F.encode("text", "UTF-8")
    return placed.select(
        "doc_id",
        (F.coalesce(F.length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
