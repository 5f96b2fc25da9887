"""Approximate nearest neighbours in low-dimensional stable projections.

Vectors are projected to a few dimensions by Gaussian weights, under which
squared distances are distributed as their true values times a chi-square
variable. A kd-tree over the projections yields candidates in growing order of
projected distance; each is verified on the original vectors. The search ends
once a vector nearer than those found would, with the set probability, have
turned up before.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DIMENSIONS = 8
LEAF = 64
SHARD_ROWS = 16_384
QUERY_ROWS = 4_096


def chi_square(x: float, dimensions: int) -> float:
    """The chi-square distribution function for an even number of dimensions."""
    half, term, total = x / 2, 1.0, 0.0
    for i in range(dimensions // 2):
        total += term
        term *= half / (i + 1)
    return 1 - math.exp(-half) * total if half < 700 else 1.0


def stop_ratio(probability: float, dimensions: int) -> float:
    """Squared projected over true distance at which chi-square reaches ``probability``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, dimensions) < probability else (low, middle)
    return high


def kd_leaves(points: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The members of a kd-tree's leaves and their bounding boxes."""
    leaves, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        part = points[rows]
        axis = int(np.argmax(part.max(0) - part.min(0)))
        order = np.argpartition(part[:, axis], len(rows) // 2)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves, np.array([points[r].min(0) for r in leaves]), np.array([points[r].max(0) for r in leaves])


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Each row times a power of two that brings its largest component near 1; squares then fit, and cosines stay exact."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, probability: float) -> list[tuple[int, int, float]]:
    """Up to ``k`` nearest rows of ``vectors`` for each query: query, row id, cosine."""
    weights = np.random.default_rng(7).standard_normal((vectors.shape[1], DIMENSIONS))
    norms, query_norms = np.sqrt((vectors * vectors).sum(1)), np.sqrt((queries * queries).sum(1))
    points, targets = (vectors / norms[:, None]) @ weights, (queries / query_norms[:, None]) @ weights
    leaves, low, high = kd_leaves(points)
    ratio = stop_ratio(probability, DIMENSIONS)
    found = []
    for query_id, query, norm, target in zip(query_ids, queries, query_norms, targets, strict=True):
        bounds = (np.maximum(np.maximum(low - target, target - high), 0) ** 2).sum(1)
        order = np.argsort(bounds, kind="stable")
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        done, step = 0, 2
        while done < len(order):
            if len(best) == k:
                reach = max(2 - 2 * best[-1], 0) * ratio
                if bounds[order[done]] > reach + 1e-9:
                    break
            rows = np.concatenate([leaves[i] for i in order[done : done + step]])
            done, step = done + step, min(step * 2, 32)
            rows = rows[ids[rows] != query_id]
            cosine = (vectors[rows] * query).sum(1) / (norms[rows] * norm)
            all_ids, scores = np.concatenate([best_ids, ids[rows]]), np.concatenate([best, cosine])
            top = np.lexsort((all_ids, -scores))[:k]
            best_ids, best = all_ids[top], scores[top]
        found += [(int(query_id), int(i), float(s)) for i, s in zip(best_ids, best, strict=True)]
    return found


def nearest(rows: DataFrame, queries: DataFrame, k: int, probability: float = 0.97) -> DataFrame:
    """The ``k`` nearest rows by cosine of each query, both with ``vec_id`` and ``embedding``.

    Rows without an id and vectors that are NULL, zero, or hold NULL or non-finite components take no
    part, nor do those of another length than the query's. A row is no
    neighbour of a query with its own id. With fewer candidates than ``k``,
    all are returned; equal scores rank by smaller id. Every pair of a shard
    of rows and a block of queries is one task of bounded size.
    """
    finite = "vec_id is not null and embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    vectors = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(finite).withColumn("width", F.size("embedding"))
    rows, queries = vectors(rows), vectors(queries)
    shards, blocks = rows.count() // SHARD_ROWS + 1, queries.count() // QUERY_ROWS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    right = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))

    def match(data: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if data.num_rows and asked.num_rows:
            matrix = lambda t: scaled(t["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1))
            found = search(data["vec_id"].to_numpy(), matrix(data), asked["vec_id"].to_numpy(), matrix(asked), k, probability)
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    keys = ("shard", "block", "width")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(match, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(rows, rows.filter("vec_id % 50 = 0"), 5)
