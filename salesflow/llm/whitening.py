"""Whiten embeddings: uncorrelated components of equal variance.

The covariance of two dimensions follows from variances alone, as
(Var(a + b) - Var(a) - Var(b)) / 2. So one pass adds up the squares of every
dimension and of every sum of two dimensions. Entries become whole numbers
first and are centred by their mean, rounded; the rest of the mean is taken off
exactly at the end. All sums are exact, so the result does not depend on how
the rows are spread, nor on how far the entries lie from zero.

What reaches the driver are sums for pairs of dimensions, whatever the number
of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.session import stage

SCALE, OFFSET, LARGEST = 64, 1_000_000, 2.0**46
ROWS = 4_096


class Whitening(NamedTuple):
    """What a vector is centred by and projected on; ``sums`` are those of ``count`` vectors."""

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    trace: float


def whole_numbers(vector: Column) -> Column:
    """64ths of the entries, from 1,000,000 on; entries beyond 2^46 count as 2^46."""
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) * SCALE) + OFFSET)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False)) & (F.size(vector) > 0)


def matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of record batches, with one column of equally long lists as a matrix."""
    for batch in batches:
        for a in range(0, batch.num_rows, ROWS):
            part = batch.slice(a, ROWS)
            yield part, part[column].flatten().to_numpy().reshape(part.num_rows, -1)


def exact(values: np.ndarray, factor: int) -> np.ndarray:
    """``values`` as Python's integers where ``factor`` times their squares may not fit 64 bits."""
    bound = int(np.abs(values).max(initial=0))
    return values.astype(object) if bound * bound * factor >= 1 << 63 else values


def squared_sums(vectors: DataFrame, centre: list[int]) -> dict[tuple[int, int], tuple[int, int]]:
    """Sum and sum of squares, over all vectors, of each dimension (a, a) and each sum of two (a, b), centred."""
    offset = np.array(centre, np.int64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix in matrices(batches, "x"):
            centred = exact(matrix - offset, 4 * len(matrix))
            for a in range(matrix.shape[1]):
                sums = centred[:, a:] + centred[:, a : a + 1]
                sums[:, 0] = centred[:, a]
                totals = [sums.sum(0), (sums * sums).sum(0)]
                size = len(totals[0])
                columns = [pa.array(np.full(size, a)), pa.array(np.arange(a, a + size)), *(pa.array([str(t) for t in total]) for total in totals)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "total", "squares"])

    whole = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    found = vectors.select("x").mapInArrow(add, "a long, b long, total string, squares string").groupBy("a", "b").agg(whole("total"), whole("squares"))
    return {(r.a, r.b): (int(r.total), int(r.squares)) for r in found.collect()}


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The whitening of the vectors ``x``; None without vectors."""
    size = F.size("x")
    first = vectors.groupBy(size.alias("size")).agg(F.count("*").alias("n")).first()
    if first is None:
        return None
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s")).orderBy("pos").collect()
    n, sums = first.n, [int(r.s) for r in sums]
    squares = squared_sums(vectors, [s // n for s in sums])
    variance = {pair: n * square - total * total for pair, (total, square) in squares.items()}  # times n squared
    covariance = np.zeros((len(sums), len(sums)))
    for (a, b), both in variance.items():
        covariance[a, b] = covariance[b, a] = both / n**2 if a == b else (both - variance[a, a] - variance[b, b]) / (2 * n**2)
    values, axes = np.linalg.eigh(covariance)
    return Whitening(n, sums, axes[:, ::-1][:, :components], values[::-1][:components], float(np.trace(covariance)))


def project(matrix: np.ndarray, model: Whitening) -> np.ndarray:
    """The components of each row; NaN for those without variance."""
    whole = np.array([s // model.count for s in model.sums], np.int64)
    rest = np.array([s % model.count / model.count for s in model.sums])
    real = model.variances > 1e-12 * model.trace
    scale = np.where(real, 1 / np.sqrt(np.where(real, model.variances, 1)), np.nan)
    return ((matrix - whole) - rest) @ model.axes * scale


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the projected vectors is from the identity, at most."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix in matrices(batches, "x"):
            z = project(matrix, model)
            place, flat = np.arange(z.shape[1] ** 2), (z.T @ z).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(flat)], ["place", "product"])

    rows = vectors.select("x").mapInArrow(products, "place long, product double").groupBy("place").agg(F.sum("product").alias("product")).collect()
    found = np.zeros(len(rows))
    found[[r.place for r in rows]] = [r["product"] / model.count for r in rows]
    size = len(model.variances)
    gaps = np.abs(found.reshape(size, size) - np.eye(size))
    return float(np.nanmax(gaps)) if not np.isnan(gaps).all() else 0.0


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """``embeddings`` with ``whitened``, the main components of ``embedding``, scaled to unit variance.

    Also adds ``deviation``, the squared distance from the mean times the
    squared number of vectors, and, alike in all rows, ``fitted`` (that
    number), ``explained`` (each component's share of the variance) and
    ``identity_error``. Equal vectors count once in all statistics.

    Rows whose vector is NULL, empty or holds NULL or non-finite entries are
    left out, and so are vectors of another length than most (of the longest of
    equally frequent ones). Components without variance are NULL, as is a
    ``deviation`` beyond 64 bits. Existing columns with the added names are
    replaced.
    """
    spark = embeddings.sparkSession
    added = ["whitened", "deviation", "fitted", "explained", "identity_error"]
    rows = embeddings.select(*(F.col(f"`{c}`") for c in embeddings.columns if c not in added)).filter(usable(F.col("embedding")))
    lengths = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.filter(F.size("embedding") == (lengths.size if lengths else 0))
    vectors = stage(rows.select(whole_numbers(F.col("embedding")).alias("x")).distinct(), "distinct-vectors")
    model = fit(vectors, components)
    if model is None:
        none = {"whitened": "array<double>", "deviation": "long", "fitted": "long", "explained": "array<double>", "identity_error": "double"}
        return rows.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in none.items()))
    error = identity_error(vectors, model)

    @F.arrow_udf("struct<whitened: array<double>, deviation: long>")
    def place(x: pa.Array) -> pa.Array:
        parts = []
        for _, matrix in matrices([pa.RecordBatch.from_arrays([x], ["x"])], "x"):
            found = project(matrix, model)
            flat = pa.array(found.ravel(), from_pandas=True)
            edges = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
            whole = np.array([s // model.count for s in model.sums], np.int64)
            rest = np.array([s % model.count for s in model.sums], np.int64)
            scaled = exact(matrix - whole, 4 * matrix.shape[1] * model.count**2) * model.count - rest
            square = (scaled * scaled).sum(1)
            fits = [int(v) if v < 1 << 63 else None for v in square.tolist()]
            parts.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(edges, flat), pa.array(fits, pa.int64())], ["whitened", "deviation"]))
        return pa.concat_arrays(parts)

    share = [float(v / model.trace) if model.trace > 0 else None for v in model.variances]
    found = rows.withColumn("_place", place(whole_numbers(F.col("embedding"))))
    constants = [F.lit(model.count).cast("long").alias("fitted"), F.array(*(F.lit(v).cast("double") for v in share)).alias("explained"), F.lit(error).alias("identity_error")]
    return found.select(*(F.col(f"`{c}`") for c in rows.columns), "_place.*", *constants)


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first 16 whitened components of every usable embedding, one row each."""
    found = whiten(spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding"))
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")))
    return each.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.col("fitted").alias("n"),
        "deviation",
        "col.whitened",
        "col.explained",
        "identity_error",
    )
