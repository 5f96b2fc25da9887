"""Mix text sources to target weights by repeating or thinning their documents.

The words of each source are summed; a source's repetition rate is its target
over its size. A document is emitted floor(rate) times, and once more with a
probability equal to the rate's fraction. That draw hashes the document's id,
so reruns and retried tasks agree. Built-in functions do all of the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.session import stage

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text: runs of characters other than ASCII white space; 0 if NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def default_weights(sources: DataFrame) -> DataFrame:
    """``sources`` with a ``weight``: 3, 1, 2, repeating, over the sources in code point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (place - 1) % 3 + 1))


def source_targets(weighted: DataFrame, total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words of each source, from ``source``, ``source_size`` and ``weight``.

    The targets share ``total_share`` times all words by weight. None exceeds
    ``most`` times its source's size: with sources in the order in which they
    reach that limit, each level is what the rest gets for a unit of weight,
    and the highest level is the one at which no source is above its limit.
    A source without words has a target of 0.
    """
    limit = F.col("source_size") * F.lit(most)
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(total_share)
    level = (budget - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    leveled = weighted.withColumn("level", level)
    return leveled.select("source", "source_size", F.least(limit, F.col("weight") * F.max("level").over(everything)).alias("target"))


def copies(rate: Column, seed: Column) -> Column:
    """floor(rate), and one more with the rate's fraction as probability, by document and seed."""
    draw = F.pmod(F.xxhash64("doc_id", seed), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int")


def repetitions(documents: DataFrame, total_share: float = 1.5, most: float = 2.0, seeds: int = 32) -> DataFrame:
    """Each document with ``size``, its source's ``source_size`` and ``target``, and ``copies``.

    Of ``seeds`` draws for each source, the one whose words come nearest to the
    target counts; a source of few or very uneven documents needs that. NULL
    sources form one source of their own; NULL and empty texts have size 0.
    Repeated rows with one ``doc_id`` share their draw. Columns with the added
    names are replaced.
    """
    sized = documents.drop("size", "source_size", "target", "copies").withColumn("size", word_count())
    sizes = stage(sized.select("doc_id", "source", "size"), "document-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stage(source_targets(default_weights(totals), total_share, most), "source-targets").withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    of_source = F.col("source").eqNullSafe(F.col("_source"))

    drawn = sizes.join(targets, of_source)
    taken = drawn.groupBy("_source", "target").agg(*(F.sum(F.col("size") * copies(rate, F.lit(i))).alias(f"_{i}") for i in range(seeds)))
    misses = F.array(*(F.struct(F.abs(F.col(f"_{i}") - F.col("target")), F.lit(i).alias("seed")) for i in range(seeds)))
    best = taken.select("_source", F.array_min(misses)["seed"].alias("seed"))
    plan = stage(targets.alias("t").join(best.alias("b"), F.col("t._source").eqNullSafe(F.col("b._source"))).select("t.*", "seed"), "source-plan")
    return sized.join(plan, of_source).withColumn("copies", copies(rate, F.col("seed"))).drop("_source", "seed")


def mix_sources(documents: DataFrame, total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed documents: each row of ``documents`` as often as its source's rate asks."""
    rows = documents.select("doc_id", "text", "source", F.struct("*").alias("_row"))
    counted = repetitions(rows, total_share, most).filter("copies > 0")
    return counted.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What the standard mix takes of every document, in words."""
    counted = repetitions(spark.read.parquet(f"{tables}/documents.parquet"))
    return counted.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
