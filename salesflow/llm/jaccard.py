"""Link documents whose sets of word shingles are alike, without loss.

Shingles are dealt to hash buckets, where each document's shingles that others
have too are counted. Two documents can only
reach the similarity if they share enough of their smallest shingles by hash
order, a bound that follows from their sizes alone. Rows below their bound
leave before any pair is formed. Rows of equal sets are merged first.

Among the rest, links to common representatives join most groups of near
copies. Then only pairs from different groups that share one of their rarest
shingles, and whose sizes allow it, have their full overlap counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import words
from salesflow.llm.components import connected
from salesflow.session import stage

KEYS = 4
BUCKET_BYTES = 128 << 20
# Texts reach Python in small batches: each is held several times over, by Spark and by its worker.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def smallest(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's shingles can be missing from an alike set, and one more."""
    return n * (100 - percent) // 100 + 1


def incidence(documents: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """Set sizes and fingerprints, and each block's smallest shingles by bucket.

    A row of ``bucket`` -1 lists documents with the size and fingerprint of
    their sets; ``shared`` counts for each the shingles that it shares within
    its block. The others list shingles, each once for a block of documents,
    with the document that holds it. Those that several documents of the block
    hold come first; ``shared`` tells how many these are.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            ids = batch["doc_id"].to_numpy()
            grams, starts = words.shingles(words.split_words(batch["text"], lower=True), size)
            n = np.diff(starts)
            owner = np.repeat(np.arange(len(n)), n)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(words.mix(grams + np.uint64(salt)), dtype=np.uint64)]) for salt in (1, 2)]
            prints = [(s[starts[1:]] - s[starts[:-1]]).view(np.int64) for s in sums]

            kept = (np.arange(len(grams)) - starts[owner]) < np.minimum(n, 2 * smallest(n, percent))[owner]
            rows = pd.DataFrame({"gram": grams[kept], "owner": owner[kept]})
            repeated = rows.gram.duplicated(keep=False).to_numpy()
            shared = np.bincount(rows.owner[repeated], minlength=len(n))
            single = rows[~repeated]
            several = pd.DataFrame({"gram": rows.gram[repeated].unique()}).assign(owner=-1)
            rows = pd.concat([several, single])
            gram, held = rows.gram.to_numpy(), rows.owner.to_numpy(np.int64)
            bucket = (gram >> np.uint64(32)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            part = (gram & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
            full = np.flatnonzero(np.diff(edges))
            parts = words.lists(part[order], np.append(edges[full], len(order)))
            docs = words.lists(ids[held[order]], np.append(edges[full], len(order)))
            first = words.lists(np.bincount(bucket[held < 0], minlength=buckets)[full], np.arange(len(full) + 1))
            none = pa.nulls(len(full), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), docs, parts, none, none, first], NAMES)
            one = lambda values: words.lists(values, np.array([0, len(values)]))
            yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), one(ids), one(n.astype(np.int32)), one(prints[0]), one(prints[1]), one(shared.astype(np.int64))], NAMES)

    schema = "bucket int, docs array<long>, numbers array<int>, print1 array<long>, print2 array<long>, shared array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, schema)


NAMES = ["bucket", "docs", "numbers", "print1", "print2", "shared"]


def shared_in_bucket(table: pa.Table) -> pa.Table:
    """How many shingles of one bucket each document shares with another block."""
    flat = lambda name: table[name].combine_chunks().flatten().to_numpy()
    docs, grams = flat("docs"), flat("numbers")
    n = pc.list_value_length(table["docs"].combine_chunks()).to_numpy()
    place = np.arange(len(docs)) - np.repeat(np.cumsum(n) - n, n)
    shared = docs[pd.Series(grams).duplicated(keep=False).to_numpy() & (place >= np.repeat(flat("shared"), n))]
    ids, n = np.unique(shared, return_counts=True)
    return pa.table({"doc_id": ids, "shared": n})


def shingle_sets(documents: DataFrame, size: int) -> DataFrame:
    """Every document's whole set, in hash order, and ``KEYS`` minimum hashes of it."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            grams, starts = words.shingles(words.split_words(batch["text"], lower=True), size)
            full = np.diff(starts) > 0
            first = starts[:-1][full]
            keys = np.stack([np.minimum.reduceat(words.mix(grams ^ np.uint64(7919 * (k + 1))), first) for k in range(KEYS)], 1) if len(first) else np.zeros((0, KEYS), np.uint64)
            columns = [batch["doc_id"].filter(pa.array(full)), words.lists(grams.view(np.int64), np.append(first, len(grams))), words.lists(keys.ravel().view(np.int64), np.arange(len(first) + 1) * KEYS)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "grams", "keys"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, "doc_id long, grams array<long>, keys array<long>")


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose full overlap reaches the similarity."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("grams").alias(f"grams_{name}"))
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - overlap
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(overlap * 100 >= union * percent).select("a", "b")


def link_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    Two documents link when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent``; a component's id is its
    smallest ``doc_id``. A text of fewer words is one shingle; NULL, empty and
    blank texts have none and link with nothing. Rows that repeat a ``doc_id``
    are one document's; rows without a ``doc_id`` are left out. Other columns
    are not read.
    """
    documents = documents.filter("doc_id is not null")
    buckets = 4 * words.parts_of(documents, BUCKET_BYTES)
    matrix = stage(incidence(documents, size, percent, buckets), "incidence", SMALL_BATCHES)
    listed = matrix.filter("bucket = -1").select(F.inline(F.arrays_zip("docs", "numbers", "print1", "print2", "shared")))
    listed = listed.select(F.col("docs").alias("doc_id"), F.col("numbers").alias("n"), "print1", "print2", "shared")
    prints = ["n", "print1", "print2"]
    first = listed.filter("n > 0").groupBy(*prints).agg(F.min("doc_id").alias("first"))

    elsewhere = matrix.filter("bucket >= 0").select("bucket", "docs", "numbers", "shared").groupBy("bucket").applyInArrow(shared_in_bucket, "doc_id long, shared long")
    counts = listed.select("doc_id", "n", "shared").unionByName(elsewhere.withColumn("n", F.lit(0)), allowMissingColumns=True)
    enough = F.floor(F.col("n") * (percent * (100 - percent)) / 10_000) + 1
    likely = counts.groupBy("doc_id").agg(F.max("n").alias("n"), F.sum("shared").alias("shared")).filter((F.col("n") > 0) & (F.col("shared") >= enough))
    candidates = stage(likely.join(first.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").select("doc_id"), "candidates")

    sets = stage(shingle_sets(documents.join(candidates, "doc_id", "left_semi"), size), "shingle-sets", SMALL_BATCHES)
    near = stage(alike(common_keys(sets), sets, percent), "near-links")
    groups = connected(near)
    rest = alike(across_groups(sets, groups, percent), sets, percent)
    same = listed.join(first, prints).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    components = connected(near.unionByName(rest).unionByName(same))
    found = F.coalesce("component", "doc_id").alias("component_id")
    return listed.join(components, listed.doc_id == components.node, "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), found)


def common_keys(sets: DataFrame) -> DataFrame:
    """Each document with the first document of each of its minimum hashes."""
    keyed = sets.select("doc_id", F.posexplode("keys").alias("place", "key"))
    hubs = keyed.groupBy("place", "key").agg(F.min("doc_id").alias("a"))
    return keyed.join(hubs, ["place", "key"]).filter("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Each set's rarest shingles, without those that no other set has.

    Two alike sets share a shingle among as many of their first as may be
    missing, in any common order. With the rarest first, a passage that many
    documents share brings few of them together. ``left`` counts the shared
    shingles of a set from this one on.
    """
    few = F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1
    every = sets.select("doc_id", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    shared = every.groupBy("gram").count().filter("count > 1")
    ranked = every.join(shared, "gram").groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("count", "gram"))).alias("grams"))
    left = few - (F.col("n") - F.size("grams"))
    kept = ranked.filter(left > 0).select("doc_id", "n", F.size("grams").alias("shared"), F.posexplode(F.slice("grams", 1, left)).alias("place", "gram"))
    return kept.select("doc_id", "n", (F.col("shared") - F.col("place")).alias("left"), "gram.gram")


def across_groups(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share one of their rarest shingles.

    Within each shingle, the documents of its largest group meet only those
    outside it, so a group of thousands of near copies forms no pairs. At the
    first shingle that two alike sets share, enough are left in both; other
    meetings are left out.
    """
    named = rarest_shingles(sets, percent).join(groups, F.col("doc_id") == F.col("node"), "left")
    tokens = stage(named.select("doc_id", "n", "left", F.coalesce("component", "doc_id").alias("group"), "gram"), "rarest-shingles")
    sizes = tokens.groupBy("gram", "group").count().groupBy("gram").agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("groups"))
    several = sizes.filter("groups > 1").select("gram", "largest")
    mixed = stage(tokens.join(several, "gram"), "mixed-shingles")
    outside = mixed.filter("group <> largest").select("gram", F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("left").alias("left_a"), F.col("group").alias("group_a"))
    inside = mixed.select("gram", F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("left").alias("left_b"), F.col("group").alias("group_b"))
    bound: Column = (F.col("n_a") * 100 >= F.col("n_b") * percent) & (F.col("n_b") * 100 >= F.col("n_a") * percent)
    enough = F.least("left_a", "left_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    pairs = outside.join(inside, (outside.gram == inside.gram) & (F.col("group_a") != F.col("group_b")) & bound & enough)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return link_documents(spark.read.parquet(f"{tables}/documents.parquet"))
