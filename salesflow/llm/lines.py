"""Drop lines that an earlier document has, from a corpus that grows and shrinks.

An index keeps which documents hold which lines, as a log of references that
only grows: adding a document appends its lines, deleting it appends them again
with the opposite sign. So reference counts are exact, and after a deletion the
next document keeps the line.

Lines are dealt to shards by hash. Each shard has a cuckoo filter that holds
every line once, and those of several documents twice. It tells which lines are
new or have one document only, so that just the others are looked up in the
log. All lookups are joins and sums that combine equal lines before they are
sent, so a line of very many documents burdens no single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import cuckoo, words
from salesflow.session import stage

SHORTEST = 10
SPACE = " \t\n\v\f\r"
SHARD_BYTES = 64 << 20
LINE = ["shard", "key", "more"]
SALTS = ("lines: 64 bits..", "lines: 64 more..")  # of 16 characters each


class LineIndex(NamedTuple):
    """Which documents hold which lines.

    ``references`` has ``shard``, ``key`` and ``more`` (128 bits of the line's
    hash), ``doc_id`` and ``change``; ``filters`` has each shard's ``slots``.
    """

    references: DataFrame
    filters: DataFrame
    shards: int


def line_hashes(lines: pa.Array, salts: tuple[str, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which lines are long enough to count, and hashes of those without outer white space and case (A-Z)."""
    keys = pc.ascii_lower(pc.ascii_trim(lines, SPACE))
    counts = pc.greater_equal(pc.utf8_length(keys), SHORTEST)
    coded = keys.filter(counts).dictionary_encode()
    names, codes = coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy()
    hashes = [pd.util.hash_array(names, hash_key=salt, categorize=False).view(np.int64)[codes] if len(names) else np.zeros(0, np.int64) for salt in salts]
    return counts.to_numpy(zero_copy_only=False), hashes


def line_references(documents: DataFrame, shards: int) -> DataFrame:
    """One row for each document and different line that counts."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            lines = pc.split_pattern(batch["text"], "\n")
            owner = np.repeat(batch["doc_id"].to_numpy(), pc.list_value_length(lines).to_numpy())
            counts, (key, more) = line_hashes(lines.flatten(), SALTS)
            rows = pd.DataFrame({"key": key, "more": more, "doc_id": owner[counts]}).drop_duplicates()
            rows.insert(0, "shard", (rows.key % shards).astype(np.int32))
            yield pa.RecordBatch.from_pandas(rows.assign(change=1), preserve_index=False)

    named = documents.filter("doc_id is not null and text <> ''").select(F.col("doc_id").cast("long"), "text")
    return named.mapInArrow(split, "shard int, key long, more long, doc_id long, change long")


def holders(references: DataFrame) -> DataFrame:
    """Each line with each document that holds it now."""
    return references.groupBy(*LINE, "doc_id").agg(F.sum("change").alias("change")).filter("change > 0").drop("change")


def by_shard(lines: DataFrame, filters: DataFrame, function: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Apply a function to each shard's lines and its filter."""

    def apply(part: pa.Table, stored: pa.Table) -> pa.Table:
        slots = stored["slots"][0].as_py() if len(stored) else None
        return function(part, np.frombuffer(slots, np.uint32).reshape(-1, cuckoo.SLOTS) if slots else cuckoo.empty())

    return lines.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(apply, schema)


def perhaps_held(lines: DataFrame, filters: DataFrame, copies: int) -> DataFrame:
    """Those lines of which the filters hold so many copies; a few others may be among them."""

    def test(part: pa.Table, slots: np.ndarray) -> pa.Table:
        return part.filter(pa.array(cuckoo.count(slots, cuckoo.marks(part["key"].to_numpy())) >= copies))

    return by_shard(lines.select(*LINE), filters, test, "shard int, key long, more long")


def changed_filters(filters: DataFrame, before: DataFrame) -> DataFrame:
    """The filters after lines went from ``before`` to ``after`` documents; both count as two at most."""

    def change(part: pa.Table, slots: np.ndarray) -> pa.Table:
        mark = cuckoo.marks(part["key"].to_numpy())
        more = np.minimum(part["after"].to_numpy(), 2) - np.minimum(part["before"].to_numpy(), 2)
        slots = cuckoo.insert(cuckoo.remove(slots, np.repeat(mark, np.maximum(-more, 0))), np.repeat(mark, np.maximum(more, 0)))
        shard = part["shard"][0].as_py() if len(part) else None
        return pa.table({"shard": pa.array([shard], pa.int32()), "slots": pa.array([slots.tobytes()], pa.binary())})

    changed = by_shard(before.select("shard", "key", "before", "after"), filters, change, "shard int, slots binary").filter("shard is not null")
    return stage(filters.join(changed, "shard", "left_anti").unionByName(changed), "line-filters")


def new_index(spark: SparkSession, shards: int) -> LineIndex:
    """An index without documents."""
    references = spark.createDataFrame([], "shard int, key long, more long, doc_id long, change long")
    return LineIndex(references, spark.createDataFrame([], "shard int, slots binary"), shards)


def add_documents(index: LineIndex, documents: DataFrame) -> LineIndex:
    """The index with the lines of ``documents``; those that it has already count once."""
    added = stage(line_references(documents, index.shards), "line-references")
    lines = added.groupBy(*LINE).agg(F.count("*").alias("added"))
    known = perhaps_held(lines, index.filters, 1)
    counted = holders(index.references.join(known, LINE, "left_semi")).groupBy(*LINE).agg(F.count("*").alias("before"))
    before = lines.join(counted, LINE, "left").fillna(0, ["before"])
    filters = changed_filters(index.filters, before.withColumn("after", F.col("before") + F.col("added")))
    return LineIndex(index.references.unionByName(added), filters, index.shards)


def delete_documents(index: LineIndex, documents: DataFrame) -> LineIndex:
    """The index without the documents whose ``doc_id`` is given; needs no texts."""
    mine = index.references.join(documents.select(F.col("doc_id").cast("long")), "doc_id", "left_semi")
    gone = mine.groupBy(*LINE, "doc_id").agg((-F.sum("change")).alias("change")).filter("change < 0")
    gone = stage(gone, "line-references")
    lines = gone.groupBy(*LINE).agg(F.count("*").alias("removed"))
    counted = holders(index.references.join(lines, LINE, "left_semi")).groupBy(*LINE).agg(F.count("*").alias("before"))
    before = lines.join(counted, LINE).withColumn("after", F.col("before") - F.col("removed"))
    return LineIndex(index.references.unionByName(gone), changed_filters(index.filters, before), index.shards)


def later_lines(index: LineIndex) -> DataFrame:
    """For each document, the ``keys`` of its lines that a document with a smaller id holds.

    Each join has stored rows or its own exchange on both sides, so that Spark
    can split the rows of a line that very many documents hold.
    """
    shared = perhaps_held(index.references.select(*LINE).distinct(), index.filters, 2)
    held = stage(holders(index.references).join(shared, LINE, "left_semi"), "shared-lines")
    first = stage(held.groupBy(*LINE).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1"), "first-holders")
    return held.join(first, LINE).filter("first < doc_id").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def without_lines(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """The texts without the lines whose keys are listed, their lines, and how many went."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    n, listed = pc.list_value_length(lines).to_numpy(), pc.fill_null(pc.list_value_length(gone), 0).to_numpy()
    owner, flat = np.repeat(np.arange(len(texts)), n), lines.flatten()
    asked = np.flatnonzero(listed[owner] > 0)
    counts, (key,) = line_hashes(flat.take(pa.array(asked)), SALTS[:1])
    wanted = words.combine(np.repeat(np.arange(len(texts)), listed).astype(np.uint64), gone.flatten().to_numpy().view(np.uint64))
    asked = asked[counts]
    kept = np.ones(len(flat), bool)
    kept[asked[np.isin(words.combine(owner[asked].astype(np.uint64), key.view(np.uint64)), wanted)]] = False
    edges = np.concatenate([[0], np.cumsum(np.bincount(owner[kept], minlength=len(texts)))])
    left = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), flat.filter(pa.array(kept)))
    return pa.StructArray.from_arrays([pc.binary_join(left, "\n"), pa.array(n.astype(np.int64)), pa.array(n - np.diff(edges))], ["kept", "n_lines", "n_dropped"])


def drop_repeated_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    """``documents`` with ``kept``, the text without lines that earlier documents of the index have.

    Also adds ``n_lines`` before dropping, and ``n_dropped``. Lines count as
    equal whatever their case (A-Z) and outer white space; those of fewer than
    10 characters always stay, and so do all copies in the first document. NULL
    and empty texts have one empty line. Rows with one ``doc_id`` are one
    document's; rows without it stay whole. Existing columns with the added
    names are replaced, all others kept as they are.
    """

    @F.arrow_udf("struct<kept: string, n_lines: long, n_dropped: long>")
    def rest(texts: pa.Array, gone: pa.Array) -> pa.Array:
        parts = words.slices([pa.RecordBatch.from_arrays([texts, gone], ["text", "gone"])], "text")
        return pa.concat_arrays([without_lines(part["text"], part["gone"]) for part in parts])

    own = [F.col(f"`{c}`") for c in documents.columns if c not in ("kept", "n_lines", "n_dropped")]
    gone = later_lines(index).select(F.col("doc_id").alias("_doc"), F.col("keys").alias("_gone"))
    joined = documents.select(*own).join(gone, F.col("doc_id") == F.col("_doc"), "left")
    return joined.withColumn("_rest", rest("text", "_gone")).select(*own, "_rest.*")


def deduplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What each document keeps without the lines of earlier ones."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES)
    index = add_documents(new_index(spark, shards), documents)
    return drop_repeated_lines(documents, index).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
