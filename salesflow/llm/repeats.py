"""Remove passages that repeat from earlier documents, keeping the first copy.

A byte goes if a string of ``size`` bytes that a document with a smaller id also
has covers it. Longer repeats are covered by such strings.

The strings are sorted in parts, such that equal ones always share a part, and
each takes the smallest id among its equals. Each such string belongs to the smallest hash among its
short substrings, its anchor, so equal strings have equal anchors. Anchors
that occur in one document only need no sorting. The strings of one anchor in
one document overlap and travel as one span; equal spans travel once.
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
from salesflow.session import stage

ANCHOR = 24
SLICE_BYTES = 8 << 20
BUCKET_BYTES = 32 << 20
STEP = 1 << 19
POWER = np.uint64(0x100000001B3)


def rolling(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position; shorter at the end."""
    width, value = 1, data.astype(np.uint64) + np.uint64(1)
    total, covered = np.zeros_like(value), 0
    while True:
        if size & width:
            total[: len(total) - covered] += value[covered:] * POWER ** np.uint64(covered)
            covered += width
        if 2 * width > size:
            return words.mix(total)
        value[:-width] += value[width:] * POWER ** np.uint64(width)
        width *= 2


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each ``size`` values in a row."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchor_positions(data: np.ndarray, size: int) -> np.ndarray:
    """Where the anchor of the ``size`` bytes from each position begins.

    Works through the data in steps: hashes take eight times its memory.
    """
    places = np.empty(len(data) - size + 1, np.int64 if len(data) >> 31 else np.int32)
    for a in range(0, len(places), STEP):
        b = min(a + STEP, len(places))
        hashes = rolling(data[a : b + size - 1], ANCHOR)[: b - a + size - ANCHOR]
        packed = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(len(hashes), dtype=np.uint64)
        places[a:b] = (sliding_minimum(packed, size - ANCHOR + 1) & np.uint64(0xFFFFFF)).astype(np.int64) + a
    return places


def hash_at(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The hashes of the anchors that begin at ``places``, as ``rolling`` gives them."""
    total = np.zeros(len(places), np.uint64)
    for i in reversed(range(ANCHOR)):
        total = total * POWER + data[places + i] + np.uint64(1)
    return words.mix(total)


def spans(texts: pa.Array, size: int) -> tuple[np.ndarray, pd.DataFrame]:
    """The bytes of all texts, and their spans.

    A span is a run of positions, ``low`` to ``high``, whose strings share one
    anchor; ``text`` numbers its text and ``origin`` is where that begins.
    """
    binary = pc.fill_null(texts, "").cast(pa.large_binary())
    lengths = pc.binary_length(binary).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(binary.to_pylist()), np.uint8)
    ends = np.cumsum(lengths)
    names = ["text", "origin", "low", "high", "anchor", "key"]
    if len(data) < size:
        return data, pd.DataFrame({name: np.zeros(0, np.int64) for name in names})
    anchors = anchor_positions(data, size)
    inside = np.ones(len(data), bool)
    short = np.minimum(lengths, size - 1)
    inside[words.ragged(ends - short, short)] = False
    inside = inside[: len(anchors)]
    new = np.ones(len(anchors) + 1, bool)
    new[1:-1] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(new)
    low, high = edges[:-1], edges[1:] - 1
    low, high = low[inside[low]], high[inside[low]]
    text = np.searchsorted(ends, low, side="right")
    anchor = anchors[low].astype(np.int64)
    return data, pd.DataFrame(dict(zip(names, (text, (ends - lengths)[text], low, high, anchor, hash_at(data, anchor).view(np.int64)), strict=True)))


def shared_anchors(documents: DataFrame, size: int, buckets: int) -> DataFrame:
    """Where each document has anchors that other documents have too.

    An anchor that several documents of a block have needs no other block to
    be shared; the block sends it once more to tell the others.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text", SLICE_BYTES):
            _, found = spans(batch["text"], size)
            if found.empty:
                continue
            repeated = found.key.duplicated(keep=False)
            told = found[repeated & ~found.key.duplicated()]
            rows = pd.concat([found.assign(place=np.where(repeated, -1, 1) * (found.anchor - found.origin + 1)), told.assign(place=0)])
            rows = rows.assign(bucket=rows.key % buckets).sort_values(["bucket", "text", "place"])
            bucket, text = rows.bucket.to_numpy(), rows.text.to_numpy()
            full, first = np.unique(bucket, return_index=True)
            heads = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1]) | (text[1:] != text[:-1])))
            edges, by_doc = np.append(first, len(rows)), np.append(np.searchsorted(heads, first), len(heads))
            columns = [
                pa.array(full.astype(np.int32)),
                words.lists(batch["doc_id"].to_numpy()[text[heads]], by_doc),
                words.lists(np.diff(np.append(heads, len(rows))).astype(np.int32), by_doc),
                words.lists(rows.place.to_numpy(np.int32), edges),
                words.lists((rows.key.to_numpy() >> 32).astype(np.int32), edges),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "docs", "counts", "places", "keys"])

    def match(table: pa.Table) -> pa.Table:
        docs, counts, places, keys = (table[name].combine_chunks().flatten().to_numpy() for name in ("docs", "counts", "places", "keys"))
        shared = places < 0
        asked = ~shared
        shared[asked] = pd.Series(keys[asked]).duplicated(keep=False)
        shared &= places != 0
        return pa.table({"doc_id": np.repeat(docs, counts)[shared], "place": (np.abs(places[shared]) - 1).astype(np.int32)})

    rows = documents.select("doc_id", "text").mapInArrow(blocks, "bucket int, docs array<long>, counts array<int>, places array<int>, keys array<int>")
    found = rows.groupBy("bucket").applyInArrow(match, "doc_id long, place int")
    return stage(found.groupBy("doc_id").agg(F.collect_set("place").alias("places")), "shared-anchors")


def earliest(texts: list[bytes], docs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``size`` bytes in the texts, the smallest document that has it.

    Sorts the strings, so that equal ones are neighbours.
    Returns the documents and where each text's strings begin.
    """
    counts = np.array([len(t) - size + 1 for t in texts], np.int64)
    lengths = counts + size - 1
    data = np.frombuffer(b"".join(texts), np.uint8)
    at = words.ragged(np.cumsum(lengths) - lengths, counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, size)[at]
    padded = np.zeros((len(at), -(-size // 8) * 8), np.uint8)
    padded[:, :size] = suffixes
    columns = padded.view(">u8")
    order = np.lexsort(columns.T[::-1])
    ranked = columns[order]
    new = np.ones(len(order), bool)
    new[1:] = (ranked[1:] != ranked[:-1]).any(1)
    first = np.minimum.reduceat(np.repeat(docs, counts)[order], np.flatnonzero(new)) if len(order) else docs[:0]
    result = np.empty(len(order), np.int64)
    result[order] = first[np.cumsum(new) - 1]
    return result, np.cumsum(counts) - counts


def repeated_ranges(documents: DataFrame, size: int) -> DataFrame:
    """Byte ranges of each text that earlier documents have, as start times 2^32 plus end."""
    buckets = words.parts_of(documents, BUCKET_BYTES)
    anchors = shared_anchors(documents, size, buckets)
    buckets *= 4

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text", SLICE_BYTES):
            data, found = spans(batch["text"], size)
            places = batch["places"]
            owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(places).to_numpy())
            shared = owner * (1 << 32) + places.flatten().to_numpy()
            found = found[np.isin(found.text * (1 << 32) + found.anchor - found.origin, shared)]
            if found.empty:
                continue
            raw = data.tobytes()
            ids, texts = batch["doc_id"].to_numpy(), batch["text_id"].to_numpy()
            found = found.assign(doc=ids[found.text], text_id=texts[found.text], span=[raw[a : b + size] for a, b in zip(found.low, found.high, strict=True)])
            found = found.sort_values(["doc", "low"])
            found["start"] = found.low - found.origin
            found["later"] = found.doc > found.groupby(["key", "span"])["doc"].transform("min")
            found["bucket"] = found.key % buckets
            found["key"] = (found.key.to_numpy() >> 32).astype(np.int32)
            found = found.sort_values("bucket", kind="stable")
            full, first = np.unique(found.bucket.to_numpy(), return_index=True)
            edges = np.append(first, len(found))
            span = np.where(found.later, None, found.span)
            length = (found.high - found.low + size).to_numpy(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(full.astype(np.int32)),
                    *(words.lists(found[name].to_numpy(), edges) for name in ("key", "doc", "text_id")),
                    words.lists(found.start.to_numpy(np.int32), edges),
                    words.lists(length, edges),
                    pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(span, pa.binary())),
                ],
                ["bucket", "keys", "docs", "texts", "starts", "lengths", "spans"],
            )

    def match(table: pa.Table) -> pa.Table:
        flat = {name: table[name].combine_chunks().flatten() for name in ("keys", "docs", "texts", "starts", "lengths", "spans")}
        rows = pd.DataFrame({name: flat[name].to_numpy(zero_copy_only=False) for name in flat})
        later = rows.spans.isna()
        asked = rows[~later].reset_index(drop=True)
        asked["group"] = asked.groupby(["keys", "spans"], sort=False).ngroup()
        groups = asked.groupby("group").agg(keys=("keys", "first"), spans=("spans", "first"), doc=("docs", "min"))
        whole = asked.docs > groups.doc.to_numpy()[asked.group]
        ranges = [rows[later][["docs", "texts", "starts", "lengths"]], asked[whole][["docs", "texts", "starts", "lengths"]]]
        several = groups[groups["keys"].duplicated(keep=False)]
        if len(several):
            first, begin = earliest(several.spans.tolist(), several.doc.to_numpy(), size)
            begin = np.append(begin, len(first))
            own = np.repeat(several.doc.to_numpy(), np.diff(begin))
            gone = first < own
            of = np.repeat(np.arange(len(several)), np.diff(begin))[gone]
            offset = np.flatnonzero(gone) - begin[of]
            new = np.ones(len(of), bool)
            new[1:] = (of[1:] != of[:-1]) | (offset[1:] != offset[:-1] + 1)
            heads = np.flatnonzero(new)
            runs = pd.DataFrame({"group": several.index.to_numpy()[of[heads]], "offset": offset[heads], "n": np.diff(np.append(heads, len(of)))})
            parts = asked[~whole].merge(runs, on="group")
            ranges.append(pd.DataFrame({"docs": parts.docs, "texts": parts.texts, "starts": parts.starts + parts.offset, "lengths": parts.n + size - 1}))
        found = pd.concat(ranges)
        start = found.starts.to_numpy(np.int64)
        return pa.table({"doc_id": found.docs.to_numpy(np.int64), "text_id": found.texts.to_numpy(np.int32), "range": start * (1 << 32) + start + found.lengths.to_numpy(np.int64)})

    texts = documents.join(anchors, "doc_id").select("doc_id", "text_id", "text", "places")
    schema = "bucket int, keys array<int>, docs array<long>, texts array<int>, starts array<int>, lengths array<int>, spans array<binary>"
    found = texts.mapInArrow(blocks, schema).groupBy("bucket").applyInArrow(match, "doc_id long, text_id int, range long")
    return found.groupBy("doc_id", "text_id").agg(F.collect_set("range").alias("ranges"))


def cut(text: str | None, ranges: np.ndarray | None) -> tuple[bytes, int, int]:
    """What is left of a text's bytes, how many are gone, and in how many runs."""
    data = (text or "").encode()
    if ranges is None or not len(ranges):
        return data, 0, 0
    ranges = np.sort(np.asarray(ranges, np.int64))
    starts, ends = ranges >> 32, np.maximum.accumulate(ranges & 0xFFFFFFFF)
    new = np.append(True, starts[1:] > ends[:-1])
    starts, ends = starts[new], ends[np.append(new[1:], True)]
    edges = [0, *np.stack([starts, ends], 1).ravel().tolist(), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return kept, len(data) - len(kept), len(starts)


def as_text(kept: Column) -> Column:
    """Kept bytes as text, without the rests of characters that were cut through."""

    @F.pandas_udf("string")
    def decode(data: pd.Series) -> pd.Series:
        return data.map(lambda one: one.decode("utf-8", "ignore"), na_action="ignore")

    return decode(kept)


def remove_repeats(documents: DataFrame, size: int = 50) -> DataFrame:
    """``documents`` with ``kept``, the bytes of the text without repeated passages.

    Also adds ``n_removed`` bytes and ``n_spans``, the runs removed. Matches are
    judged on the texts as given and never cross documents; rows with one
    ``doc_id`` don't count as earlier than each other. NULL and empty texts
    keep no bytes; texts shorter than ``size`` and
    rows without a ``doc_id`` stay whole. Existing columns with
    the added names are replaced.
    """
    own = [F.col(f"`{c}`") for c in documents.columns if c not in ("kept", "n_removed", "n_spans")]
    narrow = documents.filter("doc_id is not null and text <> ''").select(F.col("doc_id").cast("long"), F.hash("text").alias("text_id"), "text")
    ranges = stage(repeated_ranges(narrow, size), "repeated-ranges").select(F.struct("doc_id", "text_id").alias("_of"), F.col("ranges").alias("_ranges"))

    @F.pandas_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def rest(text: pd.Series, gone: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(*row) for row in zip(text, gone, strict=True)], columns=["kept", "n_removed", "n_spans"])

    same = (F.col("doc_id") == F.col("_of.doc_id")) & (F.hash("text") == F.col("_of.text_id"))
    joined = documents.select(*own).join(ranges, same, "left")
    return joined.withColumn("_rest", rest("text", "_ranges")).select(*own, "_rest.*")


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What each document keeps without passages of 50 bytes or more from earlier ones."""
    cleaned = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
