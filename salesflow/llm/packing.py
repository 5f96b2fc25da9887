"""Pack token sequences of fixed length with best-two-fit.

A sequence is filled greedily with the longest piece that still fits. Then its
shortest piece is replaced by two unpacked pieces if these fill the gap that
it leaves more tightly. Only lengths matter for this, so packing works on how
many pieces there are of each length: that table has at most as many rows as a
sequence has places, however large the corpus is. A filled sequence becomes a
pattern that repeats while its lengths last. Pieces take their places in the
patterns by their rank among the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm import words
from salesflow.llm.tokens import WordTokenizer
from salesflow.session import stage

END = 0
SLICE = 2 << 20
PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, ids array<int>, part int, rank long"


def best_two_fit(lengths: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Patterns of lengths that fill sequences of ``size``, with how often each repeats."""
    left = np.zeros(size + 1, np.int64)
    for length, n in lengths.items():
        left[length] = n
    patterns = []
    while left.any():
        there = left.copy()
        taken, gap = [], size
        while gap and (fits := np.flatnonzero(there[1 : gap + 1])).size:
            longest = int(fits[-1]) + 1
            taken.append(longest)
            there[longest] -= 1
            gap -= longest
        if gap and len(taken) > 1:
            smallest = taken[-1]
            room = gap + smallest
            one = np.flatnonzero(there[: room + 1])
            two = room - one
            best = (0, 0, 0)
            if one.size:
                have = np.flatnonzero(there[: room + 1])
                at = np.searchsorted(have, two, side="right") - 1
                for a, i in zip(one.tolist(), at.tolist(), strict=True):
                    if i >= 0 and have[i] == a and there[a] < 2:
                        i -= 1
                    if i >= 0:
                        best = max(best, (a + int(have[i]), a, int(have[i])))
            if best[0] > smallest:
                taken[-1:] = best[1:]
        need = Counter(taken)
        times = min(int(left[length]) // n for length, n in need.items())
        for length, n in need.items():
            left[length] -= n * times
        patterns.append((times, taken))
    return patterns


def token_pieces(documents: DataFrame, tokenizer: str, size: int) -> DataFrame:
    """Token ids of all documents, each closed by an end id and cut only if longer than ``size``.

    ``rank`` numbers the pieces of equal length within their ``part``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = WordTokenizer(tokenizer), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in words.slices(batches, "text", SLICE):
            ids, starts = encoder.encode(batch["text"])
            ends = starts[1:] + np.arange(1, len(starts))
            ids = np.insert(ids, starts[1:], END)
            totals = np.diff(np.concatenate([[0], ends]))
            pieces = -(-totals // size)
            owner = np.repeat(np.arange(len(totals)), pieces)
            piece = words.ragged(np.zeros(len(pieces), np.int64), pieces)
            begin = piece * size
            length = np.minimum(totals[owner] - begin, size)
            first = (ends - totals)[owner] + begin
            raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
            crc = np.fromiter((zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(first.tolist(), length.tolist(), strict=True)), np.int64, len(first))
            rank = seen[length] + pd.Series(length).groupby(length).cumcount().to_numpy()
            seen += np.bincount(length, minlength=size + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(owner)).cast(pa.int64()),
                    pa.array(piece.astype(np.int32)),
                    pa.array(begin),
                    pa.array(length.astype(np.int32)),
                    pa.array(crc),
                    words.lists(ids.astype(np.int32), np.append(first, len(ids))),
                    pa.array(np.full(len(owner), part, np.int32)),
                    pa.array(rank),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "part", "rank"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """Every piece of every document with its ids, ``sequence_id`` and ``offset`` there.

    NULL and empty texts are packed as their end id alone. Repeated rows are
    packed as often as they occur; an empty table gives no pieces. Other
    columns of the documents are not read.
    """
    pieces = stage(token_pieces(documents, tokenizer, size), "token-pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "length-counts")
    totals = {r.length: r.n for r in starts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    places: dict[int, list[tuple[int, int, int]]] = {}
    used: Counter[int] = Counter()
    sequence = 0
    for times, lengths in best_two_fit(totals, size):
        offset = 0
        for length in lengths:
            places.setdefault(length, []).append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = {length: np.array(rows, np.int64).T for length, rows in places.items()}

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), np.int64)
        for n, at in length.groupby(length).indices.items():
            first, sequences, offsets = table[n]
            ranks = rank.to_numpy()[at]
            row = np.searchsorted(first, ranks, side="right") - 1
            out[0, at] = sequences[row] + ranks - first[row]
            out[1, at] = offsets[row]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    ranked = pieces.join(starts.select("length", "part", "before"), ["length", "part"])
    placed = ranked.withColumn("place", place("length", F.col("rank") + F.col("before")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "place.sequence_id", "place.offset", "ids")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence: its ids in place order, and the documents they come from."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = placed.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids"))


def pack_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("ids")
