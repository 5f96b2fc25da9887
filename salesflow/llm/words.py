"""Vectorized words, shingles and hashes of Arrow text columns.

A word is a maximal run of characters other than ASCII white space. A batch
of texts becomes one array of distinct words and one array of their codes, so
that work on text costs one Python step per distinct word, not per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """Words of a batch: ``codes[starts[i]:starts[i + 1]]`` are those of text i."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts())


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of ``column``.

    Between two of them, memory that Arrow keeps for later is given back: the
    workers of an executor live on and share its memory.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:], strict=False):
            yield batch.slice(a, b - a)
            pa.default_memory_pool().release_unused()


def parts_of(documents: DataFrame, size: int) -> int:
    """Into how many parts to deal the texts so that each stands for ``size`` bytes, and no fewer than Spark's own."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // size)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; NULL counts as the empty text. ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts, "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = parts.flatten()
    owner = np.repeat(np.arange(len(parts)), pc.list_value_length(parts).to_numpy())
    kept = pc.not_equal(flat, "")
    real = kept.to_numpy(zero_copy_only=False)
    words = flat.filter(kept).dictionary_encode()
    starts = np.concatenate([[0], np.cumsum(np.bincount(owner[real], minlength=len(texts)))]).astype(np.int64)
    return Words(words.dictionary, words.indices.to_numpy().astype(np.int64), starts)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A stable 64-bit hash of each word."""
    if not len(vocabulary):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two hashes that depends on their order."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``size``-word shingles of each text, and where they start.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words has none. Each text's hashes come in ascending order.
    """
    hashes, counts = hash_words(words.vocabulary)[words.codes], words.counts()
    owner = words.owners()
    at = np.arange(len(hashes))
    ends = words.starts[1:][owner]
    value = np.full(len(hashes), np.uint64(size))
    first = (at + size <= ends) | (at == words.starts[:-1][owner])
    for step in range(size):
        inside = at + step < ends
        value = np.where(inside, combine(value, hashes[np.minimum(at + step, max(len(at) - 1, 0))]), value)
    value, owner = value[first], owner[first]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[new], owner[new]
    return value, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(counts)))]).astype(np.int64)


def lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and the lists' starts."""
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the ranges [start, start + length), one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
