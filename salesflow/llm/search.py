"""Exact top-k search by BM25 over an inverted index in shards.

Documents are indexed in shards of a few megabytes. A shard scores many queries
at a time: terms that many of its documents have, by a product of two matrices
of queries by terms and terms by documents; all others, from their posting
lists. These scores are single precision. Documents that come within their
rounding error of the k best so far are scored again in double precision. A
task indexes one shard after the other and carries the best scores on, so that
few documents of later shards are scored twice. Word statistics are those of
the whole corpus, so the best of all tasks are the best of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm import words
from salesflow.session import stage

K1, B = 1.2, 0.75
SHARD_BYTES, QUERY_TERMS = 8 << 20, 2 << 20
TASKS_PER_CORE = 3
SCORES = 1 << 20  # scores held at a time
COMMON = 32  # a term is common if one in so many documents has it
Best = tuple[np.ndarray, np.ndarray]


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term hash, text and frequency of each distinct term of each text, and text lengths."""
    split = words.split_words(texts, lower=True)
    size = max(len(split.vocabulary), 1)
    pairs, n = np.unique(split.owners() * size + split.codes, return_counts=True)
    return words.hash_words(split.vocabulary)[pairs % size].view(np.int64), pairs // size, n, split.counts()


def statistics(documents: DataFrame) -> DataFrame:
    """In how many documents each term occurs; the term NULL has all documents and words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text", 8 * words.SLICE_BYTES):
            held, _, _, lengths = terms(batch["text"])
            found, n = np.unique(held, return_counts=True)
            total = pa.array([batch.num_rows, int(lengths.sum())])
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n), pa.nulls(len(found), pa.int64())], ["term", "n", "words"])
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), total[:1], total[1:]], ["term", "n", "words"])

    return documents.select("text").mapInArrow(count, "term long, n long, words long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))


def query_terms(queries: DataFrame) -> DataFrame:
    """One row for each distinct term of each query."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text", 4 * words.SLICE_BYTES):
            found, owner, n, _ = terms(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owner)), pa.array(found), pa.array(n)], ["query_id", "term", "times"])

    return queries.select(F.col("doc_id").cast("long"), "text").mapInArrow(split, "query_id long, term long, times long")


class Shard:
    """The postings of some documents, by document and by term, and a matrix of those of common terms."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, asked: np.ndarray, mean_length: float):
        term, doc, n, lengths = terms(texts)
        place = np.minimum(np.searchsorted(asked, term), max(len(asked) - 1, 0))
        used = asked[place] == term if len(asked) else np.zeros(len(term), bool)
        place, doc, n = place[used], doc[used], n[used]
        # Scores add up by ascending term in every shard, so that equal texts score equally.
        order = np.lexsort((place, doc))
        place, doc, n = place[order], doc[order], n[order]
        norm = K1 * (1 - B + B * lengths / max(mean_length, 1e-9))
        impact = n * (K1 + 1) / (n + norm[doc])
        self.ids = ids
        self.by_doc = place, impact, np.searchsorted(doc, np.arange(len(ids) + 1))
        order = np.argsort(place, kind="stable")
        self.docs, self.impacts = doc[order], impact[order]
        self.starts = np.searchsorted(place[order], np.arange(len(asked) + 1))
        common = np.flatnonzero(np.diff(self.starts) * COMMON > len(ids))
        self.column = np.full(len(asked), -1)
        self.column[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), len(ids)), np.float32)
        dense = self.column[place] >= 0
        self.matrix[self.column[place[dense]], doc[dense]] = impact[dense]
        self.error = (len(common) + 8) * 2.0**-22  # relative, of a sum in single precision
        self.weights = np.zeros(len(asked))

    def estimate(self, query: np.ndarray, place: np.ndarray, weight: np.ndarray, count: int) -> np.ndarray:
        """Scores of all documents for ``count`` queries, given as the query, term and weight of each of their terms."""
        column = self.column[place]
        dense = column >= 0
        asked = np.zeros((count, len(self.matrix)), np.float32)
        asked[query[dense], column[dense]] = weight[dense]
        scores = asked @ self.matrix
        query, place, weight = query[~dense], place[~dense], weight[~dense]
        n = self.starts[place + 1] - self.starts[place]
        at = words.ragged(self.starts[place], n)
        cell = np.repeat(query * len(self.ids), n) + self.docs[at]
        scores += np.bincount(cell, np.repeat(weight, n) * self.impacts[at], minlength=scores.size).reshape(scores.shape)
        return scores

    def score(self, docs: np.ndarray, query: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents for one query."""
        place, impact, starts = self.by_doc
        n = starts[docs + 1] - starts[docs]
        at = words.ragged(starts[docs], n)
        self.weights[query] = weights
        scores = np.bincount(np.repeat(np.arange(len(docs)), n), self.weights[place[at]] * impact[at], minlength=len(docs))
        self.weights[query] = 0
        return scores


class Queries:
    """The queries of one task, with the best documents found for each so far."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches)
        self.ids = rows["query_id"].to_numpy()
        term = np.concatenate([b["terms"].flatten().to_numpy() for b in batches])
        weight = np.concatenate([b["weights"].flatten().to_numpy() for b in batches])
        lengths = np.concatenate([b["terms"].value_lengths().to_numpy() for b in batches])
        self.terms, place = np.unique(term, return_inverse=True)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        order = np.lexsort((place, owner))
        self.owners, self.places, self.weights = owner, place[order], weight[order]
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        self.best: list[Best] = [(np.zeros(0, np.int64), np.zeros(0))] * len(self.ids)
        self.floors = np.zeros(len(self.ids))

    def search(self, shard: Shard, k: int) -> None:
        """Take the shard's documents among the ``k`` best of each query, except its own."""
        step = max(SCORES // max(len(shard.ids), 1), 1)
        for first in range(0, len(self.ids), step):
            last = min(first + step, len(self.ids))
            at = slice(self.starts[first], self.starts[last])
            scores = shard.estimate(self.owners[at] - first, self.places[at], self.weights[at], last - first)
            near = (scores > 0) & (scores >= (self.floors[first:last] * (1 - shard.error))[:, None])
            for i in np.flatnonzero(near.any(axis=1)):
                self.improve(first + i, shard, np.flatnonzero(near[i]), scores[i], k)

    def improve(self, i: int, shard: Shard, docs: np.ndarray, scores: np.ndarray, k: int) -> None:
        """Add the best of ``docs``, by their estimated ``scores``, to those of query ``i``."""
        docs = docs[shard.ids[docs] != self.ids[i]]
        if len(docs) > k:
            found = scores[docs]
            docs = docs[found >= np.partition(found, -k)[-k] * (1 - 2 * shard.error)]
        at = slice(self.starts[i], self.starts[i + 1])
        ids = np.concatenate([self.best[i][0], shard.ids[docs]])
        exact = np.concatenate([self.best[i][1], shard.score(docs, self.places[at], self.weights[at])])
        top = np.lexsort((ids, -exact))[:k]
        self.best[i] = ids[top], exact[top]
        if len(top) == k:
            self.floors[i] = exact[top[-1]]

    def found(self) -> pa.RecordBatch:
        ids, scores = (np.concatenate(c) for c in zip(*self.best, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(self.ids, [len(b[0]) for b in self.best])), pa.array(ids), pa.array(scores)], ["query_id", "doc_id", "score"])


def search_texts(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best ``documents`` for the whole text of each of the ``queries``.

    Returns ``query_id``, ``rank``, ``doc_id`` and ``score``. Words are compared
    with A-Z in lower case; a query's repeated words count repeatedly. Only
    documents that share a word are found, and none for its own id. NULL and
    empty texts find nothing and are not found. Equal scores rank by smaller
    id; rows without an id are left out. Other columns are not read.

    Every task takes a part of the documents and a block of the queries. Only
    queries of more than ``QUERY_TERMS`` terms in all need several blocks, and
    each of these reads all documents once.
    """
    documents, queries = documents.filter("doc_id is not null"), queries.filter("doc_id is not null")
    counts = stage(statistics(documents), "term-counts")
    total = counts.filter("term is null").first()
    if total is None:
        return documents.select(F.col("doc_id").cast("long").alias("query_id"), F.lit(0).alias("rank"), F.col("doc_id").cast("long"), F.lit(0.0).alias("score"))
    mean_length = total.words / total.n
    rarity = F.log1p((F.lit(total.n) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = query_terms(queries).join(counts.select("term", "n"), "term").select("query_id", "term", (rarity * F.col("times")).alias("weight"))
    asked = stage(weighted.groupBy("query_id").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")), "queries")
    blocks = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS + 1
    parts = max(TASKS_PER_CORE * documents.sparkSession.sparkContext.defaultParallelism // blocks, 1)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    left = documents.select(F.col("doc_id").cast("long"), "text", part("doc_id", parts).alias("part"), every(blocks).alias("block"))
    right = asked.select("query_id", "terms", "weights", part("query_id", blocks).alias("block"), every(parts).alias("part"))
    dealt = right.unionByName(left, allowMissingColumns=True).repartitionById(blocks * parts, F.col("block") * parts + F.col("part"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, queries = [], None
        for batch in batches:
            asks = batch["query_id"].is_valid()
            waiting.append(batch.filter(asks))
            for data in words.slices(iter([batch.filter(pc.invert(asks))]), "text", SHARD_BYTES):
                queries = queries or Queries(waiting)
                queries.search(Shard(data["doc_id"].to_numpy(), data["text"], queries.terms, mean_length), k)
        if queries and len(queries.ids):
            yield queries.found()

    found = dealt.sortWithinPartitions(F.col("query_id").isNull()).mapInArrow(match, "query_id long, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def search_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents most like each document whose id is divisible by 100."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return search_texts(documents, documents.filter("doc_id % 100 = 0"))
