"""Score texts with a Katz backoff language model learned from the corpus.

Every word and every pair of adjacent words of the corpus is counted.
Good-Turing discounts take some of the weight of rare counts; that of words
goes to words never seen, that of pairs to the words never seen after the
first one, in proportion to their own probability, so that the probabilities
after each context sum to exactly one. The pairs lie in a table partitioned by
a hash of the context, where a text's pairs meet their counts. The most
frequent words are known to every task: pairs of two of them are looked up at
once, and their other pairs are dealt by a hash of the pair, so that no part
of the table holds all pairs of a common word. The texts are read once for each
share of the table's parts, so that only the pairs of one share are on disk at
a time, besides the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import words
from salesflow.session import stage

FREQUENT = 2_048
BUCKET_WORDS = 500_000
SHARES = 2
LIST = 256
DISCOUNTED = 5
END = np.uint64(0x5EED)
PARTS = "bucket int, before array<long>, word array<long>, n array<long>, common array<long>"
PARTIAL = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by an end token, and their starts."""
    split = words.split_words(texts, lower=True)
    hashes = np.insert(words.hash_words(split.vocabulary)[split.codes], split.starts[1:], END)
    return hashes, split.starts + np.arange(len(split.starts))


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Katz's share of its weight that a count of 1 to 5 keeps; others keep all.

    Good-Turing's estimate needs falling counts of counts; where a small corpus
    has none, half a count is taken off instead.
    """
    n = np.array([counts_of_counts.get(r, 0) for r in range(DISCOUNTED + 2)], float)
    r = np.arange(1, DISCOUNTED + 1)
    keep = np.ones(DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        common = (DISCOUNTED + 1) * n[-1] / n[1]
        turing = ((r + 1) * n[2:] / (r * n[1:-1]) - common) / (1 - common)
    keep[1:] = np.where((turing > 0) & (turing < 1), turing, 1 - 0.5 / r)
    return keep


def kept(counts: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """Discounted counts."""
    return counts * np.where(counts <= DISCOUNTED, keep[np.minimum(counts, DISCOUNTED)], 1)


def word_counts(training: DataFrame) -> DataFrame:
    """How often each word hash occurs in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text", 8 * words.SLICE_BYTES):
            found, n = np.unique(tokens(batch["text"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    return training.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each hash in the sorted ``known``, or -1."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def dealt(bucket: np.ndarray, names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of a bucket and short lists of its values.

    Values are sorted by the first column, so that equal ones compress well.
    """
    order = np.lexsort((columns[0], bucket))
    bucket = bucket[order]
    first = np.flatnonzero((np.arange(len(order)) - np.searchsorted(bucket, bucket)) % LIST == 0)
    edges = np.append(first, len(order))
    return pa.RecordBatch.from_arrays([pa.array(bucket[first].astype(np.int32)), *(words.lists(c[order], edges) for c in columns)], ["bucket", *names])


def flat(part: pa.Table, name: str) -> np.ndarray:
    """The values of all lists of a column."""
    return part[name].combine_chunks().flatten().to_numpy()


def bucket_of(key: np.ndarray, place: np.ndarray, pair: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of a pair: that of ``key``, one of its words, or of the whole pair if that word is frequent."""
    return np.where(place >= 0, pair.view(np.int64), key.view(np.int64)) % buckets


def pair_counts(training: DataFrame, table: DataFrame, known: np.ndarray, counts: np.ndarray, buckets: int) -> DataFrame:
    """How often each word follows each other, with the second word's own count as ``common``.

    Rows hold lists, dealt by the first word; pairs of two frequent words have bucket -1.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text", 4 * words.SLICE_BYTES):
            word = tokens(batch["text"])[0]
            before = np.concatenate([[END], word[:-1]])
            pair, first, n = np.unique(words.combine(before, word), return_index=True, return_counts=True)
            before, word = before[first], word[first]
            yield dealt(bucket_of(word, frequent(word, known), pair, buckets), ["word", "before", "n"], [word.view(np.int64), before.view(np.int64), n])

    def merge(parts: pa.Table, single: pa.Table) -> pa.Table:
        before, word = flat(parts, "before").view(np.uint64), flat(parts, "word").view(np.uint64)
        pair, first, owner = np.unique(words.combine(before, word), return_index=True, return_inverse=True)
        n = np.bincount(owner, flat(parts, "n"), minlength=len(pair)).astype(np.int64)
        before, word = before[first], word[first]
        place, follows = frequent(before, known), frequent(word, known)
        common = counts[follows]
        rare = np.flatnonzero(follows < 0)
        if len(rare):
            names = single["word"].to_numpy()
            by_word = np.argsort(names)
            common[rare] = single["n"].to_numpy()[by_word][np.searchsorted(names[by_word], word[rare].view(np.int64))]
        bucket = np.where((place >= 0) & (follows >= 0), -1, bucket_of(before, place, pair, buckets))
        return pa.Table.from_batches([dealt(bucket, ["before", "word", "n", "common"], [before.view(np.int64), word.view(np.int64), n, common])])

    parts = training.select("text").mapInArrow(count, "bucket int, word array<long>, before array<long>, n array<long>")
    merged = parts.groupBy("bucket").cogroup(table.select("bucket", "word", "n").groupBy("bucket"))
    return merged.applyInArrow(merge, PARTS)


def follower_counts(pairs: DataFrame, known: np.ndarray, chance: Callable[[np.ndarray], np.ndarray]) -> pd.DataFrame:
    """Pairs by place of the first word (-1: not frequent) and by count up to 6 (7: more), with their second words' chances."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = DISCOUNTED + 3
        for batch in batches:
            part = pa.Table.from_batches([batch])
            place = frequent(flat(part, "before").view(np.uint64), known)
            key, owner = np.unique((place + 1) * size + np.minimum(flat(part, "n"), size - 1), return_inverse=True)
            sums = [np.bincount(owner, minlength=len(key)), np.bincount(owner, chance(flat(part, "common")), minlength=len(key))]
            yield pa.RecordBatch.from_arrays([pa.array(key // size - 1), pa.array(key % size), *map(pa.array, sums)], ["place", "r", "pairs", "chance"])

    found = pairs.select("before", "n", "common").mapInArrow(count, "place long, r long, pairs long, chance double")
    return found.groupBy("place", "r").agg(F.sum("pairs").alias("pairs"), F.sum("chance").alias("chance")).toPandas()


def backoff_weights(taken: np.ndarray, chances: np.ndarray, unseen: float) -> tuple[np.ndarray, np.ndarray]:
    """log10 backoff weight of contexts, and what their seen pairs keep of their discounted weight.

    ``taken`` is the share that discounts take off a context's pairs and
    ``chances`` the summed probability of the words seen after it. Where no
    count is discounted, a millionth is left.
    """
    full = taken < 1e-9
    return np.log10(np.where(full, 1e-6, taken) / np.maximum(1 - chances, unseen)), np.where(full, 1 - 1e-6, 1.0)


def score_texts(documents: DataFrame, training: Column, most: int = FREQUENT, shares: int = SHARES) -> DataFrame:
    """log10 probabilities of all texts under a model of those for which ``training`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (words with one added
    to each count) and ``score``. All words not seen in training are one
    outcome, in both scores. NULL and empty texts are an end alone. Rows that
    repeat a ``doc_id`` are summed into one; rows without it are left out.
    Other columns are not read. More ``shares`` take less disk and more time.
    """
    spark = documents.sparkSession
    documents = documents.filter("doc_id is not null")
    chosen = documents.filter(training)
    table = stage(word_counts(chosen), "word-counts")
    total, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_WORDS)
    table = table.withColumn("bucket", F.pmod("word", F.lit(buckets)).cast("int"))
    rare = {int(r.n): int(r["count"]) for r in table.filter(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()}
    keep = discounts(rare)
    unseen = sum(n * r * (1 - keep[r]) for r, n in rare.items() if r <= DISCOUNTED) / total if total else 1.0
    unseen = max(unseen, 1 / (total + distinct + 1))

    top = table.orderBy(F.desc("n"), "word").limit(most).select("word", "n").toPandas()
    known = dict(zip(top["word"].to_numpy(np.int64).view(np.uint64).tolist(), top["n"].tolist(), strict=True))
    known.setdefault(int(END), table.filter(F.col("word") == int(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    hashes = np.array(sorted(known), np.uint64)
    followed = np.array([known[h] for h in hashes.tolist()], np.int64)
    chance = lambda n: np.maximum(kept(n, keep) / max(total, 1), 1e-300)
    pairs = stage(pair_counts(chosen, table, hashes, followed, buckets), "pair-counts")
    met = follower_counts(pairs, hashes, chance)
    keep_pairs = discounts(met.groupby("r")["pairs"].sum().to_dict())
    met = met[met["place"] >= 0]
    place, r = met["place"].to_numpy(np.int64), met["r"].to_numpy(np.int64)
    sum_of = lambda x: np.bincount(place, x, minlength=len(hashes))
    taken = sum_of(met["pairs"].to_numpy() * (r - kept(r, keep_pairs))) / np.maximum(followed, 1)
    back, scale = backoff_weights(taken, sum_of(met["chance"].to_numpy()), unseen)

    both = pairs.filter("bucket = -1").select("before", "word", "n").toArrow()
    first, second = (frequent(flat(both, c).view(np.uint64), hashes) for c in ("before", "word"))
    gains = np.zeros((len(hashes), len(hashes)), np.float32)
    gains[first, second] = np.log10(kept(flat(both, "n"), keep_pairs) * scale[first] / followed[first]) - back[first] - np.log10(chance(followed[second]))
    model = spark.sparkContext.broadcast((hashes, followed, np.log10(chance(followed)), back, scale, gains))
    floor = np.log10(total + distinct + 1)

    def split(batches: Iterator[pa.RecordBatch], share: int) -> Iterator[pa.RecordBatch]:
        known, counts, chances, back, _, gains = model.value
        for batch in words.slices(batches, "text", 4 * words.SLICE_BYTES):
            hashes, starts = tokens(batch["text"])
            places = frequent(hashes, known)
            places = np.where((places >= 0) & (counts[places] > 0), places, -1)
            end = frequent(np.array([END]), known)
            before = np.concatenate([np.where(counts[end] > 0, end, -1), places[:-1]])
            common, after = places >= 0, before >= 0
            ids = batch["doc_id"].to_numpy()
            owner = np.repeat(ids, np.diff(starts))
            # A rare word is looked up with the word after it. A frequent one is not (0), only its pairs with rare words.
            rare, led = np.flatnonzero(~common), np.flatnonzero(~common & after)
            first = np.concatenate([hashes[rare], np.append(END, hashes)[led]])
            second = np.concatenate([np.append(hashes, END)[rare + 1], hashes[led]])
            pair, place = words.combine(first, second), np.repeat([-1, 0], [len(rare), len(led)])
            bucket = bucket_of(first, place, pair, buckets)
            now = np.flatnonzero(bucket % shares == share)
            looked_up = dealt(bucket[now], NAMES[1:4], [np.where(place < 0, first, 0).view(np.int64)[now], owner[np.concatenate([rare, led])[now]], pair.view(np.int64)[now]])
            nothing = lambda kind: pa.nulls(looked_up.num_rows, pa.list_(kind))
            yield pa.RecordBatch.from_arrays([*looked_up.columns, nothing(pa.int64()), nothing(pa.float64()), nothing(pa.float64())], NAMES)
            if share:
                continue
            value = np.where(after, back[before], 0.0) + np.where(common, chances[places], 0.0)
            value[common & after] += gains[before[common & after], places[common & after]]
            base = np.where(common, np.log10(counts[places] + 1.0) - floor, 0.0)
            sums = [np.add.reduceat(x, starts[:-1]) for x in (common.astype(np.int64), base, value)]
            one = lambda x: words.lists(x, np.array([0, len(x)]))
            yield pa.RecordBatch.from_arrays([pa.array([int(ids[0]) % buckets], pa.int32()), one(np.diff(starts)), one(ids), one(np.zeros(0, np.int64)), one(sums[0]), one(sums[1]), one(sums[2])], NAMES)

    def look_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        known, counts, _, known_back, known_scale, _ = model.value
        direct = texts.filter(pc.is_valid(texts["known"]))
        others = texts.filter(pc.is_null(texts["known"]))

        before, n = flat(pairs, "before").view(np.uint64), flat(pairs, "n")
        lower = chance(flat(pairs, "common"))
        contexts, at = np.unique(before, return_inverse=True)
        sum_of = lambda x: np.bincount(at, x, minlength=len(contexts))
        seen = sum_of(n)
        back, scale = backoff_weights(sum_of(n - kept(n, keep_pairs)) / seen, sum_of(lower), unseen)
        # Only some pairs of a frequent word are here, so its weights come from the model.
        place = frequent(contexts, known)
        seen, back, scale = (np.where(place >= 0, all_of[place], here) for all_of, here in ((counts, seen), (known_back, back), (known_scale, scale)))
        gain = np.log10(kept(n, keep_pairs) * scale[at] / seen[at]) - back[at] - np.log10(lower)
        pair = words.combine(before, flat(pairs, "word").view(np.uint64))
        by_pair = np.argsort(pair)
        pair, gain = pair[by_pair], gain[by_pair]

        docs, first = flat(others, "docs"), flat(others, "words").view(np.uint64)
        value = np.zeros(len(docs))
        if len(pair):
            at = frequent(flat(others, "pairs").view(np.uint64), pair)
            value = np.where(at >= 0, gain[at], 0.0)
        rare = first != 0
        n = np.zeros(len(docs))
        if len(contexts):
            at = frequent(first, contexts)
            n = np.where(rare & (at >= 0), seen[at], 0)
            value += np.where(n > 0, back[at], 0.0)
        value += np.where(rare, np.where(n > 0, np.log10(chance(n.astype(np.int64))), np.log10(unseen)), 0.0)
        ids, owner = np.unique(docs, return_inverse=True)
        total_of = lambda x: np.bincount(owner, x, minlength=len(ids))
        columns = [(ids, flat(direct, "docs")), (np.zeros(len(ids), np.int64), flat(direct, "words")), (total_of(n > 0).astype(np.int64), flat(direct, "known")), (total_of(np.where(rare, np.log10(n + 1.0) - floor, 0.0)), flat(direct, "base")), (total_of(value), flat(direct, "value"))]
        return pa.table([np.concatenate(c) for c in columns], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    def summed(partial: DataFrame) -> DataFrame:
        return partial.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))

    def scores(share: int) -> DataFrame:
        occurrences = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: split(batches, share), "bucket int, words array<long>, docs array<long>, pairs array<long>, known array<long>, base array<double>, value array<double>")
        part = pairs.filter((F.col("bucket") >= 0) & (F.col("bucket") % shares == share))
        return summed(occurrences.groupBy("bucket").cogroup(part.groupBy("bucket")).applyInArrow(look_up, PARTIAL))

    # Each share is stored before the next one begins, which frees the disk that its pairs took.
    sums = summed(reduce(DataFrame.unionByName, [stage(scores(share), "text-scores") for share in range(shares)]))
    return sums.filter("n_tokens > 0").withColumn("train_tokens", F.lit(total).cast("long"))


NAMES = ["bucket", "words", "docs", "pairs", "known", "base", "value"]


def score_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
