"""Score toxicity with a weighted grammar over clauses.

Two layers of finite-state transducers work on every text. The first rewrites
each word to its role: insult, threat, target, negation, reported speech, or
other. Its insult arcs are word beginnings learned from labelled documents,
with their log odds as weights, so inflected and unseen forms match. The
second layer reads the roles of a clause and weighs its insults and threats:
more if the clause addresses someone, less if a negation precedes or if it
reports what others said.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import words
from salesflow.session import stage

TRAINING_ROWS = 20_000
PATTERNS = 5_000
SPECIFIC, CLEAN_SHARE, SURE = 4.0, 0.02, 1.645
ADDRESSED, NEGATED, REPORTED = 1.25, 0.6, 0.6
THREAT = 3.0

#: Function words of the four languages by role.
TARGETS = {"you", "your", "you're", "u", "du", "dich", "dir", "dein", "ihr", "euch", "tu", "toi", "te", "ton", "vous", "tú", "ti", "usted", "ustedes"}
NEGATIONS = {"not", "no", "never", "isn't", "aren't", "don't", "nicht", "kein", "keine", "nie", "pas", "jamais", "ne", "nunca", "ni"}
REPORTS = {"said", "says", "wrote", "called", "quoted", "sagte", "schrieb", "nannte", "dit", "disait", "écrit", "dijo", "escribió", "llamó"}
THREATS = {"kill", "murder", "strangle", "stab", "töten", "umbringen", "tuer", "matar", "matarte"}
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def clauses(split: words.Words) -> np.ndarray:
    """The number of the clause that each word belongs to."""
    ends = np.array([w[-1] in ".!?;:" for w in split.vocabulary.to_pylist()], bool)
    owner = split.owners()
    new = np.ones(len(owner), bool)
    new[1:] = ends[split.codes[:-1]] | (owner[1:] != owner[:-1])
    return np.cumsum(new) - 1


def least_share(part: Column, whole: Column) -> Column:
    """The lower confidence bound of a share (Wilson's)."""
    share, z = part / whole, SURE**2 / whole
    return (share + z / 2 - F.sqrt(z * (share * (1 - share) + z / 4))) / (1 + z)


def training_words(labelled: DataFrame) -> DataFrame:
    """The number of contexts in which each word occurs in toxic and in clean texts.

    A context is the word before. Copies of one text repeat its contexts, so
    their rare words don't pass for a pattern of toxic language. Clauses that
    negate or report are left out of both, since clean texts quote insults there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            split = words.split_words(batch["text"])
            forms = pd.Index([EDGES.sub("", w).lower() for w in split.vocabulary.to_pylist()])
            codes, names = pd.factorize(forms)
            codes = codes[split.codes]
            before = np.concatenate([[-1], codes[:-1]])
            before[split.starts[:-1][split.counts() > 0]] = -1
            toxic = np.repeat(batch["toxic"].to_numpy(), split.counts()) == 1
            hashes = np.append(words.hash_words(pa.array(names)), np.uint64(0)).view(np.int64)
            clause = clauses(split)
            indirect = np.isin(clause, clause[names.isin(NEGATIONS | REPORTS)[codes]])
            rows = pd.DataFrame({"word": codes, "context": hashes[before], "toxic": toxic})[~indirect].drop_duplicates()
            columns = [pa.array(names[rows.word.to_numpy()], pa.string()), pa.array(rows.context.to_numpy()), pa.array(rows.toxic.to_numpy())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "context", "toxic"])

    seen = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(count, "word string, context long, toxic boolean").distinct()
    return seen.groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))


def learn_insults(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[dict[str, float], float]:
    """Word beginnings that mark toxic texts with their log odds, and the log odds of any text.

    Learns from at most ``rows`` labelled documents, chosen by a hash of their
    id. The result holds at most 5,000 beginnings of 3 to 12 letters, each the
    shortest one that is specific to toxic texts.
    """
    sample = labels.filter("toxic is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "toxic")
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    n = {bool(r.toxic): r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = n.get(True, 0), n.get(False, 0)
    prior = float(np.log((toxic + 0.5) / (clean + 0.5)))
    if not toxic:
        return {}, prior

    counted = stage(training_words(labelled), "training-words")
    total = counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    beginning = F.explode(F.expr("transform(sequence(3, least(12, length(word))), n -> left(word, n))"))
    starts = counted.filter("length(word) >= 3").select(beginning.alias("start"), "toxic", "clean")
    odds = F.log((F.col("toxic") + 0.5) / ((total.toxic or 0) + 1)) - F.log((F.col("clean") + 0.5) / ((total.clean or 0) + 1))
    specific = (
        starts.groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") >= max(3, toxic // 200))
        .withColumn("weight", odds)
        .filter((F.col("weight") >= SPECIFIC) & (least_share(F.col("clean"), F.col("toxic") + F.col("clean")) <= CLEAN_SHARE))
        .orderBy(F.desc("toxic"), "start").limit(PATTERNS)
    )
    found = {r.start: r.weight for r in specific.collect()}
    return {s: w for s, w in found.items() if not any(s[:n] in found for n in range(3, len(s)))}, prior


def clause_scores(split: words.Words, insults: dict[str, float]) -> np.ndarray:
    """The summed weights of the matched clauses of each text."""
    kinds = np.zeros(len(split.vocabulary), np.int8)
    weights = np.zeros(len(kinds))
    start = re.compile("|".join(map(re.escape, sorted(insults, key=len, reverse=True))) or r"(?!)")
    for i, word in enumerate(split.vocabulary.to_numpy(zero_copy_only=False)):
        form = EDGES.sub("", word).lower()
        if found := start.match(form):
            kinds[i], weights[i] = 1, insults[found[0]]
        elif form in THREATS:
            kinds[i], weights[i] = 2, THREAT
        elif form in TARGETS:
            kinds[i] = 3
        elif form in NEGATIONS:
            kinds[i] = 4
        elif form in REPORTS:
            kinds[i] = 5
    roles, owner = kinds[split.codes], split.owners()
    clause = clauses(split)
    size = int(clause[-1]) + 1 if len(clause) else 0
    has = lambda role: np.bincount(clause[roles == role], minlength=size) > 0
    addressed, reported = has(3), has(5)
    at = np.flatnonzero((roles == 1) | (roles == 2))
    negated = np.zeros(len(at), bool)
    for back in (1, 2, 3):
        earlier = np.maximum(at - back, 0)
        negated |= (roles[earlier] == 4) & (clause[earlier] == clause[at])
    score = weights[split.codes[at]] * np.where(addressed[clause[at]], ADDRESSED, 1) * np.where(reported[clause[at]], REPORTED, 1) * np.where(negated, NEGATED, 1)
    alone = (roles[at] == 2) & ~addressed[clause[at]]
    return np.bincount(owner[at], np.where(alone, 0, score), minlength=len(split.starts) - 1)


def score_toxicity(documents: DataFrame, insults: dict[str, float], prior: float) -> DataFrame:
    """``documents`` with ``toxicity``, from 0 to 1.

    The score reads the text alone. Empty and NULL texts get that of a text
    without matches. An existing ``toxicity`` column is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for part in words.slices(iter([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])]), "text"):
            out.append(1 / (1 + np.exp(-np.clip(prior + clause_scores(words.split_words(part["text"]), insults), -30, 30))))
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    return documents.withColumn("toxicity", score("text"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    documents, labels = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    insults, prior = learn_insults(documents, labels.filter(~held_out))
    scored = score_toxicity(documents.select("doc_id", "text"), insults, prior)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
