"""Turn raw documents into packed training sequences, in five stored stages.

Toxic documents go, one document of each group of near copies stays, passages
that repeat across documents go, sources are mixed to their target weights, and
the rest is packed into sequences of token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import jaccard, mixing, packing, repeats, toxicity
from salesflow.session import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the grammar learned from the labels does not call toxic."""
    insults, prior = toxicity.learn_insults(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, insults, prior).filter("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group; rows of one id stay together."""
    groups = jaccard.link_documents(docs).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go.

    Documents that had no text before stay as they are.
    """
    cleaned = repeats.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, repeats.as_text(F.col("kept"))).otherwise(F.col("text"))
    return cleaned.filter("n_removed = 0 or length(kept) > 0").withColumns({"text": text, "n_chars": F.length(text)}).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target weight."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 token ids, with the documents that they hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_sequences(packing.pack_documents(docs, tokenizer))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
