"""Periodic runs against a search through all periods."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from salesflow.llm import runs


def all_runs(words, shortest):
    found = []
    for period in range(1, len(words) // 2 + 1):
        equal = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        for end, same in enumerate(equal):
            if same:
                continue
            length = end - start + period
            part = words[start : start + length]
            if length >= max(shortest, 2 * period) and not any(part[p:] == part[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_every_run_of_texts_with_few_different_words():
    draw = random.Random(7)
    for _ in range(1500):
        texts = []
        for _ in range(3):
            parts = [[draw.randrange(3) for _ in range(draw.randint(1, 4))] for _ in range(2)]
            while len(parts) < 5:
                parts.append(draw.choice(parts) * draw.randint(1, 3) + draw.choice(parts))
            texts.append((draw.choice(parts) * draw.randint(0, 3) + draw.choice(parts))[:70])
        starts = np.cumsum([0, *map(len, texts)])
        shortest = draw.choice([2, 12])
        found = list(zip(*(x.tolist() for x in runs.find_runs(np.array(sum(texts, [])), starts, shortest)), strict=True))
        assert found == [(at + first, *rest) for at, text in zip(starts.tolist(), texts, strict=False) for first, *rest in all_runs(text, shortest)]


def test_texts_keep_the_first_period(spark):
    # Made-up loops, blanks, NULLs, repeated rows and one long text that repeats a single word.
    texts = ["go " * 11, "a b c " * 4 + "\n d", None, "", " \t", "x " * 30_000 + "y " * 12, "Go go " * 6, "a b c " * 4 + "\n d"]
    rows = [(i, text, "old") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string").withColumn("length", F.lit(1))
    found = sorted(runs.collapse_runs(documents).collect(), key=lambda r: r.doc_id)
    assert [r.collapsed for r in found] == [("go " * 11).strip(), "a b c d", "", "", "", "x y", "Go go", "a b c d"]
    assert [[tuple(run) for run in r.runs] for r in found] == [[], [(0, 12, 3)], [], [], [], [(0, 30_000, 1), (30_000, 12, 1)], [(0, 12, 2)], [(0, 12, 3)]]
    assert [r.n_words for r in found] == [11, 13, 0, 0, 0, 30_012, 12, 13] and found[0].length == 1
    assert runs.collapse_runs(documents.limit(0)).count() == 0

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    short = {r.doc_id: tuple(r)[1:] for r in runs.summarize_runs(runs.collapse_runs(documents)).collect()}
    assert short[5] == (2, 0, 30_000, 1, 30_000_000, digest("0,30000,1\n30000,12,1\n"), digest("x y"))
    assert short[2] == (0, None, None, None, None, digest(""), digest(""))


def test_equally_long_runs_by_place(spark):
    documents = spark.createDataFrame([(1, "a b " * 7 + "c d " * 7)], "doc_id long, text string")
    assert tuple(runs.summarize_runs(runs.collapse_runs(documents)).first())[1:6] == (2, 0, 14, 2, 7000)
