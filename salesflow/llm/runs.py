"""Find periodic runs of words in texts, such as looped or stuttering output.

A run is a stretch of words that repeats with its smallest period and that no
neighbouring word extends. Runs are found with a dictionary of basic factors:
for each power of two, every stretch of so many words gets a name, equal for
equal stretches of one text, from the names of its halves. The places of a
name within twice its length form arithmetic progressions, whose steps and
distances propose periods. The names then tell how far a proposed period
reaches to either side, and proposals that reach equally far are one run.

Stretches that occur once in their text are not named, which leaves little to
do in ordinary texts after the first few lengths.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm import words

SHORTEST = 12
SLICE_BYTES = 2 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeated_names(places: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """Names of the stretches at ``places`` by their keys; -1 where a stretch occurs once or is unknown."""
    codes, _ = pd.factorize(keys)
    names = np.full(size, -1, np.int32)
    several = np.bincount(codes, minlength=1)[codes] > 1
    names[places[several]] = codes[several]
    return names


def proposals(names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and the periods proposed there.

    Equal stretches at most half their length apart form a progression, whose
    step is one proposal. From the end of each progression, the distances of
    all equal stretches within twice the length are proposed too. They are at
    most about two for each place.
    """
    places = np.flatnonzero(names >= 0)
    keys = names[places].astype(np.int64) * (4 * len(names)) + places
    order = np.argsort(keys)
    places, keys = places[order], keys[order]
    gap = np.diff(keys)
    step = np.flatnonzero(2 * gap <= length)
    ends = np.flatnonzero(np.append(2 * gap > length, len(keys) > 0))
    n = np.searchsorted(keys, keys[ends] + 2 * length, side="right") - ends - 1
    from_end = np.repeat(places[ends], n)
    place = np.concatenate([places[step], from_end])
    period = np.concatenate([gap[step], places[words.ragged(ends + 1, n)] - from_end])
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    first = np.ones(len(place), bool)
    first[1:] = (place[1:] != place[:-1] + 1) | (period[1:] != period[:-1])
    return place[first], period[first]


def reach(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many words in a row are equal from ``left`` and ``right`` on, or before them."""
    total = np.zeros(len(left), np.int64)
    for k in reversed(range(len(levels))):
        step = total if forward else -total - (1 << k)
        a, b = left + step, right + step
        inside = (a >= 0) & (b < len(levels[k]))
        name = levels[k][np.where(inside, a, 0)]
        total += np.where(inside & (name >= 0) & (name == levels[k][np.where(inside, b, 0)]), 1 << k, 0)
    return total


def find_runs(codes: np.ndarray, starts: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run of at least ``shortest`` words and two periods.

    Text i has the words ``codes[starts[i]:starts[i + 1]]``. Runs come in order
    of their first word, then of their period. Takes up to 4 bytes for each
    word and each doubling of the longest repeated stretch.
    """
    size = len(codes)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    names = repeated_names(np.arange(size), owner * (int(codes.max(initial=0)) + 1) + codes, size)
    levels, found, length = [], [], 1
    while (names >= 0).any():
        levels.append(names)
        found.append(proposals(names, length))
        places = np.flatnonzero(names[: size - length] >= 0)
        places = places[(names[places + length] >= 0) & (owner[places] == owner[places + length])]
        names = repeated_names(places, names[places].astype(np.int64) * size + names[places + length], size)
        length *= 2
    if not found:
        return (np.zeros(0, np.int64),) * 3
    place, period = (np.concatenate(x) for x in zip(*found, strict=True))
    before = reach(levels, place, place + period, False)
    start, total = place - before, before + period + reach(levels, place, place + period, True)
    long = total >= np.maximum(shortest, 2 * period)
    start, total, period = start[long], total[long], period[long]
    order = np.lexsort((period, total, start))
    start, total, period = start[order], total[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (total[1:] != total[:-1])
    start, total, period = start[new], total[new], period[new]
    order = np.lexsort((period, start))
    return start[order], total[order], period[order]


def collapse(texts: pa.Array) -> pa.Array:
    """Number of words, runs and collapsed text of each text."""
    split = words.split_words(texts)
    start, length, period = find_runs(split.codes, split.starts)
    depth = np.zeros(len(split.codes) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    kept = np.cumsum(depth)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[split.starts]
    lines = pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), split.vocabulary.take(pa.array(split.codes[kept])))
    owner = np.searchsorted(split.starts, start, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(start - split.starts[owner]), pa.array(length), pa.array(period)], fields=list(RUN))
    edges = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    columns = [pa.array(split.counts()), pa.ListArray.from_arrays(pa.array(edges), runs), pc.binary_join(lines, " ")]
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_words``, ``runs`` and ``collapsed``, the text without repeats.

    ``runs`` lists the first word (from 0), length and period of each run of at
    least 12 words and two periods. ``collapsed`` has the words that no run
    holds after its first period, with single spaces between. NULL, empty and
    blank texts have no words, no runs and an empty ``collapsed``. Each row is
    its own text, also if its id or text repeats. Existing columns with the
    added names are replaced, all others kept as they are.
    """

    @F.arrow_udf("struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def found(texts: pa.Array) -> pa.Array:
        parts = words.slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", SLICE_BYTES)
        return pa.concat_arrays([collapse(part["text"]) for part in parts])

    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ("n_words", "runs", "collapsed")]
    return documents.select(*rest, found("text").alias("_found")).select(*rest, "_found.*")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One narrow row for each row of ``collapse_runs``: its longest run, and digests to compare runs and texts by.

    Of equally long runs the first counts, then that of the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("less"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    rows = found.select("doc_id", "runs", "collapsed", longest.alias("longest"))
    start, length, period = -F.col("longest.before"), F.col("longest.length"), -F.col("longest.less")
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
