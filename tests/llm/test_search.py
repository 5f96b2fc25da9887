"""Scores of many queries at a time against scores of single documents."""

import numpy as np
import pyarrow as pa

from salesflow.llm import search


def test_estimates_stay_within_their_error_of_the_exact_scores():
    random = np.random.default_rng(7)
    texts = pa.array([" ".join(f"w{int(w)}" for w in random.zipf(1.3, 60) % 5000) for _ in range(300)])
    found, owner, n, lengths = search.terms(texts)
    lists = [np.flatnonzero(owner == i) for i in range(40)]
    rows = [pa.array(range(40)), pa.array([found[at] for at in lists]), pa.array([n[at] * 0.7 for at in lists])]
    queries = search.Queries([pa.RecordBatch.from_arrays(rows, ["query_id", "terms", "weights"])])
    shard = search.Shard(np.arange(300), texts, queries.terms, lengths.mean())
    assert 0 < len(shard.matrix) < len(queries.terms)  # both common and rare terms
    estimates = shard.estimate(queries.owners, queries.places, queries.weights, 40)
    for i in range(40):
        at = slice(queries.starts[i], queries.starts[i + 1])
        exact = shard.score(np.arange(300), queries.places[at], queries.weights[at])
        np.testing.assert_allclose(estimates[i], exact, rtol=shard.error)
