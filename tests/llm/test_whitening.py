"""Embedding whitening against numpy's covariance."""

import math

import numpy as np
import pytest

from salesflow.llm import whitening


def written(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").write.parquet(f"{folder}/embeddings.parquet")


@pytest.mark.parametrize("shift", [0.0, 1e7])
def test_components_of_a_folder(spark, scratch, shift):
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((300, 20)) @ draw.standard_normal((20, 20)) + shift).round(4)
    good = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(500 + i, vectors[0].tolist(), "x") for i in range(200)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [None] * 20, "x"), (903, [math.nan] * 20, "x"), (904, [math.inf] + [0.0] * 19, "x"), (905, [1.0] * 3, "x")]
    written(spark, scratch, good + odd)
    found = whitening.whiten_embeddings(spark, scratch).toPandas()

    whole = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    fitted = np.unique(whole, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    centred = fitted - sums // n - (sums % n) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 16 * len(good) and set(found.vec_id) == {row[0] for row in good}
    assert (found.n == n).all() and found.identity_error.max() < 1e-9
    first = {i: int(((n * row.astype(object) - sums) ** 2).sum()) for i, row in enumerate(whole)}
    for component in range(1, 17):
        mine = found[found.component == component].set_index("vec_id")
        value, axis = values[-component], axes[:, -component]
        expected = (whole - sums // n - (sums % n) / n) @ axis / math.sqrt(value)
        sign = np.sign(expected[0] * mine.whitened[0])
        assert np.allclose(mine.whitened[range(300)].to_numpy(), sign * expected, atol=1e-6)
        assert mine.whitened[500] == pytest.approx(mine.whitened[0], abs=1e-12)
        assert mine.explained.iloc[0] == pytest.approx(value / values.sum())
        assert {i: mine.deviation[i] for i in range(300)} == first


def test_vectors_without_variance(spark, scratch):
    same = spark.createDataFrame([(1, [1.0, 2.0], "kept"), (2, [1.0, 2.0], "kept")], "vec_id long, embedding array<double>, x string")
    rows = whitening.whiten(same).collect()
    assert [(r.x, r.whitened, r.deviation, r.fitted, r.identity_error) for r in rows] == [("kept", [None, None], 0, 1, 0.0)] * 2
    assert whitening.whiten(same.limit(0)).count() == 0
    far = spark.createDataFrame([(i, [1e300 * (i % 2), float(i)]) for i in range(9)], "vec_id long, embedding array<double>")
    assert whitening.whiten(far).filter("deviation is null").count() == 9
