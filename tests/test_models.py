"""Acceptance checks for the learned views on the given tables."""

import datetime as dt

import numpy as np
import pandas as pd
from salesflow.plans import reports
from salesflow.plans.inputs import clean_rows


def test_segments_are_a_kmeans_fixed_point(spark, sf_small):
    seg = reports.customer_segments(spark, sf_small).toPandas()
    x, lab = seg[["r", "f", "m"]].to_numpy(), seg["segment"].to_numpy()
    assert set(lab) == set(range(5))
    centres = np.array([x[lab == j].mean(axis=0) for j in range(5)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(x)), lab] <= d.min(axis=1) + 1e-6)


def test_return_propensity_ranks_and_is_calibrated(spark, sf_mid):
    rp = reports.return_propensity(spark, sf_mid).toPandas()
    y, p = rp["is_returned"].astype(int).to_numpy(), rp["return_probability"].to_numpy()
    assert ((p >= 0) & (p <= 1)).all()
    ranks = pd.Series(p).rank().to_numpy()
    pos = y.sum()
    auc = (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * (len(y) - pos))
    assert auc >= 0.65
    assert abs(p.mean() - y.mean()) <= 0.03


def test_recommendations_and_forecast_shapes(spark, sf_small):
    recs = reports.product_recommendations(spark, sf_small).toPandas()
    assert recs.groupby("customer_id")["rank"].apply(lambda r: sorted(r) == list(range(1, len(r) + 1))).all()
    assert recs.groupby("customer_id").size().max() == 10
    bought = clean_rows(spark, sf_small).select("customer_id", "product_sku").distinct().toPandas()
    assert recs.merge(bought, on=["customer_id", "product_sku"]).empty
    fc = reports.demand_forecast(spark, sf_small).toPandas()
    assert (fc.groupby("category").size() == 3).all()
    assert (fc["forecast_units"] >= 0).all()
