"""Approximate views within their stated error bounds, against exact answers."""

import math

import pytest

from salesflow.operators.quality import clean_invoices_cte
from salesflow.plans import reports
from tests.frames import duck

CLEAN = clean_invoices_cte("2026-01-01 00:00:00")


@pytest.fixture(scope="module")
def con(sf_mid):
    return duck(sf_mid)


def test_distinct_customers_within_five_percent(spark, sf_mid, con):
    exact = dict(
        ((int(y), int(m)), n)
        for y, m, n in con.execute(
            CLEAN + " SELECT year(invoice_ts), month(invoice_ts), count(DISTINCT customer_id) FROM clean "
            "WHERE invoice_ts IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r.year, r.month): r.approx_customers for r in reports.approx_distinct_customers_by_month(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, k


def test_quantiles_within_rank_error(spark, sf_mid, con):
    values = {}
    for cat, v in con.execute(
        CLEAN + " SELECT category, invoice_total FROM clean WHERE invoice_total IS NOT NULL AND NOT isnan(invoice_total)"
    ).fetchall():
        values.setdefault(cat, []).append(v)
    got = {r.category: r for r in reports.approx_total_quantiles_by_category(spark, sf_mid).collect()}
    assert set(got) == set(values)
    for cat, vals in values.items():
        xs, n = sorted(vals), len(vals)

        def at(q):
            return xs[min(max(math.ceil(q * n), 1), n) - 1]

        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[cat], col)
            exact = at(q)
            assert at(q - 0.01) <= v <= at(q + 0.01) or abs(v - exact) <= 0.05 * abs(exact), (cat, col)


def test_heavy_hitters_bounds(spark, sf_mid, con):
    rows = con.execute(
        CLEAN + " SELECT product_sku, count(*) * 1.0 / sum(count(*)) OVER () FROM clean "
        "WHERE product_sku IS NOT NULL GROUP BY product_sku"
    ).fetchall()
    share = dict(rows)
    got = {r.product_sku: r.est_share for r in reports.heavy_hitter_products(spark, sf_mid).collect()}
    assert {p for p, s in share.items() if s >= 0.002} <= set(got)
    assert all(share[p] >= 0.001 for p in got)
    assert all(abs(got[p] - share[p]) <= 0.0005 for p in got)
