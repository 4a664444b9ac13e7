"""Sketch-based monthly aggregates stay within their stated error of exact DuckDB answers."""

from __future__ import annotations

import os

import pytest

from custlens.plans import approx
from tests.conftest import data_root, duck_views

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def cons():
    return {f: duck_views(os.path.join(data_root(), f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_visitors_within_five_percent(spark, cons, folder):
    got = {r.month: r.visitors for r in approx.run_approx_monthly_distinct_visitors(
        spark, os.path.join(data_root(), folder)).collect()}
    exact = dict(cons[folder].execute(
        "SELECT strftime(usedate, '%Y%m'), COUNT(DISTINCT customer_id) FROM gym_visits "
        "WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_buyers_within_five_percent_and_exact_orders(spark, cons, folder):
    got = {r.payment_month: (r.orders, r.buyers) for r in approx.run_approx_monthly_distinct_buyers(
        spark, os.path.join(data_root(), folder)).collect()}
    exact = {m: (o, b) for m, o, b in cons[folder].execute(
        "SELECT strftime(payment_date, '%Y%m'), COUNT(*), COUNT(DISTINCT customer_id) "
        "FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1").fetchall()}
    assert set(got) == set(exact)
    for m, (o, b) in exact.items():
        assert got[m][0] == o
        assert abs(got[m][1] - b) <= 0.05 * b


@pytest.mark.parametrize("folder", FOLDERS)
def test_visit_quartiles_within_rank_error(spark, cons, folder):
    got = approx.run_approx_monthly_visit_quantiles(spark, os.path.join(data_root(), folder)).collect()
    counts: dict[str, list[int]] = {}
    for m, c in cons[folder].execute(
            "SELECT strftime(usedate, '%Y%m'), COUNT(*) FROM (SELECT DISTINCT * FROM gym_visits "
            "WHERE customer_id IS NOT NULL) GROUP BY strftime(usedate, '%Y%m'), customer_id").fetchall():
        counts.setdefault(m, []).append(c)
    assert {r.month for r in got} == set(counts)
    for r in got:
        vals = sorted(counts[r.month])
        n = len(vals)
        assert r.customers == n and vals[0] <= r.q25 <= r.q50 <= r.q75 <= vals[-1]
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            # Some occurrence of q must rank within 0.01 n of p n (ranks 1-based).
            lo = sum(v < q for v in vals) + 1
            hi = sum(v <= q for v in vals)
            assert q in vals and lo - 0.01 * n <= p * n <= hi + 0.01 * n
