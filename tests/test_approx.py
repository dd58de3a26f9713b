"""Approximate statistics stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from feedmart.operators.reports_sql import with_gold
from feedmart.plans import jobs

from conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return request.param


def _duck(request, folder):
    return request.getfixturevalue("duck_sf001" if folder == "sf0.01" else "duck_odd")


def within(est, exact, rel=0.05):
    return abs(est - exact) <= rel * exact if exact else est == 0


def test_unique_counts(spark, folder, request):
    got = jobs.approx_unique_counts(spark, data_dir(folder)).collect()[0]
    c, p = _duck(request, folder).execute(with_gold(
        "SELECT count(DISTINCT customer_id), count(DISTINCT product_id) FROM valid_sales")).fetchone()
    assert within(got["approx_customers"], c) and within(got["approx_products"], p)


def test_daily_unique_customers(spark, folder, request):
    got = {r["sale_date"]: r for r in jobs.approx_daily_unique_customers(spark, data_dir(folder)).collect()}
    want = _duck(request, folder).execute(with_gold(
        "SELECT sale_date, count(*), count(DISTINCT customer_id) FROM valid_sales GROUP BY 1")).fetchall()
    assert len(got) == len(want)
    for d, n, c in want:
        assert got[d]["transactions"] == n and within(got[d]["approx_customers"], c)


def test_unique_products_by_store(spark, folder, request):
    got = {r["store_id"]: r for r in jobs.approx_unique_products_by_store(spark, data_dir(folder)).collect()}
    want = _duck(request, folder).execute(with_gold(
        "SELECT store_id, count(*), count(DISTINCT product_id) FROM valid_sales GROUP BY 1")).fetchall()
    assert len(got) == len(want)
    for s, n, p in want:
        assert got[s]["lines"] == n and within(got[s]["approx_products"], p)


def test_quantiles_within_rank_bound(spark, folder, request):
    got = {r["sale_date"]: r for r in jobs.approx_sale_value_quantiles(spark, data_dir(folder)).collect()}
    rows = _duck(request, folder).execute(with_gold(
        "SELECT sale_date, list_sort(list(line_revenue)) FROM valid_sales WHERE line_revenue IS NOT NULL GROUP BY 1"
    )).fetchall()
    assert len(got) == len(rows)
    for d, values in rows:
        n = len(values)
        assert got[d]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[d][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack
