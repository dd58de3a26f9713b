"""Store revenue forecasts: against what was sold later, and on small made-up sales."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedmart.operators import forecasts
from feedmart.operators.reports import revenue_exact, valid_sales
from feedmart.plans.layers import silver_frames

from conftest import data_dir


def errors(expected, actual, stores, days):
    """Absolute errors of the days' totals, and of the stores' totals."""
    off = {(s, d): expected[s, d] - actual[s, d] for s in stores for d in days}
    return sum(abs(sum(off[s, d] for s in stores)) for d in days), sum(abs(sum(off[s, d] for d in days)) for s in stores)


def test_forecasts_beat_the_revenue_of_four_weeks_before(spark, tmp_path):
    silver_frames(spark, data_dir("sf0.01"), None, ("sales",))["sales"].write.parquet(str(tmp_path / "sales"))
    sales = spark.read.parquet(str(tmp_path / "sales"))
    actual = defaultdict(float)
    for store, day, revenue in valid_sales(sales).groupBy("store_id", "sale_date").agg(F.sum(revenue_exact()).cast("double")).collect():
        actual[store, day] = revenue or 0.0
    for last in (dt.date(2025, 11, 2), dt.date(2025, 8, 3), dt.date(2025, 5, 4), dt.date(2025, 11, 30)):
        rows = forecasts.forecast_store_revenue(sales, last).collect()
        expected = {(r.store_id, r.sale_date): r.forecast for r in rows}
        days = [last + dt.timedelta(days=n) for n in range(1, 29)]
        stores = {store for store, day in actual if day <= last}
        assert set(expected) == {(s, d) for s in stores for d in days} and len(rows) == len(expected)
        assert min(expected.values()) >= 0
        naive = {(s, d): actual[s, d - dt.timedelta(days=28)] for s in stores for d in days}
        found, bound = errors(expected, actual, stores, days), errors(naive, actual, stores, days)
        print(last, found, bound)
        assert found[0] <= bound[0] and found[1] <= bound[1]


@pytest.mark.parametrize("later", [[], [("A", dt.date(2025, 3, 11), 900)]])
def test_short_pasts_and_later_sales(spark, later):
    rows = [("A", dt.date(2025, 3, 10), 28), (None, dt.date(2025, 3, 1), 56), ("B", dt.date(2024, 3, 1), 5), *later]
    sales = spark.createDataFrame([(*row, True) for row in rows], "store_id string, sale_date date, quantity int, is_valid_record boolean")
    sales = sales.withColumn("unit_price", F.lit(1).cast("decimal(38,10)"))
    found = forecasts.forecast_store_revenue(sales.where("store_id is null or store_id = 'A'"), dt.date(2025, 3, 10))
    assert {(r.store_id, round(r.forecast, 9)) for r in found.collect()} == {("A", 1.0), (None, 2.0)} and found.count() == 56
    idle = forecasts.forecast_store_revenue(sales, dt.date(2025, 3, 10)).where("store_id = 'B'")
    assert {r.forecast for r in idle.collect()} == {0.0}
    assert forecasts.forecast_store_revenue(sales, dt.date(2020, 1, 1)).count() == 0
