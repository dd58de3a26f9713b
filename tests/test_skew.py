"""A key that holds a third of all lines: results stay exact and the survivor is folded map-side."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from feedmart.operators import cleaning, quality, reports
from feedmart.sources.feeds import SALES, land

T = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _rows():
    # Made-up lines: one hot sale sent 1,000 times as exact copies and 1,000 times under new ids,
    # next to 4,000 ordinary lines with their own keys (every tenth without a customer).
    hot = ("PRD-00000001", "C999999999", "2024-02-01", "1", "10.00", "ST01", None)
    rows = []
    for i in range(1000):
        rows.append(("S900000000000",) + hot + ("vendor01/sales_a.csv", T))
        rows.append((f"S8{i:011d}",) + hot + ("vendor02/sales_b.csv", T))
    for i in range(4000):
        customer = None if i % 10 == 0 else f"C{i:09d}"
        rows.append((f"S1{i:011d}", f"PRD-{i % 50:08d}", customer, "2024-02-0" + str(1 + i % 9), "2", "1.50",
                     "ST02", None, "vendor03/sales_c.csv", T))
    return rows


def test_hot_key_results_are_exact(spark):
    landed = land(spark.createDataFrame(_rows(), SALES.schema).repartition(8), SALES, T)
    silver = cleaning.clean_sales(landed).collect()
    hot = [r for r in silver if r["customer_id"] == "C999999999"]
    assert len(hot) == 1 and hot[0]["sale_id"] == "S800000000000"
    # The 400 lines without a customer share 45 keys (NULLs compare equal): 45 survive, 355 are duplicates.
    null_keys = {(i % 50, i % 9) for i in range(0, 4000, 10)}
    assert len(silver) == 1 + 3600 + len(null_keys)
    excluded = quality.excluded_records(landed).collect()
    reasons = Counter(r["reasons"] for r in excluded)
    assert reasons == Counter(
        {"duplicate": 1999, "no customer": len(null_keys), "no customer, duplicate": 400 - len(null_keys)}
    )
    daily = {r["sale_date"]: r["total_transactions"] for r in reports.daily_revenue(cleaning.clean_sales(landed)).collect()}
    assert daily[dt.date(2024, 2, 1)] == 1 + sum(1 for i in range(4000) if i % 9 == 0 and i % 10 != 0)
    assert sum(daily.values()) == 1 + 3600


def test_survivor_is_folded_before_the_shuffle(spark):
    landed = land(spark.createDataFrame(_rows(), SALES.schema), SALES, T)
    plan = cleaning.clean_sales(landed)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
