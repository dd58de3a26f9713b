"""Costs and tiers of the day, and people behind several customer ids."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from feedmart.operators import as_of_sql, persons
from feedmart.plans import histories
from feedmart.sources import store

from conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (histories.profit_at_cost_of_day, as_of_sql.PROFIT_AT_COST_OF_DAY_SQL), (histories.spend_by_tier_held, as_of_sql.SPEND_BY_TIER_HELD_SQL),
], ids=["cost", "tier"])
def test_versions_of_the_day_match_reference_sql(spark, folder, job, sql, request):
    con = request.getfixturevalue("duck_sf001" if folder == "sf0.01" else "duck_odd")
    assert_same_rows(job(spark, data_dir(folder)), con, sql)


def test_persons_match_brute_force(spark):
    draw = random.Random(9)
    people = [(f"C{i:03}", draw.choice([None, *[f"m{j}@x.yz" for j in range(150)]]), draw.choice([None, "555-0000", "555-1111"]),
               draw.choice([None, "Ann  Lee", "ann lee", *[f"N{j}" for j in range(60)]])) for i in range(120)]
    people += [(f"D{i:03}", f"d{i // 2}@x.yz", "555-7777", f"Chain {(i + 1) // 2}") for i in range(40)]  # a long chain of links
    people += [people[0], (None, "m1@x.yz", None, None)]
    linked = lambda a, b: a[1] and a[1] == b[1] or a[2] and a[3] and b[3] and (a[2], a[3].lower().split()) == (b[2], b[3].lower().split())
    person = {p[0]: p[0] for p in people if p[0]}
    for _ in person:
        before = dict(person)
        for a in people:
            for b in people:
                if a[0] and b[0] and linked(a, b):
                    person[a[0]] = person[b[0]] = min(person[a[0]], person[b[0]])
        if person == before:
            break
    store.checkpoint_root(spark)
    rows = spark.createDataFrame(people, "customer_id string, email string, phone string, customer_name string")
    assert dict(map(tuple, persons.person_of(rows).collect())) == person


def test_each_person_has_latest_details_and_all_purchases(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    customers = spark.createDataFrame([  # made-up people
        ("C2", "a@x.yz", "555-0000", "Ann Lee", day(1)), ("C1", "a@x.yz", None, "Ann Low", day(3)), ("C2", None, "555-0001", None, day(2)),
        ("C3", None, None, None, day(1)),
    ], "customer_id string, email string, phone string, customer_name string, received_at timestamp")
    sales = spark.createDataFrame([("C1", dt.date(2025, 1, 5), 2, 1.5, True), ("C2", dt.date(2025, 1, 9), None, 1.5, True)],
                                  "customer_id string, sale_date date, quantity int, unit_price double, is_valid_record boolean")
    found = persons.unify_customers(customers, persons.person_of(customers), sales).orderBy("person_id").collect()
    assert [tuple(r) for r in found] == [
        ("C1", ["C1", "C2"], "Ann Low", "a@x.yz", "555-0001", 2, 3.0, dt.date(2025, 1, 5), dt.date(2025, 1, 9)),
        ("C3", ["C3"], None, None, None, None, None, None, None),
    ]
