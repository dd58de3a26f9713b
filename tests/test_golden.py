"""A small hand-made delivery run through cleaning and the five reports, checked against hand-computed figures."""

from __future__ import annotations

import datetime as dt

import pytest

from feedmart.operators import cleaning, reports
from feedmart.sources.feeds import SALES, SHOPPERS, STOCK, land

T = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)

# Made-up sales lines of a kitchen shop: L4 is L3 sent again, L5 lacks a customer, L7 a price, L8 a real date.
SALES_ROWS = [
    ("L1", "KT-10", "U1", "2025-03-03", "3", "4.50", "N1", None),
    ("L2", "kt-10 ", "U2", "03/04/2025", "2", "4.50", "N2", "paid in coins"),
    ("L3", "KT-20", "U1", "Mar 04 2025", "1", "120.00", "N1", "gift wrap"),
    ("L4", "KT-20", "U1", "2025-03-04", "1", "120.00", "N2", None),
    ("L5", "KT-30", None, "2025-03-05", "4", "2.25", "N1", None),
    ("L6", "KT-30", "U3", "2025/03/05", "4", "2.25", None, None),
    ("L7", "KT-40", "U3", "2025-03-05", "1", None, "N1", None),
    ("L8", "KT-10", "U3", "2025-02-30", "1", "4.50", "N1", None),
]
# Made-up stock count; the last row repeats the one before.
STOCK_ROWS = [
    ("KT-10", "Tea tin", "kitchen", "40", "12", "1.80", "2025-03-01", "Alder & Sons"),
    ("KT-20", "Copper kettle", "KITCHEN", "5", "5", "78.00", "03/01/2025", None),
    ("KT-30", "Paper filter", "Kitchen", "0", "60", "0.90", "Mar 1 2025", "Birch"),
    ("KT-40", "Ladle", "kitchen", "14", "10", "3.10", "2025-03-01", "Birch"),
    ("KT-40", "Ladle", "kitchen", "14", "10", "3.10", "2025-03-01", "Birch"),
]
# Made-up customers; names, addresses and numbers belong to nobody.
CUSTOMER_ROWS = [
    ("U1", "ada finch", "ada@post.example", "555-0101", "Oslo", "2024-11-02", "Gold"),
    ("U2", "BO LIND", "bo@", "555-0102", "Bergen", "2024-12-24", "Silver"),
    ("U3", "Cy Marsh", None, "555-0103", "Oslo", "2025-01-09", "Bronze"),
    ("U4", "dee ray", "dee@post.example", None, "Moss", "2025-02-14", "Gold"),
]


def _landed(spark, feed, rows):
    full = [r + (f"{feed.text_marker}.csv", T) for r in rows]
    return land(spark.createDataFrame(full, feed.schema), feed, T)


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "no-ansi"])
def silver(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield {
        "sales": cleaning.clean_sales(_landed(spark, SALES, SALES_ROWS)).cache(),
        "inventory": cleaning.clean_inventory(_landed(spark, STOCK, STOCK_ROWS)).cache(),
        "customers": cleaning.clean_customers(_landed(spark, SHOPPERS, CUSTOMER_ROWS)).cache(),
    }
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_silver_tables(silver):
    sales = silver["sales"].collect()
    assert sorted(r["sale_id"] for r in sales) == ["L1", "L2", "L3", "L5", "L6", "L7", "L8"]
    assert sorted(r["sale_id"] for r in sales if not r["is_valid_record"]) == ["L5", "L7", "L8"]
    inv = {r["product_id"]: r for r in silver["inventory"].collect()}
    assert sorted(inv) == ["KT-10", "KT-20", "KT-30", "KT-40"]
    assert sorted(p for p, r in inv.items() if r["is_low_stock"]) == ["KT-20", "KT-30"]
    assert (inv["KT-20"]["supplier"], inv["KT-20"]["category"]) == ("Unknown", "Kitchen")
    cust = {r["customer_id"]: r for r in silver["customers"].collect()}
    assert sorted(c for c, r in cust.items() if not r["has_full_contact"]) == ["U2", "U3", "U4"]
    assert cust["U2"]["customer_name"] == "Bo Lind"


def test_daily_revenue(silver):
    got = {r["sale_date"].day: (r["total_revenue"], r["total_transactions"])
           for r in reports.daily_revenue(silver["sales"]).collect()}
    assert got == {3: (13.50, 1), 4: (129.00, 2), 5: (9.00, 1)}


def test_executive_kpis(silver):
    k = reports.executive_kpis(silver["sales"]).collect()[0]
    # 151.50 over four sales is 37.875, which rounds away from zero.
    assert (k["total_revenue"], k["total_transactions"], k["avg_order_value"], k["total_units_sold"]) == (
        151.50, 4, 37.88, 10)
    assert (k["unique_customers"], k["unique_products_sold"]) == (3, 3)
    assert (k["period_start"], k["period_end"]) == (dt.date(2025, 3, 3), dt.date(2025, 3, 5))


def test_customer_summary(silver):
    rows = {r["customer_id"]: r for r in reports.customer_summary(silver["customers"], silver["sales"]).collect()}
    assert {c: (r["total_orders"], r["total_spend"], r["avg_order_value"]) for c, r in rows.items()} == {
        "U1": (2, 133.50, 66.75), "U2": (1, 9.00, 9.00), "U3": (1, 9.00, 9.00), "U4": (None, None, None)}


def test_product_performance(silver):
    rows = reports.product_performance(silver["sales"], silver["inventory"]).collect()
    assert {r["product_id"]: (r["total_units_sold"], r["total_revenue"], r["avg_selling_price"], r["gross_margin_pct"])
            for r in rows} == {
        "KT-10": (5, 22.50, 4.50, 60.0), "KT-20": (1, 120.00, 120.00, 35.0), "KT-30": (4, 9.00, 2.25, 60.0)}


def test_inventory_health(silver):
    rows = reports.inventory_health(silver["inventory"], silver["sales"]).collect()
    assert {r["product_id"]: (r["units_sold_period"], r["inventory_turnover_ratio"], r["reorder_urgency"])
            for r in rows} == {
        "KT-10": (5, 0.13, "OK"), "KT-20": (1, 0.2, "REORDER NOW"), "KT-30": (4, 4.0, "OUT OF STOCK"),
        "KT-40": (0, 0.0, "WATCH")}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_odd_prices_give_exact_revenue(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [("A", "P", "U", "2025-01-01", "1", "999999999999999", None, None),
                ("B", "P", "U", "2025-01-02", "1000000", "0.0000004", None, None)]
        sales = cleaning.clean_sales(_landed(spark, SALES, rows))
        assert {r["sale_id"]: r["line_revenue"] for r in sales.collect()} == {"A": 999999999999999.0, "B": 0.4}
        assert {r["sale_date"].day: r["total_revenue"] for r in reports.daily_revenue(sales).collect()} == {
            1: 999999999999999.0, 2: 0.4}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_a_line_end_after_a_date_is_not_part_of_a_date(spark):
    rows = [("A", "P", "U", text, "1", "1", None, None) for text in ("2024-01-05\n", "01/07/2024\n")]
    assert [r["sale_date"] for r in cleaning.clean_sales(_landed(spark, SALES, rows)).collect()] == [None]
