"""Refreshes from new files, withdrawals and CSV files, against full refreshes of the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedmart.operators import cleaning, reports
from feedmart.plans import layers, refreshing
from feedmart.sources import feeds, store, text_feed
from feedmart.sources.feeds import SALES, SHOPPERS, STOCK

from conftest import data_dir, spark_rows


def tables(spark):
    """All rows of the eleven tables, without load times."""
    return {table: Counter(spark_rows(store.read_stored(spark, *table).drop("_ingested_at"))) for table in layers.ALL_TABLES}


def expected_changes(before, after):
    return {(*t, sum(after[t].values()), sum((after[t] - before[t]).values()), sum((before[t] - after[t]).values())) for t in layers.ALL_TABLES}


def stored_after(spark, raw):
    layers.refresh_feeds(spark, {feed.name: feeds.land(raw[feed.name], feed) for feed in layers.FEEDS})
    return tables(spark)


def of_files(spark, keep):
    """The feeds of the odd tables, with the files whose latest arrival passes a test."""
    raw = {feed.name: feeds.read_feed(spark, data_dir("odd"), feed) for feed in layers.FEEDS}
    arrived = {name: rows.groupBy("source_file").agg(F.max("received_at").alias("at")).where(keep) for name, rows in raw.items()}
    return {name: rows.join(arrived[name], "source_file", "left_semi") for name, rows in raw.items()}


def test_new_files_give_the_tables_of_a_full_refresh(spark, monkeypatch):
    cutoff = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    before = stored_after(spark, of_files(spark, F.col("at") <= F.lit(cutoff)))
    raw = of_files(spark, F.lit(True))
    full = stored_after(spark, raw)
    found = refreshing.refresh_incremental(spark, data_dir("odd"), cutoff)
    assert tables(spark) == full
    assert set(map(tuple, found.collect())) == expected_changes(before, full)
    versions = refreshing.current_versions(spark)
    assert not refreshing.refresh_new_files(spark, raw)
    assert refreshing.current_versions(spark) == versions


def test_withdrawn_files_leave_no_trace_even_after_a_stop(spark, monkeypatch):
    outside = (F.col("at") < "2025-06-01") | (F.col("at") >= "2025-07-01")
    without = stored_after(spark, of_files(spark, outside))
    withdrawn = of_files(spark, ~outside)
    full = stored_after(spark, of_files(spark, F.lit(True)))
    with monkeypatch.context() as stopped, pytest.raises(OSError, match="stopped"):
        def stop(*_):
            raise OSError("stopped")

        stopped.setattr(refreshing, "_keep_withdrawn", stop)
        refreshing.withdraw_files(spark, withdrawn[SALES.name].select("source_file"))
    found = refreshing.rollback_deliveries(spark, data_dir("odd"))
    assert tables(spark) == without
    assert set(map(tuple, found.collect())) == expected_changes(full, without)
    kept = store.read_stored(spark, "bronze", "withdrawn_sales")
    assert kept.count() == withdrawn[SALES.name].count() > 0
    assert not refreshing.withdraw_files(spark, withdrawn[SALES.name].select("source_file"))


def test_names_stay_current_and_a_stopped_write_changes_nothing(spark):
    def store_number(n):
        return store.replace_table(spark.range(n), spark, "scratch", "numbers")

    store_number(3)
    store.publish_table(spark, "scratch", "numbers", "feedmart_test.numbers")
    store_number(5)
    assert spark.table("feedmart_test.numbers").count() == 5
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.replace_table(broken, spark, "scratch", "numbers")
    assert spark.table("feedmart_test.numbers").count() == store.read_stored(spark, "scratch", "numbers").count() == 5
    parts = store.write_parts(spark.range(7), spark, "scratch", "numbers", F.col("id") % 2)
    version = store.stored_version(spark, "scratch", "numbers")
    store.store_version(spark, "scratch", "numbers", store.TableVersion(parts, version.schema))
    assert spark.table("feedmart_test.numbers").count() == 7
    assert store.stored_version(spark, "scratch", "numbers", 1).read(spark).count() == 3


# Made-up vendor files: a malformed line in each feed, and a byte-order mark and carriage returns in one.
FILES = {
    "north/sales_1.csv": "sale_id,Product ID,customer_id,Sale_Date,quantity,unit_price,store_id,notes\n"
                         'L1,kt-1,U1,2025-03-01,2,4.50,N1,"a ""b"", c"\n\nL2,KT-1,U1,03/02/2025,1,4.50,N1,\nL3,KT-1\n',
    "inventory.csv": "﻿Product ID,product_name,Category,stock_qty,reorder_level,unit_cost,last_updated,supplier\r\n"
                     "KT-1,Tea tin,kitchen,10,2,1.50,2025-02-28,Birch\r\nKT-2,Cup,kitchen,10,2,1.50,2025-02-28,Birch,more\r\n",
    "customers.csv": "customer_id,Full_Name,email,phone,city,signup_date,loyalty_tier\n"
                     'U1,ada finch,ada@post.example,555-0101,Oslo,2024-11-02,Gold\nU2,"bo,,,,,\n',
}


def test_refresh_from_files_reports_control_totals(spark, tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    totals = {r.table_name: tuple(r)[2:] for r in layers.refresh_from_files(spark, str(tmp_path)).collect()}
    assert totals == {
        "raw_sales": (3, 1, None), "raw_inventory": (2, 1, None), "raw_customers": (2, 1, None), "sales": (3, None, 13.5),
        "inventory": (2, None, None), "customers": (2, None, None), "daily_revenue": (2, None, 13.5), "product_performance": (1, None, 13.5),
        "inventory_health": (2, None, None), "customer_summary": (2, None, 13.5), "executive_kpis": (1, None, 13.5),
    }
    first = store.read_stored(spark, "bronze", "raw_sales").where("sale_id = 'L1'").first()
    assert (first["notes"], first["_source_file"]) == ('a "b", c', "north/sales_1.csv")
    row = text_feed.read_feed_files(spark, str(tmp_path), STOCK).where("Product_ID = 'KT-2'").first()
    assert row["_corrupt_record"].endswith("Birch,more") and row["supplier"] == "Birch" and row["received_at"] is not None
    assert text_feed.read_feed_files(spark, str(tmp_path), SHOPPERS).where("customer_id = 'U2'").first()["Full_Name"] == "bo,,,,,"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_no_price_loses_its_revenue_or_stops_a_report(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    prices = [("200000000000000000", "1", 2e17), ("0.00000000001", "1000000000", 0.01), ("50000000000000000", "1000000", 5e22), ("0.1", "3", 0.3)]
    rows = [(f"L{i}", "P", "C", f"2025-03-0{i + 1}", n, price, "S", None, "f", None) for i, (price, n, _) in enumerate(prices)]
    sales = cleaning.clean_sales(feeds.land(spark.createDataFrame(rows, SALES.schema), SALES))
    daily = reports.daily_revenue(sales).orderBy("sale_date").collect()
    assert [r["line_revenue"] for r in sales.orderBy("sale_id").collect()] == [p[2] for p in prices]
    assert [(r["total_revenue"], r["avg_order_value"]) for r in daily] == [(p[2], p[2]) for p in prices]
    assert reports.executive_kpis(sales).first()["total_transactions"] == 4
    spark.conf.set("spark.sql.ansi.enabled", before)
