"""Merges kept across runs, a refresh from CSV files, and tables published by name."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feedmart.plans import layers, merging
from feedmart.sources.feeds import SALES, SHOPPERS

from conftest import data_dir, spark_rows

MONDAY = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def _deliver(spark, folder, feed, rows, file, day):
    """Add one made-up delivery file to the feed's table."""
    received = MONDAY + dt.timedelta(days=day)
    spark.createDataFrame([(*row, file, received) for row in rows], feed.schema).write.mode("append").parquet(
        f"{folder}/{feed.name}.parquet"
    )


def _sale(sale_id, quantity):
    return (sale_id, "KT-1", "U1", "2025-03-01", quantity, "2.00", "N1", None)


def test_sale_versions_merge_new_files_once_and_survive_a_stop(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)

    def table():
        return {r.sale_id: (r.quantity, r.versions) for r in merging.latest_sale_versions(spark, folder).collect()}

    _deliver(spark, folder, SALES, [_sale("L1", "1"), _sale("L2", "5")], "a-sales.csv", 0)
    assert table() == {"L1": ("1", 1), "L2": ("5", 1)}
    _deliver(spark, folder, SALES, [_sale("L1", "3")], "b-sales.csv", 1)

    write = DataFrameWriter.parquet

    def stop_at_ledger(self, path, *args, **kwargs):
        if path.endswith("/ledger"):
            raise OSError("stopped")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as stopped:
        stopped.setattr(DataFrameWriter, "parquet", stop_at_ledger)
        with pytest.raises(OSError, match="stopped"):
            merging.latest_sale_versions(spark, folder)
    assert table() == {"L1": ("3", 2), "L2": ("5", 1)}
    _deliver(spark, folder, SALES, [_sale("L1", "3")], "b-sales.csv", 1)  # the same file sent again
    assert table() == {"L1": ("3", 2), "L2": ("5", 1)}


def test_history_takes_in_late_deliveries(spark, tmp_path):
    folder = str(tmp_path)

    def cities():
        rows = merging.customer_history(spark, folder).orderBy("version_no").collect()
        return [(r.city, r.is_current) for r in rows]

    def details(city):
        return [("U1", "Ada Finch", "ada@post.example", "555-0101", city, "2024-11-02", "Gold")]

    _deliver(spark, folder, SHOPPERS, details("Oslo"), "a-customers.csv", 0)
    _deliver(spark, folder, SHOPPERS, details("Oslo"), "c-customers.csv", 2)
    assert cities() == [("Oslo", True)]
    _deliver(spark, folder, SHOPPERS, details("Moss"), "b-customers.csv", 1)
    assert cities() == [("Oslo", False), ("Moss", False), ("Oslo", True)]


def test_tables_are_published_by_name(spark):
    first = Counter(spark_rows(layers.publish_named_tables(spark, data_dir("odd"))))
    again = layers.publish_named_tables(spark, data_dir("odd"))
    assert Counter(spark_rows(again)) == first
    tables = again.groupBy("layer", "table_name").agg(F.max("rows").alias("rows")).collect()
    assert len(tables) == 11
    for row in tables:
        assert spark.table(f"feedmart_{row.layer}.{row.table_name}").count() == row.rows
