"""Joins of feed tables with lists of their files, which must not make Spark move the tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedmart.plans import incremental, refreshing
from feedmart.sources import feeds, store
from feedmart.sources.feeds import SALES

CUTOFF = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)


@pytest.fixture
def many_lines(spark, tmp_path):
    """A sales feed of ten files with 2,000 made-up lines each, larger than Spark may broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "60000")
    number = F.col("id") % 10
    values = {c: F.sha2(F.concat(F.lit(c), F.col("id").cast("string")), 256) for c in SALES.columns}
    values |= {
        "source_file": F.concat(F.lit("made-up-"), number.cast("string")),
        "received_at": F.timestamp_seconds(F.lit(1_709_251_200) + number * 86_400),
    }
    lines = spark.range(20_000).select(*[values[f.name].alias(f.name) for f in SALES.schema])
    lines.write.parquet(str(tmp_path / "sale_feed.parquet"))
    yield feeds.read_feed(spark, str(tmp_path), SALES)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_landed_rows_are_read_without_moving_them(spark, many_lines):
    incremental.land_new_files(spark, many_lines, "made_up_sales", CUTOFF, received_until=CUTOFF, fresh=True)
    incremental.land_new_files(spark, many_lines, "made_up_sales", CUTOFF + dt.timedelta(days=1))
    landed = incremental.landed_sales_table(spark, "made_up_sales")
    assert "SortMergeJoin" not in plan(landed)
    assert landed.count() == 20_000


def test_only_rows_of_changed_files_are_compared(spark):
    rows = "_row binary, _source_file string, _side int"
    same = [(b"1", "a", -1), (b"1", "a", 1), (b"2", None, -1), (b"2", None, 1)]
    changed = [(b"3", "b", -1), (b"4", "b", 1), (b"5", "c", 1)]
    found = refreshing._of_changed_files(spark.createDataFrame(same + changed, rows))
    assert sorted((bytes(r[0]), r[1], r[2]) for r in found.collect()) == changed


def test_changes_are_counted_with_repeated_rows(spark, tmp_path, monkeypatch):
    # Made-up versions of one table: a row loses one of two copies, and a NULL and a text change places.
    old = [("f", "x", None), ("f", "y", "1"), ("f", "y", "1"), (None, "z", "2")]
    new = [("f", None, "x"), ("f", "y", "1"), (None, "z", "2")]
    for name, rows in (("old", old), ("new", new)):
        data = spark.createDataFrame(rows, "_source_file string, a string, b string").withColumn("_ingested_at", F.current_timestamp())
        data.write.parquet(str(tmp_path / name))
    versions = {name: store.TableVersion({"all": str(tmp_path / name)}) for name in ("old", "new")}
    monkeypatch.setattr(refreshing, "ALL_TABLES", [("bronze", "made_up")])
    monkeypatch.setattr(refreshing, "stored_version", lambda *_: versions["new"])
    digests = []
    monkeypatch.setattr(refreshing, "_row_digests", lambda rows, f=refreshing._row_digests: digests.append(f(rows)) or digests[-1])
    found = refreshing.changes_since(spark, {("bronze", "made_up"): versions["old"]}).collect()
    assert [tuple(r) for r in found] == [("bronze", "made_up", 3, 1, 2)]
    assert all(d.columns == ["_row", "_source_file"] for d in digests) and digests


def test_rows_arrived_by_a_cutoff_are_chosen_without_moving_them(spark, many_lines):
    early = refreshing.arrived_by({"sale_feed": many_lines}, CUTOFF)["sale_feed"]
    assert "SortMergeJoin" not in plan(early)
    assert early.count() == 12_000
