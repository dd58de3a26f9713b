"""How tables are stored, and how much of one a task reads before it sorts."""

from __future__ import annotations

import os

from feedmart.sources import store


def test_tasks_that_sort_read_little_of_a_table(spark, tmp_path):
    # 80 MB of made-up text that does not compress, in row groups of 8 MB
    rows = spark.range(0, 1_250_000, 1, 1).selectExpr("md5(cast(id as string)) || md5(cast(-id as string)) as text")
    rows.write.option("compression", "none").option("parquet.block.size", 8 * 2**20).parquet(str(tmp_path / "text"))
    other = spark.newSession()
    other.conf.set(store.SPLIT_CONF, "128m")
    other.conf.set("spark.sql.files.minPartitionNum", "1")
    other.conf.set(store.LAKE_CONF, "elsewhere")
    fine = store.sorting_session(other)
    assert other.read.parquet(str(tmp_path / "text")).rdd.getNumPartitions() == 1
    assert fine.read.parquet(str(tmp_path / "text")).rdd.getNumPartitions() >= 3
    assert (store.lake_root(fine), other.conf.get(store.SPLIT_CONF)) == ("elsewhere", "128m")
    other.conf.set(store.SPLIT_CONF, "1m")
    assert int(store.sorting_session(other).conf.get(store.SPLIT_CONF)) == 2**20


def test_stored_tables_are_compressed_well(spark):
    folder = store.write_part(spark.range(10), spark, "bronze", "numbers")
    assert all(name.endswith(".zstd.parquet") for name in os.listdir(folder) if name.startswith("part-"))
