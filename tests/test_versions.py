"""Refreshes kept as versions: each stays as it was, and an earlier one can be restored."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedmart.plans import layers, versions
from feedmart.sources import feeds, store

from conftest import data_dir, spark_rows


def contents(spark, number=None):
    return {table: Counter(spark_rows(versions.read_version(spark, *table, number))) for table in layers.ALL_TABLES}


def test_versions_are_kept_and_restored(spark):
    found = {(r.version, r.table_name): (r.rows, r.revenue) for r in versions.versioned_refresh(spark, data_dir("odd")).collect()}
    assert len(found) == 44
    newest = store.version_numbers(spark, f"{store.lake_root(spark)}/refreshes/_versions")[-1]
    second, third, fourth = (contents(spark, newest - back) for back in (2, 1, 0))
    assert fourth == second != third and contents(spark) == fourth
    assert all(Counter(spark_rows(store.read_stored(spark, *table))) == fourth[table] for table in layers.ALL_TABLES)

    layers.refresh_all(spark, data_dir("odd"))
    for table in layers.ALL_TABLES:  # the third version is a refresh from all files
        now = store.read_stored(spark, *table).drop("_ingested_at")
        assert Counter(spark_rows(now)) == Counter(spark_rows(versions.read_version(spark, *table, newest - 1).drop("_ingested_at")))
        assert found[3, table[1]][0] == now.count() >= found[2, table[1]][0] >= found[1, table[1]][0]
    revenue = {found[3, name][1] for name in ("sales", "daily_revenue", "executive_kpis")}
    assert max(revenue) - min(revenue) < 0.01 * found[3, "daily_revenue"][0]

    landed = {feed.name: feeds.landed_feed(spark, data_dir("odd"), feed) for feed in layers.FEEDS}
    broken = landed["shopper_feed"].withColumn("city", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        versions.refresh_as_version(spark, landed | {"shopper_feed": broken})
    assert contents(spark) == fourth
