"""Refreshes kept as numbered versions of all eleven tables, for audit and for going back after a bad run.

A refresh writes to a lake folder of its own.  Once all its tables are there, one small file names the
folders of all eleven, which makes them the newest version at once.  A refresh that stops before that
changes nothing.  Going back adds a version that names an earlier one's folders, so no data is copied.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.plans.layers import ALL_TABLES, FEEDS, control_totals, refresh_feeds
from feedmart.plans.refreshing import arrived_by
from feedmart.sources import feeds
from feedmart.sources.store import LAKE_CONF, TableVersion, lake_root, read_numbered, session_with, store_version, stored_version, write_numbered


def _versions_root(spark: SparkSession) -> str:
    return f"{lake_root(spark)}/refreshes"


def _make_newest(spark: SparkSession, tables: dict[str, dict]) -> int:
    """Add a version of all tables, then let each table by itself follow it.

    A stop in between leaves some tables by themselves behind the newest version, until the next
    refresh or ``restore_version``.  Tables read by ``read_version`` always belong together.
    """
    number = write_numbered(spark, _versions_root(spark), tables)
    for layer, name in ALL_TABLES:
        store_version(spark, layer, name, TableVersion(**tables[f"{layer}/{name}"]))
    return number


def refresh_as_version(spark: SparkSession, landed: dict[str, DataFrame]) -> int:
    """Full refresh from landed feeds, by feed name, as a new version; returns its number."""
    own = session_with(spark, {LAKE_CONF: f"{_versions_root(spark)}/run-{uuid.uuid4().hex}"})
    refresh_feeds(own, landed)
    return _make_newest(spark, {f"{layer}/{name}": asdict(stored_version(own, layer, name)) for layer, name in ALL_TABLES})


def restore_version(spark: SparkSession, number: int) -> int:
    """Make an earlier version's tables the current ones again, as a new version; returns its number."""
    return _make_newest(spark, read_numbered(spark, _versions_root(spark), number))


def read_version(spark: SparkSession, layer: str, name: str, number: int | None = None) -> DataFrame:
    """A table as a version has it, by default the newest."""
    if (tables := read_numbered(spark, _versions_root(spark), number)) is None:
        raise FileNotFoundError("no refresh has been kept as a version")
    return TableVersion(**tables[f"{layer}/{name}"]).read(spark)


def versioned_refresh(
    spark: SparkSession, source_dir: str, cutoffs: tuple[dt.datetime, dt.datetime] = (
        dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)),
) -> DataFrame:
    """Refresh from the files arrived by each cut-off, then from all, then go back to the second; totals of the four versions."""
    raw = {feed.name: feeds.read_feed(spark, source_dir, feed) for feed in FEEDS}
    made = []
    for rows in (*(arrived_by(raw, cutoff) for cutoff in cutoffs), raw):
        made.append(refresh_as_version(spark, {feed.name: feeds.land(rows[feed.name], feed) for feed in FEEDS}))
    made.append(restore_version(spark, made[1]))
    totals = [
        control_totals(spark, lambda layer, name, number=number: read_version(spark, layer, name, number)).select(
            F.lit(place).alias("version"), "layer", "table_name", "rows", "revenue")
        for place, number in enumerate(made, 1)
    ]
    return reduce(DataFrame.unionByName, totals)
