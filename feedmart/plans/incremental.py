"""Incremental jobs: land only new files, restate only the days new lines touch.

``incremental_landing`` keeps a ledger of landed files.  A run writes its
rows into its own sub-folder (named after its load time) and only then
records its files.  Only sub-folders of recorded runs belong to the table, so
what a stopped run left is never read, and the next run lands its files,
whatever its load time.

``incremental_daily_revenue`` keeps the deduplicated sales as a table
partitioned by sale date.  New lines can only change survivors of their own
day (the sale date is part of the duplicate key), so a run reads the touched
day partitions only, re-picks the survivors there and restates those days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.operators import cleaning, reports
from feedmart.sources import feeds
from feedmart.sources.feeds import DEFAULT_LOAD_TIME, SALES
from feedmart.sources.store import read_stored, replace_table, stored_list, table_location

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
# Default split of the incremental demonstrations: rows received up to this instant form run 1.
DEFAULT_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SECOND_LOAD_TIME = DEFAULT_LOAD_TIME + dt.timedelta(days=1)

LANDED_SALES_COLUMNS = (*SALES.columns, "received_at", "_ingested_at", "_source_file")


def _run_id(load_time: dt.datetime) -> str:
    return load_time.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def _ledger_schema() -> T.StructType:
    return T.StructType([T.StructField("source_file", T.StringType()), T.StructField("_run", T.StringType())])


def _read_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def land_new_files(spark: SparkSession, raw: DataFrame, table: str, load_time: dt.datetime,
                   received_until: dt.datetime | None = None, fresh: bool = False) -> int:
    """Land every file of ``raw`` not yet in the ledger (and received by ``received_until``).

    Returns the number of files landed.  ``fresh`` starts a new table and ledger.
    """
    root = table_location(spark, BRONZE, table)
    ledger_root = table_location(spark, BRONZE, f"{table}_ledger")
    run = _run_id(load_time)
    files = raw.groupBy("source_file").agg(F.max("received_at").alias("file_received"))
    if received_until is not None:
        files = files.where(F.col("file_received") <= F.lit(received_until))
    if not fresh:
        ledger = _read_partitioned(spark, ledger_root, _ledger_schema())
        files = files.join(ledger.where(F.col("_run") != run).select("source_file"), "source_file", "left_anti")
    files = stored_list(files.select("source_file"), "new-files")
    batch = raw.join(files, "source_file", "left_semi")
    landed = feeds.land(batch, SALES, load_time)
    mode = "overwrite"
    if fresh:
        landed.withColumn("_run", F.lit(run)).write.mode(mode).partitionBy("_run").parquet(root)
        files.withColumn("_run", F.lit(run)).write.mode(mode).partitionBy("_run").parquet(ledger_root)
    else:
        landed.write.mode(mode).parquet(f"{root}/_run={run}")
        files.write.mode(mode).parquet(f"{ledger_root}/_run={run}")
    return spark.read.parquet(f"{ledger_root}/_run={run}").count()


def landed_sales_table(spark: SparkSession, table: str) -> DataFrame:
    """Rows of all runs that the ledger holds."""
    root = table_location(spark, BRONZE, table)
    recorded = _read_partitioned(spark, table_location(spark, BRONZE, f"{table}_ledger"), _ledger_schema()).select("_run").distinct()
    recorded = stored_list(recorded, "landed-runs")
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in SALES.columns]
        + [
            T.StructField("received_at", T.TimestampType()),
            T.StructField("_ingested_at", T.TimestampType()),
            T.StructField("_source_file", T.StringType()),
            T.StructField("_run", T.StringType()),
        ]
    )
    return _read_partitioned(spark, root, schema).join(recorded, "_run", "left_semi").select(*LANDED_SALES_COLUMNS)


def incremental_landing(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                        first_load: dt.datetime = DEFAULT_LOAD_TIME,
                        second_load: dt.datetime = SECOND_LOAD_TIME) -> DataFrame:
    """Land files received by the cut-off in run 1, the rest in run 2; each file exactly once."""
    raw = feeds.read_feed(spark, source_dir, SALES)
    table = "raw_sales_incremental"
    land_new_files(spark, raw, table, first_load, received_until=cutoff, fresh=True)
    land_new_files(spark, raw, table, second_load)
    return landed_sales_table(spark, table)


# ----------------------------------------------------------------------------- daily revenue

SURVIVOR_COLUMNS = (*cleaning.SALE_KEY, *cleaning.SALE_SURVIVOR_ORDER)


def _survivor_rows(lines: DataFrame) -> DataFrame:
    return cleaning.sale_survivors(lines).select(*cleaning.SALE_KEY, "kept.*")


def _daily_from(survivors: DataFrame) -> DataFrame:
    return reports.daily_revenue(cleaning.with_sale_flags(survivors))


def build_daily_state(spark: SparkSession, lines: DataFrame, state: str, daily: str) -> None:
    """Run 1: deduplicated sales by day and the daily table, both replaced."""
    survivors = _survivor_rows(lines)
    replace_table(survivors, spark, SILVER, state, partition_by=["sale_date"])
    stored = spark.read.schema(survivors.schema).parquet(table_location(spark, SILVER, state))
    replace_table(_daily_from(stored), spark, GOLD, daily)


def update_daily_state(spark: SparkSession, new_lines: DataFrame, state: str, daily: str) -> list:
    """Run 2: re-pick survivors of the days new lines touch and restate those days only."""
    # The new delivery is read twice below (touched days, then the merge); keep it once.
    new_lines = new_lines.select(*SURVIVOR_COLUMNS).persist()
    try:
        return _update_daily_state(spark, new_lines, state, daily)
    finally:
        new_lines.unpersist()


def _update_daily_state(spark: SparkSession, new_lines: DataFrame, state: str, daily: str) -> list:
    # Touched days are bounded by the calendar, so they are collected to prune partitions statically.
    touched = [r["sale_date"] for r in new_lines.select("sale_date").distinct().collect()]
    if not touched:
        return []
    state_path = table_location(spark, SILVER, state)
    old = spark.read.schema(_survivor_rows(new_lines).schema).parquet(state_path)
    days = [d for d in touched if d is not None]
    in_touched = F.col("sale_date").isin(days) if days else F.lit(False)
    if None in touched:
        in_touched = in_touched | F.col("sale_date").isNull()
    old_touched = old.where(in_touched).select(*SURVIVOR_COLUMNS)
    merged = _survivor_rows(old_touched.unionByName(new_lines.select(*SURVIVOR_COLUMNS))).checkpoint(eager=True)
    merged.hint("rebalance", "sale_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("sale_date").parquet(state_path)
    kept_days = read_stored(spark, GOLD, daily).where(~F.coalesce(in_touched, F.lit(False)))
    restated = _daily_from(merged)
    replace_table(kept_days.unionByName(restated), spark, GOLD, daily)
    return touched


def incremental_daily_revenue(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                              load_time: dt.datetime | None = None) -> DataFrame:
    """Daily revenue built from rows received by the cut-off, then updated with the rest."""
    lines = cleaning.convert_sales(feeds.landed_feed(spark, source_dir, SALES, load_time))
    first = lines.where(F.col("received_at") <= F.lit(cutoff))
    later = lines.where(~(F.col("received_at") <= F.lit(cutoff)) | F.col("received_at").isNull())
    state, daily = "sales_by_day_state", "daily_revenue_incremental"
    build_daily_state(spark, first, state, daily)
    update_daily_state(spark, later, state, daily)
    return spark.read.parquet(table_location(spark, GOLD, daily)).select(*reports.DAILY_COLUMNS).orderBy("sale_date")
