"""Jobs of the three layers and the full refresh.

Every job takes the SparkSession and the folder holding the feed tables.
A job replaces its table whole and returns the table as read back from
storage, served in report order.  Row counts are taken with ``observe``
during the write itself, so no job scans its output a second time to count
it.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.metrics import round_money
from feedmart.operators import cleaning, quality, reports
from feedmart.sources import feeds, text_feed
from feedmart.sources.feeds import SALES, SHOPPERS, STOCK, Feed
from feedmart.sources.store import publish_table, read_stored, replace_table, sorting_session, stored_version

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
SILVER_TABLES = {"sales": SALES, "inventory": STOCK, "customers": SHOPPERS}
FEEDS = (SALES, STOCK, SHOPPERS)
GOLD_TABLES = ("daily_revenue", "product_performance", "inventory_health", "customer_summary", "executive_kpis")
ALL_TABLES = [
    *[(BRONZE, feed.bronze_table) for feed in FEEDS], *[(SILVER, name) for name in SILVER_TABLES], *[(GOLD, name) for name in GOLD_TABLES],
]


def _write_counted(df: DataFrame, spark: SparkSession, layer: str, name: str, **extra) -> tuple[DataFrame, dict]:
    """Replace a table and return it with counts observed while it was written."""
    obs = Observation(f"{layer}.{name}")
    measures = [F.count(F.lit(1)).alias("rows")] + [c.alias(k) for k, c in extra.items()]
    stored = replace_table(df.observe(obs, *measures), spark, layer, name)
    return stored, obs.get


def _in_parallel(tasks: list[Callable[[], object]]) -> list:
    """Run independent table writes as concurrent Spark jobs; results in task order.

    Tables of one layer do not depend on each other, so their jobs share the
    cluster instead of waiting for each other's last tasks.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def _served(df: DataFrame, name: str) -> DataFrame:
    order = reports.report_order(name)
    return df.orderBy(*order) if order else df


# ----------------------------------------------------------------------------- bronze


def store_landed(spark: SparkSession, feed: Feed, landed: DataFrame) -> tuple[DataFrame, dict]:
    """Replace a bronze table with landed rows, which are counted during the write."""
    stored, measured = _write_counted(landed, spark, BRONZE, feed.bronze_table)
    log.info("landed %s rows into bronze %s", measured["rows"], feed.bronze_table)
    return stored, measured


def land_feed(spark: SparkSession, source_dir: str, feed: Feed, load_time: dt.datetime | None = None):
    """Replace a bronze table with the feed as sent."""
    return store_landed(spark, feed, feeds.landed_feed(spark, source_dir, feed, load_time))


def land_sale_feed(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Bronze raw_sales: every sales line as sent, with load time and source file."""
    return land_feed(spark, source_dir, SALES, load_time)[0]


def land_stock_feed(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Bronze raw_inventory: every inventory snapshot row as sent."""
    return land_feed(spark, source_dir, STOCK, load_time)[0]


def land_shopper_feed(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Bronze raw_customers: every customer row as sent."""
    return land_feed(spark, source_dir, SHOPPERS, load_time)[0]


def landed_feeds(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The three feeds in bronze layout, by feed name."""
    return {feed.name: feeds.landed_feed(spark, source_dir, feed, load_time) for feed in FEEDS}


def run_bronze(spark: SparkSession, landed: dict[str, DataFrame]) -> list[tuple]:
    """Store the three landed feeds and their profile; rows per table."""
    counts, stored = [], {}
    results = _in_parallel([lambda f=f: store_landed(spark, f, landed[f.name]) for f in FEEDS])
    for feed, (table, measured) in zip(FEEDS, results):
        stored[feed.name] = table
        counts.append((feed.bronze_table, int(measured["rows"])))
    profile = quality.profile_feeds(stored[SALES.name], stored[STOCK.name], stored[SHOPPERS.name])
    replace_table(profile, spark, BRONZE, "feed_profile")
    return counts


def bronze_layer_run(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Landing step: the three bronze tables and their profile; one row per table written."""
    rows = run_bronze(spark, landed_feeds(spark, source_dir, load_time))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# ----------------------------------------------------------------------------- silver


def _clean(feed: Feed, landed: DataFrame) -> DataFrame:
    if feed is SALES:
        return cleaning.clean_sales(landed)
    if feed is STOCK:
        return cleaning.clean_inventory(landed)
    return cleaning.clean_customers(landed)


def write_silver(spark: SparkSession, name: str, landed: DataFrame) -> tuple[DataFrame, dict]:
    feed = SILVER_TABLES[name]
    cleaned = _clean(feed, landed)
    extra = {}
    if feed is SALES:
        extra["valid_rows"] = F.count_if(F.col("is_valid_record"))
    return _write_counted(cleaned, spark, SILVER, name, **extra)


def clean_sales(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Silver sales, replaced whole: typed, flagged, deduplicated, with line revenue."""
    return write_silver(spark, "sales", feeds.landed_feed(sorting_session(spark), source_dir, SALES, load_time))[0]


def clean_inventory(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Silver inventory, replaced whole: one current row per product."""
    return write_silver(spark, "inventory", feeds.landed_feed(spark, source_dir, STOCK, load_time))[0]


def clean_customers(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Silver customers, replaced whole: one cleaned row per delivered row."""
    return write_silver(spark, "customers", feeds.landed_feed(spark, source_dir, SHOPPERS, load_time))[0]


def run_silver(spark: SparkSession, landed: dict[str, DataFrame]) -> list[tuple]:
    """Build the three silver tables from landed feeds; rows and valid rows per table."""
    counts = []
    names = list(SILVER_TABLES)
    results = _in_parallel(
        [lambda n=n: write_silver(spark, n, landed[SILVER_TABLES[n].name]) for n in names]
    )
    for name, (_, measured) in zip(names, results):
        valid = measured.get("valid_rows")
        counts.append((name, int(measured["rows"]), None if valid is None else int(valid)))
    return counts


def silver_layer_run(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Cleaning step: the three silver tables; one row per table with rows and valid rows."""
    landed = landed_feeds(sorting_session(spark), source_dir, load_time)
    rows = run_silver(spark, landed)
    return spark.createDataFrame(rows, "table_name string, rows bigint, valid_rows bigint")


# ----------------------------------------------------------------------------- gold


def gold_report(name: str, sales: DataFrame, inventory: DataFrame, customers: DataFrame) -> DataFrame:
    if name == "daily_revenue":
        return reports.daily_revenue(sales)
    if name == "product_performance":
        return reports.product_performance(sales, inventory)
    if name == "inventory_health":
        return reports.inventory_health(inventory, sales)
    if name == "customer_summary":
        return reports.customer_summary(customers, sales)
    if name == "executive_kpis":
        return reports.executive_kpis(sales)
    raise KeyError(name)


def write_gold(spark: SparkSession, name: str, sales: DataFrame, inventory: DataFrame | None = None,
               customers: DataFrame | None = None) -> tuple[DataFrame, dict]:
    stored, measured = _write_counted(gold_report(name, sales, inventory, customers), spark, GOLD, name)
    return _served(stored, name), measured


def silver_frames(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None,
                  needed: tuple[str, ...] = ("sales", "inventory", "customers")) -> dict[str, DataFrame]:
    """Silver tables computed from the feeds, without storing them."""
    out = {}
    for name in needed:
        feed = SILVER_TABLES[name]
        out[name] = _clean(feed, feeds.landed_feed(spark, source_dir, feed, load_time))
    return out


def _gold_job(name: str, needed: tuple[str, ...]):
    def job(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
        s = silver_frames(spark, source_dir, load_time, needed)
        return write_gold(spark, name, s["sales"], s.get("inventory"), s.get("customers"))[0]

    job.__name__ = name
    return job


daily_revenue = _gold_job("daily_revenue", ("sales",))
daily_revenue.__doc__ = "Gold daily_revenue: revenue, transactions, units and mean sale value per day."
product_performance = _gold_job("product_performance", ("sales", "inventory"))
product_performance.__doc__ = "Gold product_performance: units, revenue, mean price and margin per sold product."
inventory_health = _gold_job("inventory_health", ("sales", "inventory"))
inventory_health.__doc__ = "Gold inventory_health: stock, units sold, turnover and urgency per product."
customer_summary = _gold_job("customer_summary", ("sales", "customers"))
customer_summary.__doc__ = "Gold customer_summary: each customer row with orders, spend and purchase span."
executive_kpis = _gold_job("executive_kpis", ("sales",))
executive_kpis.__doc__ = "Gold executive_kpis: the one-row headline figures."


def run_gold(spark: SparkSession, silver: dict[str, DataFrame]) -> list[tuple]:
    results = _in_parallel(
        [
            lambda n=n: write_gold(spark, n, silver["sales"], silver["inventory"], silver["customers"])
            for n in GOLD_TABLES
        ]
    )
    return [(name, int(measured["rows"])) for name, (_, measured) in zip(GOLD_TABLES, results)]


def stored_silver(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: read_stored(spark, SILVER, name) for name in SILVER_TABLES}


def gold_layer_run(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Reporting step: rebuild silver from the feeds, then the five gold tables from stored silver."""
    landed = landed_feeds(sorting_session(spark), source_dir, load_time)
    run_silver(spark, landed)
    rows = run_gold(spark, stored_silver(spark))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def refresh_feeds(spark: SparkSession, landed: dict[str, DataFrame]) -> DataFrame:
    """Replace all eleven tables from landed feeds: bronze, then silver from it, then gold from silver."""
    rows = [("bronze", t, n) for t, n in run_bronze(spark, landed)]
    finely = sorting_session(spark)  # sales lines are sorted to find copies before any are moved
    stored = {f.name: stored_version(spark, BRONZE, f.bronze_table).read(finely) for f in FEEDS}
    rows += [("silver", t, n) for t, n, _ in run_silver(spark, stored)]
    rows += [("gold", t, n) for t, n in run_gold(spark, stored_silver(spark))]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def refresh_all(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Full refresh: bronze, then silver from stored bronze, then gold from stored silver.

    Every table is replaced whole and depends only on the feeds and the load
    time, so a run that stopped anywhere is repaired by running it again.
    """
    return refresh_feeds(spark, landed_feeds(spark, source_dir, load_time))


def refresh_from_files(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Full refresh from a folder of vendor CSV files, with control totals of every table written.

    The path of each file below the folder holds sales, inventory or customers.  Malformed lines
    stay visible in the bronze tables' ``_corrupt_record``.
    """
    refresh_feeds(spark, {feed.name: text_feed.read_feed_files(spark, source_dir, feed, load_time) for feed in FEEDS})
    return control_totals(spark)


REVENUE_COLUMNS = {
    "daily_revenue": "total_revenue", "product_performance": "total_revenue", "customer_summary": "total_spend", "executive_kpis": "total_revenue",
}


def control_totals(spark: SparkSession, read: Callable[[str, str], DataFrame] | None = None) -> DataFrame:
    """Rows, malformed lines and revenue of each of the eleven tables, by default as stored now.

    ``read`` gives a table by layer and name.
    """
    totals = []
    for layer, name in ALL_TABLES:
        table = read(layer, name) if read else read_stored(spark, layer, name)
        malformed = revenue = F.lit(None)
        if layer == BRONZE:
            malformed = F.count("_corrupt_record") if "_corrupt_record" in table.columns else F.lit(0)
        if name == "sales":
            revenue = round_money(F.sum(F.when(F.col("is_valid_record"), reports.revenue_exact())))
        elif name in REVENUE_COLUMNS:
            revenue = F.sum(F.col(REVENUE_COLUMNS[name]).cast("decimal(38,2)")).cast("double")
        totals.append(table.agg(F.count("*").alias("rows"), malformed.cast("long").alias("malformed"), revenue.cast("double").alias("revenue")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows", "malformed", "revenue"
        ))
    return reduce(DataFrame.unionByName, totals)


def publish_named_tables(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None,
                         prefix: str = "feedmart") -> DataFrame:
    """Refresh all tables, name them in one database per layer, and return their data dictionary.

    The databases are ``<prefix>_bronze``, ``<prefix>_silver`` and ``<prefix>_gold``.  A name points at
    the stored table, so publishing copies no data and dropping a name keeps the files.  Later
    refreshes move the names to the tables they write.
    """
    written = [(row["layer"], row["table_name"]) for row in refresh_all(spark, source_dir, load_time).collect()]
    entries = []
    for layer, table in written:
        publish_table(spark, layer, table, f"{prefix}_{layer}.{table}")
        entries.append(quality.data_dictionary(spark.table(f"`{prefix}_{layer}`.`{table}`"), layer, table))
    return reduce(DataFrame.unionByName, entries)
