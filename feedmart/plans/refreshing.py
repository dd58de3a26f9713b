"""Refreshes that restate only what newly arrived or withdrawn vendor files touch.

Both start from tables that a full refresh has stored.  Silver sales are kept in one part per sales
month, and copies of a sale share its date, so only the months that the files' lines fall into are read
and written again.  Reports are restated for the days, products and customers that those lines name;
their other rows are taken over as they are.

Bronze tables are what tells which files have landed, so they change last.  A run that stops before
that is repaired by running it again: every other step gives the same rows when it is repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.columns import utc_date
from feedmart.functions.text import normalize_key
from feedmart.operators import cleaning, reports
from feedmart.plans.layers import ALL_TABLES, BRONZE, FEEDS, GOLD, SILVER, _in_parallel, refresh_feeds
from feedmart.sources import feeds
from feedmart.sources.feeds import DEFAULT_LOAD_TIME, SALES, SHOPPERS, STOCK, Feed
from feedmart.sources.store import TableVersion, read_stored, replace_table, store_version, stored_list, stored_version, write_part, write_parts

SURVIVOR_COLUMNS = (*cleaning.SALE_KEY, *cleaning.SALE_SURVIVOR_ORDER)
# Withdrawn rows are kept under these names in the bronze layer.
WITHDRAWN = {feed.name: f"withdrawn_{feed.bronze_table.removeprefix('raw_')}" for feed in FEEDS}


def sales_month() -> Column:
    """The part of the silver sales table that a line belongs to."""
    return F.coalesce(F.date_format("sale_date", "yyyy-MM"), F.lit("undated"))


def split_sales_by_month(spark: SparkSession) -> TableVersion:
    """Store the silver sales in one part per sales month, if they are not yet."""
    version = stored_version(spark, SILVER, "sales")
    if set(version.parts) == {"all"}:
        version = TableVersion(write_parts(version.read(spark), spark, SILVER, "sales", sales_month()), version.schema)
        store_version(spark, SILVER, "sales", version)
    return version


def _matching(rows: DataFrame, touched: DataFrame, how: str) -> DataFrame:
    """Rows whose key is (``left_semi``) or is not (``left_anti``) among the touched ones; NULL is a key like others."""
    key = touched.columns[0]
    touched = touched.select(F.col(key).alias("_touched")).distinct()
    return rows.join(touched, F.col(key).eqNullSafe(F.col("_touched")), how)


def _restate(spark: SparkSession, layer: str, name: str, restated: DataFrame, touched: DataFrame) -> None:
    """Replace the rows of a table whose key was touched."""
    untouched = _matching(read_stored(spark, layer, name), touched, "left_anti")
    replace_table(untouched.unionByName(restated), spark, layer, name)


def restate_tables(spark: SparkSession, changed: dict[str, DataFrame], lines_of: Callable[[set[str]], DataFrame],
                   stock_rows: DataFrame, customers: TableVersion) -> None:
    """Bring silver and gold up to date with changed bronze rows, given by feed name.

    ``lines_of`` gives the converted lines from which the sales of some months are chosen, and
    ``stock_rows`` the converted rows from which the stock of touched products is.
    """
    lines = cleaning.convert_sales(changed[SALES.name])
    months = {row[0] for row in lines.select(sales_month()).distinct().collect()}  # bounded by the calendar
    sales = split_sales_by_month(spark)
    kept = {part: folder for part, folder in sales.parts.items() if part not in months}
    if months:
        chosen = cleaning.sale_survivors(lines_of(months)).select(*cleaning.SALE_KEY, "kept.*")
        restated = cleaning.with_sale_flags(chosen).select(*cleaning.SALES_COLUMNS)
        kept |= write_parts(restated, spark, SILVER, "sales", sales_month())
    store_version(spark, SILVER, "sales", TableVersion(kept, sales.schema))

    stocked = changed[STOCK.name].select(normalize_key("Product_ID").alias("product_id"))
    current = cleaning.current_stock(_matching(stock_rows, stocked, "left_semi"))
    _restate(spark, SILVER, "inventory", current, stocked)
    store_version(spark, SILVER, "customers", customers)

    silver = {name: read_stored(spark, SILVER, name) for name in ("sales", "inventory", "customers")}
    days = lines.select("sale_date")
    of_days = _matching(stored_version(spark, SILVER, "sales").read(spark, months), days, "left_semi")
    products = lines.select("product_id").union(stocked)
    buyers = lines.select("customer_id").union(changed[SHOPPERS.name].select("customer_id"))
    of_products = {name: _matching(silver[name], products, "left_semi") for name in ("sales", "inventory")}
    of_buyers = {name: _matching(silver[name], buyers, "left_semi") for name in ("sales", "customers")}
    _in_parallel([
        lambda: _restate(spark, GOLD, "daily_revenue", reports.daily_revenue(of_days), days),
        lambda: _restate(spark, GOLD, "product_performance", reports.product_performance(of_products["sales"], of_products["inventory"]), products),
        lambda: _restate(spark, GOLD, "inventory_health", reports.inventory_health(of_products["inventory"], of_products["sales"]), products),
        lambda: _restate(spark, GOLD, "customer_summary", reports.customer_summary(of_buyers["customers"], of_buyers["sales"]), buyers),
        lambda: replace_table(reports.executive_kpis(silver["sales"]), spark, GOLD, "executive_kpis"),
    ])


def refresh_new_files(spark: SparkSession, incoming: dict[str, DataFrame], load_time: dt.datetime | None = None) -> bool:
    """Land the files that bronze lacks and restate what they touch; returns whether there were any.

    ``incoming`` holds the feeds by name, with files already landed or without.
    """
    part, bronze, added = f"files-{uuid.uuid4().hex}", {}, {}
    for feed in FEEDS:
        bronze[feed.name] = stored_version(spark, BRONZE, feed.bronze_table)
        landed = feeds.land(incoming[feed.name], feed, load_time)
        known = stored_list(bronze[feed.name].read(spark).select("_source_file").distinct(), "landed-files")
        fresh = landed.join(known, "_source_file", "left_anti").select(*landed.columns)
        added[feed.name] = TableVersion({part: write_part(fresh, spark, BRONZE, feed.bronze_table)}, fresh.schema.json())
    rows = {name: version.read(spark) for name, version in added.items()}
    touched = [feed for feed in FEEDS if not rows[feed.name].isEmpty()]
    if not touched:
        return False

    def lines_of(months: set[str]) -> DataFrame:
        old = stored_version(spark, SILVER, "sales").read(spark, months)
        return old.select(*SURVIVOR_COLUMNS).unionByName(cleaning.convert_sales(rows[SALES.name]).select(*SURVIVOR_COLUMNS))

    current = read_stored(spark, SILVER, "inventory").drop("is_low_stock")
    stock_rows = current.unionByName(cleaning.convert_stock(rows[STOCK.name]).select(*current.columns))
    customers = stored_version(spark, SILVER, "customers")
    # Parts that a stopped run added have no part of raw_customers beside them.
    parts = {name: folder for name, folder in customers.parts.items() if name == "all" or name in bronze[SHOPPERS.name].parts}
    if SHOPPERS in touched:
        parts[part] = write_part(cleaning.clean_customers(rows[SHOPPERS.name]), spark, SILVER, "customers")
    restate_tables(spark, rows, lines_of, stock_rows, TableVersion(parts, customers.schema))
    for feed in touched:
        version = bronze[feed.name]
        store_version(spark, BRONZE, feed.bronze_table, TableVersion(version.parts | added[feed.name].parts, version.schema))
    return True


def withdraw_files(spark: SparkSession, files: DataFrame) -> bool:
    """Take the files named in column ``source_file`` out of all tables, as if they had never arrived.

    Their raw rows are kept in the bronze tables ``withdrawn_sales``, ``withdrawn_inventory`` and
    ``withdrawn_customers``.  Returns whether any of the files had landed.
    """
    named = stored_list(files.select(F.col("source_file").alias("_source_file")).distinct(), "withdrawn-files")
    gone, left = {}, {}
    for feed in FEEDS:
        bronze = read_stored(spark, BRONZE, feed.bronze_table)
        rows = bronze.join(named, "_source_file", "left_semi").select(*bronze.columns)
        gone[feed.name] = TableVersion({"": write_part(rows, spark, BRONZE, WITHDRAWN[feed.name])}, rows.schema.json())
        left[feed.name] = bronze.join(named, "_source_file", "left_anti").select(*bronze.columns)
    rows = {name: version.read(spark) for name, version in gone.items()}
    touched = [feed for feed in FEEDS if not rows[feed.name].isEmpty()]
    if not touched:
        return False
    lines = cleaning.convert_sales(left[SALES.name])
    customers = stored_version(spark, SILVER, "customers")
    if SHOPPERS in touched:
        customers = TableVersion({"all": write_part(cleaning.clean_customers(left[SHOPPERS.name]), spark, SILVER, "customers")}, customers.schema)
    restate_tables(spark, rows, lambda months: lines.where(sales_month().isin(sorted(months))), cleaning.convert_stock(left[STOCK.name]), customers)
    for feed in touched:
        _keep_withdrawn(spark, feed, gone[feed.name])
        replace_table(left[feed.name], spark, BRONZE, feed.bronze_table)
    return True


def _keep_withdrawn(spark: SparkSession, feed: Feed, gone: TableVersion) -> None:
    """Add withdrawn rows to those kept before.  The part is named by its files, so a rerun does not add them twice."""
    part = gone.read(spark).select("_source_file").distinct().agg(F.sum(F.xxhash64("_source_file").cast("decimal(38,0)"))).first()[0]
    before = stored_version(spark, BRONZE, WITHDRAWN[feed.name])
    parts = (before.parts if before else {}) | {str(part): gone.parts[""]}
    store_version(spark, BRONZE, WITHDRAWN[feed.name], TableVersion(parts, gone.schema))


# ----------------------------------------------------------------------------- what a run changed


def current_versions(spark: SparkSession) -> dict[tuple[str, str], TableVersion]:
    return {table: stored_version(spark, *table) for table in ALL_TABLES}


def _row_digests(rows: DataFrame) -> DataFrame:
    """A digest of every row, over its values by column name, in 16 bytes; the file that the row came in stays beside it."""
    digest = F.unhex(F.md5(F.to_json(F.struct(*sorted(rows.columns))))).alias("_row")
    return rows.select(digest, *[c for c in ("_source_file",) if c in rows.columns])


def _of_changed_files(sides: DataFrame) -> DataFrame:
    """The rows, old (``_side`` -1) and new (1), of vendor files whose rows are not the same on both sides.

    Files are told apart by the sums of their rows' hashes, so unchanged rows are not moved.
    """
    moved = F.sum(F.xxhash64("_row").cast("decimal(38,0)") * F.col("_side"))
    sums = sides.groupBy("_source_file").agg(F.sum("_side").alias("_more"), moved.alias("_moved"))
    changed = sums.where((F.col("_more") != 0) | (F.col("_moved") != 0)).select("_source_file")
    return _matching(sides, stored_list(changed, "changed-files"), "left_semi")


def changes_since(spark: SparkSession, before: dict[tuple[str, str], TableVersion]) -> DataFrame:
    """Rows of each table now, and how many were added and removed since earlier versions.

    All columns but the load time are compared; repeated rows count as often as they occur.  Parts
    that both versions share are not read.  Rows are compared by digest, which is all that is moved of them.
    """

    def compared(table: tuple[str, str]) -> tuple:
        old, new = before[table], stored_version(spark, *table)
        shared = set(old.parts.values()) & set(new.parts.values())
        sides = [
            _row_digests(version.read(spark, {part for part, folder in version.parts.items() if folder not in shared}).drop("_ingested_at"))
            .withColumn("_side", F.lit(side))
            for version, side in ((old, -1), (new, 1))
        ]
        rows = sides[0].union(sides[1])
        if "_source_file" in rows.columns:
            rows = _of_changed_files(rows)
        balance = rows.groupBy("_row").agg(F.sum("_side").alias("_balance"))
        added, removed = balance.agg(
            F.coalesce(F.sum(F.greatest("_balance", F.lit(0))), F.lit(0)), F.coalesce(F.sum(F.greatest(-F.col("_balance"), F.lit(0))), F.lit(0))
        ).first()
        return (*table, new.read(spark).count(), added, removed)

    rows = _in_parallel([lambda table=table: compared(table) for table in ALL_TABLES])
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint, added bigint, removed bigint")


def _file_arrivals(rows: DataFrame) -> DataFrame:
    """When each file of a feed arrived: at the latest time that its rows carry."""
    return rows.groupBy("source_file").agg(F.max("received_at").alias("arrived_at"))


def arrived_by(raw: dict[str, DataFrame], cutoff: dt.datetime) -> dict[str, DataFrame]:
    """The rows of files that arrived by a point in time, of feeds given by name."""
    arrived = {
        name: stored_list(_file_arrivals(rows).where(F.col("arrived_at") <= F.lit(cutoff)).select("source_file"), "arrived-files")
        for name, rows in raw.items()
    }
    return {name: rows.join(arrived[name], "source_file", "left_semi").select(*rows.columns) for name, rows in raw.items()}


def refresh_incremental(spark: SparkSession, source_dir: str, cutoff: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc),
                        first_load: dt.datetime = DEFAULT_LOAD_TIME,
                        second_load: dt.datetime = DEFAULT_LOAD_TIME + dt.timedelta(days=1)) -> DataFrame:
    """Refresh all tables from files arrived by the cut-off, then from the later ones only; what that changed."""
    raw = {feed.name: feeds.read_feed(spark, source_dir, feed) for feed in FEEDS}
    early = arrived_by(raw, cutoff)
    refresh_feeds(spark, {feed.name: feeds.land(early[feed.name], feed, first_load) for feed in FEEDS})
    split_sales_by_month(spark)
    before = current_versions(spark)
    refresh_new_files(spark, raw, second_load)
    return changes_since(spark, before)


def rollback_deliveries(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2025, 6, 1), last: dt.date = dt.date(2025, 6, 30),
                        load_time: dt.datetime | None = None) -> DataFrame:
    """Refresh all tables, then withdraw the files that arrived from ``first`` to ``last`` (UTC); what that changed."""
    raw = {feed.name: feeds.read_feed(spark, source_dir, feed) for feed in FEEDS}
    refresh_feeds(spark, {feed.name: feeds.land(raw[feed.name], feed, load_time) for feed in FEEDS})
    split_sales_by_month(spark)
    before = current_versions(spark)
    arrivals = [_file_arrivals(rows).where(utc_date("arrived_at").between(F.lit(first), F.lit(last))) for rows in raw.values()]
    withdraw_files(spark, arrivals[0].union(arrivals[1]).union(arrivals[2]))
    return changes_since(spark, before)
