"""Jobs that keep current-state and history tables from feed deliveries.

Each job keeps, for every source folder, the merged state and a ledger of the
delivery files applied to it.  A run reads only the rows of files that the
ledger lacks, merges them into the stored state and writes both to the next
version folder, the ledger last.  A version counts once its ledger is
complete, so a run that stops part way changes nothing, and a run without new
files writes nothing.  Older versions stay until their owner removes them.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators import merges
from feedmart.sources import feeds
from feedmart.sources.feeds import SALES, SHOPPERS, STOCK
from feedmart.sources.store import path_exists, replace_table, table_location, version_numbers

SILVER = "silver"


def apply_deliveries(spark: SparkSession, merge: merges.KeyedMerge | merges.CustomerDeliveries, deliveries: DataFrame,
                     name: str, source_dir: str) -> DataFrame:
    """Merge the files not applied before into the stored state of ``source_dir``; returns the state."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    root = table_location(spark, SILVER, f"{name}_state/{source}")
    numbers = version_numbers(spark, root)
    complete = [n for n in numbers if path_exists(spark, f"{root}/{n}/ledger/_SUCCESS")]
    state = ledger = None
    if complete:
        state, ledger = (spark.read.parquet(f"{root}/{complete[-1]}/{part}") for part in ("state", "ledger"))
        if deliveries.select("source_file").join(ledger, "source_file", "left_anti").isEmpty():
            return state
    new_state, new_ledger = merge.merge(state, ledger, deliveries)
    version = f"{root}/{numbers[-1] + 1 if numbers else 1}"
    new_state.write.parquet(f"{version}/state")
    new_ledger.write.parquet(f"{version}/ledger")
    return spark.read.parquet(f"{version}/state")


def latest_sale_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per sale_id holding its latest delivered version and the number of versions received."""
    rows = merges.sale_version_rows(feeds.read_feed(spark, source_dir, SALES))
    return merges.latest_sale_versions_table(apply_deliveries(spark, merges.SALE_VERSIONS, rows, "sale_versions", source_dir))


def upsert_customers(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Current customer table keyed by customer_id, latest delivery winning."""
    rows = merges.customer_upsert_rows(feeds.landed_feed(spark, source_dir, SHOPPERS, load_time))
    return merges.current_customers_table(apply_deliveries(spark, merges.CUSTOMER_UPSERT, rows, "customer_upserts", source_dir))


def upsert_inventory(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Current-stock table keyed by product, newest snapshot winning."""
    rows = merges.stock_upsert_rows(feeds.landed_feed(spark, source_dir, STOCK, load_time))
    return merges.current_stock_table(apply_deliveries(spark, merges.STOCK_UPSERT, rows, "stock_upserts", source_dir))


def customer_history(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Every version of each customer's details with its validity span, stored as a history table."""
    rows = merges.customer_upsert_rows(feeds.landed_feed(spark, source_dir, SHOPPERS, load_time))
    state = apply_deliveries(spark, merges.CustomerDeliveries(), rows, "customer_deliveries", source_dir)
    return replace_table(merges.customer_history(state), spark, SILVER, "customer_history")


def stock_history(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Stock per product and snapshot date with the change since the previous snapshot."""
    return merges.stock_history(feeds.landed_feed(spark, source_dir, STOCK, load_time))
