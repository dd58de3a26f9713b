"""Operators that streams apply to each micro-batch of a vendor feed.

What earlier batches left is an input like the new rows: the jobs read it
from their own stored output.  So a batch costs one sort of its rows by key,
however many keys there are, and holds no key's rows in memory at once.
"""

from __future__ import annotations

import datetime as dt
import sys
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators import cleaning, merges
from feedmart.operators.reports import OK, OUT_OF_STOCK, REORDER_NOW, WATCH, reorder_urgency
from feedmart.sources.feeds import SALES, STOCK, land

# The function below that keeps lines runs in Python workers; shipping this module by
# value lets it run where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def land_stream(stream: DataFrame, feed) -> DataFrame:
    """Bronze layout of streamed rows; ``_ingested_at`` is the processing time of the batch."""
    return land(stream, feed).withColumn("_ingested_at", F.current_timestamp())


# ----------------------------------------------------------------------------- dedup within a window

# A time before all others, for lines without an arrival time: they count as arriving together, first.
_NO_TIME = -(2**62)
KEPT_COLUMNS = ("product_id", "customer_id", "sale_date", "quantity", "unit_price", "sale_id", "store_id",
                "_ingested_at", "_source_file", "received_at", "received_us")


def sale_lines(stream: DataFrame) -> DataFrame:
    """Converted lines of a sales stream, with their arrival time as a number."""
    received_us = F.coalesce(F.unix_micros("received_at"), F.lit(_NO_TIME)).alias("received_us")
    return cleaning.convert_sales(land_stream(stream, SALES)).select(*KEPT_COLUMNS[:-1], received_us)


def _keep_fn(window_us: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[int] = []  # arrival times of the current key's kept lines, ascending
        for batch in batches:
            chosen = []
            for starts_key, is_kept, at in zip(*(batch.column(c).to_pylist() for c in ("_starts_key", "_is_kept", "received_us"))):
                if starts_key:
                    kept = []
                place = bisect_left(kept, at)
                near = not is_kept and (
                    (place > 0 and at - kept[place - 1] <= window_us) or (place < len(kept) and kept[place] - at <= window_us)
                )
                if not near:
                    kept.insert(place, at)
                chosen.append(not near and not is_kept)
            yield batch.select(KEPT_COLUMNS).filter(pa.array(chosen, pa.bool_()))

    return keep


def dedup_within_window(lines: DataFrame, kept_before: DataFrame | None, window: dt.timedelta) -> DataFrame:
    """New sales lines, dropping a line when a kept line of its key arrived at most ``window`` away.

    ``kept_before`` holds the lines kept from earlier batches that arrived near the new ones.  Lines
    are taken in order of arrival.  Among lines of one key arriving together, only the smallest in
    sale_id, then store_id (NULLs first) can be kept.  Keys are the silver duplicate key.
    """
    rows = lines.withColumn("_is_kept", F.lit(False))
    if kept_before is not None:
        known = kept_before.select(*cleaning.SALE_KEY, "received_us", F.lit(True).alias("_is_kept"))
        rows = rows.unionByName(known, allowMissingColumns=True)
    order = Window.partitionBy(*cleaning.SALE_KEY).orderBy(F.desc("_is_kept"), "received_us", "sale_id", "store_id")
    # The window leaves each key's lines together and in order, so one pass over a partition sees them so.
    ordered = rows.withColumn("_starts_key", F.row_number().over(order) == 1)
    return ordered.mapInArrow(_keep_fn(int(window.total_seconds() * 1_000_000)), lines.select(*KEPT_COLUMNS).schema)


# ----------------------------------------------------------------------------- lateness


def high_marks(first_seen: list[tuple[int, dt.date]], before: dt.date | None) -> list[tuple[int, int, dt.date | None]]:
    """The largest sale date that arrived strictly earlier, for every time of arrival.

    ``first_seen`` tells when each sale date first arrived, ``before`` is the largest one until then.
    Returns spans of arrival times, both ends included, with the date that holds for each.
    """
    marks, since, largest = [], -(2**63), before
    for at, day in sorted(first_seen):
        if largest is None or day > largest:
            marks.append((since, at, largest))
            since, largest = at + 1, day
    return [*marks, (since, 2**63 - 1, largest)]


# ----------------------------------------------------------------------------- inventory urgency changes

# The rank of a product's rows, largest last: the stock merge's order, NULLs smallest.
_STOCK_RANK = ("age", "received_us", "stock_qty", "product_name", "supplier", "category", "reorder_level")


def urgency(stock, reorder) -> str:
    """The reorder urgency rule of the inventory health report, for one row."""
    if stock is not None and stock == 0:
        return OUT_OF_STOCK
    if stock is not None and reorder is not None and stock <= reorder:
        return REORDER_NOW
    if stock is not None and reorder is not None and 2 * stock <= 3 * reorder:
        return WATCH
    return OK


def stock_lines(stream: DataFrame) -> DataFrame:
    """Converted rows of a stock stream, with the columns that rank them in ``row``."""
    rows = merges.stock_upsert_rows(land_stream(stream, STOCK)).withColumn("received_us", F.unix_micros("received_at"))
    return rows.select("product_id", "received_at", F.struct(*_STOCK_RANK).alias("row"))


def stock_steps(rows: DataFrame, current: DataFrame | None) -> DataFrame:
    """The current row of each product after each of its arrivals, with its urgency and the one before.

    ``current`` holds the rows that were current before these arrivals; they come back as first
    steps, with ``is_new`` false.
    """
    # Rows arriving together make one step, so a product has one row per step.
    steps = rows.groupBy("product_id", "received_at").agg(F.max("row").alias("row")).withColumn("is_new", F.lit(True))
    if current is not None:
        steps = steps.unionByName(current.select("product_id", "received_at", "row", F.lit(False).alias("is_new")))
    order = Window.partitionBy("product_id").orderBy("is_new", "received_at")
    best = steps.withColumn("row", F.max("row").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    stock, reorder = F.col("row.stock_qty"), F.col("row.reorder_level")
    rated = best.withColumn("reorder_urgency", reorder_urgency(stock, reorder, cleaning.low_stock(stock, reorder)))
    return rated.withColumns({
        "previous_urgency": F.lag("reorder_urgency").over(order),
        "is_last": F.lead("is_new").over(order).isNull(),
    })


def urgency_changes(steps: DataFrame) -> DataFrame:
    """A row whenever a product's reorder urgency changes as its snapshots arrive."""
    changed = F.col("is_new") & ~F.col("reorder_urgency").eqNullSafe(F.col("previous_urgency"))
    return steps.where(changed).select(
        "product_id", F.col("received_at").alias("changed_at"), F.col("row.stock_qty").cast("int").alias("stock_qty"),
        F.col("row.reorder_level").cast("int").alias("reorder_level"), "reorder_urgency", "previous_urgency",
    )
