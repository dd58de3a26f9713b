"""The three vendor feeds: declared layouts, reading and landing.

A feed is read with a declared all-text schema, never an inferred one:
inference costs an extra pass over the data and loses text such as leading
zeros.  Landing (the bronze step) keeps every row and every vendor value as
sent and adds the load time and the file the row came in.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    """One vendor feed: its table name, vendor columns and bronze table name."""

    name: str
    columns: tuple[str, ...]
    bronze_table: str
    text_marker: str

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(c, T.StringType()) for c in self.columns]
        fields += [T.StructField("source_file", T.StringType()), T.StructField("received_at", T.TimestampType())]
        return T.StructType(fields)

    @property
    def header(self) -> str:
        return ",".join(self.columns)


# Vendor column names, spelled as the vendors send them.
SALES = Feed(
    "sale_feed",
    ("sale_id", "Product_ID", "customer_id", "Sale_Date", "quantity", "unit_price", "store_id", "notes"),
    "raw_sales",
    "sales",
)
STOCK = Feed(
    "stock_feed",
    ("Product_ID", "product_name", "Category", "stock_qty", "reorder_level", "unit_cost", "last_updated", "supplier"),
    "raw_inventory",
    "inventory",
)
SHOPPERS = Feed(
    "shopper_feed",
    ("customer_id", "Full_Name", "email", "phone", "city", "signup_date", "loyalty_tier"),
    "raw_customers",
    "customers",
)
FEEDS = (SALES, STOCK, SHOPPERS)

# Load time used when a run is given none: a fixed instant keeps reruns identical.
DEFAULT_LOAD_TIME = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


# Identity of a physical line: the file it was stored in and its position there.
LINE_ID = ("_line_file", "_line_no")


def read_feed(spark: SparkSession, source_dir: str, feed: Feed, line_ids: bool = False) -> DataFrame:
    """Read a feed with its declared all-text schema.

    With ``line_ids`` every row also carries ``_line_file`` and ``_line_no``,
    taken from the Parquet scan's own metadata, so even two identical rows
    stay distinguishable.
    """
    df = spark.read.schema(feed.schema).parquet(table_path(source_dir, feed.name))
    return with_line_ids(df) if line_ids else df


def with_line_ids(df: DataFrame) -> DataFrame:
    """Add the physical line identity of a file-backed DataFrame."""
    return df.withColumns(
        {"_line_file": F.col("_metadata.file_path"), "_line_no": F.col("_metadata.row_index")}
    )


def load_time_col(load_time: dt.datetime | None) -> Column:
    """The load time as a timestamp literal."""
    return F.lit(load_time or DEFAULT_LOAD_TIME).cast("timestamp")


def land(raw: DataFrame, feed: Feed, load_time: dt.datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze layout of a feed: vendor columns as sent, received_at, _ingested_at, _source_file.

    Line identities, when present, and the ``keep`` columns follow at the end.
    """
    ids = [F.col(c) for c in (*LINE_ID, *keep) if c in raw.columns]
    return raw.select(
        *[F.col(f"`{c}`") for c in feed.columns],
        F.col("received_at"),
        load_time_col(load_time).alias("_ingested_at"),
        F.col("source_file").alias("_source_file"),
        *ids,
    )


def landed_feed(
    spark: SparkSession, source_dir: str, feed: Feed, load_time: dt.datetime | None = None, line_ids: bool = False
) -> DataFrame:
    return land(read_feed(spark, source_dir, feed, line_ids), feed, load_time)
