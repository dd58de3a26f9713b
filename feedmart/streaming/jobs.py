"""Streaming jobs: continuous landing, cleaning, daily totals, stock alerts and customer upserts.

Every job reads an arrival folder as a stream, keeps its progress in a
checkpoint under the shared checkpoint folder and writes to an
exactly-once sink (the file sink, or ``foreachBatch`` writes keyed by
batch id, so a replayed batch rewrites its own output instead of adding to
it).  A job returns its result table as stored.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions.columns import utc_date
from feedmart.functions.metrics import mean_money, round_money
from feedmart.operators import cleaning, merges, reports
from feedmart.plans.layers import _in_parallel
from feedmart.sources.feeds import SALES, SHOPPERS, STOCK
from feedmart.sources.store import path_exists
from feedmart.streaming import operators
from feedmart.streaming.sources import feed_stream, run_to_end, stream_paths

DEFAULT_WINDOW = dt.timedelta(days=3)
DEFAULT_LATE_DAYS = 7
_KEPT_SCHEMA = (
    "sale_id string, product_id string, customer_id string, quantity int, unit_price double, store_id string, "
    "_ingested_at timestamp, _source_file string, sale_date date, has_null_customer boolean, has_null_price boolean, "
    "is_valid_record boolean, line_revenue double"
)


def _file_sink(df: DataFrame, out: str, checkpoint: str):
    def make():
        return df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode(
            "append"
        )

    return make


def land_sales_stream(spark: SparkSession, arrivals_dir: str, restarts: int = 0, root: str | None = None
                      ) -> DataFrame:
    """Land arriving sales lines into the bronze sales table, exactly once across restarts."""
    out, cp = stream_paths(spark, "raw_sales", root)
    landed = operators.land_stream(feed_stream(spark, arrivals_dir, SALES), SALES)
    run_to_end(spark, _file_sink(landed, out, cp), restarts)
    return spark.read.schema(landed.schema).parquet(out)


def _store_kept(lines: DataFrame, root: str, batch_id: int, window: dt.timedelta) -> DataFrame:
    """Store a batch's sales lines without those that repeat a kept line; returns the kept ones as stored.

    The stored lines are also what later batches compare theirs with, so no other state is needed.
    """
    spark = lines.sparkSession
    known = None
    if path_exists(spark, root):
        first, last = lines.agg(F.min("received_us"), F.max("received_us")).first()
        if first is None:
            first = last = 0
        reach = int(window.total_seconds() * 1_000_000)
        stored = spark.read.schema(T.StructType([*lines.schema.fields, T.StructField("batch", T.LongType())])).parquet(root)
        known = stored.where((F.col("batch") < batch_id) & F.col("received_us").between(first - reach, last + reach))
    kept = cleaning.with_sale_flags(operators.dedup_within_window(lines, known, window))
    kept.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")
    return spark.read.schema(kept.schema).parquet(f"{root}/batch={batch_id}")


def clean_sales_stream(spark: SparkSession, arrivals_dir: str, window: dt.timedelta = DEFAULT_WINDOW,
                       restarts: int = 0, root: str | None = None) -> DataFrame:
    """Append cleaned sales lines to the silver table, dropping duplicates that arrive within ``window``.

    No line is dropped for being late, and kept lines are never forgotten.
    """
    out, cp = stream_paths(spark, "kept_sales", root)

    lines = operators.sale_lines(feed_stream(spark, arrivals_dir, SALES))

    def keep(batch: DataFrame, batch_id: int) -> None:
        _store_kept(batch, out, batch_id, window)

    def make():
        return lines.writeStream.foreachBatch(keep).option("checkpointLocation", cp)

    run_to_end(spark, make, restarts)
    return spark.read.schema(_KEPT_SCHEMA).parquet(out).drop("batch")


# ----------------------------------------------------------------------------- daily totals with late-row routing

# Sales of open days are summed by store and customer, which keeps customers countable.
_OPEN_KEYS = ("sale_date", "store_id", "customer_id")
_OPEN_SCHEMA = "sale_date date, store_id string, customer_id string, rev decimal(38,10), rev_n bigint, transactions bigint, units bigint"
_META_SCHEMA = pa.schema({"max_sale_date": pa.date32()})
_MARKS_SCHEMA = pa.schema({"since": pa.int64(), "until": pa.int64(), "max_before": pa.date32()})
_STORE_SCHEMA = "store_id string, sale_date date, revenue double, transactions bigint, units bigint, customers bigint"
_LATE_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("_source_file", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("watermark_date", T.DateType()),
    ]
)


def _local_table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """A small table of rows held by the driver."""
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema))


def _as_sums(lines: DataFrame) -> DataFrame:
    """Sales lines in the layout of the open days' sums."""
    revenue = reports.revenue_exact()
    return lines.select(
        *_OPEN_KEYS, revenue.cast("decimal(38,10)").alias("rev"), revenue.isNotNull().cast("long").alias("rev_n"),
        F.col("sale_id").isNotNull().cast("long").alias("transactions"), F.col("quantity").cast("long").alias("units"),
    )


def _summed(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys).agg(
        F.sum("rev").cast("decimal(38,10)").alias("rev"), *[F.sum(c).alias(c) for c in ("rev_n", "transactions", "units")]
    )


def _finalize(sales: DataFrame) -> DataFrame:
    """Daily totals from the sums of whole days."""
    return _summed(sales, "sale_date").select(
        "sale_date",
        round_money("rev").alias("total_revenue"),
        F.col("transactions").alias("total_transactions"),
        F.col("units").alias("total_units_sold"),
        mean_money("rev", "rev_n").alias("avg_order_value"),
    ).select(*reports.DAILY_COLUMNS)


def _finalize_stores(sales: DataFrame) -> DataFrame:
    """Totals of each store and day from the sums of whole days."""
    return sales.groupBy("store_id", "sale_date").agg(
        round_money(F.sum("rev")).alias("revenue"),
        F.sum("transactions").alias("transactions"),
        F.sum("units").alias("units"),
        F.count_distinct("customer_id").alias("customers"),
    )


class DayCloser:
    """``foreachBatch`` step: route late rows to quarantine and close days behind the watermark.

    A row is late when its sale date is more than ``late_days`` before the
    largest sale date among valid rows that arrived strictly earlier.  Sale
    dates after their row's own arrival are misread and never raise that
    date.  It is the only global state; within a batch it rises when a larger
    sale date first arrives.  Open days hold partial sums, and a day is closed
    (written once) when the watermark passes it.
    """

    def __init__(self, root: str, late_days: int, window: dt.timedelta = DEFAULT_WINDOW):
        self.root = root
        self.late_days = late_days
        self.window = window

    def _path(self, part: str, batch_id: int) -> str:
        return f"{self.root}/{part}/batch={batch_id}"

    def last_committed(self, spark: SparkSession, before: int):
        """The newest batch below ``before`` whose outputs were all written (its meta row exists)."""
        meta_root = f"{self.root}/meta"
        if not path_exists(spark, meta_root):
            return None
        meta = spark.read.schema("max_sale_date date, batch bigint").parquet(meta_root)
        row = meta.where(F.col("batch") < before).orderBy(F.col("batch").desc()).limit(1).collect()
        return row[0] if row else None

    def __call__(self, valid: DataFrame, batch_id: int) -> None:
        self._close(_store_kept(valid, f"{self.root}/kept", batch_id, self.window), batch_id)

    def _write(self, batch_id: int, **parts: DataFrame) -> None:
        """Write outputs of a batch that do not depend on each other, side by side."""
        _in_parallel([
            lambda part=part, rows=rows: rows.write.mode("overwrite").parquet(self._path(part, batch_id)) for part, rows in parts.items()
        ])

    def _split(self, sales: DataFrame, newest: dt.date | None) -> tuple[DataFrame, DataFrame]:
        """Sales of days that the watermark has passed, given the largest sale date so far, and the others.

        The date comes as a table, because with a new constant in each batch Spark compiles the query anew.
        """
        dated = sales.crossJoin(F.broadcast(_local_table(sales.sparkSession, [(newest,)], _META_SCHEMA)))
        passed = F.coalesce(F.col("sale_date") < F.date_sub("max_sale_date", self.late_days), F.lit(False))
        return dated.where(passed).drop("max_sale_date"), dated.where(~passed).drop("max_sale_date")

    def _open_sums(self, spark: SparkSession, batch) -> DataFrame:
        """Sums of the days that were open after a batch."""
        return self._split(spark.read.schema(_OPEN_SCHEMA).parquet(self._path("sums", batch["batch"])), batch["max_sale_date"])[1]

    def _close(self, valid: DataFrame, batch_id: int) -> None:
        spark = valid.sparkSession
        plausible = F.when(F.col("sale_date") <= utc_date("received_at"), F.col("sale_date"))
        first_seen, prev = _in_parallel([
            valid.groupBy(plausible.alias("day")).agg(F.min("received_us").alias("at")).collect,  # bounded by the calendar
            lambda: self.last_committed(spark, batch_id),
        ])
        if not first_seen:
            return
        marks = operators.high_marks([(row["at"], row["day"]) for row in first_seen if row["day"]], prev and prev["max_sale_date"])
        running = marks[-1][2]
        tagged = valid.join(F.broadcast(_local_table(spark, marks, _MARKS_SCHEMA)), F.col("received_us").between(F.col("since"), F.col("until")))
        mark = F.date_sub("max_before", self.late_days)
        late = F.coalesce(F.col("sale_date") < mark, F.lit(False))
        quarantined = tagged.where(late).select("sale_id", "_source_file", "sale_date", "received_at", mark.alias("watermark_date"))
        counted = _as_sums(tagged.where(~late))
        if prev is not None:
            counted = self._open_sums(spark, prev).unionByName(counted)
        # Every day goes either to the closed totals or to the open sums, so no write waits for another.
        passed, still_open = self._split(counted, running)
        self._write(
            batch_id, quarantine=quarantined, sums=_summed(still_open, *_OPEN_KEYS), closed=_finalize(passed), closed_stores=_finalize_stores(passed),
        )
        self._write(batch_id, meta=_local_table(spark, [(running,)], _META_SCHEMA))

    def _totals(self, spark: SparkSession, part: str, schema: str, finalize) -> DataFrame:
        """Closed days, plus the days still open after the last batch (all closed at end of input)."""
        last = self.last_committed(spark, 2**62)
        if last is None:
            return spark.createDataFrame([], schema)
        closed = spark.read.schema(f"{schema}, batch bigint").parquet(f"{self.root}/{part}")
        still_open = finalize(self._open_sums(spark, last))
        return closed.where(F.col("batch") <= last["batch"]).drop("batch").unionByName(still_open)

    def daily(self, spark: SparkSession) -> DataFrame:
        return self._totals(spark, "closed", ", ".join(_daily_fields()), _finalize)

    def stores(self, spark: SparkSession) -> DataFrame:
        return self._totals(spark, "closed_stores", _STORE_SCHEMA, _finalize_stores)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        last = self.last_committed(spark, 2**62)
        if last is None:
            return spark.createDataFrame([], _LATE_SCHEMA)
        schema = T.StructType(_LATE_SCHEMA.fields + [T.StructField("batch", T.LongType())])
        rows = spark.read.schema(schema).parquet(f"{self.root}/quarantine")
        return rows.where(F.col("batch") <= last["batch"]).drop("batch")


def _daily_fields() -> list[str]:
    return [
        "sale_date date",
        "total_revenue double",
        "total_transactions bigint",
        "total_units_sold bigint",
        "avg_order_value double",
    ]


def sales_daily_stream(spark: SparkSession, arrivals_dir: str, window: dt.timedelta = DEFAULT_WINDOW,
                       late_days: int = DEFAULT_LATE_DAYS, restarts: int = 0, root: str | None = None) -> DayCloser:
    """Run the cleaned-sales stream into daily totals and the late-row quarantine."""
    out, cp = stream_paths(spark, "kept_sales_daily", root)
    closer = DayCloser(out, late_days, window)
    # Validity depends on the duplicate key alone, so copies of valid lines are valid too.
    valid = operators.sale_lines(feed_stream(spark, arrivals_dir, SALES)).where(cleaning.is_valid_sale())

    def make():
        return valid.writeStream.foreachBatch(closer).option("checkpointLocation", cp)

    run_to_end(spark, make, restarts)
    return closer


def stream_daily_revenue(spark: SparkSession, arrivals_dir: str, late_days: int = DEFAULT_LATE_DAYS,
                         root: str | None = None) -> DataFrame:
    """Daily revenue maintained from arriving sales, each day closed after the lateness allowance."""
    return sales_daily_stream(spark, arrivals_dir, late_days=late_days, root=root).daily(spark)


def stream_store_daily_revenue(spark: SparkSession, arrivals_dir: str, late_days: int = DEFAULT_LATE_DAYS,
                               root: str | None = None) -> DataFrame:
    """Revenue per store and day maintained from arriving sales, by the lateness rule of the daily totals."""
    return sales_daily_stream(spark, arrivals_dir, late_days=late_days, root=root).stores(spark)


def stream_late_quarantine(spark: SparkSession, arrivals_dir: str, late_days: int = DEFAULT_LATE_DAYS,
                           root: str | None = None) -> DataFrame:
    """Valid kept sales lines that arrived too late for the streaming daily totals."""
    return sales_daily_stream(spark, arrivals_dir, late_days=late_days, root=root).quarantine(spark)


# ----------------------------------------------------------------------------- stock alerts and customer upserts

_ALERT_SCHEMA = (
    "product_id string, changed_at timestamp, stock_qty int, reorder_level int, reorder_urgency string, "
    "previous_urgency string"
)

def inventory_alerts_stream(spark: SparkSession, arrivals_dir: str, restarts: int = 0, root: str | None = None
                            ) -> DataFrame:
    """Reorder-urgency changes of products as inventory snapshots arrive.

    Every batch stores the steps at which a product's urgency changed, and the row current after it
    for each product, from which the next batch goes on.
    """
    out, cp = stream_paths(spark, "urgency_changes", root)

    def add_alerts(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = f"{out}/current/batch={batch_id - 1}"
        current = session.read.parquet(before) if path_exists(session, before) else None
        steps = operators.stock_steps(operators.stock_lines(batch), current).persist()
        try:
            operators.urgency_changes(steps).write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")
            last = steps.where("is_last").select("product_id", "received_at", "row")
            last.write.mode("overwrite").parquet(f"{out}/current/batch={batch_id}")
        finally:
            steps.unpersist()

    def make():
        return feed_stream(spark, arrivals_dir, STOCK).writeStream.foreachBatch(add_alerts).option("checkpointLocation", cp)

    run_to_end(spark, make, restarts)
    return spark.read.schema(_ALERT_SCHEMA).parquet(f"{out}/alerts").drop("batch")


def customer_upserts_stream(spark: SparkSession, arrivals_dir: str, restarts: int = 0, root: str | None = None
                            ) -> DataFrame:
    """The current customer table kept up to date as customer deliveries arrive.

    A streaming aggregation holds each customer's winning row and version
    count in the state store; every batch writes the customers it changed,
    keyed by batch id, and the current table is the latest write per customer.
    """
    out, cp = stream_paths(spark, "customer_upserts", root)
    rows = merges.customer_upsert_rows(operators.land_stream(feed_stream(spark, arrivals_dir, SHOPPERS), SHOPPERS))
    state = merges.CUSTOMER_UPSERT.reduce(rows)

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        merges.current_customers_table(changed).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    def make():
        return state.writeStream.foreachBatch(write_changes).option("checkpointLocation", cp).outputMode("update")

    run_to_end(spark, make, restarts)
    return current_customers(spark, out)


def current_customers(spark: SparkSession, out: str) -> DataFrame:
    changes = spark.read.parquet(out)
    latest = changes.groupBy("customer_id").agg(F.max(F.struct("batch", *[c for c in changes.columns if c not in (
        "customer_id", "batch")])).alias("r"))
    return latest.select("customer_id", *[F.col(f"r.{c}").alias(c) for c in (
        "customer_name", "email", "city", "signup_date", "loyalty_tier", "phone", "has_full_contact", "updated_at",
        "versions")])
