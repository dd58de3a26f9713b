"""Keyed merges of deliveries into current-state tables, and change history.

A current-state table is kept as one row per key holding the winning row
(the maximum of a struct whose field order is the precedence rule) and the
number of rows received for the key.  Merging a delivery is then a union of
the current table with the delivery's own per-key maxima and one more
aggregation, so the result does not depend on the order or grouping of
deliveries.  A ledger of applied delivery files makes a replayed delivery a
no-op.  Every step is a partial aggregation: a key that receives a large
share of the rows is combined on each map task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators.cleaning import STOCK_TIE_ORDER, convert_customers, convert_stock, low_stock


@dataclass(frozen=True)
class KeyedMerge:
    """How deliveries of one feed merge into a current-state table."""

    key: str
    precedence: tuple[str, ...]
    payload: tuple[str, ...]

    def winner(self) -> Column:
        return F.struct(*[F.col(c) for c in self.precedence], *[F.col(c) for c in self.payload])

    def reduce(self, rows: DataFrame) -> DataFrame:
        """One row per key: its winning row and the number of rows received."""
        return rows.groupBy(self.key).agg(F.max(self.winner()).alias("best"), F.count(F.lit(1)).alias("versions"))

    def merge(self, state: DataFrame | None, ledger: DataFrame | None, delivery: DataFrame,
              file_col: str = "source_file") -> tuple[DataFrame, DataFrame]:
        """Apply a delivery to the state; rows of files already in the ledger are skipped."""
        fresh = delivery if ledger is None else delivery.join(ledger, file_col, "left_anti")
        reduced = self.reduce(fresh)
        if state is not None:
            reduced = state.unionByName(reduced).groupBy(self.key).agg(
                F.max("best").alias("best"), F.sum("versions").alias("versions")
            )
        files = fresh.select(file_col).distinct()
        ledger = files if ledger is None else ledger.unionByName(files).distinct()
        return reduced, ledger


SALE_VERSION_COLUMNS = ("Product_ID", "customer_id", "Sale_Date", "quantity", "unit_price", "store_id", "notes")

SALE_VERSIONS = KeyedMerge(
    key="sale_id",
    precedence=("received_at", "source_file", *SALE_VERSION_COLUMNS),
    payload=(),
)


def sale_version_rows(raw: DataFrame) -> DataFrame:
    """Raw sales rows in the shape the sale-version merge consumes."""
    return raw.select("sale_id", *SALE_VERSION_COLUMNS, "source_file", "received_at")


def latest_sale_versions_table(state: DataFrame) -> DataFrame:
    return state.select(
        "sale_id",
        *[F.col(f"best.{c}").alias(c) for c in SALE_VERSION_COLUMNS],
        F.col("best.source_file").alias("source_file"),
        F.col("best.received_at").alias("received_at"),
        "versions",
    )


CUSTOMER_UPSERT = KeyedMerge(
    key="customer_id",
    precedence=("received_at", "email", "phone", "customer_name"),
    payload=("city", "signup_date", "loyalty_tier", "has_full_contact"),
)


def customer_upsert_rows(landed: DataFrame) -> DataFrame:
    """Cleaned customer rows with their delivery columns, as the customer merge consumes them."""
    return convert_customers(landed).withColumnRenamed("_source_file", "source_file")


def current_customers_table(state: DataFrame) -> DataFrame:
    return state.select(
        "customer_id",
        F.col("best.customer_name").alias("customer_name"),
        F.col("best.email").alias("email"),
        F.col("best.city").alias("city"),
        F.col("best.signup_date").alias("signup_date"),
        F.col("best.loyalty_tier").alias("loyalty_tier"),
        F.col("best.phone").alias("phone"),
        F.col("best.has_full_contact").alias("has_full_contact"),
        F.col("best.received_at").alias("updated_at"),
        "versions",
    )


def snapshot_age() -> Column:
    """Sort value for 'newest snapshot wins': a larger value is newer, a NULL date is oldest."""
    return F.coalesce(F.unix_date("last_updated"), F.lit(-(2**31)))


STOCK_UPSERT = KeyedMerge(
    key="product_id",
    precedence=("age", "received_at", "stock_qty", "product_name", "supplier"),
    payload=("category", "reorder_level", "unit_cost", "last_updated"),
)


def stock_upsert_rows(landed: DataFrame) -> DataFrame:
    """Cleaned inventory rows with their snapshot age, as the stock merge consumes them."""
    return convert_stock(landed).withColumnRenamed("_source_file", "source_file").withColumn("age", snapshot_age())


def _best(c: str) -> Column:
    return F.col(f"best.{c}")


def current_stock_table(state: DataFrame) -> DataFrame:
    b = _best
    return state.select(
        "product_id",
        b("product_name").alias("product_name"),
        b("category").alias("category"),
        b("stock_qty").alias("stock_qty"),
        b("reorder_level").alias("reorder_level"),
        b("unit_cost").alias("unit_cost"),
        b("supplier").alias("supplier"),
        b("last_updated").alias("last_updated"),
        low_stock(b("stock_qty"), b("reorder_level")).alias("is_low_stock"),
        b("received_at").alias("updated_at"),
    )


CUSTOMER_ATTRIBUTES = ("customer_name", "email", "phone", "city", "signup_date", "loyalty_tier")


class CustomerDeliveries:
    """Keeps the distinct cleaned details that each delivery sent for a customer."""

    def merge(self, state: DataFrame | None, ledger: DataFrame | None, delivery: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add a delivery to the state; rows of files already in the ledger are skipped."""
        fresh = delivery if ledger is None else delivery.join(ledger, "source_file", "left_anti")
        columns = ["customer_id", "received_at", *CUSTOMER_ATTRIBUTES, "has_full_contact"]
        rows = fresh.select(*columns)
        files = fresh.select("source_file").distinct()
        return (
            (rows if state is None else state.unionByName(rows)).distinct(),
            files if ledger is None else ledger.unionByName(files).distinct(),
        )


def customer_history(distinct_rows: DataFrame) -> DataFrame:
    """Every version of each customer's cleaned details with the span it was current.

    Takes the state that ``CustomerDeliveries`` keeps, so the per-customer
    window only sees distinct deliveries of a customer.
    """
    order = Window.partitionBy("customer_id").orderBy(
        F.col("received_at").asc_nulls_first(),
        F.col("email").asc_nulls_first(),
        F.col("phone").asc_nulls_first(),
        F.col("customer_name").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in ("city", "signup_date", "loyalty_tier")],
    )
    attrs = F.struct(*CUSTOMER_ATTRIBUTES)
    changed = ~F.coalesce(F.lag(attrs).over(order).eqNullSafe(attrs), F.lit(False))
    marked = distinct_rows.withColumn("starts", changed.cast("int"))
    numbered = marked.withColumn(
        "version_no", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    versions = numbered.where(F.col("starts") == 1)
    by_version = Window.partitionBy("customer_id").orderBy("version_no")
    nxt = F.lead("received_at").over(by_version)
    return versions.select(
        "customer_id",
        "version_no",
        *CUSTOMER_ATTRIBUTES[:3],
        "city",
        "signup_date",
        "loyalty_tier",
        "has_full_contact",
        F.col("received_at").alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead("version_no").over(by_version).isNull().alias("is_current"),
    )


def stock_history(landed: DataFrame) -> DataFrame:
    """Each product's stock per snapshot date with the change since the previous snapshot."""
    rows = convert_stock(landed).where(F.col("last_updated").isNotNull())
    per_date = rows.groupBy("product_id", "last_updated").agg(F.min(F.struct(*STOCK_TIE_ORDER)).alias("r"))
    w = Window.partitionBy("product_id").orderBy("last_updated")
    prev_stock = F.lag("r.stock_qty").over(w)
    return per_date.select(
        "product_id",
        "last_updated",
        F.col("r.stock_qty").alias("stock_qty"),
        F.col("r.reorder_level").alias("reorder_level"),
        low_stock(F.col("r.stock_qty"), F.col("r.reorder_level")).alias("is_low_stock"),
        F.lag("last_updated").over(w).alias("prev_last_updated"),
        (F.col("r.stock_qty") - prev_stock).alias("stock_change"),
    )
