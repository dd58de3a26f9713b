"""The cleaning (silver) step: typed, normalised and deduplicated tables.

Deduplication is an aggregation, not a window: each group of equal keys is
reduced to its survivor with ``min`` over a struct whose field order is the
tie-break order.  Spark computes that minimum partially on every map task
before the shuffle, so a key that holds a large share of all rows costs no
more than any other key; a ``row_number`` window would instead sort the
whole group inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.parsing import (
    SALE_DATE_PATTERNS,
    SIGNUP_DATE_PATTERNS,
    STOCK_DATE_PATTERNS,
    money_times,
    parse_date,
    parse_decimal_double,
    parse_int,
)
from feedmart.sources.feeds import LINE_ID
from feedmart.functions.text import (
    clean_email,
    default_blank,
    format_phone,
    normalize_key,
    title_case,
    trim_spaces,
)

# Columns that make two sales lines the same logical sale.
SALE_KEY = ("product_id", "customer_id", "sale_date", "quantity", "unit_price")
# Tie-break among lines of one logical sale: the smallest of these wins, NULLs first.
SALE_SURVIVOR_ORDER = ("sale_id", "store_id", "_source_file", "_ingested_at")

SALES_COLUMNS = (
    "sale_id", "product_id", "customer_id", "quantity", "unit_price", "store_id", "_ingested_at",
    "_source_file", "sale_date", "has_null_customer", "has_null_price", "is_valid_record", "line_revenue",
)
INVENTORY_COLUMNS = (
    "product_id", "product_name", "category", "stock_qty", "reorder_level", "unit_cost", "supplier",
    "_ingested_at", "last_updated", "is_low_stock",
)
CUSTOMER_COLUMNS = (
    "customer_id", "customer_name", "email", "city", "signup_date", "loyalty_tier", "_ingested_at",
    "phone", "has_full_contact",
)
# Inventory tie-break after the newest snapshot date, smallest first, NULLs first.
STOCK_TIE_ORDER = ("product_name", "category", "stock_qty", "reorder_level", "unit_cost", "supplier")


def is_valid_sale() -> Column:
    return F.col("customer_id").isNotNull() & F.col("unit_price").isNotNull() & F.col("sale_date").isNotNull()


def line_revenue() -> Column:
    """Quantity times price, exact, for valid lines; NULL otherwise."""
    return F.when(is_valid_sale(), money_times("quantity", "unit_price").cast("double"))


def convert_sales(landed: DataFrame) -> DataFrame:
    """One converted row per landed sales line, before deduplication.

    Keeps the raw text of the converted columns and ``received_at`` next to
    the converted values, for the quality reports that explain each line.
    """
    return landed.select(
        F.col("sale_id"),
        normalize_key("Product_ID").alias("product_id"),
        F.col("customer_id"),
        parse_int("quantity").alias("quantity"),
        parse_decimal_double("unit_price").alias("unit_price"),
        F.col("store_id"),
        F.col("_ingested_at"),
        F.col("_source_file"),
        parse_date("Sale_Date", SALE_DATE_PATTERNS).alias("sale_date"),
        F.col("received_at"),
        F.col("Sale_Date").alias("sale_date_text"),
        F.col("quantity").alias("quantity_text"),
        F.col("unit_price").alias("unit_price_text"),
        *[F.col(c) for c in LINE_ID if c in landed.columns],
    )


def with_sale_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "has_null_customer": F.col("customer_id").isNull(),
            "has_null_price": F.col("unit_price").isNull(),
            "is_valid_record": is_valid_sale(),
            "line_revenue": line_revenue(),
        }
    )


def sale_survivors(lines: DataFrame) -> DataFrame:
    """One row per logical sale key with the surviving line's identity in ``kept``."""
    return lines.groupBy(*SALE_KEY).agg(
        F.min(F.struct(*SALE_SURVIVOR_ORDER)).alias("kept"),
        F.count(F.lit(1)).alias("copies"),
    )


def clean_sales(landed: DataFrame) -> DataFrame:
    """Silver sales: converted, flagged, one line per logical sale, with line revenue."""
    kept = sale_survivors(convert_sales(landed)).select(*SALE_KEY, "kept.*")
    return with_sale_flags(kept).select(*SALES_COLUMNS)


def convert_stock(landed: DataFrame) -> DataFrame:
    """One converted row per landed inventory row, before the one-row-per-product step."""
    return landed.select(
        normalize_key("Product_ID").alias("product_id"),
        trim_spaces("product_name").alias("product_name"),
        title_case("Category").alias("category"),
        parse_int("stock_qty").alias("stock_qty"),
        parse_int("reorder_level").alias("reorder_level"),
        parse_decimal_double("unit_cost").alias("unit_cost"),
        default_blank("supplier").alias("supplier"),
        F.col("_ingested_at"),
        parse_date("last_updated", STOCK_DATE_PATTERNS).alias("last_updated"),
        F.col("received_at"),
        F.col("_source_file"),
    )


def low_stock(stock: Column | str = "stock_qty", reorder: Column | str = "reorder_level") -> Column:
    s = F.col(stock) if isinstance(stock, str) else stock
    r = F.col(reorder) if isinstance(reorder, str) else reorder
    return s <= r


def newest_first(date_col: str = "last_updated") -> Column:
    """Sort value putting the newest date first and a NULL date last."""
    return F.coalesce(-F.unix_date(F.col(date_col)), F.lit(2**31 - 1))


def clean_inventory(landed: DataFrame) -> DataFrame:
    """Silver inventory: one current, normalised row per product with a low-stock flag."""
    return current_stock(convert_stock(landed))


def current_stock(rows: DataFrame) -> DataFrame:
    """The row of each product that is current among converted inventory rows."""
    order = F.struct(
        newest_first().alias("date_rank"),
        *STOCK_TIE_ORDER,
        "_ingested_at",
        "last_updated",
    )
    current = rows.groupBy("product_id").agg(F.min(order).alias("row")).select("product_id", "row.*")
    return current.withColumn("is_low_stock", low_stock()).select(*INVENTORY_COLUMNS)


def convert_customers(landed: DataFrame) -> DataFrame:
    """Cleaned customer values, one row per landed row, with delivery columns kept."""
    return landed.select(
        F.col("customer_id"),
        title_case("Full_Name").alias("customer_name"),
        clean_email("email").alias("email"),
        F.col("city"),
        parse_date("signup_date", SIGNUP_DATE_PATTERNS).alias("signup_date"),
        title_case("loyalty_tier", trim=False).alias("loyalty_tier"),
        F.col("_ingested_at"),
        format_phone("phone").alias("phone"),
        (clean_email("email").isNotNull() & format_phone("phone").isNotNull()).alias("has_full_contact"),
        F.col("received_at"),
        F.col("_source_file"),
        F.col("email").alias("email_text"),
        F.col("phone").alias("phone_text"),
    )


def clean_customers(landed: DataFrame) -> DataFrame:
    """Silver customers: one cleaned row per landed row; repeats stay."""
    return convert_customers(landed).select(*CUSTOMER_COLUMNS)
