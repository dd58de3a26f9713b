"""Data-quality operators: profiles, schema checks and explanations of dropped lines.

All of them are aggregations over whole tables.  Per-file, per-vendor and
per-key counts are computed with partial (map-side) aggregation, so a file,
vendor or key that holds a large share of the rows is reduced on every map
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.columns import join_present, utc_date, vendor_of
from feedmart.functions.metrics import ratio_places
from feedmart.functions.parsing import (
    SALE_DATE_PATTERNS,
    SIGNUP_DATE_PATTERNS,
    STOCK_DATE_PATTERNS,
    is_bad_int,
    matched_date_pattern,
    parse_date,
    parse_decimal_double,
    parse_double,
    parse_int,
)
from feedmart.operators.cleaning import (
    SALE_KEY,
    SALE_SURVIVOR_ORDER,
    convert_customers,
    convert_sales,
    convert_stock,
    is_valid_sale,
    sale_survivors,
)
from feedmart.sources.feeds import LINE_ID, SALES, SHOPPERS, STOCK, Feed
from feedmart.sources.store import checkpoint_root


class SchemaRejected(ValueError):
    """A table would be replaced with values that do not fit its declared columns."""


# ----------------------------------------------------------------------------- profiling


def profile_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Rows, NULLs and blanks per vendor column of one feed, from a single aggregation."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(feed.columns):
        col = F.col(f"`{c}`")
        aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(col.isNull() | (col == F.lit(""))).alias(f"b{i}"))
    wide = df.agg(*aggs)
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"b{i}").alias("blanks"))
        for i, c in enumerate(feed.columns)
    ]
    return wide.select(F.lit(feed.name).alias("table_name"), "rows", F.inline(F.array(*cells))).select(
        "table_name", "column_name", "rows", "nulls", "blanks"
    )


def profile_feeds(sales: DataFrame, stock: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Profile of the three landed feeds: one row per vendor column, 23 in all."""
    return (
        profile_feed(sales, SALES)
        .unionByName(profile_feed(stock, STOCK))
        .unionByName(profile_feed(shoppers, SHOPPERS))
    )


# ----------------------------------------------------------------------------- schema enforcement

# Declared type of each typed vendor column: (feed, column, declared type, converter).
DECLARED_COLUMNS = (
    (SALES, "quantity", "int", parse_int),
    (SALES, "unit_price", "double", parse_double),
    (SALES, "Sale_Date", "date", lambda c: parse_date(c, SALE_DATE_PATTERNS)),
    (STOCK, "stock_qty", "int", parse_int),
    (STOCK, "reorder_level", "int", parse_int),
    (STOCK, "unit_cost", "double", parse_double),
    (STOCK, "last_updated", "date", lambda c: parse_date(c, STOCK_DATE_PATTERNS)),
    (SHOPPERS, "signup_date", "date", lambda c: parse_date(c, SIGNUP_DATE_PATTERNS)),
)


def schema_violations(df: DataFrame, feed: Feed) -> DataFrame | None:
    """Non-NULL values and values that do not convert, per declared column of one feed."""
    declared = [(c, t, conv) for f, c, t, conv in DECLARED_COLUMNS if f is feed]
    if not declared:
        return None
    aggs = []
    for i, (c, _, conv) in enumerate(declared):
        col = F.col(f"`{c}`")
        aggs.append(F.count(col).alias(f"nn{i}"))
        aggs.append(F.count_if(col.isNotNull() & conv(col).isNull()).alias(f"v{i}"))
    wide = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(t).alias("declared_type"),
            F.col(f"nn{i}").alias("non_null"),
            F.col(f"v{i}").alias("violations"),
        )
        for i, (c, t, _) in enumerate(declared)
    ]
    return wide.select(F.lit(feed.name).alias("table_name"), F.inline(F.array(*cells))).select(
        "table_name",
        "column_name",
        "declared_type",
        "non_null",
        "violations",
        (F.col("violations") == 0).alias("accepted"),
    )


def enforce_schema(sales: DataFrame, stock: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Declared-type check of the three feeds: one row per declared column."""
    parts = [schema_violations(df, f) for df, f in ((sales, SALES), (stock, STOCK), (shoppers, SHOPPERS))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_columns(report: DataFrame, feed: Feed) -> list[str]:
    """Declared columns of a feed that are not accepted (a small, bounded list)."""
    rows = report.where((F.col("table_name") == feed.name) & ~F.col("accepted")).select("column_name").collect()
    return [r["column_name"] for r in rows]


def require_accepted(report: DataFrame, feed: Feed) -> None:
    """Raise SchemaRejected when any declared column of the feed has violations."""
    bad = rejected_columns(report, feed)
    if bad:
        raise SchemaRejected(f"{feed.name}: values that do not fit {', '.join(bad)}")


# ----------------------------------------------------------------------------- dropped and quarantined lines


def ensure_line_ids(lines: DataFrame) -> DataFrame:
    """Give each line an identity when the input has none (a frame not read from files).

    Generated ids are not stable under recomputation, so they are written
    once to the shared checkpoint folder before the lines are used twice.
    """
    if all(c in lines.columns for c in LINE_ID):
        return lines
    checkpoint_root(lines.sparkSession)
    ided = lines.withColumns({"_line_file": F.lit(""), "_line_no": F.monotonically_increasing_id()})
    return ided.checkpoint(eager=True)


def survivor_flags(lines: DataFrame) -> DataFrame:
    """Every converted line with ``kept``: whether deduplication keeps this very line.

    The survivor of each key is chosen by aggregation; exact copies are told
    apart by their line identity.  The lines are then matched to the chosen
    identities with a join on the (unique) identity, which spreads evenly
    over the cluster however skewed the sale keys are.
    """
    lines = ensure_line_ids(lines)
    order = F.struct(*SALE_SURVIVOR_ORDER, *LINE_ID)
    kept_ids = (
        lines.groupBy(*SALE_KEY)
        .agg(F.min(order).alias("k"))
        .select(F.col("k._line_file").alias("_line_file"), F.col("k._line_no").alias("_line_no"),
                F.lit(True).alias("kept"))
    )
    return lines.join(kept_ids, list(LINE_ID), "left").withColumn("kept", F.coalesce("kept", F.lit(False)))


def excluded_records(landed: DataFrame) -> DataFrame:
    """Every landed sales line that is not a valid silver row, with the reasons why."""
    flagged = survivor_flags(convert_sales(landed))
    reasons = join_present(
        [
            (F.col("customer_id").isNull(), "no customer"),
            (F.col("unit_price").isNull(), "no price"),
            (F.col("sale_date").isNull(), "bad date"),
            (~F.col("kept"), "duplicate"),
        ]
    )
    return flagged.where(~F.col("kept") | ~is_valid_sale()).select(
        "sale_id", "product_id", "_source_file", reasons.alias("reasons")
    )


def quarantine_bad_values(landed: DataFrame) -> DataFrame:
    """Lines whose quantity or price text does not convert, or whose quantity is not positive."""
    qty = parse_int("quantity")
    problems = join_present(
        [
            (is_bad_int("quantity"), "bad quantity"),
            (F.coalesce(qty <= 0, F.lit(False)), "non-positive quantity"),
            (F.col("unit_price").isNotNull() & parse_decimal_double("unit_price").isNull(), "bad price"),
        ]
    )
    return (
        landed.select(
            "sale_id",
            F.col("_source_file").alias("source_file"),
            "quantity",
            "unit_price",
            problems.alias("problems"),
        )
        .where(F.col("problems") != "")
    )


def duplicate_sale_groups(landed: DataFrame) -> DataFrame:
    """Each group of two or more lines of one logical sale, with the surviving sale_id.

    One aggregation: the partial (map-side) step already folds repeated
    copies, so only distinct sale_ids reach the final list of a group.  The
    survivor is the smallest sale_id, the first field of the survivor order.
    """
    lines = convert_sales(landed)
    groups = lines.groupBy(*SALE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("sale_id").alias("kept_sale_id"),
        F.sort_array(F.collect_set("sale_id")).alias("sale_ids"),
        F.count_distinct("store_id").alias("stores"),
    )
    return groups.where(F.col("copies") >= 2).select(
        *SALE_KEY, "copies", "kept_sale_id", "sale_ids", "stores"
    )


def inventory_conflicts(landed: DataFrame) -> DataFrame:
    """Products whose snapshots disagree on stock for one snapshot date."""
    rows = convert_stock(landed)
    groups = rows.groupBy("product_id", "last_updated").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("stock_qty").alias("distinct_values"),
        F.max(F.col("stock_qty").isNull().cast("int")).alias("has_null"),
        F.sort_array(F.collect_set("stock_qty")).alias("stock_values"),
    )
    newest = rows.groupBy("product_id").agg(F.max("last_updated").alias("newest_date"))
    conflicts = groups.where(F.col("distinct_values") + F.col("has_null") >= 2)
    return conflicts.join(newest, "product_id", "left").select(
        "product_id",
        "last_updated",
        "rows",
        "stock_values",
        F.coalesce(F.col("last_updated") == F.col("newest_date"), F.lit(False)).alias("newest"),
    )


CUSTOMER_VERSION_COLUMNS = ("customer_name", "email", "phone", "city", "signup_date", "loyalty_tier")


def repeated_customer_ids(landed: DataFrame) -> DataFrame:
    """Customer ids sent more than once, their distinct versions and latest contact details."""
    rows = convert_customers(landed)
    per_id = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*CUSTOMER_VERSION_COLUMNS)).alias("versions"),
        F.max(F.struct("received_at", "email", "phone")).alias("latest"),
    )
    return per_id.where(F.col("rows") > 1).select(
        "customer_id",
        "rows",
        "versions",
        F.col("latest.received_at").alias("latest_received_at"),
        F.col("latest.email").alias("latest_email"),
        F.col("latest.phone").alias("latest_phone"),
    )


def file_ingest_audit(landed: DataFrame) -> DataFrame:
    """Lines, defects and sale-date range of each delivered sales file."""
    lines = convert_sales(landed)
    no_customer = F.col("customer_id").isNull()
    bad_price = F.col("unit_price").isNull()
    bad_date = F.col("sale_date").isNull()
    return lines.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(no_customer).alias("null_customer"),
        F.count_if(bad_price).alias("bad_price"),
        F.count_if(bad_date).alias("bad_date"),
        F.count_if(~(no_customer | bad_price | bad_date)).alias("valid_lines"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )


def days_late(received_at: Column | str = "received_at", sale_date: Column | str = "sale_date") -> Column:
    """Days between the sale date and the UTC calendar date the line was received."""
    return F.datediff(utc_date(received_at), F.col(sale_date) if isinstance(sale_date, str) else sale_date)


def vendor_scorecard(landed: DataFrame, late_days: int = 7) -> DataFrame:
    """Per vendor: files, lines and the shares of valid, duplicate, late and unparsed-date lines."""
    lines = convert_sales(landed)
    by_vendor = lines.groupBy(vendor_of("_source_file").alias("vendor")).agg(
        F.count_distinct("_source_file").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("sale_date").isNull()).alias("bad_date"),
        F.count_if(days_late() > late_days).alias("late"),
    )
    survivors = sale_survivors(lines).select(*SALE_KEY, "kept.*")
    kept = survivors.groupBy(vendor_of("_source_file").alias("vendor")).agg(
        F.count(F.lit(1)).alias("kept"), F.count_if(is_valid_sale()).alias("kept_valid")
    )
    j = by_vendor.join(kept, "vendor", "left").fillna(0, ["kept", "kept_valid"])

    def pct(n: Column) -> Column:
        return ratio_places(n * F.lit(100), F.col("lines"), 2)

    return j.select(
        "vendor",
        "files",
        "lines",
        pct(F.col("kept_valid")).alias("valid_pct"),
        pct(F.col("lines") - F.col("kept")).alias("duplicate_pct"),
        pct(F.col("bad_date")).alias("bad_date_pct"),
        pct(F.col("late")).alias("late_pct"),
    )


def date_format_mix(landed: DataFrame) -> DataFrame:
    """Which date pattern each vendor's sales lines use, with each pattern's share of lines."""
    tagged = landed.select(
        vendor_of("_source_file").alias("vendor"),
        matched_date_pattern("Sale_Date", SALE_DATE_PATTERNS).alias("pattern"),
    )
    counts = tagged.groupBy("vendor", "pattern").agg(F.count(F.lit(1)).alias("lines"))
    # One row per (vendor, pattern): at most a handful of rows per vendor.
    vendor_total = F.sum("lines").over(Window.partitionBy("vendor"))
    return counts.select("vendor", "pattern", "lines", ratio_places(F.col("lines") * 100, vendor_total, 2).alias(
        "share_pct"
    ))


def late_arrivals(landed: DataFrame, days: int = 7) -> DataFrame:
    """Sales lines received more than the given number of days after their sale date."""
    lines = convert_sales(landed).select(
        "sale_id", F.col("_source_file").alias("source_file"), "sale_date", "received_at",
        days_late().alias("days_late"),
    )
    return lines.where(F.col("sale_date").isNotNull() & (F.col("days_late") > days))


def incomplete_contacts(landed: DataFrame) -> DataFrame:
    """Customer rows without a usable e-mail or phone after cleaning."""
    rows = convert_customers(landed).where(~F.col("has_full_contact"))
    missing = join_present([(F.col("email").isNull(), "email"), (F.col("phone").isNull(), "phone")])
    return rows.select(
        "customer_id",
        "customer_name",
        missing.alias("missing"),
        F.col("email_text").alias("raw_email"),
        F.col("phone_text").alias("raw_phone"),
    )


def data_dictionary(table: DataFrame, layer: str, name: str) -> DataFrame:
    """One row per column of a table: its place, type, and the table's rows and the column's NULLs."""
    columns = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(f"`{column}`").isNull()).alias("nulls"),
        )
        for position, (column, data_type) in enumerate(table.dtypes, start=1)
    ]
    counted = table.agg(F.array(*columns).alias("columns"))
    return counted.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.inline("columns"))
