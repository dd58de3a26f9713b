"""Reports derived from the silver tables and the five gold reports.

Top-k lists use ``orderBy().limit(k)``, which Spark plans as a per-partition
top-k followed by one small merge; the rank is numbered over those k rows
only.  Windows without a partition key are used only over tables whose size
is bounded by the calendar or the category list (days, months, categories),
never over sales lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.columns import utc_date
from feedmart.functions.metrics import (
    cents,
    percent_of,
    round_money,
    rounded_ratio,
    scaled,
    whole,
)
from feedmart.operators.cleaning import SALE_KEY, is_valid_sale
from feedmart.operators.reports import OUT_OF_STOCK, REORDER_NOW, revenue_exact, valid_sales


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in the given total order, with their rank 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_products_by_revenue(product_performance: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()]
    return top_k(product_performance, order, k).select(
        "rank", "product_id", "product_name", "total_units_sold", "total_revenue", "gross_margin_pct"
    )


def top_customers_by_spend(customer_summary: DataFrame, k: int = 20) -> DataFrame:
    """Buyers by spend; a repeated customer id counts once, as its smallest row by name then e-mail."""
    buyers = (
        customer_summary.where(F.col("total_spend").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct("customer_name", "email", "loyalty_tier", "total_orders", "total_spend")).alias("r"))
        .select("customer_id", "r.*")
    )
    order = [F.col("total_spend").desc(), F.col("customer_id").asc()]
    return top_k(buyers, order, k).select(
        "rank", "customer_id", "customer_name", "loyalty_tier", "total_orders", "total_spend"
    )


def top_turnover_products(inventory_health: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("inventory_turnover_ratio").desc_nulls_last(), F.col("product_id").asc_nulls_last()]
    return top_k(inventory_health, order, k).select(
        "rank", "product_id", "product_name", "stock_qty", "units_sold_period", "inventory_turnover_ratio",
        "reorder_urgency",
    )


def day_over_day_revenue(daily: DataFrame) -> DataFrame:
    """Each sales day with the previous sales day's revenue and the change, exact from the rounded figures."""
    # One row per sales day: the window's single partition is bounded by the calendar.
    w = Window.orderBy("sale_date")
    prev = daily.select(
        "sale_date",
        "total_revenue",
        F.lag("sale_date").over(w).alias("prev_sale_date"),
        F.lag("total_revenue").over(w).alias("prev_revenue"),
    )
    change = cents("total_revenue") - cents("prev_revenue")
    return prev.select(
        "sale_date",
        "total_revenue",
        "prev_sale_date",
        "prev_revenue",
        scaled(change, 2).alias("revenue_change"),
        percent_of(change, cents("prev_revenue"), 1).alias("pct_change"),
    )


def loyalty_tier_breakdown(customer_summary: DataFrame) -> DataFrame:
    """Customers, buyers and spend per loyalty tier; each customer counted once per tier."""
    members = customer_summary.groupBy("loyalty_tier", "customer_id").agg(
        F.max("total_orders").alias("total_orders"), F.max("total_spend").alias("total_spend")
    )
    tiers = members.groupBy("loyalty_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("total_orders").alias("buyers"),
        F.sum(F.when(F.col("total_orders").isNotNull(), cents("total_spend"))).alias("spend_cents"),
    )
    return tiers.select(
        "loyalty_tier",
        "customers",
        "buyers",
        scaled(F.col("spend_cents"), 2).alias("total_spend"),
        scaled(rounded_ratio(F.col("spend_cents"), F.col("buyers")), 2).alias("avg_spend_per_buyer"),
    )


def store_daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, transactions, units and distinct customers per store (as sent) and day."""
    per = valid_sales(sales).groupBy("store_id", "sale_date").agg(
        F.sum(revenue_exact()).alias("rev"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").alias("units"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return per.select(
        "store_id", "sale_date", round_money("rev").alias("revenue"), "transactions", "units", "customers"
    )


def category_performance(product_performance: DataFrame) -> DataFrame:
    """Products, units and revenue per category with each category's share of all revenue."""
    cats = product_performance.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("total_units_sold").alias("total_units_sold"),
        F.sum(cents("total_revenue")).alias("rev_cents"),
    )
    # One row per category: the window's single partition is bounded by the category list.
    all_cents = F.sum("rev_cents").over(Window.partitionBy(F.lit(1)))
    return cats.select(
        "category",
        "products",
        "total_units_sold",
        scaled(F.col("rev_cents"), 2).alias("total_revenue"),
        percent_of(F.col("rev_cents"), all_cents, 1).alias("revenue_share_pct"),
    )


def supplier_performance(inventory: DataFrame, product_performance: DataFrame) -> DataFrame:
    """Products, sold products, units, revenue and low-stock products per supplier."""
    sold = product_performance.select(
        "product_id", F.col("total_units_sold").alias("pp_units"), cents("total_revenue").alias("pp_cents"),
        F.lit(True).alias("sold"),
    )
    j = inventory.select("product_id", "supplier", "is_low_stock").join(sold, "product_id", "left")
    per = j.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("sold").alias("sold_products"),
        F.coalesce(F.sum("pp_units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("pp_cents"), F.lit(0)).alias("rev_cents"),
        F.count_if(F.col("is_low_stock")).alias("low_stock"),
    )
    return per.select(
        "supplier", "products", "sold_products", "units", scaled(F.col("rev_cents"), 2).alias("revenue"),
        "low_stock",
    )


def supplier_reorder_list(inventory_health: DataFrame) -> DataFrame:
    """Products to reorder now, by supplier, with the shortfall against the reorder level."""
    urgent = inventory_health.where(F.col("reorder_urgency").isin(OUT_OF_STOCK, REORDER_NOW))
    return urgent.select(
        "supplier",
        "product_id",
        "product_name",
        "stock_qty",
        "reorder_level",
        "reorder_urgency",
        (F.col("reorder_level") - F.col("stock_qty")).alias("shortfall"),
    )


def supplier_reorder_order() -> list[Column]:
    return [
        F.col("supplier").asc_nulls_last(),
        F.when(F.col("reorder_urgency") == OUT_OF_STOCK, 0).otherwise(1),
        F.col("product_id").asc_nulls_last(),
    ]


def monthly_category_rollup(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Revenue, units and transactions by month and category, with month subtotals and a grand total.

    Sales are reduced to one row per (month, product) before they meet the
    inventory, so the join and the rollup only see product-sized inputs.
    """
    per_product = valid_sales(sales).groupBy(
        F.trunc("sale_date", "month").alias("month"), "product_id"
    ).agg(
        F.sum(revenue_exact()).alias("rev"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("transactions"),
    )
    with_cat = per_product.join(inventory.select("product_id", "category"), "product_id", "left")
    rolled = with_cat.rollup("month", "category").agg(
        F.sum("rev").alias("rev"),
        F.sum("units").alias("units"),
        F.sum("transactions").alias("transactions"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "month_category").when(F.col("gid") == 1, "month").otherwise("all")
    return rolled.select(
        level.alias("level"),
        "month",
        "category",
        round_money("rev").alias("revenue"),
        "units",
        F.col("transactions").cast("long").alias("transactions"),
    )


def revenue_calendar(daily: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last sales day, zero-filled where there were no sales."""
    span = daily.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("sale_date"))
    j = days.join(daily.withColumn("has_sales", F.lit(True)), "sale_date", "left")
    sold = F.coalesce(F.col("has_sales"), F.lit(False))

    def filled(column: str, default: Column) -> Column:
        # A sales day keeps its own values (even NULL ones); only days without sales get the default.
        return F.when(sold, F.col(column)).otherwise(default).alias(column)

    return j.select(
        "sale_date",
        filled("total_revenue", F.lit(0.0)),
        filled("total_transactions", F.lit(0).cast("long")),
        filled("total_units_sold", F.lit(0).cast("long")),
        "avg_order_value",
        sold.alias("has_sales"),
    )


def running_revenue_to_date(daily: DataFrame) -> DataFrame:
    """Year-to-date revenue and transactions for each sales day, summed exactly."""
    w = Window.partitionBy(F.year("sale_date")).orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "sale_date",
        "total_revenue",
        scaled(F.sum(cents("total_revenue")).over(w), 2).alias("ytd_revenue"),
        F.sum("total_transactions").over(w).alias("ytd_transactions"),
    )


def unknown_product_sales(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Valid sales of products missing from the inventory, per product id (NULL included)."""
    per = valid_sales(sales).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").alias("units"),
        F.sum(revenue_exact()).alias("rev"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    missing = per.join(inventory.select("product_id"), "product_id", "left_anti")
    return missing.select(
        "product_id", "transactions", "units", round_money("rev").alias("revenue"), "first_sale", "last_sale"
    )


def unknown_customer_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid sales by customer ids that match no customer row."""
    per = valid_sales(sales).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(revenue_exact()).alias("rev"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    known = customers.select("customer_id").distinct()
    missing = per.join(known, "customer_id", "left_anti")
    return missing.select("customer_id", "transactions", round_money("rev").alias("revenue"), "first_sale", "last_sale")


def price_points_by_product(sales: DataFrame) -> DataFrame:
    """Every price each product sold at, with lines, units and date range per price."""
    return valid_sales(sales).groupBy("product_id", "unit_price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )


def single_row(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row summaries into one row: stack them, then aggregate once (no join)."""
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def revenue_reconciliation(daily: DataFrame, products: DataFrame, kpis: DataFrame) -> DataFrame:
    """One row checking that daily, product and headline revenue agree within rounding."""
    row = single_row(
        [
            daily.agg(F.sum(cents("total_revenue")).alias("d_cents"), F.count(F.lit(1)).alias("daily_rows")),
            products.agg(F.sum(cents("total_revenue")).alias("p_cents"), F.count(F.lit(1)).alias("product_rows")),
            kpis.select(F.col("total_revenue").alias("kpi_revenue"), cents("total_revenue").alias("k_cents")),
        ]
    )

    def within(sum_cents: str, rows: str) -> Column:
        # |sum - kpi| <= 0.005 * (rows + 1), in whole cents: 2 * |diff| <= rows + 1.
        diff = F.abs(whole(F.coalesce(F.col(sum_cents), F.lit(0))) - whole(F.coalesce(F.col("k_cents"), F.lit(0))))
        return F.lit(2) * diff <= F.col(rows) + F.lit(1)

    return row.select(
        "kpi_revenue",
        scaled(F.col("d_cents"), 2).alias("daily_sum"),
        scaled(F.col("p_cents"), 2).alias("product_sum"),
        "daily_rows",
        "product_rows",
        within("d_cents", "daily_rows").alias("daily_ok"),
        within("p_cents", "product_rows").alias("product_ok"),
    )


def customer_retention(sales: DataFrame) -> DataFrame:
    """Buyers and revenue of each first-purchase month, by months since then.

    Sales are reduced to one row per customer and month first, so the window
    per customer is bounded by the calendar.
    """
    monthly = (
        valid_sales(sales)
        .groupBy("customer_id", F.trunc("sale_date", "month").alias("month"))
        .agg(F.sum(revenue_exact()).alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    months_later = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    cohorts = monthly.groupBy("cohort_month", months_later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")
    )
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_later",
        "cohort_size",
        "customers",
        percent_of(F.col("customers"), F.col("cohort_size")).alias("retention_pct"),
        round_money("revenue").alias("revenue"),
    )


def stock_out_forecast(inventory: DataFrame, sales: DataFrame, today: dt.date, window_days: int = 28) -> DataFrame:
    """Days each product's stock will last at the rate it sold in the last ``window_days``.

    Sales are reduced to one row per product and day before they meet the
    counts, so a product with a large share of the sales joins as few rows.
    """
    stock = inventory.select("product_id", "product_name", "stock_qty", "reorder_level", "last_updated")
    sold = (
        valid_sales(sales)
        .where(F.col("sale_date") <= F.lit(today))
        .groupBy("product_id", "sale_date")
        .agg(F.sum("quantity").alias("units"))
    )
    since_count = F.sum(F.when(F.col("sale_date") > F.col("last_updated"), F.col("units")))
    recent = F.sum(F.when(F.col("sale_date") > F.lit(today - dt.timedelta(days=window_days)), F.col("units")))
    totals = stock.join(sold, "product_id", "left").groupBy(*stock.columns).agg(
        F.when(F.col("last_updated").isNotNull(), F.coalesce(since_count, F.lit(0))).alias("sold_since_count"),
        F.coalesce(recent, F.lit(0)).alias("recent_units"),
    )
    left = F.col("stock_qty") - F.col("sold_since_count")
    days_left = F.expr(f"stock_now * {window_days} div recent_units")
    return totals.withColumn("stock_now", F.when(left < 0, F.lit(0)).otherwise(left).cast("bigint")).select(
        *stock.columns,
        "sold_since_count",
        "stock_now",
        "recent_units",
        F.when(F.col("recent_units") > 0, days_left).alias("days_left"),
        (F.col("stock_now") <= F.col("reorder_level")).alias("needs_reorder"),
    )


def revenue_restatements(lines: DataFrame) -> DataFrame:
    """How each sales month's reported revenue grew as late files arrived.

    Reports are drawn at the start of every month (UTC) over the lines received before.  Copies of a
    sale share all that a report counts, so a sale enters with its first copy and never changes again:
    one aggregation by sale, then sums per sales month and report.
    """
    sales = lines.where(is_valid_sale() & F.col("received_at").isNotNull())
    first_received = sales.groupBy(*SALE_KEY).agg(F.min("received_at").alias("received_at"))
    added = first_received.groupBy(
        F.trunc("sale_date", "month").alias("sale_month"),
        F.add_months(F.trunc(utc_date("received_at"), "month"), 1).alias("reported_on"),
    ).agg(F.count(F.lit(1)).alias("sales"), F.sum(revenue_exact()).alias("revenue"))
    so_far = Window.partitionBy("sale_month").orderBy("reported_on")
    return added.select(
        "sale_month",
        "reported_on",
        F.sum("sales").over(so_far).alias("transactions"),
        round_money(F.sum("revenue").over(so_far)).alias("revenue"),
        round_money(F.coalesce("revenue", F.lit(0))).alias("revenue_change"),
    )
