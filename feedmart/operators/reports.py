"""The reporting (gold) step: the five business tables.

Each report aggregates before it joins: sales are reduced to one row per
product or customer first, so a join only ever meets dimension-sized inputs
and never the sales lines themselves.  Money is summed as exact decimals and
rounded once, half away from zero (see ``functions.metrics``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.metrics import (
    MONEY_SCALE,
    mean_money,
    mean_units,
    money_units,
    ratio_places,
    rounded_ratio,
    round_money,
    scaled,
    whole,
)
from feedmart.functions.parsing import money_of, money_times

DAILY_COLUMNS = ("sale_date", "total_revenue", "total_transactions", "total_units_sold", "avg_order_value")
PRODUCT_COLUMNS = (
    "product_id", "product_name", "category", "total_units_sold", "total_revenue", "avg_selling_price",
    "unit_cost", "gross_margin_pct",
)
HEALTH_COLUMNS = (
    "product_id", "product_name", "category", "supplier", "stock_qty", "reorder_level", "units_sold_period",
    "inventory_turnover_ratio", "reorder_urgency", "is_low_stock",
)
CUSTOMER_SUMMARY_TOTALS = ("total_orders", "total_spend", "avg_order_value", "first_purchase", "last_purchase")
KPI_COLUMNS = (
    "total_revenue", "total_transactions", "avg_order_value", "total_units_sold", "unique_customers",
    "unique_products_sold", "period_start", "period_end",
)

OUT_OF_STOCK = "OUT OF STOCK"
REORDER_NOW = "REORDER NOW"
WATCH = "WATCH"
OK = "OK"


def valid_sales(sales: DataFrame) -> DataFrame:
    """The sales lines every report starts from; the filter reaches the Parquet scan."""
    return sales.where(F.col("is_valid_record"))


def revenue_exact() -> Column:
    """Exact decimal revenue of a valid silver line (NULL when its quantity is NULL)."""
    return money_times("quantity", "unit_price")


def line_count() -> Column:
    """Sales lines counted as rows: every line carries a sale_id, so this equals count(sale_id).

    Counting rows rather than a survivor column leaves the reports depending
    only on the duplicate key, so Catalyst prunes the survivor choice and the
    deduplication runs as a plain hash aggregation.
    """
    return F.count(F.lit(1))


def revenue_aggs(prefix: str = "rev") -> list[Column]:
    """Exact revenue sum and the number of lines with revenue."""
    return [F.sum(revenue_exact()).alias(f"{prefix}_sum"), F.count(revenue_exact()).alias(f"{prefix}_n")]


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, transactions, units and mean sale value per sale date."""
    daily = valid_sales(sales).groupBy("sale_date").agg(
        *revenue_aggs(),
        line_count().alias("total_transactions"),
        F.sum("quantity").alias("total_units_sold"),
    )
    return daily.select(
        "sale_date",
        round_money("rev_sum").alias("total_revenue"),
        "total_transactions",
        "total_units_sold",
        mean_money("rev_sum", "rev_n").alias("avg_order_value"),
    )


def gross_margin_pct(price_cents: Column, unit_cost: Column) -> Column:
    """(price - cost) / price * 100 to one place, from the rounded price; NULL for a zero price."""
    price_units = whole(price_cents) * F.lit(10 ** (MONEY_SCALE - 2)).cast("decimal(38,0)")
    num = (price_units - money_units(money_of(unit_cost))) * F.lit(1000).cast("decimal(38,0)")
    return scaled(rounded_ratio(num, price_units), 1)


def product_performance(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Units, revenue, mean selling price and gross margin per sold product."""
    per_product = valid_sales(sales).groupBy("product_id").agg(
        F.sum("quantity").alias("total_units_sold"),
        *revenue_aggs(),
        F.sum(money_times(F.lit(1), "unit_price")).alias("price_sum"),
        F.count("unit_price").alias("price_n"),
    )
    dim = inventory.select("product_id", "product_name", "category", "unit_cost")
    joined = per_product.join(dim, "product_id", "left")
    price_cents = mean_units("price_sum", "price_n")
    return joined.select(
        "product_id",
        "product_name",
        "category",
        "total_units_sold",
        round_money("rev_sum").alias("total_revenue"),
        scaled(price_cents, 2).alias("avg_selling_price"),
        "unit_cost",
        gross_margin_pct(price_cents, F.col("unit_cost")).alias("gross_margin_pct"),
    )


def reorder_urgency(stock: Column | str = "stock_qty", reorder: Column | str = "reorder_level",
                    low: Column | str = "is_low_stock") -> Column:
    """First match: none in stock, at or below the reorder level, within 1.5 times it, else OK."""
    s = F.col(stock) if isinstance(stock, str) else stock
    r = F.col(reorder) if isinstance(reorder, str) else reorder
    lo = F.col(low) if isinstance(low, str) else low
    return (
        F.when(s == 0, F.lit(OUT_OF_STOCK))
        .when(lo, F.lit(REORDER_NOW))
        .when(F.lit(2) * s.cast("long") <= F.lit(3) * r.cast("long"), F.lit(WATCH))
        .otherwise(F.lit(OK))
    )


def turnover_ratio(units: Column, stock: Column) -> Column:
    """Units sold per unit in stock to two places; a stock below 1 or NULL counts as 1."""
    return ratio_places(units, F.greatest(stock, F.lit(1)), 2)


def units_by_product(sales: DataFrame) -> DataFrame:
    return valid_sales(sales).groupBy("product_id").agg(F.sum("quantity").alias("units_sold_period"))


def inventory_health(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Stock, units sold, turnover and reorder urgency for every inventory product."""
    joined = inventory.join(units_by_product(sales), "product_id", "left")
    units = F.coalesce(F.col("units_sold_period"), F.lit(0).cast("long"))
    return joined.select(
        "product_id",
        "product_name",
        "category",
        "supplier",
        "stock_qty",
        "reorder_level",
        units.alias("units_sold_period"),
        turnover_ratio(units, F.col("stock_qty")).alias("inventory_turnover_ratio"),
        reorder_urgency().alias("reorder_urgency"),
        "is_low_stock",
    )


def customer_totals(sales: DataFrame) -> DataFrame:
    """Orders, spend, mean order value and purchase span per customer id."""
    per_customer = valid_sales(sales).groupBy("customer_id").agg(
        line_count().alias("total_orders"),
        *revenue_aggs(),
        F.min("sale_date").alias("first_purchase"),
        F.max("sale_date").alias("last_purchase"),
    )
    return per_customer.select(
        "customer_id",
        "total_orders",
        round_money("rev_sum").alias("total_spend"),
        mean_money("rev_sum", "rev_n").alias("avg_order_value"),
        "first_purchase",
        "last_purchase",
    )


def customer_summary(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Every customer row with its purchase totals; non-buyers keep NULL totals."""
    return customers.join(customer_totals(sales), "customer_id", "left")


def executive_kpis(sales: DataFrame) -> DataFrame:
    """One row of headline figures; counts are 0 and the rest NULL when there are no sales."""
    v = valid_sales(sales)
    kpis = v.agg(
        *revenue_aggs(),
        line_count().alias("total_transactions"),
        F.sum("quantity").alias("total_units_sold"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products_sold"),
        F.min("sale_date").alias("period_start"),
        F.max("sale_date").alias("period_end"),
    )
    return kpis.select(
        round_money("rev_sum").alias("total_revenue"),
        "total_transactions",
        mean_money("rev_sum", "rev_n").alias("avg_order_value"),
        "total_units_sold",
        "unique_customers",
        "unique_products_sold",
        "period_start",
        "period_end",
    )


def report_order(name: str) -> list[Column]:
    """Serving order of a report; the key breaks ties so the order is total."""
    orders = {
        "daily_revenue": [F.col("sale_date").asc()],
        "product_performance": [F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()],
        "inventory_health": [
            F.col("inventory_turnover_ratio").desc_nulls_last(),
            F.col("product_id").asc_nulls_last(),
        ],
        "customer_summary": [F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc_nulls_last()],
    }
    return orders.get(name, [])
