"""Reports that value each sale by what applied on its day: the unit cost, or the customer's tier.

A sale is matched to the newest version dated on or before it.  Sales are first summed by key and day,
so a product with a tenth of all sales is no more than one row a day.  Facts and versions are then
sorted together by key and day in one pass, which needs neither a range join nor a copy per version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.columns import utc_date
from feedmart.functions.metrics import money_units, percent_of, round_money
from feedmart.functions.parsing import money_of
from feedmart.operators.cleaning import STOCK_TIE_ORDER
from feedmart.operators.reports import revenue_exact, valid_sales


def with_version(facts: DataFrame, versions: DataFrame, key: str, day: str) -> DataFrame:
    """Facts with ``version``, the newest of their key on or before their day; NULL if there is none.

    ``versions`` has the key, the day from which it applies under the same name, and ``version``, with
    one row for each key and day.  Facts with a NULL key or day have no version.
    """
    fact = F.struct(*[F.col(c) for c in facts.columns]).alias("fact")
    known = versions.where(F.col(key).isNotNull() & F.col(day).isNotNull())
    rows = facts.select(key, day, fact, F.lit(1).alias("after")).unionByName(
        known.select(key, day, "version", F.lit(0).alias("after")), allowMissingColumns=True
    )
    # Versions come before facts of the same day, so that they already apply to them.
    order = Window.partitionBy(key).orderBy(day, "after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("version", F.last("version", ignorenulls=True).over(order)).where("after = 1").select("fact.*", "version")


def _month() -> Column:
    return F.trunc("sale_date", "month").alias("sale_month")


def profit_at_cost_of_day(sales: DataFrame, stock_rows: DataFrame) -> DataFrame:
    """Monthly gross profit of each product at the unit cost of each sale's day, from converted stock rows."""
    costs = stock_rows.where("last_updated is not null and unit_cost is not null").groupBy("product_id", F.col("last_updated").alias("sale_date")).agg(
        F.min(F.struct(*STOCK_TIE_ORDER)).alias("version")
    )
    daily = valid_sales(sales).groupBy("product_id", "sale_date").agg(F.sum(revenue_exact()).alias("revenue"), F.sum("quantity").alias("units"))
    costed = with_version(daily, costs, "product_id", "sale_date")
    # Room for 10^15 units a day and unit costs below 10^12.
    cost = F.col("units").cast("decimal(15,0)") * money_of("version.unit_cost").cast("decimal(22,10)")
    monthly = costed.groupBy("product_id", _month()).agg(
        F.sum("revenue").alias("revenue"), F.sum(F.when(F.col("version").isNotNull(), F.col("revenue"))).alias("costed"), F.sum(cost).alias("cost")
    ).withColumn("profit", F.col("costed") - F.col("cost"))
    return monthly.select(
        "product_id", "sale_month", round_money("revenue").alias("revenue"), round_money("costed").alias("costed_revenue"),
        round_money("cost").alias("cost"), round_money("profit").alias("gross_profit"),
        percent_of(money_units("profit"), money_units("costed")).alias("gross_margin_pct"),
    )


def spend_by_tier_held(sales: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Monthly buyers, sales and revenue by the loyalty tier held on the day of sale, from converted customer rows."""
    profiles = customer_rows.groupBy("customer_id", utc_date("received_at").alias("sale_date")).agg(
        F.max(F.struct("received_at", "email", "phone", "customer_name", "loyalty_tier")).alias("version")
    )
    daily = valid_sales(sales).groupBy("customer_id", "sale_date").agg(F.sum(revenue_exact()).alias("revenue"), F.count("*").alias("transactions"))
    held = with_version(daily, profiles, "customer_id", "sale_date")
    monthly = held.groupBy(
        _month(), F.col("version").isNotNull().alias("has_profile"), F.col("version.loyalty_tier").alias("loyalty_tier")
    ).agg(F.count_distinct("customer_id").alias("customers"), F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue"))
    return monthly.withColumn("revenue", round_money("revenue"))
