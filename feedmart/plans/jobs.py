"""Jobs for the quality, analysis and reconciliation reports.

Each job takes the SparkSession and the folder holding the feed tables and
returns a DataFrame.  Jobs that derive from the gold reports compute them in
the same plan instead of reading stored tables, so a job depends only on the
feeds it is given.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators import analysis, approx, cleaning, forecasts, quality, reports
from feedmart.plans.layers import SILVER, silver_frames, write_silver
from feedmart.sources import feeds, text_feed
from feedmart.sources.feeds import SALES, SHOPPERS, STOCK
from feedmart.sources.store import replace_table, table_location

log = logging.getLogger(__name__)


def _landed(spark, source_dir, feed, load_time=None, line_ids=False) -> DataFrame:
    return feeds.landed_feed(spark, source_dir, feed, load_time, line_ids)


# ----------------------------------------------------------------------------- quality


def profile_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and blanks per vendor column of the three feeds."""
    return quality.profile_feeds(
        feeds.read_feed(spark, source_dir, SALES),
        feeds.read_feed(spark, source_dir, STOCK),
        feeds.read_feed(spark, source_dir, SHOPPERS),
    )


def enforce_schema(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Declared-type check of the three feeds; a silver table is replaced only when its feed passes."""
    sources = {f: feeds.read_feed(spark, source_dir, f) for f in (SALES, STOCK, SHOPPERS)}
    report = quality.enforce_schema(sources[SALES], sources[STOCK], sources[SHOPPERS])
    stored = replace_table(report, spark, SILVER, "schema_report")
    for name, feed in (("sales", SALES), ("inventory", STOCK), ("customers", SHOPPERS)):
        try:
            quality.require_accepted(stored, feed)
        except quality.SchemaRejected as refusal:
            log.warning("not replacing silver %s: %s", name, refusal)
            continue
        write_silver(spark, name, feeds.land(sources[feed], feed, load_time))
    return stored


def excluded_records(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Every landed sales line missing from the reports, with the reasons."""
    return quality.excluded_records(_landed(spark, source_dir, SALES, load_time, line_ids=True))


def quarantine_bad_values(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Sales lines with unconvertible quantity or price text or a non-positive quantity, stored apart."""
    bad = quality.quarantine_bad_values(_landed(spark, source_dir, SALES, load_time))
    return replace_table(bad, spark, SILVER, "quarantined_sales")


def duplicate_sale_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each group of logically duplicate sales lines with the surviving sale_id."""
    return quality.duplicate_sale_groups(_landed(spark, source_dir, SALES))


def inventory_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose snapshots disagree on stock for one date."""
    return quality.inventory_conflicts(_landed(spark, source_dir, STOCK))


def repeated_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids sent more than once, with versions and latest contact details."""
    return quality.repeated_customer_ids(_landed(spark, source_dir, SHOPPERS))


def file_ingest_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, defects and sale-date range per delivered sales file."""
    return quality.file_ingest_audit(_landed(spark, source_dir, SALES))


def vendor_scorecard(spark: SparkSession, source_dir: str, late_days: int = 7) -> DataFrame:
    """Quality shares of each vendor's sales feed."""
    return quality.vendor_scorecard(_landed(spark, source_dir, SALES), late_days)


def date_format_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date patterns each vendor sends, with their shares."""
    return quality.date_format_mix(_landed(spark, source_dir, SALES))


def late_arrivals(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Sales lines received more than ``days`` after their sale date."""
    return quality.late_arrivals(_landed(spark, source_dir, SALES), days)


def incomplete_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows without a usable e-mail or phone."""
    return quality.incomplete_contacts(_landed(spark, source_dir, SHOPPERS))


# ----------------------------------------------------------------------------- analysis


def _silver(spark, source_dir, *names):
    return silver_frames(spark, source_dir, None, names)


def unknown_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid sales of products missing from the inventory."""
    s = _silver(spark, source_dir, "sales", "inventory")
    return analysis.unknown_product_sales(s["sales"], s["inventory"])


def unknown_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid sales by customer ids missing from the customer table."""
    s = _silver(spark, source_dir, "sales", "customers")
    return analysis.unknown_customer_sales(s["sales"], s["customers"])


def price_points_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every price each product sold at."""
    return analysis.price_points_by_product(_silver(spark, source_dir, "sales")["sales"])


def store_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, transactions, units and customers per store and day."""
    return analysis.store_daily_revenue(_silver(spark, source_dir, "sales")["sales"])


def _product_performance(spark, source_dir):
    s = _silver(spark, source_dir, "sales", "inventory")
    return reports.product_performance(s["sales"], s["inventory"]), s


def _inventory_health(spark, source_dir):
    s = _silver(spark, source_dir, "sales", "inventory")
    return reports.inventory_health(s["inventory"], s["sales"])


def _customer_summary(spark, source_dir):
    s = _silver(spark, source_dir, "sales", "customers")
    return reports.customer_summary(s["customers"], s["sales"])


def _daily(spark, source_dir):
    return reports.daily_revenue(_silver(spark, source_dir, "sales")["sales"])


def top_products_by_revenue(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k products with the highest revenue, ranked."""
    return analysis.top_products_by_revenue(_product_performance(spark, source_dir)[0], k)


def top_customers_by_spend(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k customers with the highest spend, ranked."""
    return analysis.top_customers_by_spend(_customer_summary(spark, source_dir), k)


def top_turnover_products(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k fastest-turning inventory products, ranked."""
    return analysis.top_turnover_products(_inventory_health(spark, source_dir), k)


def day_over_day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue change from each sales day to the next."""
    return analysis.day_over_day_revenue(_daily(spark, source_dir)).orderBy("sale_date")


def loyalty_tier_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, buyers and spend per loyalty tier."""
    return analysis.loyalty_tier_breakdown(_customer_summary(spark, source_dir))


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product performance rolled up to categories, with revenue shares."""
    return analysis.category_performance(_product_performance(spark, source_dir)[0])


def supplier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products, units, revenue and low stock per supplier."""
    pp, s = _product_performance(spark, source_dir)
    return analysis.supplier_performance(s["inventory"], pp)


def supplier_reorder_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products to reorder now, grouped by supplier."""
    return analysis.supplier_reorder_list(_inventory_health(spark, source_dir)).orderBy(
        *analysis.supplier_reorder_order()
    )


def monthly_category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by month and category with subtotals and a grand total."""
    s = _silver(spark, source_dir, "sales", "inventory")
    return analysis.monthly_category_rollup(s["sales"], s["inventory"])


def revenue_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily revenue series with every calendar day filled."""
    return analysis.revenue_calendar(_daily(spark, source_dir)).orderBy("sale_date")


def running_revenue_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date revenue and transactions per sales day."""
    return analysis.running_revenue_to_date(_daily(spark, source_dir)).orderBy("sale_date")


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales month's revenue in every monthly report that late files changed."""
    return analysis.revenue_restatements(cleaning.convert_sales(_landed(spark, source_dir, SALES)))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily, product and headline revenue agree within rounding."""
    s = _silver(spark, source_dir, "sales", "inventory")
    return analysis.revenue_reconciliation(
        reports.daily_revenue(s["sales"]),
        reports.product_performance(s["sales"], s["inventory"]),
        reports.executive_kpis(s["sales"]),
    )


def sales_count_reconciliation(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None
                               ) -> DataFrame:
    """Sales line counts from landing through cleaning to the reports, in one row."""
    landed = _landed(spark, source_dir, SALES, load_time, line_ids=True)
    lines = cleaning.with_sale_flags(quality.survivor_flags(cleaning.convert_sales(landed)))
    kept, valid = F.col("kept"), F.col("is_valid_record")
    daily = reports.daily_revenue(cleaning.clean_sales(landed))
    row = analysis.single_row(
        [
            lines.agg(
                F.count(F.lit(1)).alias("landed"),
                F.count_if(~kept).alias("duplicates_removed"),
                F.count_if(kept).alias("silver_rows"),
                F.count_if(kept & valid).alias("valid_rows"),
                F.count_if(kept & ~valid).alias("invalid_rows"),
                F.count_if(~kept | ~valid).alias("excluded"),
            ),
            daily.agg(F.coalesce(F.sum("total_transactions"), F.lit(0)).cast("long").alias("reported")),
        ]
    )
    return row.select(
        "landed",
        "duplicates_removed",
        "silver_rows",
        "valid_rows",
        "invalid_rows",
        "excluded",
        "reported",
        (
            (F.col("landed") == F.col("silver_rows") + F.col("duplicates_removed"))
            & (F.col("landed") == F.col("valid_rows") + F.col("excluded"))
            & (F.col("reported") == F.col("valid_rows"))
        ).alias("balanced"),
    )


def partitioned_sales_export(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None
                             ) -> DataFrame:
    """Valid silver sales written to one sub-folder per sale date, read back intact."""
    silver = cleaning.clean_sales(_landed(spark, source_dir, SALES, load_time))
    valid = reports.valid_sales(silver)
    replace_table(valid, spark, SILVER, "sales_by_day", partition_by=["sale_date"])
    back = spark.read.schema(valid.schema).parquet(table_location(spark, SILVER, "sales_by_day"))
    return back.select(*cleaning.SALES_COLUMNS)


# ----------------------------------------------------------------------------- raw files


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers and revenue of each first-purchase month, by months since then."""
    return analysis.customer_retention(silver_frames(spark, source_dir, None, ("sales",))["sales"])


def stock_out_forecast(spark: SparkSession, source_dir: str, today: dt.date = dt.date(2025, 12, 31),
                       window_days: int = 28) -> DataFrame:
    """Days each product's stock will last at its recent sales rate."""
    silver = silver_frames(spark, source_dir, None, ("sales", "inventory"))
    return analysis.stock_out_forecast(silver["inventory"], silver["sales"], today, window_days)


def forecast_store_revenue(spark: SparkSession, source_dir: str, last_day: dt.date = dt.date(2025, 11, 2)) -> DataFrame:
    """Revenue expected of each store on each of the 28 days after the last known one."""
    return forecasts.forecast_store_revenue(silver_frames(spark, source_dir, None, ("sales",))["sales"], last_day)


def parse_sales_files(spark: SparkSession, source_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Raw sales files parsed into the bronze sales layout, malformed lines kept visible, stored."""
    lines = feeds.read_table(spark, source_dir, "feed_text")
    parsed = text_feed.parse_feed_files(lines, SALES, load_time)
    return replace_table(parsed, spark, "bronze", "parsed_sales_files")


def corrupt_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every malformed line of the raw vendor files with its feed, field count and reason."""
    return text_feed.corrupt_records(feeds.read_table(spark, source_dir, "feed_text"))


# ----------------------------------------------------------------------------- approximate statistics


def approx_unique_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers and products of the valid sales.

    Duplicates share customer and product, so the lines are counted without removing them first.
    """
    lines = cleaning.convert_sales(feeds.landed_feed(spark, source_dir, feeds.SALES))
    return approx.approx_unique_counts(cleaning.with_sale_flags(lines))


def approx_daily_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact transactions and estimated distinct customers per day."""
    return approx.approx_daily_unique_customers(_silver(spark, source_dir, "sales")["sales"])


def approx_sale_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of line revenue per day."""
    return approx.approx_sale_value_quantiles(_silver(spark, source_dir, "sales")["sales"])


def approx_unique_products_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact lines and estimated distinct products per store."""
    return approx.approx_unique_products_by_store(_silver(spark, source_dir, "sales")["sales"])
