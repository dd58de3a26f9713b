"""Approximate statistics: cheap distinct counts and per-day quantiles.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles the Greenwald-Khanna summary (``percentile_approx``).  Both are
partial aggregations of fixed size per group, so they cost the same for a
hot group as for any other and never gather a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.reports import valid_sales

# Relative standard deviation of the distinct-count sketches; 5 standard
# deviations stay within a 5% relative error.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most n / accuracy, a tenth of the 1% allowed.
QUANTILE_ACCURACY = 1_000


def approx_unique_counts(sales: DataFrame) -> DataFrame:
    """Estimated distinct customers and products of the valid sales; 0 for no sales."""
    return valid_sales(sales).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"),
        F.approx_count_distinct("product_id", DISTINCT_RSD).cast("double").alias("approx_products"),
    )


def approx_daily_unique_customers(sales: DataFrame) -> DataFrame:
    """Exact transactions and estimated distinct customers per sales day."""
    return valid_sales(sales).groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"),
    )


def approx_sale_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile of line revenue per day, with the exact count."""
    with_revenue = valid_sales(sales).where(F.col("line_revenue").isNotNull())
    return with_revenue.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("line_revenue", 0.5, QUANTILE_ACCURACY).alias("p50"),
        F.percentile_approx("line_revenue", 0.9, QUANTILE_ACCURACY).alias("p90"),
    )


def approx_unique_products_by_store(sales: DataFrame) -> DataFrame:
    """Exact lines and estimated distinct products per store (as sent, NULL included)."""
    return valid_sales(sales).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("product_id", DISTINCT_RSD).cast("double").alias("approx_products"),
    )
