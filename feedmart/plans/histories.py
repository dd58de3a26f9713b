"""Jobs that need what was known when: costs and tiers on the day of a sale, and people behind several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators import as_of, cleaning, persons
from feedmart.plans.layers import SILVER, silver_frames
from feedmart.sources import feeds
from feedmart.sources.feeds import SHOPPERS, STOCK
from feedmart.sources.store import checkpoint_root, replace_table


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_frames(spark, source_dir, None, ("sales",))["sales"]


def profit_at_cost_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly gross profit per product at the unit cost that applied on the day of each sale."""
    stock = cleaning.convert_stock(feeds.landed_feed(spark, source_dir, STOCK))
    return as_of.profit_at_cost_of_day(_sales(spark, source_dir), stock)


def spend_by_tier_held(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly spend by the loyalty tier that each customer held at the time of purchase."""
    customers = cleaning.convert_customers(feeds.landed_feed(spark, source_dir, SHOPPERS))
    return as_of.spend_by_tier_held(_sales(spark, source_dir), customers)


def unify_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """People registered under several customer ids, each once; the ids' persons are stored as ``customer_persons``."""
    checkpoint_root(spark)
    customers = cleaning.convert_customers(feeds.landed_feed(spark, source_dir, SHOPPERS))
    mapping = replace_table(persons.person_of(customers), spark, SILVER, "customer_persons")
    return persons.unify_customers(customers, mapping, _sales(spark, source_dir))
