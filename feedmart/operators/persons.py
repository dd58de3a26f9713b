"""People who are registered under several customer ids.

Two ids belong to one person when they share an e-mail address, or both a phone number and a name.
Ids are never paired with each other.  Each id and each shared value pass on the smallest person they
have seen, until nothing changes.  A value that very many ids share costs one row per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.metrics import round_money
from feedmart.operators.reports import line_count, revenue_exact, valid_sales


def _same_name(name: Column) -> Column:
    """A name without differences of case and white space."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def shared_values(customer_rows: DataFrame) -> DataFrame:
    """What links customers: each ``customer_id`` with every ``value`` that another id has too."""
    by_email = F.struct(F.col("email").alias("first"), F.lit(None).cast("string").alias("second"))
    by_phone = F.struct(F.col("phone").alias("first"), _same_name(F.col("customer_name")).alias("second"))
    values = F.array(F.when(F.col("email").isNotNull(), by_email), F.when(F.col("phone").isNotNull() & F.col("customer_name").isNotNull(), by_phone))
    held = customer_rows.where("customer_id is not null").select("customer_id", F.explode(values).alias("value")).where("value is not null").distinct()
    shared = held.groupBy("value").agg(F.count("*").alias("ids")).where("ids > 1").select("value")
    return held.join(shared, "value")


def person_of(customer_rows: DataFrame) -> DataFrame:
    """The smallest id of the person behind each ``customer_id`` that appears, as ``person_id``.

    Intermediate results are checkpointed, so the session needs a checkpoint folder.
    """
    links = shared_values(customer_rows).checkpoint()
    found = links.select("customer_id", F.col("customer_id").alias("person_id"), F.lit(True).alias("moved")).distinct().checkpoint()
    while not found.where("moved").isEmpty():
        least = links.join(found, "customer_id").groupBy("value").agg(F.min("person_id").alias("least"))
        reached = links.join(least, "value").groupBy("customer_id").agg(F.min("least").alias("least"))
        # The person reached may itself have been joined to a smaller one before.
        further = found.select(F.col("customer_id").alias("least"), F.col("person_id").alias("further"))
        best = F.least("least", F.coalesce("further", "least"))
        found = found.drop("moved").join(reached, "customer_id").join(further, "least", "left").select(
            "customer_id", best.alias("person_id"), (best < F.col("person_id")).alias("moved")
        ).checkpoint()
    ids = customer_rows.select("customer_id").where("customer_id is not null").distinct()
    return ids.join(found, "customer_id", "left").select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))


def unify_customers(customer_rows: DataFrame, persons: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per person: all ids, the latest known contact details, and the purchases of all ids together."""
    latest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("received_at", c)))[c].alias(c) for c in ("customer_name", "email", "phone")
    ]
    people = customer_rows.join(persons, "customer_id").groupBy("person_id").agg(F.sort_array(F.collect_set("customer_id")).alias("customer_ids"), *latest)
    bought = valid_sales(sales).groupBy("customer_id").agg(
        line_count().alias("orders"), F.sum(revenue_exact()).alias("revenue"), F.min("sale_date").alias("first"), F.max("sale_date").alias("last")
    )
    totals = bought.join(persons, "customer_id").groupBy("person_id").agg(
        F.sum("orders").alias("total_orders"), round_money(F.sum("revenue")).alias("total_spend"),
        F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"),
    )
    return people.join(totals, "person_id", "left")
