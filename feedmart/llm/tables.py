"""Intermediate tables and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.sources.store import scratch_location


def written(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """The same rows, read back from a new folder on the cluster's shared storage.

    This computes them once, and a lost executor costs no more than reading them again.
    """
    path = scratch_location(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def written_by_key(df: DataFrame, spark: SparkSession, purpose: str, key: str) -> DataFrame:
    """As ``written``, with the rows stored by a hash of ``key``, so that joins on it need not move them."""
    path, name = scratch_location(spark, purpose), f"written_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the name only; the files stay
    return rows


def components(links: DataFrame, spark: SparkSession) -> DataFrame:
    """Connected components of an undirected graph given by columns ``a`` and ``b``.

    Returns ``node`` and ``component``, the smallest node it is connected to, for every node with a
    link to another.  Every pass hangs each node's larger neighbours on its smallest one, then each
    node and its smaller neighbours on the smallest of those, which ends after a number of passes
    that grows with the logarithm of the graph's diameter.  No neighbourhood is gathered anywhere.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = written(links, spark, "links")  # every pass reads them several times
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(smaller.union(least).distinct(), spark, "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
