"""Prepare documents for language-model training: filter, deduplicate, decontaminate, encode.

Each stage takes the session, the documents that the stage before it kept, and the folder that holds
the other tables.  All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import byte_bpe, decontamination, language_id, near_duplicates, queries, toxicity
from feedmart.sources.store import scratch_location

LEAST_LANGUAGE_SCORE = 0.5
LEAST_KNOWN = 0.5  # of the share of known words that is usual in the texts learned from


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below its threshold."""
    return docs.where(toxicity.score(F.col("text"), queries.toxicity_model(spark, sf_dir)) < queries.TOXIC_FROM)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model knows; texts without letters or of unclear language go."""
    model = queries.language_model(spark, sf_dir)
    found = docs.select(F.struct("*").alias("doc"), language_id.identify(F.col("text"), model).alias("found"))
    clear = (F.col("found.score") >= LEAST_LANGUAGE_SCORE) & (F.col("found.known") >= LEAST_KNOWN * model.usually_known)
    return found.where(clear).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each class of near-duplicates."""
    classes = near_duplicates.classes(docs.select(F.col("doc_id").alias("id"), "text"), spark)
    return docs.join(classes.where("id <> class_id").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    indexes = decontamination.build_indexes(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(decontamination.leaked_items(F.col("text"), indexes)) == 0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a digest of the bytes that they decode to."""
    ranks = queries.vocabulary_ranks()
    ids = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return ids.withColumn("decoded_sha256", F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing and rereading the result of each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_location(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
