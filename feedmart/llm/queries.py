"""The operators applied to whole tables of texts, pages and vectors.

Each function takes the session and the folder that holds the tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import (
    backoff_scores, byte_bpe, decontamination, language_id, near_duplicates, permutation_index, piece_bpe, token_counts, toxicity, url_filter, warc,
)
from feedmart.sources.store import scratch_location

VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
ALLOWED = ["com/", "www.example.com/en/"]
BLOCKED = ["example.com/en/", "net/es/", "net/fr/"]
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_ranks(vocabulary: str | None = None) -> dict[bytes, int]:
    """Ranks of a vocabulary file; by default that in the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def _remainder(divisor: int):
    """Remainder of a checksum of the document's id, which splits learning from held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Learned from the labelled documents that are not held out."""
    labels = _table(spark, folder, "labels").where(_remainder(3) != 1).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return toxicity.fit(_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text"), labels)


def language_model(spark: SparkSession, folder: str) -> language_id.LanguageModel:
    """Learned from the documents that are not held out."""
    return language_id.fit(_table(spark, folder, "documents").where(_remainder(5) != 0))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items: a row for each document and item."""
    indexes = decontamination.build_indexes(_table(spark, folder, "benchmark"))
    found = _table(spark, folder, "documents").select("doc_id", F.explode(decontamination.leaked_items(F.col("text"), indexes)).alias("leak"))
    return found.select("doc_id", "leak.*")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as a web archive and read back, with equal payloads stored once."""
    path = scratch_location(spark, "archive")
    warc.write_pages(_table(spark, folder, "pages"), path)
    page = lambda record: F.regexp_extract(record, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return warc.read_archives(spark, path).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document; documents like no other are classes of one."""
    documents = _table(spark, folder, "documents").select("doc_id", F.col("text"))
    found = near_duplicates.classes(documents.withColumnRenamed("doc_id", "id"), spark).withColumnRenamed("id", "doc_id")
    return documents.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def backoff_scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log score and perplexity of every document under the n-gram counts of all documents."""
    scored = backoff_scores.score(_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text"), spark)
    return scored.select(F.col("id").alias("doc_id"), "words", "log_score", F.exp(-F.col("log_score") / F.col("words")).alias("perplexity"))


def line_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each line of every document, from one encoding of the whole document.

    A NULL text counts as an empty one: a single line without tokens.
    """
    text = F.coalesce("text", F.lit(""))
    counts = token_counts.section_tokens(text, token_counts.line_lengths(text), vocabulary_ranks(vocabulary))
    return _table(spark, folder, "documents").select("doc_id", F.posexplode(counts).alias("line", "n_tokens"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = permutation_index.nearest(vectors, vectors.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    score = toxicity.score(F.col("text"), toxicity_model(spark, folder))
    scored = _table(spark, folder, "documents").select("doc_id", (_remainder(3) == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    predicted = language_id.identify(F.col("text"), language_model(spark, folder))
    found = _table(spark, folder, "documents").select("doc_id", (_remainder(5) == 0).alias("held_out"), predicted.alias("predicted"))
    return found.select("doc_id", "held_out", "predicted.lang_pred", "predicted.score")


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return digests(_table(spark, folder, "documents"), vocabulary_ranks(vocabulary))


def digests(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token count, digest of the ids joined by spaces, and digest of the decoded bytes of each document."""
    encoded = documents.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def piece_encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as digests.

    ``model`` is a model file, by default that in the folder that TOKENIZER_DIR names.
    """
    pieces = piece_bpe.read_model(model or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    encoded = _table(spark, folder, "documents").select("doc_id", piece_bpe.encode(F.col("text"), pieces).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(piece_bpe.decode(F.col("ids"), pieces), 256).alias("decoded_sha256"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    pages = _table(spark, folder, "pages").select(F.col("page_id").alias("id"), "url")
    return url_filter.judge(pages, ALLOWED, BLOCKED).select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict")
