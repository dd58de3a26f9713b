"""Bounded samples of labelled texts, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1_000_003


def per_label(labelled: DataFrame, label: str, texts: int) -> tuple[DataFrame, dict]:
    """About ``texts`` distinct whole texts of each label, as columns ``text`` and ``label``.

    Also returns how many rows of the whole table have each label.

    A text is picked by its hash, so the choice does not depend on how rows are partitioned, and
    repeated texts count once.  Rows with a NULL text or label are passed over.
    """
    labelled = labelled.select("text", F.col(label).alias("label")).where("text is not null and label is not null")
    picked, sizes = _picked(labelled.withColumn("hash", F.xxhash64("text")), texts)
    return picked.select("text", "label").dropDuplicates(), sizes


def per_joined_label(documents: DataFrame, labels: DataFrame, texts: int) -> tuple[DataFrame, dict]:
    """As ``per_label``, for texts and labels in two tables, as ``id`` and ``text``, and ``id`` and ``label``.

    Ids and hashes are joined first.  Only the texts picked by them are read and moved.
    """
    hashes = documents.where("text is not null").select("id", F.xxhash64("text").alias("hash"))
    picked, sizes = _picked(hashes.join(labels.where("label is not null"), "id"), texts)
    # As many rows as texts are wanted, so they fit into every task.
    chosen = picked.groupBy("label", "hash").agg(F.min("id").alias("id")).select("id", "label")
    return documents.select("id", "text").join(F.broadcast(chosen), "id").select("text", "label").dropDuplicates(), sizes


def _picked(hashed: DataFrame, texts: int) -> tuple[DataFrame, dict]:
    """Rows whose ``hash`` is picked for their ``label``, and the rows of each label."""
    counted = hashed.groupBy("label").agg(F.count("*").alias("rows"), F.approx_count_distinct("hash").alias("distinct")).collect()
    sizes = {row["label"]: row["rows"] for row in counted}
    if not sizes:
        return hashed, sizes
    # Copies are picked together and folded into one, so the share is one of distinct texts.
    share = F.create_map(*(F.lit(x) for row in counted for x in (row["label"], min(1.0, texts / max(1, row["distinct"])))))
    return hashed.where(F.pmod("hash", F.lit(BUCKETS)) < share[F.col("label")] * BUCKETS), sizes
