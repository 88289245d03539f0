"""A bounded sample of labelled documents, for training small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Up to ``limit`` labelled documents, ``(doc_id, text, quality)``, the same ones on every run.

    Held-out documents, labels without a value and ids whose labels disagree take no
    part; of documents that share an id, one does.  The ids come in the order of
    their hashes, so the sample spreads over the whole table.
    """
    agreed = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("top"))
        .where("quality = top")
    )
    # At most ``limit`` rows of two numbers: small enough to send to every task.
    chosen = agreed.select(F.col("doc_id").alias("labelled"), "quality").orderBy(F.xxhash64("labelled"), "labelled").limit(limit)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), texts["doc_id"] == chosen["labelled"])
    return found.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("quality").alias("quality"))
