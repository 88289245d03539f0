"""From raw documents to training sequences, in five stages.

Quality comes first, as it is cheap and removes most; near copies go before
personal data is replaced, so that fewer texts are rewritten; packing comes last.
Each stage's result is written as Parquet and read again, so a lost executor costs
at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.llm.packing import pack_documents
from adpulse.llm.quality_rules import keep_good, train_rules
from adpulse.llm.simhash import keep_one_of_each
from adpulse.llm.subwords import keep_likely_good, train_quality
from adpulse.llm.surrogates import replace_personal_data, secret_key
from adpulse.session import scratch_path
from adpulse.sources.tables import load


def quality_classifier(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the classifier trained on the labels under ``base`` finds good."""
    return keep_likely_good(docs, train_quality(load(spark, base, "documents"), load(spark, base, "labels")))


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the fixed rules and the boosted trees."""
    return keep_good(docs, train_rules(load(spark, base, "documents"), load(spark, base, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with surrogates for personal data by the session's secret key."""
    return replace_personal_data(docs, secret_key(spark))


def packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of all documents in training sequences, with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Runs all stages over the documents under ``base``; returns the packed sequences."""
    docs, root = load(spark, base, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
