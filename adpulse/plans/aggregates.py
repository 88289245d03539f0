"""Fold and bucket reports over the line items and nations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import folds
from adpulse.sources.tables import load


def fold_sum(spark: SparkSession, base: str) -> DataFrame:
    """Total line quantity, starting from zero."""
    return folds.fold_sum(load(spark, base, "lineitem"), "l_quantity")


def bucket_max_sum(spark: SparkSession, base: str, n: int = 6, zeros: tuple[int, ...] = (0, 5)) -> DataFrame:
    """z + sum over order-key buckets of max(z, largest line number)."""
    li = load(spark, base, "lineitem")
    return folds.bucket_max_sum(li, folds.bucket_of("l_orderkey", n), "l_linenumber", n, zeros)


def keyed_bucket_max_sum(
    spark: SparkSession, base: str, n: int = 4, zeros: tuple[int, ...] = (0, 100)
) -> DataFrame:
    """Per return flag: sum over buckets of max(z, largest line number)."""
    li = load(spark, base, "lineitem")
    return folds.keyed_bucket_max_sum(li, folds.bucket_of("l_orderkey", n), "l_returnflag", "l_linenumber", zeros)


def bucket_sums(spark: SparkSession, base: str, n: int = 6) -> DataFrame:
    li = load(spark, base, "lineitem")
    return folds.bucket_sums(li, folds.bucket_of("l_orderkey", n), "l_linenumber")


def bucket_arrays(spark: SparkSession, base: str) -> DataFrame:
    return folds.bucket_arrays(load(spark, base, "nation"), "n_regionkey", "n_nationkey", "n_name")


def expand_range(spark: SparkSession, base: str) -> DataFrame:
    li = load(spark, base, "lineitem")
    return folds.expand_range(li, "l_linenumber", keep=["l_orderkey"]).withColumnRenamed("l_linenumber", "n")


FOLD_SUM_SQL = "SELECT coalesce(sum(l_quantity), 0)::DOUBLE AS total FROM lineitem"

BUCKET_MAX_SUM_SQL = """
WITH b AS (SELECT range AS bucket FROM range(6)),
m AS (SELECT l_orderkey % 6 AS bucket, max(l_linenumber) AS mx FROM lineitem GROUP BY 1),
z AS (SELECT unnest([0, 5]) AS z)
SELECT z::INTEGER AS z, (z + sum(greatest(coalesce(mx, z), z)))::BIGINT AS result
FROM z CROSS JOIN b LEFT JOIN m USING (bucket) GROUP BY z
"""

KEYED_BUCKET_MAX_SUM_SQL = """
WITH m AS (SELECT l_orderkey % 4 AS bucket, l_returnflag, max(l_linenumber) AS mx FROM lineitem GROUP BY ALL),
z AS (SELECT unnest([0, 100]) AS z)
SELECT z::INTEGER AS z, l_returnflag, sum(greatest(coalesce(mx, z), z))::BIGINT AS result
FROM z CROSS JOIN m GROUP BY ALL
"""

BUCKET_SUMS_SQL = "SELECT l_orderkey % 6 AS bucket, sum(l_linenumber) AS total FROM lineitem GROUP BY 1"

BUCKET_ARRAYS_SQL = "SELECT n_regionkey AS bucket, list(n_name ORDER BY n_nationkey) AS names FROM nation GROUP BY 1"

EXPAND_RANGE_SQL = """
SELECT l_orderkey, l_linenumber AS n, i::INTEGER AS i
FROM lineitem, range(1, l_linenumber + 1) AS t(i) WHERE l_linenumber >= 1
"""
