"""Folds over explicit buckets.

Folding "per partition, then across partitions" depends on how rows happen
to be partitioned.  Here the bucket and the position inside it are columns,
so the result is the same on any cluster layout, and every fold is a
``groupBy`` with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_of(key: str | Column, n: int) -> Column:
    """Non-negative remainder of ``key`` modulo ``n``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(k, F.lit(n))


def fold_sum(df: DataFrame, value: str, out: str = "total") -> DataFrame:
    """Sum from zero: NULLs ignored, 0 when there is nothing to add."""
    return df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("double").alias(out))


def bucket_max_sum(df: DataFrame, bucket: Column, value: str, n: int, zeros: Sequence[int]) -> DataFrame:
    """For each zero value z: z + sum over buckets 0..n-1 of max(z, bucket max).

    Empty buckets (and buckets of only NULLs) contribute z.  One aggregation
    per bucket, then one tiny aggregation over at most ``n`` rows.
    """
    per_bucket = df.groupBy(bucket.alias("__b")).agg(F.max(value).alias("__m"))
    exprs = []
    for z in zeros:
        zl = F.lit(z)
        filled = F.coalesce(F.sum(F.greatest(F.coalesce(F.col("__m"), zl), zl)), F.lit(0))
        empty = F.lit(n) - F.count(F.lit(1))
        exprs.append(F.struct(zl.cast("int").alias("z"), (zl + filled + zl * empty).cast("long").alias("result")))
    return per_bucket.agg(F.array(*exprs).alias("__r")).select(F.explode("__r").alias("__r")).select("__r.*")


def keyed_bucket_max_sum(
    df: DataFrame, bucket: Column, key: str, value: str, zeros: Sequence[int]
) -> DataFrame:
    """For each zero value z and key: sum over buckets holding the key of max(z, key max there)."""
    per = df.groupBy(bucket.alias("__b"), key).agg(F.max(value).alias("__m"))
    parts = []
    for z in zeros:
        zl = F.lit(z)
        parts.append(
            per.groupBy(key).agg(F.sum(F.greatest(F.coalesce(F.col("__m"), zl), zl)).cast("long").alias("result"))
            .select(zl.cast("int").alias("z"), key, "result")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bucket_sums(df: DataFrame, bucket: Column, value: str) -> DataFrame:
    """One sum per non-empty bucket (NULL when all its values are NULL)."""
    return df.groupBy(bucket.alias("bucket")).agg(F.sum(value).alias("total"))


def bucket_arrays(df: DataFrame, bucket: str, position: str, value: str, out: str = "names") -> DataFrame:
    """Each bucket's values as one array in position order, NULL values kept in place."""
    return df.groupBy(F.col(bucket).alias("bucket")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(position), F.col(value)))), lambda s: s[value]).alias(
            out
        )
    )


def expand_range(df: DataFrame, n: str, keep: Sequence[str] = (), out: str = "i") -> DataFrame:
    """One row per integer 1..n of each row; n < 1 or NULL gives none."""
    rows = df.where(F.col(n) >= 1)
    return rows.select(*keep, F.col(n), F.explode(F.sequence(F.lit(1), F.col(n))).alias(out))
