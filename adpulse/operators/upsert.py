"""Keyed upserts into partitioned Parquet tables.

Parquet has no MERGE, so an upsert reads only the partitions the new rows
touch, replaces rows whose full key matches (NULL equal to NULL), keeps the
others, and swaps the merged partitions in with a dynamic partition
overwrite.  Partitions the update does not touch are never read or
rewritten, and running the same update twice leaves the table unchanged.  The
swap assumes a single writer per table.
"""

from __future__ import annotations

import shutil
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.joins import null_safe_anti_join
from adpulse.session import local_dir, scratch_path

# So many rows of a few hundred bytes can be counted and sorted in 400 MB of a task's memory.
ROWS_PER_TASK = 200_000
ROWS_PER_PAGE = 10_000_000


class DuplicateKeyError(ValueError):
    """The update holds the same key more than once."""


def read_if_exists(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | str | None = None
) -> DataFrame | None:
    """The table at ``path``, or None if there is none yet.

    With ``schema`` the table is read under it, which also fixes the types of
    folder partition columns (otherwise inferred from the folder names).
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def merge_by_key(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Existing rows whose key is absent from ``updates``, plus all updates."""
    kept = null_safe_anti_join(existing, updates, keys)
    return kept.unionByName(updates.select(*existing.columns))


def assert_unique_keys(updates: DataFrame, keys: Sequence[str]) -> None:
    dup = updates.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise DuplicateKeyError(f"update holds repeated keys on {list(keys)}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created earlier in the same run."""
    local = local_dir(path)
    if local is not None:
        shutil.rmtree(local, ignore_errors=True)
        return
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def merge_neighbours(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str], partition_cols: Sequence[str], near: Sequence[str]
) -> DataFrame:
    """``merge_by_key`` in one shuffle that keeps rows of a partition together if they are equal in ``near``.

    Such neighbours compress well, which suits tables with many rows for each
    value of ``near``.  ``keys`` must hold the columns of both other lists.
    """
    both = existing.withColumn("__new", F.lit(False)).unionByName(updates.withColumn("__new", F.lit(True)))
    tasks = 1 + both.count() // ROWS_PER_TASK
    dealt = both.withColumn("__near", F.xxhash64(*near)).repartitionByRange(tasks, *partition_cols, "__near")
    order = [*partition_cols, "__near", *near, *[k for k in keys if k not in {*partition_cols, *near}]]
    newest = dealt.withColumn("__newest", F.max("__new").over(Window.partitionBy(*order)))
    return newest.where(F.col("__new") == F.col("__newest")).select(*existing.columns)


def _write_partitioned(
    df: DataFrame, path: str, partition_cols: Sequence[str], dynamic: bool = False, clustered: bool = False
) -> None:
    """Write ``df`` partitioned by ``partition_cols``, clustered so each
    partition gets few files (adaptive execution splits a hot partition and
    merges small ones).  Rows that are ``clustered`` already stay where they are.

    Neighbouring rows may go through the same long list of values again and again.
    Zstandard stores such repeats in hardly any space, but only within a page, so a
    page ends by its size and not after 20,000 rows."""
    writer = (df if clustered else df.hint("rebalance", *partition_cols)).write.mode("overwrite")
    writer = writer.options(**{"compression": "zstd", "parquet.page.row.count.limit": ROWS_PER_PAGE})
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path)


def upsert_partitions(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    check_unique: bool = False,
    near: Sequence[str] = (),
) -> None:
    """Upsert ``updates`` into the Parquet table at ``path``.

    ``keys`` is the full row key (it should include the partition columns);
    ``partition_cols`` are the folder partition columns.  Only partitions that
    occur in ``updates`` are read and rewritten.  The updates are computed
    once: written straight to a new table, or otherwise staged and merged
    with the touched partitions.

    Give ``near`` if few tasks of ``updates`` hold rows of the same partition and
    rows that are equal in these key columns follow each other.  The updates are
    then written as they lie, without a shuffle.
    """
    clustered = bool(near)
    if check_unique:
        assert_unique_keys(updates, keys)
    existing = read_if_exists(spark, path, schema=updates.schema)
    if existing is None:
        _write_partitioned(updates, path, partition_cols, dynamic=True, clustered=clustered)
        return
    staged_updates = scratch_path(spark, "upsert_updates")
    _write_partitioned(updates, staged_updates, partition_cols, clustered=clustered)
    upd = spark.read.schema(updates.schema).parquet(staged_updates)
    # The touched partitions: one row per partition value, bounded by the
    # number of partitions the update writes, so broadcasting is safe.
    touched = F.broadcast(upd.select(*partition_cols).distinct())
    cond = reduce(lambda a, b: a & b, [existing[c] == touched[c] for c in partition_cols])
    affected = existing.join(touched, cond, "left_semi")
    upd = upd.select(*existing.columns)
    if near:
        merged = merge_neighbours(affected, upd, keys, partition_cols, near)
    else:
        merged = merge_by_key(affected, upd, keys)
    # A dynamic partition overwrite writes into its own staging folder and
    # swaps the touched partitions only when the job commits, so the merge can
    # read the old files of those partitions while it writes (a retried task
    # reads the same old files).
    _write_partitioned(merged, path, partition_cols, dynamic=True, clustered=clustered)
    remove_own_folder(spark, staged_updates)


def append_new(
    spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str], partition_cols: Sequence[str]
) -> None:
    """Append the rows whose key the table at ``path`` doesn't hold yet, one row for each key.

    Copies of a row must fall into the same partition, so only the partitions that
    ``rows`` touch are searched, however large the table is.  ``partition_cols`` must not
    be NULL.  Appending the same rows again adds nothing.
    """
    rows = rows.dropDuplicates(list(keys))
    existing = read_if_exists(spark, path, schema=rows.schema)
    if existing is not None:
        # One row for each touched partition, so broadcasting is safe.
        touched = F.broadcast(rows.select(*partition_cols).distinct())
        stored = existing.join(touched, list(partition_cols), "left_semi")
        rows = null_safe_anti_join(rows, stored, keys)
    rows.hint("rebalance", *partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(path)
