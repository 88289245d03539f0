"""1-based positions in a global sort order, without one-partition windows.

``row_number()`` over an unpartitioned window pulls every row into a single
task.  Here the sort stays distributed: rows are range-partitioned and sorted,
each row learns its partition and its index inside that partition, the small
table of per-partition row counts gives each partition's offset, and
position = offset + index + 1.  The sorted rows are checkpointed to the shared
folder first, so both branches see the same partitioning even if a task is
retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import checkpoint_root

# Rows in one partition fit in the low 33 bits of monotonically_increasing_id.
_LOW_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add column ``name``: the 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique key) for positions to
    be repeatable.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__index", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count.
    counts = sorted_rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna({"__offset": 0})
    # One row per partition of the sort: bounded by the partition count.
    positioned = sorted_rows.join(F.broadcast(offsets), "__part")
    return positioned.select(
        (F.col("__offset") + F.col("__index") + F.lit(1)).cast("long").alias(name),
        *[F.col(c) for c in df.columns],
    )
