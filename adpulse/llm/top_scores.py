"""Exact search for the highest inner products, in three phases with a uniform threshold.

A score is the sum of parts: every vector is cut into ``PARTS`` stretches of
dimensions, and each stretch has its own list of scores.

1. Every group of rows sends the totals of the rows that lead its local lists.
   The k-th best of them is a cutoff that at least k rows reach.
2. The cutoff goes back to all groups.  A row can reach it only if one of its
   parts has at least the cutoff divided by the number of parts, so the groups
   collect just those entries.
3. What remains of their scores is resolved exactly, and the best k stay.

Groups hold a bounded number of rows each; a query meets every group once, and
only lists of k entries leave a group, so work is spread evenly and no task
gathers all scores of a query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.vector_groups import ROWS_AT_ONCE, TOP, best, extent, matrix, meet, merged, narrow, scaled, top_lists
from adpulse.session import scratch_path
from adpulse.sources.tables import load

PARTS = 2
SCALE = 64
#: Below any score: every row reaches it.
NO_CUTOFF = -(1 << 62)


def scaled_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows ``(vec_id, v)`` with each component as ``floor(scale * x)``, for every usable vector.

    Rows without an id, null vectors and those with a null, NaN or infinite
    component take no part.  Of rows that share an id, one counts (equal ones are
    the same vector; otherwise the smallest).
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), scaled(F.col("embedding"), scale).alias("v"))
    return rows.where("vec_id IS NOT NULL AND v IS NOT NULL").groupBy("vec_id").agg(F.min("v").alias("v"))


def exact_kind(width: int, most: int) -> type:
    """The fastest type in which sums of ``width`` products of components up to ``most`` are exact."""
    return np.float32 if width * most**2 < 1 << 24 else np.float64 if width * most**2 < 1 << 53 else np.int64


def top_inner_products(table: DataFrame, queries: Column, k: int = 20, scale: int = SCALE, path: str | None = None) -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows.

    ``table`` has ``vec_id`` and ``embedding``; ``queries`` says which rows ask.
    Returns ``(query_id, rank, vec_id, score)``, ties to the smaller ``vec_id``; a
    query with fewer other rows gets them all.
    """
    spark = table.sparkSession
    path = path or scratch_path(spark, "vectors")
    scaled_vectors(table, scale).write.parquet(path)
    rows = spark.read.parquet(path)
    count, width, most = extent(rows)
    rows = rows.withColumn("v", narrow(F.col("v"), most))
    kind = exact_kind(width, most)
    cuts = [width * i // PARTS for i in range(PARTS + 1)]

    def hold(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return group["vec_id"].to_numpy(), matrix(group["v"], width, kind)

    def leading(scores: list[np.ndarray], other: np.ndarray, cutoff: np.ndarray) -> np.ndarray:
        """Pairs that lead the list of one of the parts."""
        chosen = np.zeros(other.shape, dtype=bool)
        most = min(k + 1, other.shape[1])
        for s in scores:
            np.put_along_axis(chosen, np.argpartition(-s, most - 1, axis=1)[:, :most], True, axis=1)
        return chosen & other

    def reaching(scores: list[np.ndarray], other: np.ndarray, cutoff: np.ndarray) -> np.ndarray:
        """Pairs with a part that is high enough for the cutoff."""
        enough = np.zeros(other.shape, dtype=bool)
        for s in scores:
            enough |= s >= np.floor_divide(cutoff[:, None], PARTS)
        return enough & other

    def search(choose: Callable) -> Callable:
        def visit(group: tuple[np.ndarray, np.ndarray], some: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            ids, held = group
            asked, q = some.column("vec_id").to_numpy(), matrix(some.column("v"), width, kind)
            cutoff = some.column("cutoff").to_numpy()
            found = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
            for first in range(0, len(ids), ROWS_AT_ONCE):
                part, near = held[first : first + ROWS_AT_ONCE], ids[first : first + ROWS_AT_ONCE]
                scores = [q[:, a:b] @ part[:, a:b].T for a, b in zip(cuts, cuts[1:])]
                # A query never meets itself.
                who, at = np.nonzero(choose(scores, asked[:, None] != near, cutoff))
                total = sum(s[who, at].astype(np.int64) for s in scores)
                reach = total >= cutoff[who]
                found = best(*(np.concatenate(pair) for pair in zip(found, (who[reach], total[reach], near[at[reach]]))), k)
            yield pa.RecordBatch.from_arrays([some.column("vec_id"), top_lists(*found, len(asked))], names=["query_id", "top"])

        return visit

    schema = f"query_id long, top {TOP}"
    asks = rows.where(queries)
    every = F.lit(NO_CUTOFF).cast("long")
    first = merged(meet(rows, asks.withColumn("cutoff", every), count, hold, search(leading), schema), ["query_id"], k)
    # With fewer than k other rows there is nothing to cut off.
    cutoff = F.when(F.size("top") < k, every).otherwise(-F.col("top")[k - 1]["lost"])
    known = first.select(F.col("query_id").alias("vec_id"), cutoff.alias("cutoff"))
    final = merged(meet(rows, asks.join(known, "vec_id"), count, hold, search(reaching), schema), ["query_id"], k)
    return final.select("query_id", F.posexplode("top").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.lost")).alias("score")
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector under ``base`` with all others."""
    return top_inner_products(load(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)
