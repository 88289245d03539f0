"""Queries against all rows of a table of vectors, in groups of rows.

Each group of rows meets all queries in one task, or in several if there are many
queries.  Groups are as large as memory allows and the cluster's cores ask for, so
that few copies of the queries cross the network: their number follows the cores, and
only very large tables have more groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows in a group, at most and, unless the table has fewer, at least; and queries that meet it in one task.
MOST_ROWS, LEAST_ROWS, MOST_QUERIES = 1 << 18, 1 << 12, 1 << 18
#: Rows and queries to multiply at once.
ROWS_AT_ONCE, QUERIES_AT_ONCE = 4096, 256


def scaled(embedding: Column, scale: int) -> Column:
    """Each component as ``floor(scale * x)``; null for a null vector and for one with a null, NaN or infinite component."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def extent(rows: DataFrame) -> tuple[int, int, int]:
    """How many vectors ``v`` there are, the length of the longest, and the largest magnitude of a component."""
    magnitude = F.greatest(F.abs(F.array_max("v")), F.abs(F.array_min("v")))
    return tuple(x or 0 for x in rows.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(magnitude)).first())


def narrow(vectors: Column, most: int) -> Column:
    """``vectors`` in the smallest type that holds components up to ``most``, as they cross the network many times."""
    return vectors.cast("array<smallint>" if most < 1 << 15 else "array<int>" if most < 1 << 31 else "array<bigint>")


def matrix(column: pa.Array | pa.ChunkedArray, width: int, kind: type = np.int64) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    out, done = np.zeros((len(column), width), dtype=kind), 0
    for chunk in chunks:
        sizes = np.diff(chunk.offsets.to_numpy())
        rows = np.repeat(np.arange(len(chunk)), sizes)
        out[done + rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = chunk.flatten().to_numpy()
        done += len(chunk)
    return out


def meet(
    rows: DataFrame,
    queries: DataFrame,
    count: int,
    prepare: Callable[[pa.Table], Any],
    visit: Callable[[Any, pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """What ``visit`` returns for every group of ``rows`` and all ``queries``, some at a time.

    ``prepare`` turns a group's rows into what ``visit`` gets of them.  ``count`` is
    the number of rows.  Both tables have a ``vec_id``; their other columns may differ.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    groups = max(1, min(-(-count // LEAST_ROWS), max(cores, -(-count // MOST_ROWS))))
    parts = max(1, -(-queries.count() // MOST_QUERIES))

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    def one_of(number: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")

    held = rows.select("*", one_of(groups).alias("of"), every(parts).alias("part"), F.lit(0).alias("asks"))
    asked = queries.select("*", every(groups).alias("of"), one_of(parts).alias("part"), F.lit(1).alias("asks"))
    both = held.unionByName(asked, allowMissingColumns=True).withColumn("cell", F.col("of") * parts + F.col("part")).drop("of", "part")
    dealt = both.repartitionById(groups * parts, F.col("cell")).sortWithinPartitions("cell", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting, ready = -1, [], None
        for batch in batches:
            # Stretches of one cell's rows or of its queries.
            key = batch.column("cell").to_numpy().astype(np.int64) * 2 + batch.column("asks").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)] if len(key) else []
            for a, b in zip(edges, edges[1:]):
                if key[a] // 2 != now:
                    now, waiting, ready = key[a] // 2, [], None
                if key[a] % 2 == 0:
                    waiting.append(batch.slice(a, b - a))
                    continue
                if waiting:
                    ready, waiting = prepare(pa.Table.from_batches(waiting)), []
                if ready is not None:
                    for first in range(a, b, QUERIES_AT_ONCE):
                        yield from visit(ready, batch.slice(first, min(b - first, QUERIES_AT_ONCE)))

    return dealt.mapInArrow(run, schema)


def best(who: np.ndarray, score: np.ndarray, vec: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best entries of each query by its number, ties to the smaller id."""
    order = np.lexsort((vec, -score, who))
    who, score, vec = who[order], score[order], vec[order]
    place = np.arange(len(who)) - np.searchsorted(who, who, side="left")
    return who[place < k], score[place < k], vec[place < k]


#: Entries of a list of best scores: they sort by the negative score, then by id.
TOP = "array<struct<lost: long, vec_id: long>>"


def top_lists(who: np.ndarray, score: np.ndarray, vec: np.ndarray, count: int) -> pa.ListArray:
    """Entries in the order of ``best`` as one list for each of ``count`` queries."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(who, minlength=count))]).astype(np.int32)
    fields = [pa.field("lost", pa.int64()), pa.field("vec_id", pa.int64())]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(-score), pa.array(vec)], fields=fields))


def merged(lists: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best entries of all lists ``top`` with the same ``keys``, merged in two steps so that no step meets them all at once."""
    top = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias("top")
    some = lists.groupBy(*keys, F.pmod(F.spark_partition_id(), F.lit(64)).alias("some")).agg(top)
    return some.groupBy(*keys).agg(top)
