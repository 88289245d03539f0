"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Scores are exact integers although matrices are multiplied in single precision.
Components are reduced modulo several small primes, so that no sum of products
exceeds what a float32 holds exactly; one product for each prime gives a score's
remainders, and these determine the score (Chinese remainder theorem).

First every anchor meets the rows of its own label, which gives its positives.  Their
scores set windows, and a second pass over the other rows collects each window's best.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.vector_groups import ROWS_AT_ONCE, TOP, best, extent, matrix, meet, merged, narrow, scaled, top_lists
from adpulse.session import scratch_path

#: Whole numbers up to this are exact in single precision.
EXACT = 1 << 24


def moduli(width: int, most: int) -> list[int]:
    """Primes for exact scores of vectors with ``width`` components up to ``most``.

    Each is small enough for exact sums of products of remainders, and together they tell
    all possible scores apart.
    """
    # Remainders lie between -half and half.
    half, found = isqrt((EXACT - 1) // max(1, width)), []
    p = 2 * half + 1
    while prod(found) <= 2 * width * most**2 + 1:
        if p < 3:
            raise ValueError(f"vectors of {width} components are too long for exact scores")
        if all(p % d for d in range(3, isqrt(p) + 1, 2)):
            found.append(p)
        p -= 2
    return found


def remainder(x: np.ndarray, p: int) -> np.ndarray:
    """``x`` modulo the odd number ``p`` as float32, between ``-(p - 1) / 2`` and ``(p - 1) / 2``."""
    x = x - np.float32(p) * np.rint(x * np.float32(1 / p))
    # Rounding may have put a large x one step off; now it is small enough to be sure.
    return x - np.float32(p) * np.rint(x * np.float32(1 / p))


class ResidueMatrix:
    """Integer vectors as remainders modulo each prime."""

    def __init__(self, vectors: np.ndarray, primes: list[int]) -> None:
        self.primes = primes
        half = [p // 2 for p in primes]
        self.parts = [((vectors + h) % p - h).astype(np.float32) for p, h in zip(primes, half)]

    def scores(self, other: ResidueMatrix, rows: slice | np.ndarray) -> np.ndarray:
        """Exact inner products of all vectors with the given ``rows`` of another matrix."""
        digits: list[np.ndarray] = []
        total, weight = np.int64(0), 1
        for p, mine, theirs in zip(self.primes, self.parts, other.parts):
            digit = remainder(mine @ theirs[rows].T, p)
            # A score is d0 + p0 * (d1 + p1 * (d2 + ...)) with digits as small as the remainders.
            for q, known in zip(self.primes, digits):
                digit = remainder((digit - known) * np.float32(centred(pow(q, -1, p), p)), p)
            digits.append(digit)
            total = total + digit.astype(np.int64) * np.int64(centred(weight, 1 << 64))
            weight *= p
        return total


def centred(x: int, p: int) -> int:
    """``x`` modulo ``p`` as the number closest to zero."""
    x %= p
    return x - p if x > p // 2 else x


def hard_negatives(
    table: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    path: str | None = None,
) -> DataFrame:
    """The best-scoring rows of other labels in a window below each positive's score.

    ``table`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` says which rows
    are anchors.  A score is the inner product of components ``floor(scale * x)``;
    higher ones come first, ties by the smaller id.  An anchor's positives are its first
    ``positives`` other rows of the same label.  For each, up to ``negatives`` rows of
    other labels follow whose scores lie within ``window``, in per cent of the positive's.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.
    Rows without an id or label, and vectors that are null or hold a null, NaN or
    infinite component, take no part; of rows that share an id, one does.  Positives
    without negatives give no rows, and neither does an empty table.  Scores must fit in
    64 bits.
    """
    spark = table.sparkSession
    path = path or scratch_path(spark, "vectors")
    usable = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), scaled(F.col("embedding"), scale).alias("v"))
    usable = usable.where("vec_id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL")
    usable.groupBy("vec_id").agg(F.min(F.struct("v", "label")).alias("row")).select("vec_id", F.xxhash64("row.label").alias("label"), "row.v").write.parquet(path)
    rows = spark.read.parquet(path)
    count, width, most = extent(rows)
    rows = rows.withColumn("v", narrow(F.col("v"), most))
    primes = moduli(width, most)
    low, high = window

    def hold(group: pa.Table) -> tuple[np.ndarray, np.ndarray, ResidueMatrix]:
        order = np.argsort(group["label"].to_numpy(), kind="stable")
        vectors = matrix(group["v"], width)[order]
        return group["vec_id"].to_numpy()[order], group["label"].to_numpy()[order], ResidueMatrix(vectors, primes)

    def same_label(group: tuple[np.ndarray, np.ndarray, ResidueMatrix], some: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels, held = group
        asked, label, vectors = some.column("vec_id").to_numpy(), some.column("label").to_numpy(), matrix(some.column("v"), width)
        found = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        for one in np.unique(label):
            mine = np.flatnonzero(label == one)
            q = ResidueMatrix(vectors[mine], primes)
            first, end = np.searchsorted(labels, one, side="left"), np.searchsorted(labels, one, side="right")
            for a in range(first, end, ROWS_AT_ONCE):
                part = slice(a, min(a + ROWS_AT_ONCE, end))
                scores = q.scores(held, part)
                who, at = np.nonzero(asked[mine][:, None] != ids[part])
                found = best(*(np.concatenate(pair) for pair in zip(found, (mine[who], scores[who, at], ids[part][at]))), positives)
        yield pa.RecordBatch.from_arrays([some.column("vec_id"), top_lists(*found, len(asked))], names=["anchor_id", "top"])

    def other_labels(group: tuple[np.ndarray, np.ndarray, ResidueMatrix], some: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels, held = group
        label, q = some.column("label").to_numpy(), ResidueMatrix(matrix(some.column("v"), width), primes)
        # Every positive has a window of its own: the owner's number, and the lowest and highest score.
        sets = some.column("windows")
        owner, each = np.repeat(np.arange(len(label)), np.diff(sets.offsets.to_numpy())), sets.flatten()
        score = -each.field("lost").to_numpy()
        bottom, top = -(-low * score // 100), high * score // 100
        found = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        for a in range(0, len(ids), ROWS_AT_ONCE):
            part = slice(a, a + ROWS_AT_ONCE)
            scores = q.scores(held, part)
            other = label[:, None] != labels[part]
            for place in range(positives):
                # One window of each anchor at a time. What a full window has already bounds it from below.
                mine = np.flatnonzero(np.arange(len(owner)) - np.searchsorted(owner, owner, side="left") == place)
                s, who = scores[owner[mine]], mine
                inside = (s >= bottom[mine, None]) & (s <= top[mine, None]) & other[owner[mine]]
                at, row = np.nonzero(inside)
                found = tuple(np.concatenate(pair) for pair in zip(found, (who[at], s[at, row], ids[part][row])))
            found = best(*found, negatives)
            full = np.bincount(found[0], minlength=len(owner)) == negatives
            last = np.searchsorted(found[0], np.flatnonzero(full), side="right") - 1
            bottom[full] = np.maximum(bottom[full], found[1][last])
        names = ["anchor_id", "positive_id", "positive_score", "top"]
        yield pa.RecordBatch.from_arrays([some.column("vec_id").take(pa.array(owner)), each.field("vec_id"), pa.array(score), top_lists(*found, len(owner))], names=names)

    asks = rows.where(anchors)
    near = merged(meet(rows, asks, count, hold, same_label, f"anchor_id long, top {TOP}"), ["anchor_id"], positives)
    windows = asks.join(near.select(F.col("anchor_id").alias("vec_id"), F.col("top").alias("windows")), "vec_id")
    pairs = meet(rows, windows, count, hold, other_labels, f"anchor_id long, positive_id long, positive_score long, top {TOP}")
    final = merged(pairs, ["anchor_id", "positive_id", "positive_score"], negatives)
    hits = final.select("anchor_id", "positive_id", "positive_score", F.posexplode("top").alias("at", "hit"))
    return hits.select(
        "anchor_id",
        "positive_id",
        (F.col("at") + 1).cast("int").alias("rank"),
        F.col("hit.vec_id").alias("negative_id"),
        "positive_score",
        (-F.col("hit.lost")).alias("negative_score"),
    )
