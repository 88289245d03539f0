"""Runs of words that repeat with a period, found by their Lyndon roots.

A run, such as "a b a b a b a b", contains a period that is smaller than all its
proper suffixes, in the words' order or in the reverse order.  From each word, the
only such root that can begin there ends before the next smaller suffix, so a text
has at most two candidates for each word.  Suffix trees of the text and of its
reversal tell at once how far a candidate's period goes on to either side.

Most of a text can't be in any run: a run's three-word windows all come back within a
quarter of its length.  Trees are built for the stretches that pass this test,
joined by numbers that occur once, which leaves the result as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.arrays import numbered_words, spread, text_slices
from adpulse.llm.suffix_trees import Extensions

#: A run has at least this many words, and its period this many times.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Bytes of text to handle together, and how often the stretches are narrowed down at most.
BATCH_BYTES, PASSES = 4 << 20, 12
MIXERS = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of set flags begins and ends."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    return edges[::2], edges[1::2]


def repetitive_stretches(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of stretches of words outside which no run has a word.

    ``words`` are numbered words of texts that begin at ``starts``, with the total at the end.
    """
    if len(words) < LEAST_WORDS:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    # Equal windows have equal keys. Others seldom do, and then only pass for longer.
    keys = sum(words[i : len(words) - 2 + i].astype(np.uint64) * m for i, m in enumerate(MIXERS))
    order = np.argsort(keys, kind="stable")
    away = np.where(np.diff(keys[order]) == 0, np.diff(order), len(words))
    nearest = np.empty(len(keys), dtype=np.int64)
    nearest[order] = np.minimum(np.append(away, len(words)), np.insert(away, 0, len(words)))
    flags = nearest < len(words)
    for back in (1, 2):
        over = starts[1:] - back
        flags[over[(over >= 0) & (over < len(flags))]] = False
    for _ in range(PASSES):
        first, last = _stretches(flags)
        sizes = last - first
        # A run of n words has n - 2 windows.
        most = np.where(sizes + 2 < LEAST_WORDS, 0, (sizes + 2) // LEAST_PERIODS)
        at = spread(first, sizes)
        fails = at[nearest[at] > np.repeat(most, sizes)]
        if not len(fails):
            break
        flags[fails] = False
    first, last = _stretches(flags)
    return first, last + 2


def _next_smaller(ranks: list[int]) -> list[int]:
    """For each position the next one with a smaller rank, or the total."""
    found, waiting = [len(ranks)] * len(ranks), []
    for at, rank in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > rank:
            found[waiting.pop()] = at
        waiting.append(at)
    return found


def runs_of(s: np.ndarray) -> np.ndarray:
    """Runs in a sequence as rows ``(start, length, period)``. Its first and last numbers must occur only once."""
    size = len(s)
    onward, backward = Extensions(s.tolist()), Extensions(s[::-1].tolist())
    found = []
    for ranks in (onward.rank, size - 1 - onward.rank):
        period = np.array(_next_smaller(ranks.tolist())) - np.arange(size)
        at = np.flatnonzero((period * LEAST_PERIODS <= size) & (np.arange(size) > 0) & (np.arange(size) + period < size))
        period = period[at]
        before = backward.common(size - at, size - at - period)
        length = before + period + onward.common(at, at + period)
        enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([at - before, length, period], axis=1)[enough])
    return np.unique(np.concatenate(found), axis=0)


def periodic_runs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Runs of all texts as rows ``(start, length, period)`` by start and period, with starts counted over all ``words``."""
    first, last = repetitive_stretches(words, starts)
    owner = np.searchsorted(starts, first, side="right")
    edges = np.flatnonzero(np.diff(np.concatenate([[-1], owner, [-1]])))
    found = [np.zeros((0, 3), dtype=np.int64)]
    for a, b in zip(edges.tolist(), edges[1:].tolist()):
        # Each stretch follows a number of its own, and one more ends the last.
        sizes = last[a:b] - first[a:b] + 1
        where = np.append(spread(first[a:b] - 1, sizes), -1).astype(np.int64)
        single = np.append(np.cumsum(sizes) - sizes, len(where) - 1)
        s = words[where]
        _, s = np.unique(s, return_inverse=True)
        s[single] = len(s) + np.arange(len(single))
        runs = runs_of(s)
        runs[:, 0] = where[runs[:, 0]]
        found.append(runs)
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Rows ``(doc_id, runs, collapsed)`` for whole texts.

    ``runs`` has every stretch of at least six words with a smallest period that fits
    in four times or more and goes no further, as ``(start, length, period)`` in words
    from 0, by start and period.  ``collapsed`` has the words, joined by one space,
    without those that only repeat: of each run its first period stays.

    A null, empty or blank text has no runs and an empty ``collapsed``.  Repeated rows
    give repeated results, an empty table none, and further columns are ignored.  A
    task's memory grows with the longest repetitive stretch, by about 0.6 KB a word.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", BATCH_BYTES):
            words, starts, distinct = numbered_words(part.column("text"))
            runs = periodic_runs(words, starts)
            owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change[:-1]) == 0
            kept_before = np.concatenate([[0], np.cumsum(kept)])[starts]
            texts = pa.ListArray.from_arrays(pa.array(kept_before, pa.int32()), distinct.take(pa.array(words[kept])))
            values = [runs[:, 0] - starts[owner], runs[:, 1], runs[:, 2]]
            found = pa.StructArray.from_arrays([pa.array(v) for v in values], fields=list(run))
            offsets = np.searchsorted(owner, np.arange(part.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pc.binary_join(texts, " ")], names=["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run that repeats its period most often, the first of equals; null if there is none."""

    def stronger(best: Column, run: Column) -> Column:
        # Compared as fractions, without rounding.
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), stronger)


def run_summary(docs: DataFrame) -> DataFrame:
    """One row for each document: its number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
