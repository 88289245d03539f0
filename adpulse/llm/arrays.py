"""Helpers for Arrow batches of texts inside tasks.

Texts are handled column-wise: Arrow splits a batch into words and numbers the
distinct ones, so that Python code sees each distinct word once per batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


#: Parameters of glibc's ``mallopt``.
TRIM_THRESHOLD, MMAP_THRESHOLD = -1, -3


@lru_cache(maxsize=1)
def keep_freed_memory() -> None:
    """Lets this worker reuse the memory of its large arrays instead of returning it after each slice.

    Otherwise the system hands out and clears the same pages again for every
    slice, which can take a third of a task's time.  C libraries without the
    setting are left as they are.
    """
    tune = getattr(ctypes.CDLL(None), "mallopt", None)
    if tune is not None:
        tune(MMAP_THRESHOLD, 1 << 30)
        tune(TRIM_THRESHOLD, 64 << 20)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``size`` bytes of ``column`` (one row at least).

    Null texts become empty.  This bounds a task's memory by the longest text,
    however many rows Spark puts into one batch.
    """
    keep_freed_memory()
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
        ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(first, last - first)
            first = last


def list_starts(lists: pa.Array) -> np.ndarray:
    """Where each list begins in ``lists.flatten()``, and the total at the end."""
    return np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space, as numbers.

    Returns the number of each word in text order, the position at which each
    text's words start (with the total at the end), and the distinct words.
    """
    lists = pc.ascii_split_whitespace(texts)
    starts = list_starts(lists)
    flat = lists.flatten()
    real = pc.not_equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    coded = flat.filter(pa.array(real)).dictionary_encode()
    before = np.concatenate([[0], np.cumsum(real, dtype=np.int64)])
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), before[starts], coded.dictionary


def spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``begin, begin + 1, ...`` of many runs, one after the other."""
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if total + int(begins.max(initial=0)) < 1 << 31 else np.int64  # half the memory to touch
    at = np.repeat((begins - ends + sizes).astype(kind), sizes)
    at += np.arange(total, dtype=kind)
    return at
