"""Per-user click cooldown: keep a click only if it comes more than ``gap``
seconds after the user's last *kept* click.

The rule is sequential (each decision depends on the last kept click), so a
plain ``lag`` is wrong: for times 0, 600, 1200 the answer is 0 and 1200.  It is
computed in four distributed steps that never gather a user's clicks in one
place:

1. **Buckets.**  Clicks fall into buckets ``floor(time / gap)``.  Two clicks of
   one bucket are less than ``gap`` apart, so only a bucket's first click can
   follow a pause of more than ``gap`` and start a *burst*; such a click is
   always kept.  One aggregation gives each (user, bucket) its first and last
   time, combined map-side however hot the user is.
2. **Bursts.**  On that small table, a window over each user's buckets marks
   the buckets that start a burst (first time more than ``gap`` after the
   previous bucket's last time) and carries the start time forward as the
   burst id.  Rows get their burst id by joining on (user, bucket).
3. **Fold.**  The distinct times of each (user, burst) are sorted; an
   Arrow-batched pass walks each burst, jumping with a binary search from
   one kept time to the first one more than ``gap`` later.  Only the group
   key and the last kept time carry over between batches, so memory does not
   grow with a burst, and a hot user's bursts spread over many tasks.  Even a
   burst without end has one narrow row a second at most, whatever its clicks.
4. **Clicks.**  The kept times select their clicks, and the first of each
   second stays, found by an aggregation that combines map-side.

Clicks with NULL time sort first: only the user's first one is kept, and
the user's first timed click is always kept.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The fold runs in Python workers; shipping this module's code with the task
# means executors need only numpy and pyarrow, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_USER = "__user"
_BUCKET = "__bucket"
_BURST = "__burst"
_FLAGGED = "__flagged"


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def _same_as_previous(arr: pa.Array) -> np.ndarray:
    """Element i is True when arr[i] equals arr[i-1], NULL equal to NULL."""
    n = len(arr)
    out = np.zeros(n, dtype=bool)
    if n <= 1:
        return out
    cur, prev = arr.slice(1), arr.slice(0, n - 1)
    eq = pc.fill_null(pc.equal(cur, prev), False)
    both_null = pc.and_(pc.is_null(cur), pc.is_null(prev))
    out[1:] = pc.or_(eq, both_null).to_numpy(zero_copy_only=False)
    return out


def _fold_bursts(gap: int, group_cols: Sequence[str], time_col: str):
    """mapInArrow function: keep the greedy cooldown rows of each sorted group.

    Rows arrive sorted by group, then time.  Between batches only the last
    group key and its last kept time are carried.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry_key: tuple | None = None
        last: int | None = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            same = np.ones(n, dtype=bool)
            for name in group_cols:
                same &= _same_as_previous(batch.column(name))
            first_key = tuple(batch.column(name)[0].as_py() for name in group_cols)
            same[0] = carry_key is not None and first_key == carry_key
            times = batch.column(time_col).to_numpy(zero_copy_only=False).astype(np.int64)
            keep = np.zeros(n, dtype=bool)
            bounds = sorted({0, *np.flatnonzero(~same).tolist()}) + [n]
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                seg = times[lo:hi]
                if lo == 0 and same[0]:
                    # The batch opens inside the group carried from the last batch.
                    i = int(np.searchsorted(seg, last + gap, side="right"))
                else:
                    i = 0
                while i < len(seg):
                    keep[lo + i] = True
                    last = int(seg[i])
                    i = int(np.searchsorted(seg, last + gap, side="right"))
            carry_key = tuple(batch.column(name)[n - 1].as_py() for name in group_cols)
            yield batch.filter(pa.array(keep))

    return run


def with_bursts(
    df: DataFrame,
    gap: int = 1000,
    user: Sequence[str] = ("remoteAddr", "uid"),
    time_col: str = "time",
    flag: str | None = None,
) -> DataFrame:
    """Rows with non-null time, plus ``__user`` and ``__burst``: the start time
    of the burst the row belongs to (a burst starts after a pause over ``gap``).

    With the name of a boolean column as ``flag``, ``__flagged`` is the time of the
    burst's first row where it is true, or NULL.

    Computed from one row per (user, bucket of ``gap`` seconds), so no step
    holds a user's rows together.
    """
    user_key = F.struct(*[F.col(c) for c in user])
    timed = df.where(F.col(time_col).isNotNull()).withColumn(_USER, user_key)
    timed = timed.withColumn(_BUCKET, F.floor(F.col(time_col) / F.lit(gap)).cast("long"))
    flagged = [] if flag is None else [F.min(F.when(F.col(flag), F.col(time_col))).alias(_FLAGGED)]
    buckets = timed.groupBy(_USER, _BUCKET).agg(F.min(time_col).alias("__first"), F.max(time_col).alias("__last"), *flagged)
    by_user = Window.partitionBy(_USER).orderBy(_BUCKET)
    prev_last = F.lag("__last").over(by_user)
    starts = buckets.withColumn(
        "__start", F.when(prev_last.isNull() | ((F.col("__first") - prev_last) > F.lit(gap)), F.col("__first"))
    )
    bursts = starts.withColumn(
        _BURST, F.max("__start").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("__first", "__last", "__start")
    if flag is not None:
        bursts = bursts.withColumn(_FLAGGED, F.min(_FLAGGED).over(Window.partitionBy(_USER, _BURST)))
    return timed.join(bursts, [_USER, _BUCKET])


def cooldown(
    df: DataFrame,
    gap: int = 1000,
    user: Sequence[str] = ("remoteAddr", "uid"),
    time_col: str = "time",
    tie_break: Sequence[str] = ("widgetId", "kinesisId"),
) -> DataFrame:
    """Rows of ``df`` kept by the cooldown; all columns unchanged.

    ``user`` columns form the group (NULL is a value), rows are ordered by
    ``time_col`` then ``tie_break``; a row is kept if it is the group's first
    or comes more than ``gap`` seconds after the last kept row.
    """
    cols = df.columns
    user_key = F.struct(*[F.col(c) for c in user])

    # NULL-time rows: only a group's very first row can be kept.
    untimed = df.where(F.col(time_col).isNull())
    first_untimed = (
        untimed.withColumn(_USER, user_key)
        .withColumn("__rn", F.row_number().over(Window.partitionBy(_USER).orderBy(*_order_cols(tie_break))))
        .where(F.col("__rn") == 1)
        .select(*cols)
    )

    # Of clicks in the same second at most one is kept, so the fold needs each user's times alone.
    # However many clicks a user has, there are no more of these than seconds in the log.
    times = with_bursts(df.select(*user, time_col).distinct(), gap, user, time_col)
    flat_user = [F.col(_USER)[c].alias(f"__u{i}") for i, c in enumerate(user)]
    staged = times.select(_USER, time_col, *flat_user, _BURST)
    group_cols = [f"__u{i}" for i in range(len(user))] + [_BURST]
    ordered = staged.repartition(*[F.col(c) for c in group_cols]).sortWithinPartitions(
        *[F.col(c).asc_nulls_first() for c in group_cols], time_col
    )
    kept = ordered.mapInArrow(_fold_bursts(gap, group_cols, time_col), staged.schema).select(_USER, time_col)

    # The first click of each kept second, in full.
    clicks = df.where(F.col(time_col).isNotNull()).withColumn(_USER, user_key).join(kept, [_USER, time_col])
    first = clicks.groupBy(_USER, time_col).agg(F.min_by(F.struct(*cols), F.struct(*tie_break)).alias("__click"))
    return first.select("__click.*").unionByName(first_untimed)
