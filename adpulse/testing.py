"""Helpers to compare a DataFrame with rows computed elsewhere (such as DuckDB).

Rows are normalised to plain tuples: structs become tuples, arrays and maps
become tuples, timestamps become naive UTC, and floats are rounded, so that
two engines' results compare as multisets.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, Row


def normalise(value: Any, digits: int = 6) -> Any:
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((str(k), normalise(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, Decimal):
        return round(float(value), digits)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "toArray"):
        return tuple(round(float(x), digits) for x in value.toArray())
    return value


def frame_rows(df: DataFrame, digits: int = 6) -> list[tuple]:
    """Collected rows of ``df`` as normalised tuples (maps as sorted pairs)."""
    out = []
    for row in df.collect():
        out.append(tuple(_spark_value(v, digits) for v in row))
    return out


def _spark_value(v: Any, digits: int) -> Any:
    if isinstance(v, dict):
        return tuple(sorted((str(k), normalise(x, digits)) for k, x in v.items()))
    return normalise(v, digits)


def tuple_rows(rows: Iterable[Iterable[Any]], digits: int = 6) -> list[tuple]:
    """Rows from another engine normalised like ``frame_rows``.

    Struct values arrive as dicts there; they become tuples of their values
    in field order, matching Spark's ``Row``.
    """
    out = []
    for row in rows:
        out.append(tuple(_other_value(v, digits) for v in row))
    return out


def _other_value(v: Any, digits: int) -> Any:
    if isinstance(v, dict):
        return tuple(_other_value(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_other_value(x, digits) for x in v)
    return normalise(v, digits)


def same_multiset(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Compare two row lists as multisets; returns (equal, short diff)."""
    lc, rc = Counter(left), Counter(right)
    if lc == rc:
        return True, ""
    only_l = list((lc - rc).elements())[:5]
    only_r = list((rc - lc).elements())[:5]
    return False, f"{len(left)} vs {len(right)} rows; only left: {only_l}; only right: {only_r}"
