from __future__ import annotations

import duckdb
import pytest

from adpulse.functions.columns import split_words
from adpulse.testing import  tuple_rows


def test_split_words_hand_cases(spark):
    df = spark.createDataFrame([("a  b ",), ("",), (" ",), (" x",), (None,)], "value string")
    got = [r[0] for r in df.select(split_words("value")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "x"], None]


def _duck_on_posts(rows, sql):
    con = duckdb.connect()
    con.execute("CREATE TABLE posts (Id VARCHAR, Tags VARCHAR, Title VARCHAR, Body VARCHAR)")
    con.executemany("INSERT INTO posts VALUES (?, ?, ?, ?)", rows)
    return tuple_rows(con.execute(sql).fetchall())


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    for j in reversed(range(len(tail))):
        k = (k << 8) | tail[j]
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h
