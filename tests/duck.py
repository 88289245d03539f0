"""Run reference SQL in DuckDB over the Parquet tables of one folder."""

from __future__ import annotations

import glob
import os

import duckdb

from adpulse.testing import tuple_rows


def connect(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(base: str, sql: str) -> list[tuple]:
    con = connect(base)
    try:
        return tuple_rows(con.execute(sql).fetchall())
    finally:
        con.close()
