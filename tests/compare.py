"""Comparison of a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["guarantees", "attributes", "guarantee_files", "attachment_blobs", "landing_pages", "download_responses"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "tolist"):
        return _cell(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_cell(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(_cell(x) for x in r) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql: str):
    cols, expected = rows_of_sql(con, sql)
    assert list(df.columns) == list(cols), f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs sql {len(expected)}"
    diff = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
