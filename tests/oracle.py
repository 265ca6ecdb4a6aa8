"""Compare a Spark DataFrame with result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

# Spark's names of DuckDB's column types.
TYPES = {
    "VARCHAR[]": "array<string>",
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}

TABLES = ["plan_lines", "member_lines", "member_deliveries", "chat_messages", "stop_words"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(root: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Name and Spark type of each column, and the rows."""
    rel = duck(root).sql(sql)
    columns = [(name.lower(), TYPES[str(kind)]) for name, kind in zip(rel.columns, rel.types)]
    return columns, sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=_key)


def assert_same(df, root: str, sql: str) -> None:
    columns, expected = rows_of_sql(root, sql)
    assert [(name.lower(), kind) for name, kind in df.dtypes] == columns
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), (a, b)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y
