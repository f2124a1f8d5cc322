"""Comparison of Spark results with SQL statements of the same results run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "txn_landing",
    "customer_snapshots",
    "product_catalog",
    "api_payloads",
    "csv_files",
    "warehouse_facts",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", float(v)) if abs(v) < 1e15 else ("dec", str(v.normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**52 else ("int", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list:
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list:
    return sorted((norm(tuple(r)) for r in con.sql(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str) -> None:
    got = rows_of(df)
    want = sql_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
