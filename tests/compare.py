"""Multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["user_behavior", "ad_clicks", "login_events", "order_events", "receipts",
          "access_log", "sensor_readings", "marketing_events", "text_lines",
          "control_values", "members", "member_classes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return (1, v.isoformat())
    if hasattr(v, "isoformat"):
        v = v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v
        return (1, pd.Timestamp(v).isoformat())
    if isinstance(v, bool):
        return (1, int(v))
    return (1, v)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


def assert_same(df, con, sql: str):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"first difference at {i}: {g} != {w}"
