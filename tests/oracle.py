"""Helpers to compare a Spark result with the same query stated in SQL on DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["readings", "sensors", "smoke_samples", "switch_commands", "text_lines", "tick_lines",
          "user_actions", "login_events", "order_events", "accounts"]


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "timestamp"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.value // 1000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records, columns):
    out = []
    for rec in records:
        out.append(tuple(_norm_value(rec[c]) for c in columns))
    return out


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    raw = rel.fetchall()
    return cols, rows_of([dict(zip(cols, r)) for r in raw], cols)


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(got, want, label=""):
    gcols, grows = got
    wcols, wrows = want
    assert list(gcols) == list(wcols), f"{label}: columns {gcols} != {wcols}"
    assert len(grows) == len(wrows), f"{label}: {len(grows)} rows, expected {len(wrows)}"
    gs = sorted(grows, key=_key)
    ws = sorted(wrows, key=_key)
    for a, b in zip(gs, ws):
        assert a == b, f"{label}: row {a} != {b}"
