"""Order-insensitive comparison of result rows with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["leagues", "clubs", "standing_history", "feed_fetches", "standing_events",
          "chat_requests", "history_additions"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 5)
        out.append((v is None, str(v)))
    return out


def close(a, b, rel=1e-7, abs_tol=1e-7) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, rel=1e-7, abs_tol=1e-7):
    g = sorted((tuple(norm(v) for v in r) for r in got), key=sort_key)
    w = sorted((tuple(norm(v) for v in r) for r in want), key=sort_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        assert len(x) == len(y), f"width differs at row {i}: {x} vs {y}"
        assert all(close(a, b, rel, abs_tol) for a, b in zip(x, y)), f"row {i}: {x} != {y}"
