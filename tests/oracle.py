"""Helpers to compare a Spark result with a DuckDB statement over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("flight", "flight_metrics", "messages", "snapshots", "landed_files", "tracks")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """Canonical, comparable form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    numbers = (float, int)
    if isinstance(a, numbers) and isinstance(b, numbers) and float in (type(a), type(b)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sortable(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = round(x, 6)
        out.append((x is None, str(x)))
    return tuple(out)


def compare(spark_df, con, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare as multisets of rows, with float tolerance.  Columns by name."""
    cols = spark_df.columns
    got = [tuple(canon(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = res.fetchall()
    missing = [c for c in cols if c not in names]
    if missing or len(names) != len(cols):
        return False, f"columns differ: spark={cols} sql={names}"
    idx = [names.index(c) for c in cols]
    want = [tuple(canon(r[i]) for i in idx) for r in want_raw]
    if len(got) != len(want):
        return False, f"row count spark={len(got)} sql={len(want)}"
    got.sort(key=_sortable)
    want.sort(key=_sortable)
    for a, b in zip(got, want):
        if not _close(a, b, rel):
            return False, f"first difference: spark={a} sql={b}"
    return True, f"{len(got)} rows equal"
