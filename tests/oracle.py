"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str):
    con = duck_connection(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_plain(v) for v in r) for r in cur.fetchall()]


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    return v


def spark_rows(df):
    return df.columns, [tuple(_plain(v) for v in r) for r in df.collect()]


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, f"{round(v, 6):+.6e}")
    if isinstance(v, (list, dict)):
        return (1, repr(v))
    return (1, repr(v))


def _close(a, b, rtol, atol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if not isinstance(a, (int, float)) or not isinstance(b, (int, float)):
            return False
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rtol, abs_tol=atol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rtol, atol) for k in a)
    return a == b


def assert_same_rows(spark_result, duck_result, key=None, rtol=1e-7, atol=1e-9,
                     check_names=True):
    """Assert equal multisets of rows, floats compared with a tolerance."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if check_names:
        assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    idx = [s_cols.index(k) for k in key] if key else list(range(len(s_cols)))

    def order(rows):
        return sorted(rows, key=lambda r: tuple(_sort_key(r[i]) for i in idx)
                      + tuple(_sort_key(x) for x in r))

    s_sorted, d_sorted = order(s_rows), order(d_rows)
    assert len(s_sorted) == len(d_sorted), f"row counts differ: {len(s_sorted)} vs {len(d_sorted)}"
    for a, b in zip(s_sorted, d_sorted):
        for name, x, y in zip(s_cols, a, b):
            assert _close(x, y, rtol, atol), f"column {name}: {x!r} != {y!r}\nspark {a}\nduck  {b}"
