"""Comparison of query results with cross-check results, order-free."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["invoice_raw", "invoice_csv_lines", "invoice_published"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir: str, sql: str):
    """(column names, rows) of a DuckDB query over the folder's tables."""
    cur = duck(tables_dir).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NA:
        return None
    return v


def _rows(rows):
    return [tuple(_norm(x) for x in rec) for rec in rows]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual, expected, key=None, rel=1e-9, abs_tol=1e-6):
    """Rows equal as multisets; floats within a relative tolerance.

    ``actual`` and ``expected`` are (columns, rows) pairs. With ``key``, rows
    are matched on the key columns; without, both sides are sorted on their
    text form.
    """
    acols, arows = actual
    ecols, erows = expected
    assert list(acols) == list(ecols), (list(acols), list(ecols))
    cols = list(acols)
    a, e = _rows(arows), _rows(erows)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if key:
        idx = [cols.index(k) for k in key]
        a.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        e.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    bad = []
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)):
            bad.append((ra, re_))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
