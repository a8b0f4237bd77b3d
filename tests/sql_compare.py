"""Compare a Spark result with a DuckDB statement of the same result.

Both sides are turned into sorted lists of rows; doubles compare with a relative
tolerance, everything else exactly.  Column names must match in order.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from vaultflow.sources.tables import SOURCE_TABLES, table_path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        kind, val = _norm(v)
        if val is None:
            out.append((0, ""))
        elif kind == "f":
            out.append((1, "nan" if math.isnan(val) else f"{val:.9g}"))
        else:
            out.append((1, repr(val)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]


def assert_same(df, con, sql, ordered: bool = False):
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    actual = spark_rows(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert all(_close(x, y) for x, y in zip(a, e)), (i, a, e)
