"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits) + 0.0
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "tuple", str(x)) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same(spark_df, con, sql: str, columns=None, digits: int = 6, float_tol: float = 1e-6):
    columns = columns or spark_df.columns
    got = [tuple(_norm(v, digits) for v in row) for row in rows_of_spark(spark_df, columns)]
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    want = [tuple(_norm(row[i], digits) for i in idx) for row in rel.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        for a, b, c in zip(g, w, columns):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), f"{c}: {a} != {b} in {g} vs {w}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g} vs {w}"


def assert_frames_close(got, want, digits: int = 9):
    """Two Spark DataFrames hold the same rows up to float rounding."""
    cols = got.columns
    a = sorted((tuple(_norm(v, digits) for v in r) for r in got.select(*cols).collect()), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in want.select(*cols).collect()), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    assert a == b
