"""Comparison of a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _close(a, b, rel, abs_):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, rel=1e-9, abs_=1e-9, ordered=False):
    def key(r):
        return tuple(_norm(v, 6) if not isinstance(v, (str, type(None))) else (v is None, v or "") for v in r)

    if not ordered:
        got = sorted(got, key=lambda r: repr(key(r)))
        want = sorted(want, key=lambda r: repr(key(r)))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(x, y, rel, abs_) for x, y in zip(g, w)), f"{g} != {w}"


def assert_matches_sql(df, data_dir, sql, rel=1e-9, abs_=1e-9, ordered=False):
    con = duckdb_over(data_dir)
    want = rows_of_sql(con, sql)
    got = rows_of_spark(df)
    assert_same_rows(got, want, rel, abs_, ordered)


def read_parts(folder: str) -> list[str]:
    """Lines of a text output folder, part files in name order."""
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path) as f:
            out += f.read().splitlines()
    return out
