"""Run reference SQL in DuckDB over a folder of Parquet tables and compare with a DataFrame."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb

_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    if tables_dir not in _cache:
        con = duckdb.connect()
        for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
            name = os.path.basename(path)[: -len(".parquet")]
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _cache[tables_dir] = con
    return _cache[tables_dir]


def run_sql(tables_dir: str, sql: str):
    rel = connection(tables_dir).sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False):
    cols, want = run_sql(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    if ordered:
        assert got == want
    else:
        g, w = Counter(got), Counter(want)
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        assert g == w, f"missing {missing} extra {extra}"
