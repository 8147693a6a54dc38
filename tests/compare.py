"""Row-set comparison between a Spark result and a DuckDB statement."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("text_lines", "stat_files", "comment_dump", "access_log", "image_files")


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql: str, rel: float = 1e-12):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return
    # Fall back to a sorted, tolerance-aware comparison for doubles.
    key = lambda r: tuple(str(type(x)) + repr(x) if not isinstance(x, float) else "f" for x in r)
    sg, sw = sorted(got, key=key), sorted(want, key=key)
    for a, b in zip(sg, sw):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= rel * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
