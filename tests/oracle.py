"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["tourism", "weather_info", "korea_dept", "signgu", "tourist_spot",
          "visitor_pages", "archive_lines", "weather_requests", "weather_items"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if v == 0 else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def _split(row):
    exact = tuple(v for v in row if not isinstance(v, float))
    approx = tuple(v for v in row if isinstance(v, float))
    return exact, approx


def _close(x, y):
    return len(x) == len(y) and all(math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
                                    for a, b in zip(x, y))


def diff(spark_rows, duck_rows, limit=5):
    """Multiset difference; float fields match within a relative 1e-7."""
    groups_a, groups_b = {}, {}
    for r in spark_rows:
        e, f = _split(r)
        groups_a.setdefault(e, []).append((f, r))
    for r in duck_rows:
        e, f = _split(r)
        groups_b.setdefault(e, []).append((f, r))
    only_a, only_b = [], []
    for e in set(groups_a) | set(groups_b):
        xs = sorted(groups_a.get(e, []), key=lambda t: t[0])
        ys = sorted(groups_b.get(e, []), key=lambda t: t[0])
        if len(xs) == len(ys) and all(_close(x[0], y[0]) for x, y in zip(xs, ys)):
            continue
        ca, cb = Counter(x[1] for x in xs), Counter(y[1] for y in ys)
        only_a += list((ca - cb).elements()) or [x[1] for x in xs]
        only_b += list((cb - ca).elements()) or [y[1] for y in ys]
    return only_a[:limit], only_b[:limit]


def assert_matches(df, sql: str, source_dir: str):
    con = duck(source_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    duck_rows = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    spark_rows = rows_of(df)
    only_spark, only_duck = diff(spark_rows, duck_rows)
    assert not only_spark and not only_duck, (
        f"{len(spark_rows)} spark rows vs {len(duck_rows)} duckdb rows; "
        f"only spark: {only_spark}; only duckdb: {only_duck}")
