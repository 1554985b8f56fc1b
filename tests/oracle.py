"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("game_reviews", "review_changes", "review_export_lines", "run_dates", "later_runs", "star_ratings", "review_posts")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _same(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, sql: str, tables_dir: str, rel: float = 1e-9) -> None:
    con = duck(tables_dir)
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    got = sorted(spark_rows(spark_df), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _same(g, w, rel), f"row {g} != expected {w}"
