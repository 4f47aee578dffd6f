"""Running reference SQL in DuckDB and comparing results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "repositories",
    "metric_catalog",
    "weight_schemes",
    "package_index",
    "index_dcf",
    "downloads",
    "issues",
    "release_notes",
    "coverage_reports",
    "assessment_runs",
    "legacy_scored",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable, order-free form of a result value."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same(df, con, sql):
    """Same columns (by position) and the same multiset of rows."""
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[0]}"
