"""Download outliers: the sketch-based job agrees with an exact brute force on small groups."""

from __future__ import annotations

import datetime as dt
import math
import re

import pyarrow.parquet as pq

from pkgrisk.operators.downloads import download_outliers

from .conftest import data_dir

SCHEMA = (
    "download_id bigint, repository string, package string, version string, day date, "
    "country string, count bigint, ingested_at timestamp"
)
_SPACE = re.compile(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$")


def brute_force(rows, factor=1000):
    """Exact rule: distinct ids, positive counts, lower median per trimmed package."""
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    groups = {}
    for i, repo, pkg, _v, day, _c, count, _t in seen.values():
        if count is not None and count > 0:
            groups.setdefault((repo, _SPACE.sub("", pkg)), []).append((i, day, count))
    out = set()
    for (repo, pkg), items in groups.items():
        counts = sorted(c for _, _, c in items)
        median = counts[math.ceil(0.5 * len(counts)) - 1]
        for i, day, c in items:
            if c > factor * median:
                out.add((i, repo, pkg, day, c, median, len(counts)))
    return out


def _got(df):
    return {
        (r.download_id, r.repository, r.package, r.day, r["count"], r.median_count, r.package_rows)
        for r in df.collect()
    }


def _row(i, pkg, count, day=1, repo="public"):
    return (i, repo, pkg, "1.0", dt.date(2025, 1, day), "DE", count, dt.datetime(2025, 1, 9))


# made-up download rows: a hot package with one absurd count (repeated) and one
# count exactly at the threshold, ignored null, zero and negative counts, a name
# with surrounding spaces, and a package whose absurd count moves its own median
HAND_ROWS = (
    [_row(i, "hot", 10, day=1 + i % 28) for i in range(1, 51)]
    + [_row(100, "hot", 20_000), _row(100, "hot", 20_000), _row(101, " hot ", 10_000)]
    + [_row(102, "hot", None), _row(103, "hot", 0), _row(104, "hot", -5)]
    + [_row(200 + i, "cold", c) for i, c in enumerate([1, 2, 3, 4, 2001])]
    + [_row(300, "other", 7, repo="internal")]
)


def test_hand_built_rows(spark):
    df = spark.createDataFrame(HAND_ROWS, SCHEMA)
    got = _got(download_outliers(df))
    assert got == brute_force(HAND_ROWS)
    assert {r[0] for r in got} == {100}


def test_odd_rows_match_brute_force(spark):
    path = f"{data_dir('odd')}/downloads.parquet"
    table = pq.read_table(path).to_pylist()
    rows = [
        (r["download_id"], r["repository"], r["package"], r["version"], r["day"], r["country"], r["count"], r["ingested_at"])
        for r in table
    ]
    got = _got(download_outliers(spark.read.parquet(path)))
    assert got == brute_force(rows)
    assert got
