"""Download ingest: clean and quarantine tables from one write, and reruns change nothing."""

from __future__ import annotations

import datetime as dt
import os

from pkgrisk.jobs import evidence as je
from pkgrisk.sources import events as E

from .conftest import data_dir

SCHEMA = (
    "download_id bigint, repository string, package string, version string, day date, "
    "country string, count bigint, ingested_at timestamp"
)
AT = dt.datetime(2025, 1, 5, 12)


def _row(i, repo, pkg, count, version="1.0", country="DE"):
    return (i, repo, pkg, version, dt.date(2025, 1, 1), country, count, AT)


# made-up download rows: a repeated id, null, negative, zero and huge counts,
# a name with surrounding spaces and null version and country
ROWS = [
    _row(1, "public", "alpha", 5),
    _row(1, "public", "alpha", 5),
    _row(2, "public", " beta ", 0),
    _row(3, "internal", "gamma", None),
    _row(4, "internal", "gamma", -2),
    _row(5, "internal", "delta", 10**12, version=None, country=None),
    _row(4, "internal", "gamma", -2),
]


def _read(spark, out, name):
    return spark.read.parquet(E.ingested_table(out, name))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_clean_and_quarantine_tables(spark, scratch):
    out = os.path.join(scratch, "ingest-hand")
    E.write_ingested(spark.createDataFrame(ROWS, SCHEMA), out)
    clean = _read(spark, out, "clean")
    quarantine = _read(spark, out, "quarantine")
    assert _rows(clean, ["download_id", "repository", "package", "count"]) == [
        (1, "public", "alpha", 5),
        (2, "public", "beta", 0),
        (5, "internal", "delta", 10**12),
    ]
    assert _rows(quarantine, ["download_id", "package", "reason"]) == [
        (3, "gamma", "null_count"),
        (4, "gamma", "negative_count"),
    ]
    assert sorted(os.listdir(E.ingested_table(out, "clean"))) == ["repository=internal", "repository=public"]


def test_rerun_leaves_both_tables_unchanged(spark, scratch):
    root = data_dir("odd")
    out = os.path.join(scratch, "ingest-rerun")
    first = _rows(je.ingest_downloads(spark, root, out_dir=out), E.DOWNLOAD_COLUMNS)
    first_q = _rows(_read(spark, out, "quarantine"), ["download_id", "reason"])
    again = _rows(je.ingest_downloads(spark, root, out_dir=out), E.DOWNLOAD_COLUMNS)
    again_q = _rows(_read(spark, out, "quarantine"), ["download_id", "reason"])
    assert first == again and first_q == again_q and first_q
    raw = spark.read.parquet(f"{root}/downloads.parquet")
    ids = {r.download_id for r in raw.select("download_id").distinct().collect()}
    assert {r[0] for r in first} | {r[0] for r in first_q} == ids
    assert not {r[0] for r in first} & {r[0] for r in first_q}
