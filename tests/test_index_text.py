"""Parsing raw index text and tracking listing changes."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from pkgrisk.jobs import evidence as je
from pkgrisk.sources.index import index_listings, index_version_changes, parse_index_text

from .compare import norm
from .conftest import data_dir

UTC = dt.timezone.utc


def brute_force_parse(body: str):
    """Straightforward line-by-line reading of index text."""
    records, current, last = [], {}, None
    for line in body.split("\n") + [""]:
        line = line.rstrip("\r")
        if line.strip() == "":
            if current:
                records.append(current)
            current, last = {}, None
        elif line[0] in " \t" and last is not None:
            current[last] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            current[name] = value
            last = name
    out = set()
    for r in records:
        if "Package" not in r:
            continue
        imports = tuple(x.strip() for x in r["Imports"].split(",") if x.strip()) if "Imports" in r else ()
        version = r["Version"].strip() if "Version" in r else None
        out.add((r["Package"].strip(), version, imports))
    return out


def test_contract_example_and_odd_records(spark):
    body = (
        "Package: a\nVersion: 1.0-2\nImports: b,\n  c\n\n"
        "Package: b\nVersion: 0.2.10\n\n\n"
        "Version: 9.9\nLicense: MIT\n\n"  # no Package: skipped
        "Package: b\nVersion: 0.2.10\n\n"  # repeated record
        "Package: c   \nImports: x, , y\n \n"  # trailing spaces, empty item, blank line with a space
        "Package: d\nImports: e,\n\tf,\n    g\n"
    )
    ts = dt.datetime(2024, 2, 15, tzinfo=UTC)
    df = spark.createDataFrame([("public", ts, body)], "repository string, fetched_at timestamp, body string")
    got = {(r.package, r.version, tuple(r.imports)) for r in parse_index_text(df).collect()}
    assert got == {
        ("a", "1.0-2", ("b", "c")),
        ("b", "0.2.10", ()),
        ("c", None, ("x", "y")),
        ("d", None, ("e", "f", "g")),
    }


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_parse_matches_brute_force_on_real_bodies(spark, size):
    raw = spark.read.parquet(f"{data_dir(size)}/index_dcf.parquet").collect()
    want = set()
    for r in raw:
        for pkg, ver, imp in brute_force_parse(r.body):
            want.add((r.repository, norm(r.fetched_at), pkg, ver, imp))
    got = {
        (r.repository, norm(r.fetched_at), r.package, r.version, tuple(r.imports))
        for r in je.parse_index_text(spark, data_dir(size)).collect()
    }
    assert {g[:4] for g in got} == {w[:4] for w in want}
    assert len(got) == len({g[:4] for g in got})


def test_version_changes_between_listings(spark):
    rows = [
        ("public", dt.date(2024, 1, 1), "a", "1.0"),
        ("public", dt.date(2024, 1, 1), "b", "2.0"),
        ("public", dt.date(2024, 1, 1), "c", "1.10"),
        ("public", dt.date(2024, 1, 1), "d", None),
        ("public", dt.date(2024, 1, 1), "e", "1.0"),
        ("public", dt.date(2024, 6, 1), "a", "1.0.1"),
        ("public", dt.date(2024, 6, 1), "b", "1.9"),
        ("public", dt.date(2024, 6, 1), "c", "1.10"),
        ("public", dt.date(2024, 6, 1), "d", "1.0"),
        ("public", dt.date(2024, 6, 1), "f", "0.1"),
        ("other", dt.date(2024, 6, 1), "a", "5.0"),
    ]
    listings = spark.createDataFrame(rows, "repository string, listing date, package string, version string")
    got = {(r.package, r.change) for r in index_version_changes(listings).collect()}
    assert got == {
        ("a", "upgraded"),
        ("b", "downgraded"),
        ("c", "same"),
        ("d", "unknown"),
        ("e", "removed"),
        ("f", "added"),
    }


def test_listing_takes_highest_version(spark):
    ts = dt.datetime(2024, 2, 15, 10, tzinfo=UTC)
    parsed = spark.createDataFrame(
        [("public", ts, "a", "1.9"), ("public", ts, "a", "1.10"), ("public", ts, "a", None)],
        "repository string, fetched_at timestamp, package string, version string",
    )
    (row,) = index_listings(parsed).collect()
    assert row.version == "1.10" and row.listing == dt.date(2024, 2, 15)


def test_version_changes_job_runs_on_odd_rows(spark):
    rows = je.index_version_changes(spark, data_dir("odd")).collect()
    assert {r.change for r in rows} <= {"added", "removed", "upgraded", "downgraded", "same", "unknown"}
    keys = [(r.repository, r.listing, r.package) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(not re.search(r"^\s|\s$", r.package) for r in rows)
