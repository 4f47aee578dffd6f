"""Predictive power, probes, changelogs and inventories on made-up rows with results worked out plainly."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from pkgrisk.operators.history import upgrade_changelog
from pkgrisk.operators.trials import probe_sensitivity, scheme_predictive_power

CELL = "struct<value:double,status:string,error:string,trace:string>"
RUNS = f"assessment_id long, repository string, package string, version string, run_date date, issue_close_rate {CELL}, test_coverage {CELL}"
FIRST, NEXT, LAST = dt.date(2024, 1, 1), dt.date(2024, 7, 1), dt.date(2025, 1, 1)


def cell(value):
    return None if value is None else (value, "ok", None, None)


def test_predictive_power_matches_all_pairs(spark):
    pick = random.Random(5)
    shares = [0.0, 0.25, 0.5, 1.0, None]
    rows = [(i, "r", f"p{i}", "1", FIRST, cell(pick.choice(shares)), cell(pick.choice(shares))) for i in range(80)]
    # a repeated key uses its smallest id; packages from p50 on leave, but for one that comes back later
    rows += [(900, "r", " p0", "1", FIRST, cell(0.1), None), (901, "r", "p60", "1", LAST, cell(0.5), None)]
    rows += [(100 + i, "r", f"p{i}", "1", NEXT, cell(0.5), cell(0.5)) for i in range(50)]
    schemes = {"even": {"issue_close_rate": 1.0, "test_coverage": 1.0}, "tests": {"test_coverage": 2.0}, "none": {}}
    found = {(r.run_date, r.scheme): r for r in scheme_predictive_power(spark.createDataFrame(rows, RUNS), schemes).collect()}
    assert set(found) == {(run, scheme) for run in (FIRST, NEXT) for scheme in schemes}
    for scheme, weights in schemes.items():
        risks = {True: [], False: []}
        for i, _, _, _, _, rate, coverage in rows[:80]:
            parts = [(weights.get(m, 0), c[0]) for m, c in (("issue_close_rate", rate), ("test_coverage", coverage)) if c]
            if sum(w for w, _ in parts):
                risks[i >= 50].append(round(1 - sum(w * s for w, s in parts) / sum(w for w, _ in parts), 6))
        pairs = [(gone > kept) + (gone == kept) / 2 for gone in risks[True] for kept in risks[False]]
        row = found[FIRST, scheme]
        assert (row.removed, row.kept) == (len(risks[True]), len(risks[False]))
        assert row.auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)


def test_probe_sensitivity_matches_scoring_with_each_probe(spark):
    values = {"a": (0.5, 1.0), "b": (0.25, None), "c": (None, None), "d": (None, 0.5), "e": (0.0, 0.75)}
    rows = [(i, "r", name, "1", LAST, cell(x), cell(y)) for i, (name, (x, y)) in enumerate(values.items())]
    found = {r.metrics: tuple(r)[2:] for r in probe_sensitivity(spark.createDataFrame(rows, RUNS)).collect()}

    def score(row, chosen):
        kept = [value for i, value in enumerate(row) if i in chosen and value is not None]
        return 1 - sum(kept) / len(kept) if kept else None

    wanted = defaultdict(lambda: [0, None, None, None])
    for probe in values.values():
        chosen = {i for i in (0, 1) if probe[i] is not None}
        shifts = [abs(score(row, chosen) - score(row, {0, 1})) for row in values.values() if score(row, chosen) is not None]
        entry = wanted[",".join(["issue_close_rate", "test_coverage"][i] for i in sorted(chosen))]
        entry[:] = [entry[0] + 1, chosen == {0, 1}, len(shifts), round(sum(shifts) / len(shifts), 6) if shifts else None]
    assert found == {metrics: tuple(entry) for metrics, entry in wanted.items()}


def test_changelog_lists_the_versions_in_between(spark):
    versions = ["1.9", "1.10", "1.10.0", "1.10-1", "2.0", "2.0.1"]
    rows, notes = [], []
    for n, (old, new) in enumerate(itertools.product(versions, repeat=2)):
        rows += [(2 * n, "r", f"p{n}", old, FIRST, None, None), (2 * n + 1, "r", f" p{n}", new, LAST, None, None)]
        notes += [(100 * n + i, "r", f"p{n}", v, f"text {v}", None) for i, v in enumerate([*versions, "1.9"]) if n % 5]
        notes.append((100 * n + 50, "r", f"p{n}", new, None, "lost"))
    rows += [(900, "r", "unknown", None, FIRST, None, None), (901, "r", "unknown", "2", LAST, None, None)]
    schema = "note_id long, repository string, package string, version string, body string, fetch_error string"
    found = upgrade_changelog(spark.createDataFrame(rows, RUNS), spark.createDataFrame(notes, schema), FIRST, LAST)

    def key(version):
        return [int(part) for part in version.replace("-", ".").split(".")]

    wanted = set()
    for n, (old, new) in enumerate(itertools.product(versions, repeat=2)):
        if key(new) > key(old):
            inside = [x for x in notes if x[2] == f"p{n}" and not x[5] and key(old) < key(x[3]) <= key(new)]
            wanted |= {("r", f"p{n}", old, new, x[0], x[3], x[4]) for x in inside} or {("r", f"p{n}", old, new, None, None, None)}
    assert sorted(map(str, found.collect())) == sorted(map(str, spark.createDataFrame(list(wanted), found.schema).collect()))
