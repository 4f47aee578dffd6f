"""Look-alike names against all pairs, on made-up names."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from pkgrisk.operators.lookalikes import lookalike_packages, one_edit_apart


def neighbours(name, letters):
    """Every name that one typing error can make of ``name``."""
    cuts = [(name[:i], name[i:]) for i in range(len(name) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return out | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {name}


def test_edits_match_generated_neighbours(spark):
    names = ["".join(p) for n in range(1, 5) for p in itertools.product("aé", repeat=n)] + ["𝒳a", "a𝒳", "𝒳"]
    found = spark.createDataFrame([(a, b) for a in names for b in names], "a string, b string")
    near = {tuple(r) for r in found.where(one_edit_apart(F.col("a"), F.col("b"))).collect()}
    assert near == {(a, b) for a in names for b in names if b in neighbours(a, "aé𝒳")}


def test_lookalikes_match_all_pairs(spark):
    pick = random.Random(3)
    names = {"".join(pick.choice("abAé") for _ in range(pick.randrange(1, 6))) for _ in range(250)}
    totals = {name: pick.choice([0, 0, 1, 5, 99, 100, 500, 60_000]) for name in sorted(names)}
    day = dt.date(2025, 1, 1)
    rows = [(i, f" {name}", day, count) for i, (name, count) in enumerate(totals.items()) if count]
    rows += rows[:20] + [(10_000, "ab", day, -5), (10_001, "ab", day, None)]
    downloads = spark.createDataFrame(rows, "download_id long, package string, day date, count long")
    index = spark.createDataFrame([(name,) for name in [*totals, *list(totals)[:9]]], "package string")
    wanted = {
        (a, b, totals[a], totals[b])
        for a, b in itertools.permutations(totals, 2)
        if totals[b] >= 100 * max(totals[a], 1) and b.lower() in neighbours(a.lower(), "abé")
    }
    found = [tuple(r) for r in lookalike_packages(index, downloads).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted and len(wanted) > 50
