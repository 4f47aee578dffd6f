"""Edge cases that a query's result must not lose: rare values, missing rows and small groups."""

from __future__ import annotations

import datetime as dt

import pytest

from pkgrisk.operators import downloads as W
from pkgrisk.operators import scoring as S

CELL = "struct<value:double,status:string,error:string,trace:string>"
DAY = dt.date(2025, 8, 12)


def test_small_days_are_counted_exactly(spark):
    rows = spark.range(4000).selectExpr(
        "'public' as repository", "date_add(date'2023-01-01', int(id % 2000)) as day", "explode(sequence(0, id % 20)) as i", "id"
    )
    rows = rows.selectExpr("repository", "day", "concat('name', id, '-', i) as package", "1L as count")
    exact = {r.day: r.n for r in rows.groupBy("day").agg({"package": "count"}).toDF("day", "n").collect()}
    got = {r.day: r.packages for r in W.approx_daily_active_packages(rows).collect()}
    assert len(got) == 2000
    assert all(abs(got[day] - n) <= 0.05 * n for day, n in exact.items())


def test_missing_probe_fails_even_when_only_counted(spark):
    schema = f"assessment_id long, repository string, package string, run_date date, test_coverage {CELL}"
    assessed = spark.createDataFrame([(1, "public", "a", DAY, (0.5, "ok", None, None))], schema)
    catalog = spark.createDataFrame([("test_coverage",), ("has_news",)], "metric string")
    with pytest.raises(Exception, match="no assessed row"):
        S.derive_weights(assessed, catalog, "nobody", "public", DAY).count()
    assert {tuple(r) for r in S.derive_weights(assessed, catalog, None, "public", DAY).collect()} == {
        ("test_coverage", 1.0),
        ("has_news", 1.0),
    }


def test_outliers_of_a_package_with_many_rows(spark):
    rows = spark.range(30_001).selectExpr(
        "id as download_id", "'public' as repository", "'hot' as package", "date'2025-01-01' as day",
        "if(id = 30000, 40000001L, id + 1) as count",
    )
    (only,) = W.download_outliers(rows).collect()
    assert (only.download_id, only.median_count, only.package_rows) == (30_000, 15_001, 30_001)
    plan = W.download_outliers(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "> 1000.0" in plan.split("Join Inner")[1]
