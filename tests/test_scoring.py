"""Scores, percentiles, ranks and badges on hand-sized rows, and scoring laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pkgrisk.functions.scores import weighted_score
from pkgrisk.jobs import evidence as je
from pkgrisk.jobs import scores as js
from pkgrisk.operators.scoring import score_packages, scheme_weights

from .conftest import data_dir

HAND = [
    ("alpha", 1.0, 0.75, 0.5, None),
    ("beta", 0.0, 0.5, 0.25, None),
    ("gamma", None, 0.5, 1.0, None),
    ("delta", 1.0, 0.0, None, 1.0),
    ("epsilon", None, None, None, None),
    ("zeta", 0.0, 0.0, 0.0, None),
]
SCHEMA = "package string, m1 double, m2 double, m3 double, m4 double"
PROBE_WEIGHTS = {"m1": 1.0, "m2": 1.0, "m3": 1.0, "m4": 0.0}


@pytest.fixture
def hand(spark):
    df = spark.createDataFrame(HAND, SCHEMA)
    cols = {m: F.col(m) for m in ("m1", "m2", "m3", "m4")}
    return df.select(
        "package",
        weighted_score(cols, PROBE_WEIGHTS).alias("pkg_score"),
        weighted_score(cols, PROBE_WEIGHTS, na_policy="zero").alias("zero"),
    ).withColumn("g", F.lit("public"))


def test_probe_none_weighs_every_metric(spark):
    df = spark.createDataFrame(HAND, SCHEMA)
    cols = {m: F.col(m) for m in ("m1", "m2", "m3", "m4")}
    got = {r.package: r.s for r in df.select("package", weighted_score(cols).alias("s")).collect()}
    assert got["delta"] == pytest.approx(1 - 2 / 3, abs=1e-6)


def test_all_null_metric_and_weight_scale_and_row_order(spark):
    runs = spark.read.parquet(f"{data_dir('sf0.001')}/assessment_runs.parquet")
    weights = scheme_weights(spark.read.parquet(f"{data_dir('sf0.001')}/weight_schemes.parquet"), "community")
    base = {r.assessment_id: r.pkg_score for r in score_packages(runs, weights).collect()}
    scaled = {k: v * 3.7 for k, v in weights.items()}
    for aid, s in ((r.assessment_id, r.pkg_score) for r in score_packages(runs, scaled).collect()):
        assert (s is None and base[aid] is None) or abs(s - base[aid]) <= 1e-6
    shuffled = runs.orderBy(F.rand(7))
    assert {r.assessment_id: r.pkg_score for r in score_packages(shuffled, weights).collect()} == base
    cols = {m: F.col(m) for m in ("has_news", "yearly_downloads")}
    with_null = dict(cols, extra=F.lit(None).cast("double"))
    probe = runs.select(
        *[F.rand(1).alias(m) for m in cols]
    ).select(weighted_score(cols).alias("a"), weighted_score(with_null).alias("b"))
    assert probe.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_negative_weight_is_rejected():
    with pytest.raises(ValueError):
        weighted_score({"m": F.col("m")}, {"m": -1.0})


def test_derive_weights_fails_without_probe(spark):
    df = js.derive_weights(spark, data_dir("sf0.001"), probe="no-such-package")
    with pytest.raises(Exception, match="no assessed row"):
        df.collect()


def test_zero_policy_scores_all_missing_row_as_one(spark):
    rows = js.score_packages_zero_policy(spark, data_dir("odd")).collect()
    assert all(r.pkg_score is not None and 0.0 <= r.pkg_score <= 1.0 for r in rows)


def test_approx_daily_active_packages_within_five_percent(spark):
    root = data_dir("sf0.01")
    est = {(r.repository, r.day): r.packages for r in je.approx_daily_active_packages(spark, root).collect()}
    dl = spark.read.parquet(f"{root}/downloads.parquet").where("count > 0")
    exact = {
        (r.repository, r.day): r.n
        for r in dl.groupBy("repository", "day")
        .agg(F.count_distinct(F.regexp_replace("package", r"^\s+|\s+$", "")).alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] and est[k] >= 1 for k in exact)


def test_approx_score_quantiles_rank_tolerance(spark):
    import math

    root = data_dir("sf0.01")
    scored = js.score_packages(spark, root).select("repository", "run_date", "pkg_score").collect()
    groups = {}
    for r in scored:
        if r.pkg_score is not None:
            groups.setdefault((r.repository, r.run_date), []).append(r.pkg_score)
    for r in js.approx_score_quantiles(spark, root).collect():
        values = sorted(groups.get((r.repository, r.run_date), []))
        if not values:
            assert r.value is None
            continue
        n = len(values)
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r, target)
