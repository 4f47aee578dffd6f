"""The open metric set: further metrics are definitions, and the library treats them like its own."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pkgrisk.jobs import catalog as jc
from pkgrisk.jobs import evidence as je
from pkgrisk.metrics import BUNDLED, Metric, definition
from pkgrisk.operators.assess import assess_packages
from pkgrisk.operators.cleanup import clean_assessments, split_metrics
from pkgrisk.operators.scoring import score_packages, unpivot_metric_scores
from pkgrisk.plans import build as B
from pkgrisk.tables import METRICS

from .conftest import data_dir

RUN = dt.date(2025, 8, 12)

LICENSED = Metric(
    "licensed",
    "Has a license",
    evidence="licenses",
    gather=lambda licenses, run_date: licenses.groupBy("repository", "package").agg(F.max("license").alias("license")),
    value=lambda found, run_date: found["license"].isNotNull(),
    status=lambda found, run_date: F.when(found.isNull(), "na").when(found["license"] == "?", "error").otherwise("ok"),
    score=lambda value: value.cast("double"),
    failure="license unreadable",
)


def test_bundled_names_are_those_with_definitions():
    assert tuple(BUNDLED) == METRICS


def test_sixth_metric_is_assessed_cleaned_scored_and_unpivoted(spark):
    names = [("r", "free"), ("r", "closed"), ("r", "odd"), ("r", "absent")]
    licenses = [("r", "free", "MIT"), ("r", "closed", None), ("r", "odd", "?")]
    evidence = {
        "licenses": spark.createDataFrame(licenses, "repository string, package string, license string"),
        "downloads": spark.createDataFrame(
            [(1, "r", "free ", RUN, 300)], "download_id long, repository string, package string, day date, count long"
        ),
    }
    universe = spark.createDataFrame(names, "repository string, package string")
    metrics = ["yearly_downloads", LICENSED]
    assessed = assess_packages(universe, evidence, RUN, metrics)
    cells = {r.package: tuple(r.licensed) for r in assessed.collect()}
    assert cells == {
        "free": (True, "ok", None, None),
        "closed": (False, "ok", None, None),
        "odd": (None, "error", "license unreadable", None),
        "absent": (None, "na", None, None),
    }
    cleaned = clean_assessments(assessed)
    assert cleaned.schema["licensed"].dataType.fieldNames() == ["value", "status", "error"]
    assert split_metrics(assessed, key=["package"])[0].columns == ["repository", "package", "run_date"]
    scores = {r.package: (r.yearly_downloads, r.licensed, r.pkg_score) for r in score_packages(cleaned, metrics=metrics).collect()}
    assert scores == {
        "free": (0.75, 1.0, 0.125),
        "closed": (0.0, 0.0, 1.0),
        "odd": (0.0, None, 1.0),
        "absent": (0.0, None, 1.0),
    }
    long = unpivot_metric_scores(cleaned, metrics).where("metric = 'licensed'").collect()
    assert {(r.package, r.status, r.score) for r in long} == {
        ("free", "ok", 1.0), ("closed", "ok", 0.0), ("odd", "error", None), ("absent", "na", None),
    }


def test_unknown_metric_needs_a_definition():
    with pytest.raises(ValueError, match="pass its definition"):
        definition("licensed")


def test_builds_publish_further_metrics(spark, scratch):
    evidence = jc._evidence(spark, data_dir("sf0.001"))
    evidence.others = {"licenses": evidence.package_index.withColumn("package", F.trim("package"))}
    evidence.metric_catalog = evidence.metric_catalog.select("metric", "label").union(
        spark.createDataFrame([("licensed", "License known")], "metric string, label string")
    )
    base = f"{scratch}/sixth"
    built = B.build_snapshot(spark, evidence, f"{base}/catalog", f"{base}/stage", metrics=[*METRICS, LICENSED])
    assert built.where("licensed = 1").count() > 0
    published = B.latest_published(spark, f"{base}/catalog", "assessed")
    assert published.schema["licensed"].metadata == {"label": "License known"}


def test_interrupted_assessment_repeats_only_unfinished_metrics(spark, scratch):
    root, base = data_dir("sf0.001"), f"{scratch}/half-assessed"
    evidence = jc._evidence(spark, root)
    whole = B.build_snapshot(spark, evidence, f"{base}/a/catalog", f"{base}/a/stage")
    issues = evidence.issues
    evidence.issues = issues.where(F.raise_error(F.lit("tracker lost")).isNull())
    with pytest.raises(Exception, match="tracker lost"):
        B.build_snapshot(spark, evidence, f"{base}/b/catalog", f"{base}/b/stage")
    # news and downloads are complete: without their tables the run goes on
    evidence.issues = issues
    evidence.release_notes = evidence.release_notes.where(F.raise_error(F.lit("read again")).isNull())
    resumed = B.build_snapshot(spark, evidence, f"{base}/b/catalog", f"{base}/b/stage")
    assert sorted(map(str, resumed.collect())) == sorted(map(str, whole.collect()))


def test_cells_of_all_metrics_equal_the_single_assessments(spark):
    root = data_dir("odd")
    together = je.assess_packages(spark, root)
    for name in METRICS:
        alone = getattr(je, f"assess_{name}")(spark, root).select("repository", "package", "value", "status")
        cells = together.select("repository", "package", f"{name}.value", f"{name}.status")
        assert sorted(map(str, cells.collect())) == sorted(map(str, alone.collect()))
