"""Catalog writes, cleanup laws, batches and whole snapshot builds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pkgrisk.jobs import catalog as jc
from pkgrisk.operators import catalog as C
from pkgrisk.operators.cleanup import ERROR_MARKER, clean_assessments
from pkgrisk.plans import build as B

from .conftest import data_dir

CELL = "struct<value:boolean,status:string,error:string,trace:string>"


def test_error_cells_reduced_per_row_whatever_the_order(spark):
    rows = [
        (1, "alpha", (True, "ok", None, "long log")),
        (2, "beta", (None, "error", "timed out", "long log")),
        (3, "gamma", (False, "ok", None, None)),
        (4, "delta", (None, "na", None, None)),
        (5, "eps", None),
    ]
    schema = f"assessment_id int, package string, has_news {CELL}"
    want = {1: (True, "ok", None), 2: (None, "error", ERROR_MARKER), 3: (False, "ok", None), 4: (None, "na", None), 5: None}
    for ordered in (rows, rows[::-1]):
        df = spark.createDataFrame(ordered, schema)
        out = clean_assessments(df, {"has_news": "Has release notes"})
        got = {r.assessment_id: (tuple(r.has_news) if r.has_news else None) for r in out.collect()}
        assert got == want
        assert out.schema["has_news"].metadata == {"label": "Has release notes"}
        assert "trace" not in out.schema["has_news"].dataType.fieldNames()
        again = clean_assessments(out, {"has_news": "Has release notes"})
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_clean_assessments_written_without_trace_and_with_labels(spark, scratch):
    out = os.path.join(scratch, "clean")
    df = jc.clean_assessments(spark, data_dir("odd"), out_dir=out)
    back = spark.read.parquet(out)
    for m in ("has_news", "yearly_downloads", "issue_close_rate", "days_idle", "test_coverage"):
        assert "trace" not in back.schema[m].dataType.fieldNames()
        assert back.schema[m].metadata.get("label")
    assert df.count() == spark.read.parquet(f"{data_dir('odd')}/assessment_runs.parquet").count()
    assert sorted(os.listdir(out))[0].startswith("_") or any(p.startswith("repository=") for p in os.listdir(out))


def test_rewriting_a_run_replaces_only_its_partitions(spark, scratch):
    runs = spark.read.parquet(f"{data_dir('odd')}/assessment_runs.parquet")
    path = os.path.join(scratch, "catalog-rewrite")
    C.write_snapshot(runs, path)
    one = runs.where(F.col("run_date") == "2025-08-12")
    for _ in range(2):
        C.write_snapshot(one, path)
        back = C.read_catalog(spark, path, runs.schema).select(*runs.columns)
        assert sorted(map(str, back.collect())) == sorted(map(str, runs.collect()))


def test_read_snapshot_prunes_partitions(spark, scratch, capsys):
    runs = spark.read.parquet(f"{data_dir('sf0.001')}/assessment_runs.parquet")
    path = os.path.join(scratch, "catalog-read")
    C.write_snapshot(runs, path)
    snap = C.read_snapshot(spark, path, "public", "2023-06-21", schema=runs.schema)
    capsys.readouterr()
    snap.explain("formatted")
    plan = capsys.readouterr().out
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert filters and "2023-06-21" in filters[0] and "public" in filters[0]
    assert snap.where(F.col("days_idle").isNotNull()).count() == 0
    assert C.read_snapshot(spark, path, "nowhere", "2023-06-21", schema=runs.schema).count() == 0


@pytest.mark.parametrize("n,sizes", [(0, []), (9, [2, 2, 2, 2, 1]), (49, [7] * 7), (50, [7] * 7 + [1])])
def test_batch_sizes(spark, n, sizes):
    pk = spark.createDataFrame([("public", f"p{i:03d}") for i in range(n)], "repository string, package string")
    rows = B.batch_assignment(pk).collect()
    counts = {}
    for r in rows:
        counts[r.batch] = counts.get(r.batch, 0) + 1
    assert [counts[k] for k in sorted(counts)] == sizes
    assert sorted(r.position for r in rows) == list(range(1, n + 1))


def test_batches_follow_byte_order(spark):
    names = ["b", "B", "a", "é", "Z", "ab"]
    pk = spark.createDataFrame([("r", n) for n in names], "repository string, package string")
    got = [r.package for r in sorted(B.batch_assignment(pk).collect(), key=lambda r: r.position)]
    assert got == sorted(names, key=lambda s: s.encode("utf-8"))


def _build(spark, base, **kw):
    ev = jc._evidence(spark, data_dir("sf0.001"))
    return B.build_snapshot(spark, ev, f"{base}/catalog", f"{base}/stage", **kw)


def test_build_is_independent_of_batches_and_restarts(spark, scratch):
    eight = sorted(map(tuple, _build(spark, os.path.join(scratch, "b8")).collect()))
    one = sorted(map(tuple, _build(spark, os.path.join(scratch, "b1"), batches=1).collect()))
    assert eight == one and len(eight) > 0
    base = os.path.join(scratch, "restart")
    with pytest.raises(B.BuildInterrupted):
        _build(spark, base, stop_after_batches=3)
    done = sorted(p for p in os.listdir(f"{base}/stage/scored") if p.startswith("batch="))
    assert len(done) == 3
    resumed = sorted(map(tuple, _build(spark, base).collect()))
    assert resumed == eight
    again = sorted(map(tuple, _build(spark, base).collect()))
    assert again == eight
    assessed = spark.read.parquet(f"{base}/catalog/assessed")
    assert "trace" not in assessed.schema["has_news"].dataType.fieldNames()


def test_one_pass_scores_equal_the_published_build(spark, scratch):
    root = data_dir("sf0.001")
    built = _build(spark, os.path.join(scratch, "one-pass")).select(
        "repository", "package", "version", "run_date", "pkg_score"
    )
    one_pass = jc.evidence_score_percentile(spark, root)
    cols = ["repository", "package", "version", "run_date", "pkg_score"]
    assert sorted(map(tuple, one_pass.select(*cols).collect())) == sorted(map(tuple, built.collect()))
    weights = {r.metric: r.weight for r in B.derive_weights(
        spark.read.parquet(f"{scratch}/one-pass/stage/assessed_raw"),
        jc._evidence(spark, root).metric_catalog,
        B.DEFAULT_PROBE,
        B.DEFAULT_PROBE_REPOSITORY,
        one_pass.first().run_date,
    ).collect()}
    # the probe lacks at least one metric here, so the weighting is exercised
    assert 0.0 in weights.values() and 1.0 in weights.values()
    pct = [r.percentile for r in one_pass.collect() if r.percentile is not None]
    assert pct and max(pct) == 100.0 and min(pct) > 0.0


def test_split_clean_attach_equals_cleaning_in_place(spark):
    from pkgrisk.operators.cleanup import attach_metadata, split_metrics

    runs = spark.read.parquet(f"{data_dir('odd')}/assessment_runs.parquet")
    meta, metrics = split_metrics(runs)
    assert "has_news" not in meta.columns and "assessment_id" in metrics.columns
    direct = clean_assessments(runs)
    rejoined = attach_metadata(meta, clean_assessments(metrics)).select(*direct.columns)
    assert rejoined.count() == direct.count() == runs.count()
    assert rejoined.exceptAll(direct).count() == 0
    assert direct.exceptAll(rejoined).count() == 0


def test_resumed_build_keeps_its_date_when_new_downloads_arrive(spark, scratch):
    base = os.path.join(scratch, "resumed")
    ev = jc._evidence(spark, data_dir("sf0.001"))
    paths = f"{base}/catalog", f"{base}/stage"
    with pytest.raises(B.BuildInterrupted):
        B.build_snapshot(spark, ev, *paths, stop_after_batches=2)
    next_day = ev.downloads.orderBy(F.desc("day")).limit(1).withColumn("day", F.date_add("day", 1))
    ev.downloads = ev.downloads.union(next_day.withColumn("download_id", F.lit(-1).cast("long")))
    resumed = B.build_snapshot(spark, ev, *paths)
    whole = _build(spark, os.path.join(scratch, "uninterrupted"))
    assert sorted(map(str, resumed.collect())) == sorted(map(str, whole.collect()))
    assert B.latest_published(spark, paths[0], "assessed").count() == whole.count()


def test_catalog_keeps_columns_that_only_newer_runs_have(spark, scratch):
    path = os.path.join(scratch, "grown")
    old = spark.sql("SELECT 1L AS id, '01' AS repository, DATE '2024-01-01' AS run_date")
    C.write_snapshot(old, path)
    C.write_snapshot(spark.sql("SELECT 2L AS id, 'x' AS added, '01' AS repository, DATE '2024-02-01' AS run_date"), path)
    back = C.read_catalog(spark, path, old.schema).select("id", "added", "repository").orderBy("id")
    assert [tuple(r) for r in back.collect()] == [(1, None, "01"), (2, "x", "01")]
