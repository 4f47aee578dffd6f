"""Jobs over assessed snapshots and the catalog: reading, writing, cleaning,
validating, history, and whole snapshot builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as C
from ..operators import cleanup as CL
from ..operators import history as H
from ..plans import backfill as BF
from ..plans import build as B
from ..functions.columns import clean_name, date_lit
from ..tables import DEFAULT_RUN_DATE, METRICS, fresh_dir, read_table

#: Snapshot read by ``read_snapshot`` when no parameters are given.
DEFAULT_REPOSITORY = "public"


def read_snapshot(
    spark: SparkSession, root: str, repository: str = DEFAULT_REPOSITORY, run_date=DEFAULT_RUN_DATE
) -> DataFrame:
    """One dated snapshot of one repository, columns older runs lack as NULL."""
    runs = read_table(spark, root, "assessment_runs")
    return C.select_snapshot(runs, repository, run_date)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each repository's newest whole snapshot."""
    return C.latest_snapshot(read_table(spark, root, "assessment_runs"))


def write_snapshot(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Write all runs to a new catalog, rewrite one run twice, read everything back.

    Rewriting replaces only that run's partitions, so the read-back rows
    equal the input rows.
    """
    runs = read_table(spark, root, "assessment_runs")
    catalog = fresh_dir(spark, "catalog")
    C.write_snapshot(runs, catalog)
    one_run = runs.where(F.col("run_date") == date_lit(run_date))
    C.write_snapshot(one_run, catalog)
    C.write_snapshot(one_run, catalog)
    return C.read_catalog(spark, catalog, runs.schema).select(*runs.columns)


def validate_snapshot_key(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot keys held by more than one row."""
    return C.duplicate_keys(read_table(spark, root, "assessment_runs"))


def metric_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cell statuses per run, repository and metric."""
    from ..operators.reports import metric_status_summary as summary

    return summary(read_table(spark, root, "assessment_runs"))


def snapshot_growth(spark: SparkSession, root: str) -> DataFrame:
    """Packages per repository and run and the change since the previous run."""
    return H.snapshot_growth(read_table(spark, root, "assessment_runs"))


def snapshot_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Payload bytes per run and column, and the bytes in traces."""
    return H.snapshot_footprint(read_table(spark, root, "assessment_runs"))


def package_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """When each package entered and left the catalog."""
    return H.package_lifecycle(read_table(spark, root, "assessment_runs"))


def reassemble_batches(spark: SparkSession, root: str) -> DataFrame:
    """Union of legacy scores and assessed rows by column name."""
    legacy = read_table(spark, root, "legacy_scored").select(
        F.col("legacy_id").alias("row_id"),
        F.lit("legacy").alias("origin"),
        "package",
        "version",
        F.col("end_date").alias("run_date"),
        "pkg_score",
    )
    assessed = read_table(spark, root, "assessment_runs").select(
        F.col("assessment_id").alias("row_id"),
        F.lit("assessed").alias("origin"),
        "package",
        "version",
        "run_date",
        "runtime_version",
    )
    return C.reassemble([legacy, assessed]).select(
        "row_id", "origin", "package", "version", "run_date", "runtime_version", "pkg_score"
    )


def clean_assessments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish cleaned assessed snapshots: error markers, no traces, labels kept.

    The cleaned table is written partitioned by repository and run date and
    returned as read back.
    """
    out_dir = out_dir or fresh_dir(spark, "clean_assessments")
    runs = read_table(spark, root, "assessment_runs")
    labels = CL.metric_labels(read_table(spark, root, "metric_catalog"))
    cleaned = CL.clean_assessments(runs, labels)
    C.write_snapshot(cleaned, out_dir)
    return C.read_catalog(spark, out_dir, cleaned.schema).select(*cleaned.columns)


def migrate_legacy_scores(spark: SparkSession, root: str) -> DataFrame:
    """The legacy scored file in the current scored layout."""
    return CL.migrate_legacy(read_table(spark, root, "legacy_scored"))


def sort_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Positions of the legacy snapshot ordered by score, missing scores last."""
    return CL.sort_snapshot(read_table(spark, root, "legacy_scored"))


def batch_assignment(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Batches of ceil(n/8) packages of one run, per repository."""
    runs = read_table(spark, root, "assessment_runs").where(F.col("run_date") == date_lit(run_date))
    return B.batch_assignment(runs.select("repository", clean_name("package").alias("package")))


def _evidence(spark, root) -> B.Evidence:
    return B.Evidence(
        package_index=read_table(spark, root, "package_index"),
        downloads=read_table(spark, root, "downloads"),
        issues=read_table(spark, root, "issues"),
        release_notes=read_table(spark, root, "release_notes"),
        coverage_reports=read_table(spark, root, "coverage_reports"),
        metric_catalog=read_table(spark, root, "metric_catalog"),
    )


def build_snapshot(spark: SparkSession, root: str, batches: int = B.DEFAULT_BATCHES) -> DataFrame:
    """A whole run from the evidence tables into a new catalog; returns the scored snapshot."""
    base = fresh_dir(spark, "build")
    return B.build_snapshot(spark, _evidence(spark, root), f"{base}/catalog", f"{base}/stage", batches=batches)


def backfill_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every past run recomputed from the evidence up to it with the current scorer, into a new catalog."""
    base = fresh_dir(spark, "backfill")
    evidence = {name: read_table(spark, root, name) for name in BF.CHANGES}
    runs = BF.backfill_snapshots(spark, read_table(spark, root, "index_dcf"), evidence, f"{base}/catalog", f"{base}/stage")
    values = [F.col(metric)["value"].alias(metric) for metric in METRICS]
    return runs.select("repository", "run_date", "package", *values, "pkg_score")


def evidence_score_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Every listed package scored from the evidence at the run date, with its percentile.

    The run a catalog would publish, computed end to end as one query:
    dated by the last download day, weighted by the probe package.
    """
    return B.run_scores(spark, _evidence(spark, root))


def restart_build_snapshot(
    spark: SparkSession, root: str, stop_after_batches: int = 3, batches: int = B.DEFAULT_BATCHES
) -> DataFrame:
    """A run interrupted after some batches, then resumed from its stage.

    The resumed run redoes only the unfinished batches and publishes the
    same snapshot as an uninterrupted run.
    """
    base = fresh_dir(spark, "build")
    ev = _evidence(spark, root)
    try:
        B.build_snapshot(
            spark, ev, f"{base}/catalog", f"{base}/stage", batches=batches, stop_after_batches=stop_after_batches
        )
    except B.BuildInterrupted:
        pass
    return B.build_snapshot(spark, ev, f"{base}/catalog", f"{base}/stage", batches=batches)
