"""A whole snapshot run: date, list, calibrate, assess, clean, score, publish.

The run is split into at most eight ordered batches of ``ceil(n/8)``
packages, the units of rerun. Spark supplies the parallelism inside a
batch; batches only bound how much work a failure can lose:

1. The run date is the last day with download data (one small action).
2. The package universe is the current listing, one row per package.
3. Each metric reduces its evidence to one row per package, which is staged
   on its own. This is the expensive step; an interrupted run repeats only
   the metrics that were not complete. The assembled cells are staged
   partitioned by batch.
4. Weights come from the probe package's assessment: a metric the probe
   cannot get weighs 0. They are computed once per run and shared by all
   batches, so the batch count cannot change a score.
5. The unfinished batches are cleaned, scored, stamped and staged, one job
   per output table writing one partition per batch (dynamic partition
   overwrite). A batch whose partitions were committed is skipped on a
   rerun; a job that fails commits nothing.
6. Assessments are published to the catalog first, scores last, each with
   dynamic partition overwrite of the run's partitions only.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import __version__
from ..functions.ranking import positions
from ..operators.assess import assess_packages
from ..operators.catalog import latest_snapshot, read_catalog, write_snapshot
from ..operators.cleanup import clean_assessments, metric_labels, order_columns, stamp_run
from ..operators.downloads import latest_download_day
from ..operators.history import add_percentile
from ..operators.scoring import derive_weights, score_packages, weights_as_dict
from ..sources.index import current_package_index
from ..metrics import BUNDLED, Metric, definition
from ..tables import METRICS, is_complete, materialize, path_exists, stage

#: Number of batches a run is split into.
DEFAULT_BATCHES = 8
#: Package whose assessment decides the weights.
DEFAULT_PROBE = "datakit"
#: Repository of the probe package.
DEFAULT_PROBE_REPOSITORY = "public"


class BuildInterrupted(RuntimeError):
    """Raised when a build stops on request after some batches."""


@dataclass
class Evidence:
    """The input tables of a run."""

    package_index: DataFrame
    downloads: DataFrame
    issues: DataFrame
    release_notes: DataFrame
    coverage_reports: DataFrame
    metric_catalog: DataFrame
    #: Tables that only further metrics read, by name.
    others: Mapping[str, DataFrame] = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        """All tables by name."""
        return {name: table for name, table in vars(self).items() if name != "others"} | dict(self.others)


def batch_assignment(packages: DataFrame, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Ordered batches of ``ceil(n/batches)`` packages per repository.

    Packages are numbered 1..n per repository in byte order of their name
    (distributed positions, no single-task sort) and
    ``batch = floor((position - 1) / ceil(n / batches)) + 1``. Only the last
    non-empty batch may be short, and trailing batch numbers may be empty.
    """
    distinct = packages.select("repository", "package").distinct()
    pos = positions(distinct, ["repository"], [F.col("package").asc()], "position")
    sizes = distinct.groupBy("repository").agg(F.count(F.lit(1)).alias("_n"))
    per = F.ceil(F.col("_n") / F.lit(batches))
    return pos.join(sizes, "repository", "inner").select(
        "repository",
        "package",
        F.col("position").cast("bigint"),
        (F.floor((F.col("position") - 1) / per) + 1).cast("int").alias("batch"),
    )


def run_date_of(evidence: Evidence):
    """The run date: the last day with download data (one small aggregate action)."""
    run_date = latest_download_day(evidence.downloads.select("day")).first()["run_date"]
    if run_date is None:
        raise ValueError("downloads hold no day to date the run")
    return run_date


def run_scores(
    spark: SparkSession,
    evidence: Evidence,
    probe: str = DEFAULT_PROBE,
    probe_repository: str = DEFAULT_PROBE_REPOSITORY,
    run_date=None,
) -> DataFrame:
    """Score every listed package from the evidence, with its percentile, without publishing.

    The steps of a build in one pass: the run date (the last download day
    unless given), the current listing, one assessment of every package
    written to the shared work folder (it is read twice, by the probe's
    weights and by the scoring, and a retried task reads fixed data), the
    probe-derived weights, the scores, and each score's percentile among the
    non-null scores of its repository. Output: ``repository, package,
    version, run_date, pkg_score``, one score per metric and ``percentile``.
    """
    if run_date is None:
        run_date = run_date_of(evidence)
    universe = current_package_index(evidence.package_index).select("repository", "package", "version")
    assessed = materialize(
        assess_packages(universe, evidence.tables(), run_date),
        "run-assessed",
    )
    weights = weights_as_dict(
        derive_weights(assessed, evidence.metric_catalog, probe, probe_repository, run_date)
    )
    scored = score_packages(assessed, weights).select(
        "repository", "package", "version", "run_date", "pkg_score", *METRICS
    )
    return add_percentile(scored, ["repository", "run_date"]).select(
        "repository", "package", "version", "run_date", "pkg_score", *METRICS, "percentile"
    )


def _batch_done(spark: SparkSession, table: str, k: int) -> bool:
    """A batch is done when its partition of ``table`` was committed.

    Partitions are committed with their job, so a batch folder exists only
    after the job that wrote it succeeded.
    """
    return path_exists(spark, f"{table}/batch={k}")


def latest_published(spark: SparkSession, catalog: str, kind: str) -> DataFrame:
    """Each repository's newest snapshot in a catalog that builds publish to; ``kind`` is ``assessed`` or ``scored``."""
    return latest_snapshot(read_catalog(spark, f"{catalog}/{kind}"))


def build_snapshot(
    spark: SparkSession,
    evidence: Evidence,
    catalog: str,
    stage_dir: str,
    probe: str = DEFAULT_PROBE,
    probe_repository: str = DEFAULT_PROBE_REPOSITORY,
    scorer_version: str = __version__,
    runtime_version: str | None = None,
    batches: int = DEFAULT_BATCHES,
    stop_after_batches: int | None = None,
    metrics: Iterable[Metric | str] = tuple(BUNDLED),
) -> DataFrame:
    """Run or resume a snapshot build; returns the published scored snapshot.

    ``stage_dir`` holds the run's intermediate tables; calling again with the
    same folder resumes, redoing only unfinished metrics and batches. A resumed run keeps
    the date and versions that it began with, whatever evidence has arrived since.
    Packages are assessed on ``metrics``; those that the metric catalog does not name weigh 0.
    The assessed snapshot is published beside the scored one; ``latest_published``
    reads the newest of either.
    ``stop_after_batches`` stops the run (raising ``BuildInterrupted``)
    after that many of the unfinished batches were written in this call.
    """
    metrics = [definition(metric) for metric in metrics]
    run_path = f"{stage_dir}/run"
    if not is_complete(spark, run_path):
        begun = (run_date_of(evidence), scorer_version, runtime_version or spark.version)
        begun = spark.createDataFrame([begun], "run_date date, scorer_version string, runtime_version string")
        begun.write.mode("overwrite").parquet(run_path)
    run_date, scorer_version, runtime_version = spark.read.parquet(run_path).first()
    universe = current_package_index(evidence.package_index).select("repository", "package", "version")
    assessed_path = f"{stage_dir}/assessed_raw"
    if not is_complete(spark, assessed_path):
        assessed = assess_packages(universe, evidence.tables(), run_date, metrics, f"{stage_dir}/gathered")
        batch = batch_assignment(universe, batches).drop("position")
        stage(assessed.join(batch, ["repository", "package"]), assessed_path, partition_by=("batch",))
    assessed = spark.read.parquet(assessed_path)

    weights = weights_as_dict(
        derive_weights(assessed, evidence.metric_catalog, probe, probe_repository, run_date, metrics)
    )
    labels = {metric.name: metric.label for metric in metrics} | metric_labels(evidence.metric_catalog)

    pending = [
        k
        for k in range(1, batches + 1)
        if not (_batch_done(spark, f"{stage_dir}/assessed", k) and _batch_done(spark, f"{stage_dir}/scored", k))
    ]
    interrupted = stop_after_batches is not None and stop_after_batches < len(pending)
    if interrupted:
        pending = pending[:stop_after_batches]
    if pending:
        part = assessed.where(F.col("batch").isin(pending))
        part = stamp_run(part, run_date, scorer_version, runtime_version)
        cleaned = order_columns(clean_assessments(part, labels))
        scored = order_columns(score_packages(part, weights, metrics=metrics))
        for out, path in ((cleaned, f"{stage_dir}/assessed"), (scored, f"{stage_dir}/scored")):
            (
                out.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(path)
            )
    if interrupted:
        raise BuildInterrupted(f"stopped after batches {pending}")

    publish_assessed = spark.read.parquet(f"{stage_dir}/assessed").drop("batch")
    publish_scored = spark.read.parquet(f"{stage_dir}/scored").drop("batch")
    write_snapshot(publish_assessed, f"{catalog}/assessed")
    write_snapshot(publish_scored, f"{catalog}/scored")

    published = latest_published(spark, catalog, "scored")
    lead = ["repository", "package", "version", "run_date", "scorer_version", "runtime_version", "pkg_score"]
    return published.select(*lead, *[m.name for m in metrics if m.name in published.columns])
