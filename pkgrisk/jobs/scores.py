"""Jobs that score assessed rows and report on the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import date_lit
from ..operators import history as H
from ..operators import reports as R
from ..operators import scoring as S
from ..tables import DEFAULT_RUN_DATE, META_COLUMNS, METRICS, read_table

#: Weight scheme used when none is named.
DEFAULT_SCHEME = "uniform"
#: Scheme whose weights drive the edge-case report.
EDGE_CASE_SCHEME = "community"
#: Runs compared by ``compare_snapshots`` when none are named.
DEFAULT_OLD_RUN = "2025-02-12"


def _runs(spark, root, run_date=None) -> DataFrame:
    runs = read_table(spark, root, "assessment_runs")
    if run_date is not None:
        runs = runs.where(F.col("run_date") == date_lit(run_date))
    return runs


def derive_weights(
    spark: SparkSession,
    root: str,
    probe: str = "datakit",
    repository: str = "public",
    run_date=DEFAULT_RUN_DATE,
) -> DataFrame:
    """Metric weights from the probe package's assessment."""
    return S.derive_weights(
        _runs(spark, root), read_table(spark, root, "metric_catalog"), probe, repository, run_date
    )


def score_packages(spark: SparkSession, root: str, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Metric scores and the overall score of every assessed row under one scheme."""
    weights = S.scheme_weights(read_table(spark, root, "weight_schemes"), scheme)
    scored = S.score_packages(_runs(spark, root), weights)
    return scored.select(*META_COLUMNS, "pkg_score", *METRICS)


def score_packages_zero_policy(spark: SparkSession, root: str, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Overall scores counting an unavailable metric as 0 with its full weight."""
    weights = S.scheme_weights(read_table(spark, root, "weight_schemes"), scheme)
    scored = S.score_packages(_runs(spark, root), weights, na_policy="zero")
    return scored.select("assessment_id", "repository", "package", "run_date", "pkg_score")


def unpivot_metric_scores(spark: SparkSession, root: str) -> DataFrame:
    """One row per assessed row and metric with status and score."""
    return S.unpivot_metric_scores(_runs(spark, root))


def compare_weightings(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Scores of one run under every weight scheme and the change against uniform."""
    schemes = S.all_scheme_weights(read_table(spark, root, "weight_schemes"))
    return S.compare_weightings(_runs(spark, root, run_date), schemes, DEFAULT_SCHEME)


def weighting_badge_changes(spark: SparkSession, root: str) -> DataFrame:
    """How many rows change badge under each weight scheme against the uniform one."""
    schemes = S.all_scheme_weights(read_table(spark, root, "weight_schemes"))
    return R.weighting_badge_changes(_runs(spark, root), schemes, DEFAULT_SCHEME)


def score_percentile(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Percentile of each row's score within its repository at a run."""
    return R.score_percentile(_runs(spark, root, run_date))


def benchmark_repository(
    spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, baseline: str = "public"
) -> DataFrame:
    """Percentile of each private package's score among the baseline repository's scores."""
    runs = R.with_pkg_score(_runs(spark, root, run_date))
    repos = read_table(spark, root, "repositories").where(F.col("kind") == "private").select("repository")
    private = runs.join(repos, "repository", "left_semi")
    base = runs.where(F.col("repository") == baseline)
    out = R.benchmark_repository(private.select("assessment_id", "repository", "package", "pkg_score"), base)
    return out.select("assessment_id", "repository", "package", "pkg_score", "percentile")


def rank_packages(spark: SparkSession, root: str) -> DataFrame:
    """Ranks of the legacy snapshot by score and by downloads."""
    return R.rank_packages(read_table(spark, root, "legacy_scored"))


def package_risk_profile(spark: SparkSession, root: str, cut1: float = 0.3, cut2: float = 0.6) -> DataFrame:
    """Each package at its repository's newest run with score, percentile, badge and change."""
    return R.package_risk_profile(_runs(spark, root), (cut1, cut2))


def score_badges(spark: SparkSession, root: str, cut1: float = 0.3, cut2: float = 0.6) -> DataFrame:
    """Risk badge of each package of the legacy snapshot."""
    return R.score_badges(read_table(spark, root, "legacy_scored"), (cut1, cut2))


def score_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each package's score across runs."""
    return H.score_trend(_runs(spark, root))


def percentile_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each package's percentile within its repository across runs."""
    return H.percentile_trend(_runs(spark, root))


def compare_snapshots(
    spark: SparkSession, root: str, old_run=DEFAULT_OLD_RUN, new_run=DEFAULT_RUN_DATE
) -> DataFrame:
    """Package-by-package comparison of two runs."""
    return H.compare_snapshots(_runs(spark, root), old_run, new_run)


def upgrade_changelog(
    spark: SparkSession, root: str, old_run=DEFAULT_OLD_RUN, new_run=DEFAULT_RUN_DATE
) -> DataFrame:
    """Release notes of the versions that each package upgraded through between two runs."""
    return H.upgrade_changelog(_runs(spark, root), read_table(spark, root, "release_notes"), old_run, new_run)


def find_edge_cases(
    spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, scheme: str = EDGE_CASE_SCHEME
) -> DataFrame:
    """Assessed cells of a run that deserve a developer's attention."""
    weights = S.scheme_weights(read_table(spark, root, "weight_schemes"), scheme)
    return R.find_edge_cases(_runs(spark, root, run_date), weights)


def repository_summary(spark: SparkSession, root: str) -> DataFrame:
    """Scoring coverage, spread and high-risk count per repository and run."""
    return R.repository_summary(_runs(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate score quantiles per repository and run."""
    return R.approx_score_quantiles(_runs(spark, root))


def metric_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Scored packages, mean, minimum and maximum per repository, run and metric."""
    return R.metric_score_summary(_runs(spark, root))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Packages per score band, repository and run."""
    return R.score_distribution(R.with_pkg_score(_runs(spark, root)))


def legacy_vs_current(
    spark: SparkSession, root: str, repository: str = "public", run_date=DEFAULT_RUN_DATE
) -> DataFrame:
    """Legacy scores beside the scores of the current run."""
    current = _runs(spark, root, run_date).where(F.col("repository") == repository)
    return R.legacy_vs_current(read_table(spark, root, "legacy_scored"), current)
