"""Jobs over the evidence tables: dating a run, listings, assessments,
download and issue reports, dependency analyses.

Every job takes ``(spark, root, **params)``: ``root`` is the folder holding
the tables as ``{name}.parquet``. Jobs that write tables write them under a
new folder in the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clean_name, date_lit
from ..metrics import BUNDLED
from ..operators import assess as A
from ..operators import dependencies as D
from ..operators import downloads as DL
from ..operators import issues as I
from ..operators import lookalikes as L
from ..operators.history import scored_runs
from ..sources import events as E
from ..sources import index as X
from ..tables import DEFAULT_RUN_DATE, fresh_dir, read_table


def run_date_from_downloads(spark: SparkSession, root: str) -> DataFrame:
    """The run date: the last day that has download data, not the clock."""
    return DL.latest_download_day(read_table(spark, root, "downloads").select("day"))


def resolve_refs(spark: SparkSession, root: str) -> DataFrame:
    """References of every package name seen in the evidence tables."""
    names = None
    for t in ("downloads", "issues", "release_notes"):
        part = read_table(spark, root, t).select("repository", "package")
        names = part if names is None else names.unionByName(part)
    return X.resolve_refs(names, read_table(spark, root, "package_index"))


def _assess(spark, root, metric, run_date, counts=()):
    """Every listed package assessed on one bundled metric."""
    universe = X.package_universe(read_table(spark, root, "package_index"))
    evidence = read_table(spark, root, BUNDLED[metric].evidence)
    return A.assess_metric(universe, metric, evidence, run_date, counts)


def assess_has_news(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Whether each listed package has substantive release notes at the run date."""
    return _assess(spark, root, "has_news", run_date, ["notes"])


def assess_yearly_downloads(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Each listed package's downloads in the year ending at the run date."""
    return _assess(spark, root, "yearly_downloads", run_date)


def assess_issue_close_rate(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Each listed package's share of closed issues at the run date."""
    return _assess(spark, root, "issue_close_rate", run_date, ["issues"])


def assess_days_idle(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Days since each listed package's last download day."""
    return _assess(spark, root, "days_idle", run_date)


def assess_test_coverage(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Each listed package's latest reported test coverage."""
    return _assess(spark, root, "test_coverage", run_date)


def assess_packages(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """All five assessment cells for every listed package, with its current version."""
    universe = X.current_package_index(read_table(spark, root, "package_index")).select(
        "repository", "package", "version"
    )
    evidence = {metric.evidence: read_table(spark, root, metric.evidence) for metric in BUNDLED.values()}
    return A.assess_packages(universe, evidence, run_date)


def current_package_index(spark: SparkSession, root: str) -> DataFrame:
    """One row per repository and package with the highest listed version."""
    return X.current_package_index(read_table(spark, root, "package_index"))


def parse_index_text(spark: SparkSession, root: str) -> DataFrame:
    """Package records parsed from the raw index files."""
    return X.parse_index_text(read_table(spark, root, "index_dcf"))


def index_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """Package changes between consecutive raw index listings."""
    parsed = X.parse_index_text(read_table(spark, root, "index_dcf"))
    return X.index_version_changes(X.index_listings(parsed))


def ingest_downloads(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate download rows and write clean and quarantine tables.

    Both tables are written in one job under ``out_dir``; the clean table is
    partitioned by repository. The write replaces both, so rerunning on the
    same input leaves them unchanged. Returns the clean table as read back.
    """
    out_dir = out_dir or fresh_dir(spark, "ingest_downloads")
    raw = read_table(spark, root, "downloads")
    E.write_ingested(raw, out_dir)
    back = spark.read.schema(raw.schema).parquet(E.ingested_table(out_dir, "clean"))
    return back.select(*E.DOWNLOAD_COLUMNS)


def validate_coverage_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Latest valid coverage per package; unusable uploads go to quarantine."""
    out_dir = out_dir or fresh_dir(spark, "coverage")
    reports = read_table(spark, root, "coverage_reports")
    _, quarantine = E.validate_coverage(reports)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return E.latest_valid_coverage(reports)


def upsert_issue_state(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge issue events into the keyed current-state table, then merge them again.

    The second merge of the same events leaves the table unchanged; the
    returned table is the one read back after it.
    """
    out_dir = out_dir or fresh_dir(spark, "issue_state")
    events = read_table(spark, root, "issues")
    for _ in range(2):
        states = I.merge_issue_events(out_dir, events)
    return I.issue_state_view(states.read(spark))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Late download rows and the largest delay per repository and ingest date."""
    return DL.late_arrival_report(read_table(spark, root, "downloads"))


def download_totals(spark: SparkSession, root: str, end_date=DEFAULT_RUN_DATE, days: int = 365) -> DataFrame:
    """Each package's downloads over a trailing window."""
    return DL.download_totals(read_table(spark, root, "downloads"), end_date, days)


def monthly_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Downloads per package and calendar month."""
    return DL.monthly_downloads(read_table(spark, root, "downloads"))


def top_downloaded_packages(spark: SparkSession, root: str, k: int = 10, end_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The k most downloaded packages of each repository over the last year."""
    return DL.top_downloaded_packages(read_table(spark, root, "downloads"), k, end_date)


def approx_daily_active_packages(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct packages downloaded per repository and day."""
    return DL.approx_daily_active_packages(read_table(spark, root, "downloads"))


def download_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Download rows far above their package's median count, to check before summing."""
    return DL.download_outliers(read_table(spark, root, "downloads"))


def issue_backlog(spark: SparkSession, root: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Open issues per package at a date and the age of the oldest."""
    return I.issue_backlog(read_table(spark, root, "issues"), as_of)


def reverse_dependency_counts(spark: SparkSession, root: str) -> DataFrame:
    """Direct importers of every imported name."""
    return D.reverse_dependency_counts(read_table(spark, root, "package_index"))


def dependency_closure(spark: SparkSession, root: str) -> DataFrame:
    """Transitive imports of every package with the shortest path length."""
    return D.dependency_closure(read_table(spark, root, "package_index"))


def _name_scores(spark, root, run_date) -> DataFrame:
    """``(package, pkg_score)`` at a run, from the row with the smallest id in any repository."""
    runs = read_table(spark, root, "assessment_runs").where(F.col("run_date") == date_lit(run_date))
    best = F.min(F.struct("assessment_id", "pkg_score"))["pkg_score"]
    return scored_runs(runs).groupBy("package").agg(best.alias("pkg_score"))


def inherited_risk(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Highest risk among each package and its transitive imports at a run."""
    own = _name_scores(spark, root, run_date).withColumnRenamed("pkg_score", "own_score")
    return D.inherited_risk(read_table(spark, root, "package_index"), own)


def private_dependency_inventory(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Every outside package that in-house ones need, with its distance and risk."""
    private = read_table(spark, root, "repositories").where("kind = 'private'")
    return D.dependency_inventory(read_table(spark, root, "package_index"), private, _name_scores(spark, root, run_date))


def lookalike_packages(spark: SparkSession, root: str, factor: int = 100) -> DataFrame:
    """Names one typing error away from names with ``factor`` times their downloads."""
    return L.lookalike_packages(read_table(spark, root, "package_index"), read_table(spark, root, "downloads"), factor)
