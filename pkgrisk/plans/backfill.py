"""Recomputing past runs from the evidence that was there at each of them.

Every raw index listing dates a run of its repository. All runs are assessed in one pass:
an evidence row is aggregated under the first run that sees it, so each table is scanned
once whatever the number of runs, and a package's state at a run is the running sum or
maximum over the runs up to it. A download leaves the yearly window again some runs
later, so it also counts with its sign changed there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import __version__
from ..functions.columns import clean_name, clean_state, utc_date
from ..functions.scores import mean_score
from ..metrics import BUNDLED, DOWNLOAD_WINDOW_DAYS, NEWS_MIN_CHARS
from ..operators.catalog import write_snapshot
from ..operators.cleanup import clean_assessments, order_columns
from ..operators.scoring import score_packages
from ..sources.events import distinct_downloads
from ..sources.index import index_listings, parse_index_text
from ..tables import stage

RUN_KEY = ["repository", "package", "run_date"]


def _first_run(day: Column) -> Column:
    """The first of the repository's ``runs`` on or after a day; null when there is none."""
    return F.array_min(F.filter("runs", lambda run: run >= day))


def _with_runs(evidence: DataFrame, calendar: DataFrame) -> DataFrame:
    return evidence.withColumn("package", clean_name("package")).join(calendar, "repository")


def download_changes(downloads: DataFrame, calendar: DataFrame) -> DataFrame:
    """How each run changes a package's downloads in the window, and the last download day that it adds."""
    rows = distinct_downloads(downloads.select("download_id", "repository", "package", "day", "count"))
    enters = F.struct(_first_run(F.col("day")).alias("run_date"), F.col("count").alias("change"), "day")
    leaves = F.struct(
        _first_run(F.date_add("day", DOWNLOAD_WINDOW_DAYS)).alias("run_date"),
        (-F.col("count")).alias("change"),
        F.lit(None).cast("date").alias("day"),
    )
    changes = _with_runs(rows, calendar).select("repository", "package", F.inline(F.array(enters, leaves)))
    changes = changes.where(F.col("run_date").isNotNull()).groupBy(*RUN_KEY)
    return changes.agg(F.sum("change").alias("downloads"), F.max("day").alias("last_day"))


def issue_changes(issues: DataFrame, calendar: DataFrame) -> DataFrame:
    """How many of a package's issues each run adds, and how many more are closed at it than at the one before."""
    opened, updated = utc_date("opened_at"), utc_date("updated_at")
    nothing = F.lit(None).cast("struct<updated_at:timestamp,event_id:bigint,state:string>")
    event = F.when(F.col("state").isNotNull(), F.struct("updated_at", "event_id", "state"))
    seen = F.array(
        F.struct(_first_run(opened).alias("run_date"), nothing.alias("event")),
        F.struct(_first_run(F.greatest(opened, updated)).alias("run_date"), event.alias("event")),
    )
    rows = _with_runs(issues, calendar).select("repository", "package", "issue_id", F.inline(seen))
    rows = rows.where(F.col("run_date").isNotNull()).groupBy(*RUN_KEY, "issue_id").agg(F.max("event").alias("event"))
    # an issue has one row for each run that saw it change, so the window stays small
    runs = Window.partitionBy("issue_id").orderBy("run_date")
    closed = F.coalesce(clean_state(F.last("event", ignorenulls=True).over(runs)["state"]) == "closed", F.lit(False))
    rows = rows.withColumn("closed", closed.cast("long")).withColumn("before", F.lag("closed").over(runs))
    return rows.groupBy(*RUN_KEY).agg(
        F.count(F.when(F.col("before").isNull(), F.lit(1))).alias("issues"),
        F.sum(F.col("closed") - F.coalesce("before", F.lit(0))).alias("closed"),
    )


def note_changes(notes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Release notes that each run adds, how many of them were fetched, and whether a fetched one is long."""
    fetched = F.col("fetch_error").isNull()
    notes = notes.select("repository", "package", "published_at", "fetch_error", F.char_length("body").alias("chars"))
    rows = _with_runs(notes, calendar).withColumn("run_date", _first_run(utc_date("published_at")))
    return rows.where(F.col("run_date").isNotNull()).groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("notes"),
        F.count(F.when(fetched, F.lit(1))).alias("fetched"),
        F.max(F.when(fetched, F.col("chars") >= NEWS_MIN_CHARS)).alias("long"),
    )


def coverage_changes(reports: DataFrame, calendar: DataFrame) -> DataFrame:
    """The latest coverage report that each run adds."""
    reports = reports.select("repository", "package", "reported_at", "report_id", "fraction")
    rows = _with_runs(reports, calendar).withColumn("run_date", _first_run(utc_date("reported_at")))
    latest = F.max(F.struct("reported_at", "report_id", "fraction")).alias("report")
    return rows.where(F.col("run_date").isNotNull()).groupBy(*RUN_KEY).agg(latest)


#: For each evidence table, how runs change what is known of a package.
CHANGES = {
    "downloads": download_changes,
    "issues": issue_changes,
    "release_notes": note_changes,
    "coverage_reports": coverage_changes,
}


def assess_runs(listed: DataFrame, changes: list[DataFrame]) -> DataFrame:
    """Assessment cells of every listed package at every run.

    ``listed`` has ``repository, package, run_date, version``; the ``changes`` share
    its key. A package has at most one row for each run, so no window is large.
    """
    rows = listed.withColumn("listed", F.lit(True))
    for change in changes:
        rows = rows.unionByName(change, allowMissingColumns=True)
    rows = rows.groupBy(*RUN_KEY).agg(*[F.max(c).alias(c) for c in rows.columns if c not in RUN_KEY])
    so_far = Window.partitionBy("repository", "package").orderBy("run_date")
    sums = {c: F.sum(c).over(so_far) for c in ("downloads", "issues", "closed", "notes", "fetched")}
    latest = {c: F.max(c).over(so_far) for c in ("last_day", "long", "report")}
    rows = rows.withColumns(sums | latest).where("listed")
    found = {
        "has_news": F.when(F.col("notes") > 0, F.struct("notes", "fetched", "long")),
        "yearly_downloads": F.struct(F.col("downloads").alias("total")),
        "issue_close_rate": F.when(F.col("issues") > 0, F.struct("issues", "closed")),
        "days_idle": F.when(F.col("last_day").isNotNull(), F.struct("last_day")),
        "test_coverage": F.when(F.col("report").isNotNull(), F.struct("report.fraction")),
    }
    cells = [BUNDLED[name].cell(evidence, F.col("run_date")) for name, evidence in found.items()]
    return rows.select(*RUN_KEY, "version", *cells)


def backfill_snapshots(
    spark: SparkSession,
    index_files: DataFrame,
    evidence: dict[str, DataFrame],
    catalog: str,
    stage_dir: str,
    scorer_version: str = __version__,
) -> DataFrame:
    """Assess and score all runs that raw index files date, with this scorer, and publish them.

    ``evidence`` has the tables that ``CHANGES`` names. Dated assessed and scored snapshots
    are written to ``catalog``, where ``latest_published`` finds the newest of both.
    Returns the assessed rows with their ``pkg_score`` (every metric weighs 1).

    ``stage_dir`` holds a table for each finished step. Calling again with the same folder
    repeats only the steps that were not complete, and gives the same result.
    """
    listings = index_listings(parse_index_text(index_files)).withColumnRenamed("listing", "run_date")
    listed = stage(listings.select(*RUN_KEY, "version"), f"{stage_dir}/listed")
    # one row for each repository, with a date for each of its runs
    calendar = listed.groupBy("repository").agg(F.collect_set("run_date").alias("runs"))
    calendar = stage(calendar, f"{stage_dir}/calendar")
    changes = [stage(change(evidence[name], calendar), f"{stage_dir}/{name}") for name, change in CHANGES.items()]

    assessed = stage(assess_runs(listed, changes), f"{stage_dir}/assessed")
    stamped = assessed.withColumns(
        {"scorer_version": F.lit(scorer_version), "runtime_version": F.lit(spark.version)}
    )
    labels = {metric.name: metric.label for metric in BUNDLED.values()}
    write_snapshot(order_columns(clean_assessments(stamped, labels)), f"{catalog}/assessed")
    write_snapshot(order_columns(score_packages(stamped)), f"{catalog}/scored")
    return assessed.withColumn("pkg_score", mean_score())
