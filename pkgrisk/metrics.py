"""Metric definitions: what a metric reads, how it is assessed and how it scores.

The metric set is open. A ``Metric`` says everything the library needs to assess
packages on it, publish its cells, and score them. Functions that assess or score take a
list of definitions; without one they use the bundled five:

================  ==================  ==============================================  ===========
metric            evidence            value                                           score of x
================  ==================  ==============================================  ===========
has_news          release_notes       a fetched note has 500 or more characters       1 or 0
yearly_downloads  downloads           downloads in the 365 days ending at the run     x/(x+100)
issue_close_rate  issues              closed share of the issues opened by the run    x
days_idle         downloads           days since the last download day                1-x/365
test_coverage     coverage_reports    the latest reported fraction                    x
================  ==================  ==============================================  ===========

A further metric is one more definition::

    licensed = Metric(
        "licensed", "Has a license", evidence="package_index",
        gather=lambda index, run_date: index.groupBy("repository", "package").agg(F.max("license").alias("license")),
        value=lambda found, run_date: found["license"].isNotNull(),
        status=lambda found, run_date: F.when(found.isNull(), "na").otherwise("ok"),
        score=lambda value: value.cast("double"),
    )
    assessed = assess_packages(universe, evidence, run_date, metrics=[*BUNDLED.values(), licensed])
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .functions.columns import clean_name, date_lit, dated_by
from .sources.events import distinct_downloads, issue_states

KEY = ["repository", "package"]

#: Characters a release note needs to count as substantive.
NEWS_MIN_CHARS = 500
#: Length of the download window in days.
DOWNLOAD_WINDOW_DAYS = 365
#: Days after which a package counts as fully idle.
IDLE_HORIZON_DAYS = 365
#: Download count at which the download score is one half.
DOWNLOADS_HALF_POINT = 100.0


@dataclass(frozen=True)
class Metric:
    """How one metric is assessed and scored.

    ``gather`` reduces the evidence table to one row per ``key`` with any further columns, as
    of a run date. ``value`` and ``status`` (``'ok'``, ``'na'`` or ``'error'``) read a struct of
    those columns, which is null for packages without evidence, and may name columns of the
    assessed packages. ``valid`` says whether an assessed value can be scored, and ``score`` maps it
    to [0, 1], where higher is healthier. ``failure`` is the message of error cells.
    """

    name: str
    label: str
    evidence: str
    gather: Callable[[DataFrame, dt.date], DataFrame]
    value: Callable[[Column, dt.date], Column]
    status: Callable[[Column, dt.date], Column]
    score: Callable[[Column], Column]
    valid: Callable[[Column], Column] = lambda value: value.isNotNull()
    failure: str = "assessment failed"
    key: tuple[str, ...] = ("repository", "package")

    def cell(self, found: Column, run_date) -> Column:
        """The assessment cell ``struct<value, status, error, trace>`` from a package's gathered evidence."""
        status = self.status(found, run_date)
        return F.struct(
            F.when(status == "ok", self.value(found, run_date)).alias("value"),
            status.alias("status"),
            F.when(status == "error", F.lit(self.failure)).alias("error"),
            F.lit(None).cast("string").alias("trace"),
        ).alias(self.name)


def _keyed(evidence: DataFrame, *columns: str) -> DataFrame:
    return evidence.select("repository", clean_name("package").alias("package"), *columns)


def _na_without(found: Column, run_date) -> Column:
    return F.when(found.isNull(), F.lit("na")).otherwise(F.lit("ok"))


def _share(value: Column) -> Column:
    return (value >= 0) & (value <= 1)  # false for NaN, which Spark orders last


def _gather_news(notes: DataFrame, run_date) -> DataFrame:
    """Notes published by the run date, how many were fetched, and whether a fetched one is long."""
    fetched = F.col("fetch_error").isNull()
    dated = _keyed(notes, "published_at", "body", "fetch_error").where(dated_by("published_at", run_date))
    return dated.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("notes"),
        F.count(F.when(fetched, F.lit(1))).alias("fetched"),
        F.max(F.when(fetched, F.char_length("body") >= NEWS_MIN_CHARS)).alias("long"),
    )


def _news_status(found: Column, run_date) -> Column:
    return F.when(found.isNull(), F.lit("na")).when(found["fetched"] == 0, F.lit("error")).otherwise(F.lit("ok"))


def _gather_downloads(downloads: DataFrame, run_date) -> DataFrame:
    """Downloads in the window that ends at the run date, repeated rows once."""
    run = date_lit(run_date)
    window = downloads.select("download_id", "repository", "package", "day", "count").where(
        (F.col("day") <= run) & (F.col("day") > F.date_sub(run, DOWNLOAD_WINDOW_DAYS))
    )
    return _keyed(distinct_downloads(window), "count").groupBy(*KEY).agg(F.sum("count").alias("total"))


def _gather_last_day(downloads: DataFrame, run_date) -> DataFrame:
    by_run = _keyed(downloads, "day").where(F.col("day") <= date_lit(run_date))
    return by_run.groupBy(*KEY).agg(F.max("day").alias("last_day"))


def _gather_issues(issues: DataFrame, run_date) -> DataFrame:
    """Issues opened by the run date and how many are closed at it."""
    states = issue_states(issues.where(dated_by("opened_at", run_date)), as_of=run_date)
    closed = F.count(F.when(F.col("state") == "closed", F.lit(1)))
    return states.groupBy(*KEY).agg(F.count(F.lit(1)).alias("issues"), closed.alias("closed"))


def _gather_coverage(reports: DataFrame, run_date) -> DataFrame:
    """The latest report by the run date; ties go to the greatest ``report_id``."""
    dated = _keyed(reports, "reported_at", "report_id", "fraction").where(dated_by("reported_at", run_date))
    latest = F.max(F.struct("reported_at", "report_id", "fraction"))
    return dated.groupBy(*KEY).agg(latest["fraction"].alias("fraction"))


def _coverage_status(found: Column, run_date) -> Column:
    usable = F.coalesce(_share(found["fraction"]), F.lit(False))
    return F.when(found.isNull(), F.lit("na")).when(usable, F.lit("ok")).otherwise(F.lit("error"))


#: The bundled metrics by name, in scoring order.
BUNDLED = {
    metric.name: metric
    for metric in (
        Metric(
            "has_news",
            "Has substantive release notes",
            evidence="release_notes",
            gather=_gather_news,
            value=lambda found, run_date: F.coalesce(found["long"], F.lit(False)),
            status=_news_status,
            score=lambda value: F.when(value, F.lit(1.0)).otherwise(F.lit(0.0)),
            failure="release notes could not be fetched",
        ),
        Metric(
            "yearly_downloads",
            "Downloads in the last year",
            evidence="downloads",
            gather=_gather_downloads,
            value=lambda found, run_date: F.coalesce(found["total"], F.lit(0)).cast("bigint"),
            status=lambda found, run_date: F.lit("ok"),
            score=lambda value: value.cast("double") / (value.cast("double") + F.lit(DOWNLOADS_HALF_POINT)),
            valid=lambda value: value >= 0,
        ),
        Metric(
            "issue_close_rate",
            "Share of issues closed",
            evidence="issues",
            gather=_gather_issues,
            value=lambda found, run_date: (found["closed"] / found["issues"]).cast("double"),
            status=_na_without,
            score=lambda value: value,
            valid=_share,
        ),
        Metric(
            "days_idle",
            "Days since the last download",
            evidence="downloads",
            gather=_gather_last_day,
            value=lambda found, run_date: F.datediff(date_lit(run_date), found["last_day"]).cast("int"),
            status=_na_without,
            score=lambda value: F.lit(1.0)
            - F.least(value, F.lit(IDLE_HORIZON_DAYS)).cast("double") / F.lit(float(IDLE_HORIZON_DAYS)),
            valid=lambda value: value >= 0,
        ),
        Metric(
            "test_coverage",
            "Latest reported test coverage",
            evidence="coverage_reports",
            gather=_gather_coverage,
            value=lambda found, run_date: found["fraction"].cast("double"),
            status=_coverage_status,
            score=lambda value: value,
            valid=_share,
            failure="coverage report unusable",
        ),
    )
}


def definition(metric: Metric | str) -> Metric:
    """A definition itself, or the bundled one of that name."""
    if isinstance(metric, Metric):
        return metric
    if metric not in BUNDLED:
        raise ValueError(f"unknown metric {metric!r}: pass its definition")
    return BUNDLED[metric]


def metrics_of(table: DataFrame, metrics: Iterable[Metric | str] | None = None) -> list[Metric]:
    """The definitions to use for ``table``: those given, or the bundled ones that it has columns of."""
    if metrics is None:
        return [metric for name, metric in BUNDLED.items() if name in table.columns]
    return [definition(metric) for metric in metrics]


def cell_columns(table: DataFrame) -> list[str]:
    """Columns that hold assessment cells of any metric, known by their fields; all others are metadata."""
    return [
        field.name
        for field in table.schema
        if isinstance(field.dataType, StructType) and {"value", "status", "error"} <= set(field.dataType.names)
    ]
