"""Cleaning of raw evidence: download rows, issue events, coverage uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean_name, clean_state

DOWNLOAD_COLUMNS = (
    "download_id",
    "repository",
    "package",
    "version",
    "day",
    "country",
    "count",
    "ingested_at",
)


def distinct_downloads(downloads: DataFrame) -> DataFrame:
    """Drop repeated download rows.

    Rows sharing a ``download_id`` are exact copies, so dropping equal rows
    of the projected columns drops exactly the repeats. That is a hash
    aggregation on the row (keyed through ``download_id``, which spreads
    evenly even when one package holds a large share of all rows), cheaper
    than keeping the first row per id, which needs a sort.
    """
    return downloads.distinct()


def split_downloads(downloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw download rows into ``(clean, quarantine)``.

    Clean rows have a non-null, non-negative ``count``, one per
    ``download_id``, package trimmed. Quarantined rows carry ``reason``
    ``'null_count'`` or ``'negative_count'``.
    """
    tagged = _tag_downloads(downloads)
    clean = tagged.where(F.col("reason").isNull()).select(*DOWNLOAD_COLUMNS)
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*DOWNLOAD_COLUMNS, "reason")
    return clean, quarantine


def _tag_downloads(downloads: DataFrame) -> DataFrame:
    """Distinct rows, package trimmed, with the quarantine ``reason`` or NULL."""
    rows = distinct_downloads(downloads.select(*DOWNLOAD_COLUMNS)).withColumn("package", clean_name("package"))
    reason = (
        F.when(F.col("count").isNull(), F.lit("null_count"))
        .when(F.col("count") < 0, F.lit("negative_count"))
    )
    return rows.withColumn("reason", reason)


#: Partition column naming the table an ingested row belongs to.
TABLE_COLUMN = "table"


def ingested_table(out_dir: str, name: str) -> str:
    """Folder of table ``name`` (``clean`` or ``quarantine``) written by ``write_ingested``."""
    return f"{out_dir.rstrip('/')}/{TABLE_COLUMN}={name}"


def write_ingested(downloads: DataFrame, out_dir: str) -> None:
    """Write the clean download table and the quarantine in one job.

    Repeats are dropped once, every row is tagged with the table it belongs
    to, and all rows are written together partitioned by table and
    repository, so the raw rows are read, shuffled and written once.
    ``ingested_table(out_dir, "clean")`` is the clean table, partitioned by
    repository; ``ingested_table(out_dir, "quarantine")`` holds the rejected
    rows with their ``reason``. The write replaces everything under
    ``out_dir`` (static overwrite, whatever the session's default), so a
    rerun on the same input leaves both tables with the same rows.
    """
    tagged = _tag_downloads(downloads).withColumn(
        TABLE_COLUMN, F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    (
        tagged.select(*DOWNLOAD_COLUMNS, "reason", TABLE_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(TABLE_COLUMN, "repository")
        .parquet(out_dir)
    )


def issue_states(events: DataFrame, as_of=None) -> DataFrame:
    """Current state per issue from its change events.

    The current event is the one with the greatest ``updated_at`` (ties: the
    greatest ``event_id``) among events with a non-null state, restricted to
    events updated on or before ``as_of`` when given. Output per issue:
    ``issue_id, repository, package, opened_at, state, current_at,
    last_update, events``; ``state`` is trimmed and lower-cased, NULL when no
    event qualifies. Repeated events count once.
    """
    from ..functions.columns import date_lit, utc_date

    qualifies = F.col("state").isNotNull()
    if as_of is not None:
        qualifies = qualifies & (utc_date("updated_at") <= date_lit(as_of))
    current = F.max(
        F.when(
            qualifies,
            F.struct(
                F.col("updated_at").alias("at"),
                F.col("event_id").alias("id"),
                F.col("state").alias("state"),
            ),
        )
    )
    return (
        events.groupBy("issue_id")
        .agg(
            F.first("repository", ignorenulls=True).alias("repository"),
            F.first("package", ignorenulls=True).alias("package"),
            F.min("opened_at").alias("opened_at"),
            current.alias("cur"),
            F.max("updated_at").alias("last_update"),
            F.count_distinct("event_id").alias("events"),
        )
        .select(
            "issue_id",
            "repository",
            clean_name("package").alias("package"),
            "opened_at",
            clean_state(F.col("cur.state")).alias("state"),
            F.col("cur.at").alias("current_at"),
            F.col("cur.id").alias("current_event_id"),
            "last_update",
            "events",
        )
    )


def validate_coverage(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split coverage uploads into ``(valid, quarantine)``.

    A report is valid when ``fraction`` is non-null, not NaN and within
    [0, 1]. Quarantined reports carry ``reason`` ``'null'``, ``'nan'`` or
    ``'out_of_range'``. Package names are trimmed.
    """
    rows = reports.withColumn("package", clean_name("package"))
    f = F.col("fraction")
    reason = (
        F.when(f.isNull(), F.lit("null"))
        .when(F.isnan(f), F.lit("nan"))
        .when((f < 0) | (f > 1), F.lit("out_of_range"))
    )
    tagged = rows.withColumn("reason", reason)
    return (
        tagged.where(F.col("reason").isNull()).drop("reason"),
        tagged.where(F.col("reason").isNotNull()),
    )


def latest_valid_coverage(reports: DataFrame) -> DataFrame:
    """Each package's latest valid coverage report with valid and invalid counts."""
    valid, quarantine = validate_coverage(reports)
    latest = valid.groupBy("repository", "package").agg(
        F.max(
            F.struct(
                F.col("reported_at").alias("reported_at"),
                F.col("report_id").alias("report_id"),
                F.col("version").alias("version"),
                F.col("fraction").alias("fraction"),
            )
        ).alias("r"),
        F.count(F.lit(1)).alias("valid_reports"),
    )
    invalid = quarantine.groupBy("repository", "package").agg(
        F.count(F.lit(1)).alias("invalid_reports")
    )
    return latest.join(invalid, ["repository", "package"], "left").select(
        "repository",
        "package",
        F.col("r.report_id").alias("report_id"),
        F.col("r.version").alias("version"),
        F.col("r.reported_at").alias("reported_at"),
        F.col("r.fraction").alias("fraction"),
        "valid_reports",
        F.coalesce(F.col("invalid_reports"), F.lit(0)).cast("bigint").alias("invalid_reports"),
    )
