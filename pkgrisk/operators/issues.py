"""Issue tracker reports and the mergeable current-state table of issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean_name, date_lit, dated_by, utc_date
from ..sources.events import issue_states
from ..tables import DEFAULT_RUN_DATE, materialize
from .keyed import DEFAULT_BUCKETS, KeyedTable

ISSUE_STATE_COLUMNS = (
    "issue_id",
    "repository",
    "package",
    "opened_at",
    "state",
    "closed_at",
    "last_update",
    "events",
)


def issue_backlog(issues: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Open issues per package at a date and the age of the oldest one."""
    r = date_lit(as_of)
    states = issue_states(issues.where(dated_by("opened_at", as_of)), as_of=as_of)
    is_open = F.coalesce(F.col("state"), F.lit("open")) != "closed"
    return (
        states.groupBy("repository", "package")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("issues"),
            F.count(F.when(is_open, F.lit(1))).cast("bigint").alias("open_issues"),
            F.min(F.when(is_open, utc_date("opened_at"))).alias("_oldest"),
        )
        .select(
            "repository",
            "package",
            "issues",
            "open_issues",
            F.datediff(r, F.col("_oldest")).cast("int").alias("oldest_open_days"),
        )
    )


def _state_rows(events: DataFrame) -> DataFrame:
    """Aggregates of new events per issue, in mergeable form."""
    current = F.max(
        F.when(
            F.col("state").isNotNull(),
            F.struct(
                F.col("updated_at").alias("at"),
                F.col("event_id").alias("id"),
                F.col("state").alias("state"),
            ),
        )
    )
    return events.groupBy("issue_id").agg(
        F.first("repository", ignorenulls=True).alias("repository"),
        F.first(clean_name("package"), ignorenulls=True).alias("package"),
        F.min("opened_at").alias("opened_at"),
        current.alias("cur"),
        F.max("updated_at").alias("last_update"),
        F.count(F.lit(1)).alias("events"),
    )


def _merge_states(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Every field is a maximum, a minimum or a sum, so the order and number of merges do not matter."""
    rows = changes if stored is None else stored.unionByName(changes)
    return rows.groupBy("issue_id").agg(
        F.first("repository", ignorenulls=True).alias("repository"),
        F.first("package", ignorenulls=True).alias("package"),
        F.min("opened_at").alias("opened_at"),
        F.max("cur").alias("cur"),
        F.max("last_update").alias("last_update"),
        F.sum("events").alias("events"),
    )


def merge_issue_events(path: str, events: DataFrame, buckets: int = DEFAULT_BUCKETS) -> KeyedTable:
    """Merge change events into the keyed issue-state table at ``path``; returns the table.

    The ids of merged events are kept in a table beside it, dealt by issue like the
    states, so both rewrite only the buckets of the issues that changed. Events already
    merged, or repeated (repeats are exact copies, dropped as equal rows), are ignored:
    merging the same events again changes nothing. The states' version says which ids
    count, so a merge that stopped between the two tables is simply done again.
    """
    spark = events.sparkSession
    states = KeyedTable(f"{path}/states", ["issue_id"], buckets)
    seen = KeyedTable(f"{path}/seen", ["issue_id", "event_id"], buckets)
    current = states.version(spark)
    version = 0 if current is None else current + 1
    fresh = events.select(
        "event_id", "issue_id", "repository", "package", "opened_at", "updated_at", "state"
    ).distinct()
    if current is not None and (known := seen.read(spark, current)) is not None:
        fresh = fresh.join(known, ["issue_id", "event_id"], "left_anti")
    fresh = materialize(fresh, "fresh-events")
    seen.merge(fresh.select("issue_id", "event_id"), version=version, bucket_by=["issue_id"], again=True)
    states.merge(materialize(_state_rows(fresh), "changed-states"), _merge_states, version=version)
    return states


def issue_state_view(target: DataFrame) -> DataFrame:
    """Published form of the state table: one row per issue."""
    state = F.lower(clean_name(F.col("cur.state")))
    return target.select(
        "issue_id",
        "repository",
        "package",
        "opened_at",
        state.alias("state"),
        F.when(state == "closed", F.col("cur.at")).alias("closed_at"),
        "last_update",
        F.col("events").cast("bigint").alias("events"),
    )
