"""Preparing assessed and scored tables for publishing.

Error cells are reduced to a marker, diagnostics traces are removed, metric
labels travel as column metadata, legacy files are migrated to the current
layout, and provenance columns are stamped. All of it is projection only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean_name, date_lit
from ..functions.ranking import positions
from ..metrics import cell_columns
from ..tables import META_COLUMNS, METRICS

#: Marker that replaces the message of a failed metric cell.
ERROR_MARKER = "pkg_metric_error"


def clean_cell(cell: Column) -> Column:
    """``struct<value, status, error>`` of a cell, with failures reduced to the marker.

    The decision is made on the cell itself: an ``error`` cell loses its
    value and gets the marker, other cells keep value, status and error. A
    NULL cell stays NULL. The struct is rebuilt field by field, so reading
    the result never touches the dropped ``trace`` field.
    """
    failed = cell["status"] == F.lit("error")
    return F.when(
        cell.isNotNull(),
        F.struct(
            F.when(failed, F.lit(None)).otherwise(cell["value"]).alias("value"),
            cell["status"].alias("status"),
            F.when(failed, F.lit(ERROR_MARKER)).otherwise(cell["error"]).alias("error"),
        ),
    )


def metric_labels(metric_catalog: DataFrame) -> dict[str, str]:
    """``{metric: label}`` from the metric catalog (one row per metric)."""
    from .scoring import collect_small

    return {r["metric"]: r["label"] for r in collect_small(metric_catalog.select("metric", "label"))}


def clean_assessments(
    assessed: DataFrame,
    labels: Mapping[str, str] | None = None,
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """Publishable assessed rows: error markers, no traces, labels kept.

    Idempotent: cleaning a cleaned table changes nothing. Row order and
    other rows never matter. Without ``metrics`` every column of cells is
    cleaned, whatever its metric.
    """
    ms = cell_columns(assessed) if metrics is None else metrics
    labels = labels or {}
    out = []
    for c in assessed.columns:
        if c in ms:
            meta = {"label": labels[c]} if c in labels else {}
            out.append(clean_cell(F.col(c)).alias(c, metadata=meta))
        else:
            out.append(F.col(c))
    return assessed.select(*out)


def split_metrics(df: DataFrame, key: Sequence[str] = ("assessment_id",), metrics=None):
    """Separate ``(metadata, metrics)``; both keep ``key`` for re-attaching.

    Without ``metrics`` these are all columns of assessment cells.
    """
    ms = cell_columns(df) if metrics is None else metrics
    meta = [c for c in df.columns if c not in ms]
    return df.select(*meta), df.select(*key, *ms)


def attach_metadata(meta: DataFrame, metrics: DataFrame, key: Sequence[str] = ("assessment_id",)) -> DataFrame:
    """Put metric columns back beside their metadata by key."""
    return meta.join(metrics, list(key), "inner")


def stamp_run(df: DataFrame, run_date, scorer_version: str, runtime_version: str | None) -> DataFrame:
    """Add or overwrite the provenance columns of a run."""
    return df.withColumns(
        {
            "run_date": date_lit(run_date),
            "scorer_version": F.lit(scorer_version).cast("string"),
            "runtime_version": F.lit(runtime_version).cast("string"),
        }
    )


def order_columns(df: DataFrame, leading: Sequence[str] = META_COLUMNS + ("pkg_score",)) -> DataFrame:
    """Identifiers and score first, then the rest; drops a ``pkg_ref`` handle."""
    df = df.drop("pkg_ref")
    lead = [c for c in leading if c in df.columns]
    return df.select(*lead, *[c for c in df.columns if c not in lead])


#: Columns of the legacy file that the current layout drops.
LEGACY_DROPPED = ("downloads", "rank_dwnlds", "rank_score", "start_date")
#: Scorer version that produced the legacy file.
LEGACY_SCORER = "0.2.1"


def migrate_legacy(legacy: DataFrame, repository: str = "public", scorer_version: str = LEGACY_SCORER) -> DataFrame:
    """Convert the legacy scored file to the current scored layout.

    The download and rank columns are dropped, ``end_date`` becomes the run
    date, the repository and scorer version are set and metrics the file
    lacks are NULL.
    """
    cols = {
        "legacy_id": F.col("legacy_id"),
        "repository": F.lit(repository).cast("string"),
        "package": clean_name("package"),
        "version": F.col("version"),
        "run_date": F.col("end_date"),
        "scorer_version": F.lit(scorer_version).cast("string"),
        "runtime_version": F.lit(None).cast("string"),
        "pkg_score": F.col("pkg_score").cast("double"),
    }
    for m in METRICS:
        cols[m] = (F.col(m) if m in legacy.columns else F.lit(None)).cast("double")
    return legacy.select(*[v.alias(k) for k, v in cols.items()])


def sort_snapshot(scored: DataFrame, by: str = "pkg_score", id_col: str = "legacy_id") -> DataFrame:
    """Positions 1..n in the order ``by`` ascending (missing last), package, id.

    Positions come from range-partitioned slices, not a single-task sort.
    """
    rows = scored.select(id_col, clean_name("package").alias("package"), by)
    return positions(
        rows,
        [],
        [F.col(by).asc_nulls_last(), F.col("package").asc(), F.col(id_col).asc()],
        "position",
    ).select(id_col, "package", by, "position")
