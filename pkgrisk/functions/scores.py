"""Metric scores and the overall package score as Column expressions.

A metric cell is ``struct<value, status, error, trace>``. Its score is a
number in [0, 1] where higher is healthier, computed as the metric's
definition says, or NULL when the metric is not available for the package:
a cell that is NULL, not ``ok``, NULL valued or outside the metric's valid
range scores NULL. The overall ``pkg_score`` is ``1 - sum(w*s) / sum(w)``
over the metrics with a score, so higher is riskier and a missing metric
does not hurt.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..metrics import BUNDLED, Metric, definition
from .columns import round_half_up


def usable_value(metric: Metric | str) -> Column:
    """True when the metric's cell is ``ok`` and holds a non-null value in the valid range.

    Only the ``status`` and ``value`` fields are referenced (a NULL cell has
    a NULL status, so it fails the status test), which lets the Parquet scan
    read just those two leaves and skip the long ``trace`` strings.
    """
    metric = definition(metric)
    cell = F.col(metric.name)
    return F.coalesce((cell["status"] == F.lit("ok")) & metric.valid(cell["value"]), F.lit(False))


def metric_score(metric: Metric | str) -> Column:
    """Score in [0, 1] of the metric's cell column, or NULL when unavailable."""
    metric = definition(metric)
    return F.when(usable_value(metric), metric.score(F.col(metric.name)["value"])).cast("double")


def weighted_score(
    scores: Mapping[str, Column],
    weights: Mapping[str, float] | None = None,
    na_policy: str = "renormalize",
) -> Column:
    """Overall risk ``1 - sum(w*s)/sum(w)`` rounded half up to 6 decimals.

    ``scores`` maps metric name to its score Column. ``weights=None`` weighs
    every metric 1; a metric missing from ``weights`` weighs 0 and is left out
    of the expression. With ``na_policy="renormalize"`` only metrics with a
    score enter both sums and the result is NULL when their weight sum is 0.
    With ``na_policy="zero"`` a NULL score counts as 0 with its full weight.
    """
    if na_policy not in ("renormalize", "zero"):
        raise ValueError(f"unknown na_policy {na_policy!r}")
    if weights is None:
        weights = {m: 1.0 for m in scores}
    for m, w in weights.items():
        if w is None or w < 0:
            raise ValueError(f"weight of {m!r} must be >= 0, got {w!r}")
    terms = [(m, float(weights.get(m, 0.0))) for m in scores]
    terms = [(m, w) for m, w in terms if w > 0]
    if not terms:
        return F.lit(None).cast("double")
    num = None
    den = None
    for m, w in terms:
        s = scores[m]
        if na_policy == "zero":
            part_num = F.coalesce(s, F.lit(0.0)) * F.lit(w)
            part_den = F.lit(w)
        else:
            part_num = F.when(s.isNotNull(), s * F.lit(w)).otherwise(F.lit(0.0))
            part_den = F.when(s.isNotNull(), F.lit(w)).otherwise(F.lit(0.0))
        num = part_num if num is None else num + part_num
        den = part_den if den is None else den + part_den
    raw = F.when(den > 0, F.lit(1.0) - num / den)
    return round_half_up(raw).cast("double")


def metric_scores(metrics: Iterable[Metric | str] = tuple(BUNDLED)) -> dict[str, Column]:
    """Score Columns by metric name."""
    return {definition(metric).name: metric_score(metric) for metric in metrics}


def mean_score(metrics: Iterable[Metric | str] = tuple(BUNDLED)) -> Column:
    """``1 - mean`` of the available metric scores (every weight 1)."""
    return weighted_score(metric_scores(metrics))
