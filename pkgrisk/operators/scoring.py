"""Scoring assessed rows: metric scores, weights and the overall score.

Weights are a handful of numbers per scheme. They are read once (with a
check that the table is small), folded into the scoring expression as
literals, and every row is then scored by one projection: no join, no
shuffle, and zero-weight metrics drop out of the expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean_name, date_lit
from ..functions.scores import metric_score, metric_scores, usable_value, weighted_score
from ..metrics import Metric, metrics_of
from ..tables import DEFAULT_RUN_DATE, METRICS

#: Upper bound on the rows of a weight table collected to the driver.
MAX_WEIGHT_ROWS = 100_000


def collect_small(df: DataFrame, max_rows: int = MAX_WEIGHT_ROWS) -> list:
    """Collect a table that must be small, failing instead of pulling a big one."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows, table is larger")
    return rows


def scheme_weights(weight_schemes: DataFrame, scheme: str) -> dict[str, float]:
    """Weights of one scheme as ``{metric: weight}``; absent metrics weigh 0."""
    rows = collect_small(
        weight_schemes.where(F.col("scheme") == scheme).select("metric", "weight").distinct()
    )
    weights: dict[str, float] = {}
    for r in rows:
        if r["metric"] in weights and weights[r["metric"]] != r["weight"]:
            raise ValueError(f"scheme {scheme!r} gives {r['metric']!r} two weights")
        weights[r["metric"]] = float(r["weight"])
    return weights


def all_scheme_weights(weight_schemes: DataFrame) -> dict[str, dict[str, float]]:
    """``{scheme: {metric: weight}}`` for every scheme of the table."""
    rows = collect_small(weight_schemes.select("scheme", "metric", "weight").distinct())
    out: dict[str, dict[str, float]] = {}
    for r in rows:
        out.setdefault(r["scheme"], {})[r["metric"]] = float(r["weight"])
    return out


def score_packages(
    assessed: DataFrame,
    weights: Mapping[str, float] | None = None,
    na_policy: str = "renormalize",
    metrics: Sequence[Metric | str] | None = None,
) -> DataFrame:
    """Score assessed rows per metric and overall.

    Output: the metadata columns present in ``assessed``, ``pkg_score`` and a
    double score per metric. ``weights=None`` weighs every metric 1. With the
    default policy a metric without a score does not hurt the package; with
    ``na_policy="zero"`` it counts as a score of 0. ``metrics`` are the
    definitions to score by, the bundled ones unless given.
    """
    scores = metric_scores(metrics_of(assessed, metrics))
    ms = list(scores)
    unknown = set(weights or {}) - set(ms) - set(METRICS)
    if unknown:
        raise ValueError(f"weights name unknown metrics: {sorted(unknown)}")
    meta = [c for c in assessed.columns if c not in ms]
    scored = assessed.select(*meta, *[scores[m].alias(m) for m in ms])
    overall = weighted_score({m: F.col(m) for m in ms}, weights, na_policy)
    return scored.select(*meta, overall.alias("pkg_score"), *ms)


def unpivot_metric_scores(assessed: DataFrame, metrics: Sequence[Metric | str] | None = None) -> DataFrame:
    """One row per assessed row and metric with the cell's status and score.

    Null cells are kept (status and score NULL), so each input row gives
    exactly one row per metric.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(m.name).alias("metric"),
                F.col(m.name)["status"].alias("status"),
                metric_score(m).alias("score"),
            )
            for m in metrics_of(assessed, metrics)
        ]
    )
    ids = [c for c in ("assessment_id", "repository", "package", "run_date") if c in assessed.columns]
    return assessed.select(*ids, F.inline(cells))


def derive_weights(
    assessed: DataFrame,
    metric_catalog: DataFrame,
    probe: str | None,
    repository: str,
    run_date=DEFAULT_RUN_DATE,
    metrics: Sequence[Metric | str] | None = None,
) -> DataFrame:
    """Weights from one probe package: 1.0 when the probe gets the metric, else 0.0; all 1.0 without a probe.

    The probe's rows are those of ``repository`` and ``run_date`` whose
    trimmed name equals ``probe``. A metric gets 1.0 when some probe row has
    an ``ok`` cell with a usable value in range. Output one row per catalog
    metric. Without a probe row the job fails when it runs.
    """
    if probe is None:
        return metric_catalog.select("metric", F.lit(1.0).alias("weight")).distinct()
    probe_rows = assessed.where(
        (F.col("repository") == repository)
        & (F.col("run_date") == date_lit(run_date))
        & (clean_name("package") == probe)
    )
    known = metrics_of(assessed, metrics)
    flags = probe_rows.agg(
        F.count(F.lit(1)).alias("_probe_rows"),
        *[F.max(usable_value(m)).alias(m.name) for m in known],
    )
    missing = F.lit(f"probe package {probe!r} has no assessed row")
    per_metric = flags.select(
        "_probe_rows",
        F.inline(
            F.array(*[F.struct(F.lit(m.name).alias("metric"), F.col(m.name).alias("ok")) for m in known])
        ),
    )
    return (
        metric_catalog.select("metric")
        .distinct()
        .join(per_metric, "metric", "left")
        # every row depends on the check, so no pruning of columns removes it
        .where(F.when(F.col("_probe_rows") == 0, F.raise_error(missing).cast("boolean")).otherwise(True))
        .select(
            "metric",
            F.when(F.coalesce(F.col("ok"), F.lit(False)), 1.0)
            .otherwise(0.0)
            .cast("double")
            .alias("weight"),
        )
    )


def weights_as_dict(weights: DataFrame) -> dict[str, float]:
    """Collect a ``(metric, weight)`` table (small by construction)."""
    return {r["metric"]: float(r["weight"]) for r in collect_small(weights)}


def compare_weightings(
    assessed: DataFrame,
    schemes: Mapping[str, Mapping[str, float]],
    baseline: str = "uniform",
    metrics: Sequence[Metric | str] | None = None,
) -> DataFrame:
    """Score every row under every scheme, with the change against ``baseline``.

    The schemes are literals, so the fan-out is an ``inline`` of one struct
    per scheme: each row is read once and no join is needed.
    """
    scores = metric_scores(metrics_of(assessed, metrics))
    ms = list(scores)
    base = schemes.get(baseline)
    if base is None:
        raise ValueError(f"baseline scheme {baseline!r} is not defined")
    scored = assessed.select(
        "assessment_id", "package", *[scores[m].alias(m) for m in ms]
    )
    cols = {m: F.col(m) for m in ms}
    base_score = weighted_score(cols, base)
    per_scheme = F.array(
        *[
            F.struct(F.lit(name).alias("scheme"), weighted_score(cols, w).alias("pkg_score"))
            for name, w in sorted(schemes.items())
        ]
    )
    return (
        scored.select("assessment_id", "package", base_score.alias("_base"), F.inline(per_scheme))
        .select(
            "assessment_id",
            "package",
            "scheme",
            "pkg_score",
            (F.col("pkg_score") - F.col("_base")).alias("delta"),
        )
    )
