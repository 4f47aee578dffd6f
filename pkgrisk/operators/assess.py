"""Assessment of packages from evidence tables.

Every metric's definition reduces its evidence to one row per
``(repository, package)``, and a left join onto the package universe turns
that into cells. Evidence is filtered by date before any shuffle, and the
aggregations combine map-side, so a package that holds a large share of the
evidence rows costs one row per task before the exchange. All aggregations
share one key, so the joins that assemble the cells reuse the partitioning
instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import date_lit
from ..metrics import BUNDLED, KEY, Metric, definition
from ..tables import DEFAULT_RUN_DATE, as_date, stage


def _gathered(metric: Metric, evidence: DataFrame, run_date) -> DataFrame:
    """One row per key with evidence: what the metric gathers as a struct named after it."""
    found = metric.gather(evidence, run_date)
    return found.select(*metric.key, F.struct(*[c for c in found.columns if c not in metric.key]).alias(metric.name))


def assess_metric(
    universe: DataFrame,
    metric: Metric | str,
    evidence: DataFrame,
    run_date=DEFAULT_RUN_DATE,
    counts: Sequence[str] = (),
) -> DataFrame:
    """Assess every package of ``universe`` on one metric.

    Output: ``repository, package, value, status`` and the gathered
    ``counts`` (0 without evidence). ``status`` is ``'ok'``, ``'na'`` or
    ``'error'`` and ``value`` is NULL unless ``ok``.
    """
    metric, run_date = definition(metric), as_date(run_date)
    found = F.col(metric.name)
    cell = metric.cell(found, run_date)
    return universe.join(_gathered(metric, evidence, run_date), list(metric.key), "left").select(
        *KEY,
        cell["value"].alias("value"),
        cell["status"].alias("status"),
        *[F.coalesce(found[name], F.lit(0)).cast("bigint").alias(name) for name in counts],
    )


def add_cells(
    rows: DataFrame,
    evidence: Mapping[str, DataFrame],
    run_date,
    metrics: Iterable[Metric | str],
    stage_dir: str | None = None,
) -> DataFrame:
    """``rows`` with an assessment cell for each metric as a further column.

    ``rows`` has ``repository, package`` and what the metrics name besides;
    keys may repeat. With ``stage_dir`` each metric's gathered evidence is
    written there as a table of its own, or read if it is there already.
    """
    metrics, run_date, columns = [definition(metric) for metric in metrics], as_date(run_date), rows.columns
    for metric in metrics:
        found = _gathered(metric, evidence[metric.evidence], run_date)
        if stage_dir is not None:
            found = stage(found, f"{stage_dir}/{metric.name}")
        rows = rows.join(found, list(metric.key), "left")
    return rows.select(*columns, *[metric.cell(F.col(metric.name), run_date) for metric in metrics])


def assess_packages(
    universe: DataFrame,
    evidence: Mapping[str, DataFrame],
    run_date=DEFAULT_RUN_DATE,
    metrics: Iterable[Metric | str] = tuple(BUNDLED),
    stage_dir: str | None = None,
) -> DataFrame:
    """Assess every package of ``universe`` on all ``metrics``.

    ``universe`` holds ``repository, package`` (and may carry ``version``),
    one row per package; ``evidence`` has the tables that the metrics name.
    Output: the universe columns, ``run_date``, then one cell
    ``struct<value, status, error, trace>`` per metric. A failed metric
    stays in its cell with status ``error``.

    With ``stage_dir`` each metric's gathered evidence is written there as
    a table of its own. A repeated call with the same folder reads the
    tables that are complete and gathers only the others, so an interrupted
    assessment loses at most the metric that it was working on.
    """
    extra = [c for c in universe.columns if c not in KEY]
    universe = universe.select(*KEY, *extra, date_lit(run_date).alias("run_date"))
    return add_cells(universe, evidence, run_date, metrics, stage_dir)
