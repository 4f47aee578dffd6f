"""Trying metrics and weights on assessed runs before the scorer adopts them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import clean_name, round_half_up
from ..functions.ranking import cumulative_counts
from ..functions.scores import metric_scores, weighted_score
from ..metrics import Metric, metrics_of
from ..sources.index import direct_imports
from ..tables import DEFAULT_RUN_DATE, materialize
from .assess import add_cells
from .history import add_percentile, scored_runs


def _gather_noted_versions(notes: DataFrame, run_date) -> DataFrame:
    """The distinct versions for which a package's release notes were fetched."""
    fetched = notes.where(F.col("fetch_error").isNull()).select("repository", clean_name("package").alias("package"), "version")
    return fetched.groupBy("repository", "package").agg(F.collect_set("version").alias("versions"))


def _gather_importers(package_index: DataFrame, run_date) -> DataFrame:
    """How many other packages import a name, whatever the repository."""
    others = direct_imports(package_index).where("package <> dependency")
    return others.groupBy(F.col("dependency").alias("package")).agg(F.count(F.lit(1)).alias("importers"))


#: Metrics that no run has been assessed on yet.
TRIAL_METRICS = (
    Metric(
        "news_current",
        "Has release notes for its version",
        evidence="release_notes",
        gather=_gather_noted_versions,
        value=lambda found, run_date: F.array_contains(found["versions"], F.col("version")),
        status=lambda found, run_date: F.when(found.isNull() | F.col("version").isNull(), "na").otherwise("ok"),
        score=lambda value: value.cast("double"),
    ),
    Metric(
        "importers",
        "Packages that import it",
        evidence="package_index",
        gather=_gather_importers,
        value=lambda found, run_date: F.coalesce(found["importers"], F.lit(0)),
        status=lambda found, run_date: F.lit("ok"),
        score=lambda value: value / (value + F.lit(1.0)),
        key=("package",),
    ),
)


def trial_new_metrics(
    assessed: DataFrame,
    evidence: Mapping[str, DataFrame],
    trial: Sequence[Metric] = TRIAL_METRICS,
    run_date=DEFAULT_RUN_DATE,
) -> DataFrame:
    """Scores and percentiles of one run's rows without and with further metrics.

    ``assessed`` holds the rows of one run date with the cells of its own
    metrics. They are assessed on the ``trial`` metrics besides. Output per
    row: the score of each trial metric, ``old_score`` (1 - mean over the
    run's own metrics), ``new_score`` (over all), and the percentile of each
    among the repository's scores.
    """
    old = metrics_of(assessed)
    rows = add_cells(assessed.withColumn("package", clean_name("package")), evidence, run_date, trial)
    scored = rows.select(
        "assessment_id",
        "repository",
        "package",
        *[score.alias(name) for name, score in metric_scores(trial).items()],
        weighted_score(metric_scores(old)).alias("old_score"),
        weighted_score(metric_scores([*old, *trial])).alias("new_score"),
    )
    # read by both percentiles
    out = materialize(scored, "trial-scores")
    for kind in ("old", "new"):
        out = add_percentile(out, ["repository"], f"{kind}_score").withColumnRenamed("percentile", f"{kind}_percentile")
    return out.select(*scored.columns, "old_percentile", "new_percentile")


def scheme_predictive_power(assessed: DataFrame, schemes: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """How well each weight scheme told the packages that left their repository by the next run.

    Per repository, run (but the last) and scheme: how many scored packages were
    ``removed`` and ``kept``, and ``auc``, the share of all (removed, kept) pairs in which
    the removed package had the higher risk, ties counting half. No pairs are built: the
    kept packages below each score come from a running count over the distinct scores, of
    which six decimals leave at most 1,000,001 in a group.
    """
    metrics = metrics_of(assessed)
    rows = scored_runs(assessed, metrics)
    packages = Window.partitionBy("repository", "package").orderBy("run_date")
    rows = rows.withColumn("seen_next", F.lead("run_date").over(packages))
    repositories = Window.partitionBy("repository").orderBy("run_date")
    calendar = assessed.select("repository", "run_date").distinct()
    calendar = materialize(calendar.withColumn("next_run", F.lead("run_date").over(repositories)), "calendar")

    scores = {metric.name: F.col(metric.name) for metric in metrics}
    per_scheme = [
        F.struct(F.lit(name).alias("scheme"), weighted_score(scores, weights).alias("score"))
        for name, weights in sorted(schemes.items())
    ]
    rows = rows.join(calendar.where("next_run IS NOT NULL"), ["repository", "run_date"])
    kept = F.col("seen_next").eqNullSafe(F.col("next_run")).alias("stays")
    rows = rows.select("repository", "run_date", kept, F.inline(F.array(*per_scheme)))
    group = ["repository", "run_date", "scheme"]
    # rows without a score keep their group in the result and count as nothing
    scored = F.col("score").isNotNull()
    histogram = rows.groupBy(*group, "score").agg(
        F.count(F.when(scored & ~F.col("stays"), F.lit(1))).alias("removed"),
        F.count(F.when(scored & F.col("stays"), F.lit(1))).alias("kept"),
    )
    below = cumulative_counts(histogram, group, ["score"], "kept")
    higher = F.col("removed") * (F.col("before") + F.col("kept") / 2)
    totals = below.groupBy(*group).agg(
        F.sum("removed").alias("removed"), F.sum("kept").alias("kept"), F.sum(higher).alias("higher")
    )
    pairs = F.col("removed").cast("double") * F.col("kept")
    return totals.select(*group, "removed", "kept", F.try_divide("higher", pairs).alias("auc"))


def probe_sensitivity(assessed: DataFrame) -> DataFrame:
    """How the choice of the probe package would change the scores of one run.

    A probe gives the metrics that it gets weight 1 and all others 0; without a probe,
    the metrics that any row of the repository gets count. What a package gets is a bit
    mask, and packages with the same mask give the same weights, so each distinct mask is
    scored once. Output per repository and mask: the ``metrics``, how many packages are such
    ``probes``, whether it is the ``probe_free`` set, the rows ``scored`` with it, and their
    ``mean_shift`` from the score without a probe.
    """
    metrics = metrics_of(assessed)
    scores = metric_scores(metrics)
    rows = assessed.select("repository", clean_name("package").alias("package"), *[s.alias(n) for n, s in scores.items()])
    mask = sum((F.when(F.col(name).isNotNull(), 1 << i).otherwise(0) for i, name in enumerate(scores)), F.lit(0))
    rows = materialize(rows.withColumn("mask", mask), "probe-rows")

    packages = rows.groupBy("repository", "package").agg(F.bit_or("mask").alias("mask"))
    probes = packages.groupBy("repository", "mask").agg(F.count(F.lit(1)).alias("probes"))
    everything = rows.groupBy("repository").agg(F.bit_or("mask").alias("all"))
    sets = probes.unionByName(everything.select("repository", F.col("all").alias("mask"), F.lit(0).alias("probes")))
    sets = sets.groupBy("repository", "mask").agg(F.sum("probes").alias("probes")).join(everything, "repository")
    # at most one row for each repository and mask; written, so that a large repository can be split
    sets = materialize(sets, "probe-sets")

    def score(chosen):
        """1 - mean of the row's scores on the metrics in a mask; null without any."""
        counts = [F.col(name).isNotNull() & (F.col(chosen).bitwiseAND(1 << i) != 0) for i, name in enumerate(scores)]
        total = sum((F.when(c, F.col(name)).otherwise(0.0) for c, name in zip(counts, scores)), F.lit(0.0))
        return 1 - F.try_divide(total, sum((c.cast("int") for c in counts), F.lit(0)))

    shifted = rows.drop("mask", "package").join(sets, "repository").withColumn("score", score("mask"))
    shift = F.abs(F.col("score") - score("all"))
    result = shifted.groupBy("repository", "mask", "all", "probes").agg(
        F.count("score").alias("scored"), round_half_up(F.avg(shift)).cast("double").alias("mean_shift")
    )
    names = [F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.lit(name)) for i, name in enumerate(scores)]
    names = F.concat_ws(",", F.array_sort(F.array_compact(F.array(*names))))
    return result.select(
        "repository", names.alias("metrics"), "probes", (F.col("mask") == F.col("all")).alias("probe_free"), "scored", "mean_shift"
    )
