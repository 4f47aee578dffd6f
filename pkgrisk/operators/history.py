"""Analyses across runs: growth, footprint, lifecycle, trends, comparisons.

Per-package histories are windows partitioned by ``(repository, package)``,
so a window holds one package's runs, never a whole snapshot. Per-run
figures are grouped aggregations that combine map-side. The run calendar of
a repository has one row per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import clean_name, date_lit, version_greater
from ..functions.ranking import cumulative_counts
from ..functions.scores import metric_scores, weighted_score
from ..metrics import Metric, metrics_of
from ..tables import METRICS, as_date, materialize

PKG_KEY = ["repository", "package", "run_date"]


def run_calendar(assessed: DataFrame) -> DataFrame:
    """Runs of each repository with their ordinal, previous and next run."""
    runs = assessed.select("repository", "run_date").distinct()
    w = Window.partitionBy("repository").orderBy("run_date")
    return runs.select(
        "repository",
        "run_date",
        F.row_number().over(w).alias("ordinal"),
        F.lag("run_date").over(w).alias("prev_run"),
        F.lead("run_date").over(w).alias("next_run"),
        F.max("run_date").over(Window.partitionBy("repository")).alias("last_repo_run"),
    )


def snapshot_growth(assessed: DataFrame) -> DataFrame:
    """Packages per repository and run, with packages added and removed since the previous run.

    A package is added at a run when its own previous run is not the
    repository's previous run, and removed at the repository's next run when
    its own next run is not that one. Both come from a window over one
    package's runs.

    The assessed rows are counted per package and run with map-side
    combining, so even a key repeated across a large share of the rows
    reaches the shuffle as one row per task; the window over a package's
    runs then sees one row per run. Each marked row emits at most one
    ``added`` and one ``removed`` event, counted in one aggregation, and the
    run sizes come from the same per-package counts.
    """
    cal = run_calendar(assessed).select("repository", "run_date", "prev_run", "next_run")
    per_package = (
        assessed.select("repository", clean_name("package").alias("package"), "run_date")
        .groupBy("repository", "package", "run_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    w = Window.partitionBy("repository", "package").orderBy("run_date")
    marked = (
        per_package.withColumn("pkg_prev", F.lag("run_date").over(w))
        .withColumn("pkg_next", F.lead("run_date").over(w))
        .join(cal, ["repository", "run_date"], "inner")
    )
    event = F.filter(
        F.array(
            F.when(
                F.col("prev_run").isNotNull() & ~F.col("pkg_prev").eqNullSafe(F.col("prev_run")),
                F.struct(F.col("run_date").alias("at"), F.lit(1).alias("a"), F.lit(0).alias("r")),
            ),
            F.when(
                F.col("next_run").isNotNull() & ~F.col("pkg_next").eqNullSafe(F.col("next_run")),
                F.struct(F.col("next_run").alias("at"), F.lit(0).alias("a"), F.lit(1).alias("r")),
            ),
        ),
        lambda e: e.isNotNull(),
    )
    changes = (
        marked.select("repository", F.inline(event))
        .groupBy("repository", F.col("at").alias("run_date"))
        .agg(F.sum("a").alias("added"), F.sum("r").alias("removed"))
    )
    sizes = per_package.groupBy("repository", "run_date").agg(
        F.count(F.lit(1)).alias("packages"),
        F.sum("_rows").alias("rows"),
    )
    wr = Window.partitionBy("repository").orderBy("run_date")
    return (
        sizes.join(cal, ["repository", "run_date"], "inner")
        .join(changes, ["repository", "run_date"], "left")
        .select(
            "repository",
            "run_date",
            F.col("packages").cast("bigint"),
            F.col("rows").cast("bigint"),
            F.when(F.col("prev_run").isNotNull(), F.coalesce("added", F.lit(0))).cast("bigint").alias("added"),
            F.when(F.col("prev_run").isNotNull(), F.coalesce("removed", F.lit(0))).cast("bigint").alias("removed"),
            (F.col("packages") - F.lag("packages").over(wr)).cast("bigint").alias("change"),
        )
    )


_FIXED_WIDTH = {
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.IntegerType: 4,
    T.DateType: 4,
    T.FloatType: 4,
    T.ShortType: 2,
    T.ByteType: 1,
    T.BooleanType: 1,
}


def _leaf_bytes(col, dtype: T.DataType, trace_only: bool, in_trace: bool = False):
    """Payload bytes of the non-null leaves of ``col``."""
    if isinstance(dtype, T.StructType):
        parts = [
            _leaf_bytes(col[f.name], f.dataType, trace_only, in_trace or f.name == "trace")
            for f in dtype.fields
        ]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        return F.when(col.isNotNull(), total).otherwise(F.lit(0).cast("bigint"))
    if trace_only and not in_trace:
        return F.lit(0).cast("bigint")
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        size = F.octet_length(col)
    else:
        width = next((w for t, w in _FIXED_WIDTH.items() if isinstance(dtype, t)), None)
        if width is None:
            raise ValueError(f"no byte width for {dtype}")
        size = F.when(col.isNotNull(), F.lit(width))
    return F.coalesce(size, F.lit(0)).cast("bigint")


def snapshot_footprint(assessed: DataFrame, group_col: str = "run_date") -> DataFrame:
    """Payload bytes per run and column, and the part held in ``trace`` fields.

    Strings count their UTF-8 bytes, fixed-size values their width, NULLs
    nothing. One aggregation pass per run; the per-column rows are unpivoted
    from its small result.
    """
    fields = assessed.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [
            F.sum(_leaf_bytes(c, f.dataType, False)).alias(f"b{i}"),
            F.sum(_leaf_bytes(c, f.dataType, True)).alias(f"t{i}"),
            F.count(c).alias(f"n{i}"),
        ]
    per_run = assessed.groupBy(group_col).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.coalesce(F.col(f"b{i}"), F.lit(0)).cast("bigint").alias("bytes"),
                F.coalesce(F.col(f"t{i}"), F.lit(0)).cast("bigint").alias("trace_bytes"),
                F.col(f"n{i}").cast("bigint").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return per_run.select(group_col, F.inline(rows))


def package_lifecycle(assessed: DataFrame) -> DataFrame:
    """First and last run, run count, missed runs and activity of each package.

    One grouped pass per package: its set of run dates (at most the number of
    runs, built map-side) gives the run count, so repeated rows need no
    separate de-duplication shuffle.
    """
    cal = run_calendar(assessed).select("repository", "run_date", "ordinal", "last_repo_run")
    per_pkg = (
        assessed.select("repository", clean_name("package").alias("package"), "run_date")
        .groupBy("repository", "package")
        .agg(
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            F.size(F.collect_set("run_date")).alias("runs"),
        )
    )
    first = cal.select(
        "repository", F.col("run_date").alias("first_run"), F.col("ordinal").alias("first_ord"), "last_repo_run"
    )
    last = cal.select("repository", F.col("run_date").alias("last_run"), F.col("ordinal").alias("last_ord"))
    return (
        per_pkg.join(first, ["repository", "first_run"], "inner")
        .join(last, ["repository", "last_run"], "inner")
        .select(
            "repository",
            "package",
            "first_run",
            "last_run",
            F.col("runs").cast("bigint"),
            (F.col("last_ord") - F.col("first_ord") + 1 - F.col("runs")).cast("bigint").alias("gaps"),
            (F.col("last_run") == F.col("last_repo_run")).alias("active"),
        )
    )


def scored_runs(assessed: DataFrame, metrics: Sequence[Metric | str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One scored row per ``(repository, trimmed package, run_date)``.

    When a key repeats, the row with the smallest ``assessment_id`` is used.
    Output: the key, ``assessment_id``, ``pkg_score`` (1 - mean of the
    available metric scores), one score per metric and the ``keep`` columns.
    """
    scores = metric_scores(metrics_of(assessed, metrics))
    row = F.struct(
        F.col("assessment_id").alias("assessment_id"),
        weighted_score(scores).alias("pkg_score"),
        *[score.alias(name) for name, score in scores.items()],
        *[F.col(k).alias(k) for k in keep],
    )
    picked = (
        assessed.withColumn("package", clean_name("package"))
        .groupBy(*PKG_KEY)
        .agg(F.min(row).alias("r"))
    )
    return picked.select(*PKG_KEY, "r.*")


def score_trend(assessed: DataFrame) -> DataFrame:
    """Each package's score across runs with the change since its previous and first run."""
    s = scored_runs(assessed).select(*PKG_KEY, "pkg_score")
    w = Window.partitionBy("repository", "package").orderBy("run_date")
    first_score = F.first("pkg_score").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return s.select(
        *PKG_KEY,
        "pkg_score",
        F.lag("run_date").over(w).alias("prev_run"),
        F.lag("pkg_score").over(w).alias("prev_score"),
        (F.col("pkg_score") - F.lag("pkg_score").over(w)).alias("delta"),
        (F.col("pkg_score") - first_score).alias("delta_first"),
        F.datediff(F.col("run_date"), F.lag("run_date").over(w)).cast("int").alias("days_between"),
    )


def add_percentile(scored: DataFrame, group_cols: Sequence[str], score_col: str = "pkg_score") -> DataFrame:
    """Percentile of each row's score among the non-null scores of its group.

    ``100 * (scores <= this one) / (non-null scores)``; NULL stays NULL and
    ties share a percentile. Computed from a histogram of distinct scores
    (six decimals bound it to 1,000,001 values per group), so no window ever
    holds a whole group.
    """
    hist = (
        scored.where(F.col(score_col).isNotNull())
        .groupBy(*group_cols, score_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cum = cumulative_counts(hist, list(group_cols), [F.col(score_col).asc()], "_n")
    # a group's total is its largest running count, read from the written
    # histogram rather than by scanning and scoring the input again
    totals = cum.groupBy(*group_cols).agg(F.max("through").alias("_total"))
    pct = cum.join(totals, list(group_cols), "inner").select(
        *group_cols,
        score_col,
        (F.lit(100.0) * F.col("through") / F.col("_total")).alias("percentile"),
    )
    # one row per distinct score: broadcast when small, so the scored rows are
    # not shuffled and a score shared by many rows never lands in one task
    return scored.join(pct, [*group_cols, score_col], "left")


def percentile_trend(assessed: DataFrame) -> DataFrame:
    """Each package's percentile within its repository across runs."""
    s = scored_runs(assessed).select(*PKG_KEY, "pkg_score")
    with_pct = add_percentile(s, ["repository", "run_date"])
    w = Window.partitionBy("repository", "package").orderBy("run_date")
    return with_pct.select(
        *PKG_KEY,
        "pkg_score",
        "percentile",
        F.lag("percentile").over(w).alias("prev_percentile"),
    )


def compare_snapshots(assessed: DataFrame, old_run, new_run) -> DataFrame:
    """Package-by-package comparison of two runs.

    ``change`` is ``added``, ``removed``, ``changed`` (overall or a metric
    score differs, NULL equal only to NULL) or ``unchanged``; the differing
    metrics are listed in name order; version and scorer upgrades compare
    version parts as integers.
    """
    ms = [m for m in METRICS if m in assessed.columns]
    s = scored_runs(
        assessed.where(F.col("run_date").isin(date_lit(old_run), date_lit(new_run))),
        ms,
        keep=("version", "scorer_version"),
    )
    old = s.where(F.col("run_date") == date_lit(old_run)).select(
        "repository", "package", *[F.col(c).alias(f"o_{c}") for c in ["pkg_score", "version", "scorer_version", *ms]]
    ).withColumn("o_present", F.lit(True))
    new = s.where(F.col("run_date") == date_lit(new_run)).select(
        "repository", "package", *[F.col(c).alias(f"n_{c}") for c in ["pkg_score", "version", "scorer_version", *ms]]
    ).withColumn("n_present", F.lit(True))
    j = old.join(new, ["repository", "package"], "full_outer")
    differs = {m: ~F.col(f"n_{m}").eqNullSafe(F.col(f"o_{m}")) for m in ms}
    changed_metrics = F.filter(
        F.array(*[F.when(differs[m], F.lit(m)) for m in sorted(ms)]), lambda x: x.isNotNull()
    )
    any_diff = ~F.col("n_pkg_score").eqNullSafe(F.col("o_pkg_score"))
    for m in ms:
        any_diff = any_diff | differs[m]
    change = (
        F.when(F.col("o_present").isNull(), F.lit("added"))
        .when(F.col("n_present").isNull(), F.lit("removed"))
        .when(any_diff, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        "repository",
        "package",
        change.alias("change"),
        F.col("o_pkg_score").alias("old_score"),
        F.col("n_pkg_score").alias("new_score"),
        (F.col("n_pkg_score") - F.col("o_pkg_score")).alias("score_delta"),
        changed_metrics.alias("changed_metrics"),
        version_greater("n_version", "o_version").alias("version_up"),
        version_greater("n_scorer_version", "o_scorer_version").alias("scorer_up"),
    )


def upgrade_changelog(assessed: DataFrame, release_notes: DataFrame, old_run, new_run) -> DataFrame:
    """Release notes of the versions between those that two runs saw of each upgraded package.

    Output one row per upgraded package and fetched note with ``old_version < version <=
    new_version``; a package without such notes has one row with null note columns.

    The versions are compared on the notes' small columns only; the note texts are then
    looked up by their unique id. So neither a package with very many notes nor its long
    texts gather in one task.
    """
    runs = assessed.where(F.col("run_date").isin(as_date(old_run), as_date(new_run)))
    rows = runs.groupBy("repository", clean_name("package").alias("package"), "run_date").agg(
        F.min(F.struct("assessment_id", "version"))["version"].alias("version")
    )

    def version_at(run):
        return F.max(F.when(F.col("run_date") == date_lit(run), F.col("version")))

    versions = rows.groupBy("repository", "package").agg(
        version_at(old_run).alias("old_version"), version_at(new_run).alias("new_version")
    )
    upgraded = materialize(versions.where(version_greater("new_version", "old_version")), "upgraded")

    notes = release_notes.where(F.col("fetch_error").isNull())
    places = notes.select("repository", clean_name("package").alias("package"), "note_id", F.col("version").alias("note_version"))
    between = version_greater("note_version", "old_version") & ~version_greater("note_version", "new_version")
    found = materialize(upgraded.join(places, ["repository", "package"]).where(between), "upgrade-notes")
    with_text = found.join(notes.select("note_id", "body"), "note_id")
    silent = upgraded.join(found.select("repository", "package").distinct(), ["repository", "package"], "left_anti")
    columns = ["repository", "package", "old_version", "new_version", "note_id", "note_version", "body"]
    return with_text.select(*columns).unionByName(silent, allowMissingColumns=True)
