"""Download reports: trailing totals, monthly use, top packages, activity, lateness.

Every report drops repeated ``download_id`` rows first (a shuffle keyed by
the id, which spreads evenly whatever the package skew), then aggregates by
its own key with map-side combining, so a package holding a large share of
the rows reaches the final aggregation as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import clean_name, date_lit, utc_date
from ..sources.events import distinct_downloads
from ..tables import DEFAULT_RUN_DATE

#: Delay in days after which a download row counts as late.
LATE_AFTER_DAYS = 3
#: A count above this multiple of its package's median count is an outlier.
OUTLIER_FACTOR = 1000
#: Fewest salt buckets of the two-phase top-k.
TOP_K_SALT = 64


def latest_download_day(downloads: DataFrame) -> DataFrame:
    """One row: the greatest ``day`` over all rows, whatever their count."""
    return downloads.agg(F.max("day").alias("run_date"))


def _window(downloads: DataFrame, end_date, days: int) -> DataFrame:
    e = date_lit(end_date)
    return downloads.where((F.col("day") <= e) & (F.col("day") > F.date_sub(e, days)))


def download_totals(downloads: DataFrame, end_date=DEFAULT_RUN_DATE, days: int = 365) -> DataFrame:
    """Downloads and active days per package over ``end - days < day <= end``."""
    e = date_lit(end_date)
    rows = distinct_downloads(
        _window(downloads.select("download_id", "repository", "package", "day", "count"), end_date, days)
    ).withColumn("package", clean_name("package"))
    per_day = rows.groupBy("repository", "package", "day").agg(F.sum("count").alias("c"))
    return per_day.groupBy("repository", "package").agg(
        F.date_sub(e, days - 1).alias("start_date"),
        e.alias("end_date"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("downloads"),
        F.count(F.lit(1)).cast("bigint").alias("active_days"),
    ).select("repository", "package", "start_date", "end_date", "downloads", "active_days")


def monthly_downloads(downloads: DataFrame) -> DataFrame:
    """Downloads and distinct rows per package and calendar month."""
    rows = distinct_downloads(
        downloads.select("download_id", "repository", "package", "day", "count")
    ).withColumn("package", clean_name("package"))
    return rows.groupBy("repository", "package", F.trunc("day", "month").alias("month")).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("downloads"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def top_downloaded_packages(downloads: DataFrame, k: int = 10, end_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The ``k`` most downloaded packages of each repository over the last 365 days.

    Two-phase top-k: each repository's packages are first cut to ``k`` per
    salt bucket (a window over one bucket's share of its packages), then the
    winners of all buckets (at most ``buckets * k`` rows) are ranked once.
    The bucket count grows with the session's shuffle parallelism (at least
    ``TOP_K_SALT``), so a first-phase window stays small on a large cluster.
    """
    totals = download_totals(downloads, end_date, 365).select("repository", "package", F.col("downloads").alias("total"))
    order = [F.col("total").desc(), F.col("package").asc()]
    parts = int(downloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64("package"), F.lit(max(TOP_K_SALT, 2 * parts)))
    local = (
        totals.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy("repository", "_bucket").orderBy(*order)))
        .where(F.col("_r") <= k)
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("repository").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("repository", F.col("rank").cast("int"), "package", "total")


def approx_daily_active_packages(downloads: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct packages downloaded per repository and day.

    HyperLogLog sketches merge map-side. They start as exact lists, so days with few
    packages are counted exactly, and stay well inside 5% beyond that.
    """
    rows = downloads.where(F.col("count").isNotNull() & (F.col("count") > 0))
    sketch = F.hll_sketch_agg(clean_name("package"), F.lit(log2_buckets))
    return rows.groupBy("repository", "day").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("packages"))


def late_arrival_report(downloads: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows, late rows and the largest delay per repository and ingest date."""
    rows = distinct_downloads(downloads.select("download_id", "repository", "day", "ingested_at"))
    lag = F.datediff(utc_date("ingested_at"), F.col("day"))
    tagged = rows.select("repository", utc_date("ingested_at").alias("ingest_date"), lag.alias("_lag"))
    return tagged.groupBy("repository", "ingest_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("_lag") > late_after_days, F.lit(1))).cast("bigint").alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


def download_outliers(downloads: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Download rows whose count is far above their package's typical count.

    Over distinct rows with a positive count, a row is an outlier when its
    count exceeds ``factor`` (at least 1) times the median positive count of its
    ``(repository, package)``. Output: the row's id, key, day and count,
    the package's median, rows and the ratio of count to median.

    The median is exact at any size. It is taken from how often each count
    occurs, which tasks add up before the shuffle, so a package holding a large
    share of all rows never gathers them in one task. A median of positive
    counts is at least 1, so only rows above ``factor`` are joined with it.
    """
    rows = (
        distinct_downloads(downloads.select("download_id", "repository", "package", "day", "count"))
        .where(F.col("count") > 0)
        .withColumn("package", clean_name("package"))
    )
    medians = rows.groupBy("repository", "package").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY count)").alias("median_count"),
        F.count(F.lit(1)).cast("bigint").alias("package_rows"),
    )
    return (
        rows.where(F.col("count") > F.lit(float(factor)))
        .join(medians, ["repository", "package"], "inner")
        .where(F.col("count") > F.lit(float(factor)) * F.col("median_count"))
        .select(
            "download_id",
            "repository",
            "package",
            "day",
            "count",
            F.col("median_count").cast("bigint").alias("median_count"),
            "package_rows",
            (F.col("count") / F.col("median_count")).alias("ratio"),
        )
    )
