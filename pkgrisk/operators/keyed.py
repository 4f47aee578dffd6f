"""Stored tables with one row per key that are kept current by merges.

The rows are dealt into buckets by a hash of their key. A merge reads and rewrites only
the buckets that its changes fall in, as new files beside the old ones, and then commits a
small list that says which files each bucket consists of. Readers follow the newest
complete list, so they see a merge as a whole or not at all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import is_complete, list_folder

BUCKET = "_bucket"

#: Buckets of a new table. A merge never rewrites less than one.
DEFAULT_BUCKETS = 16


def replace_rows(key: Sequence[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge rule for changes that carry whole rows: the changed row takes the place of the stored one."""

    def merged(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
        if stored is None:
            return changes
        return stored.join(changes.select(*key), [*key], "left_anti").unionByName(changes, allowMissingColumns=True)

    return merged


class KeyedTable:
    """A table at ``path`` with at most one row for each ``key``.

    Versions count up from 0. ``buckets`` is fixed by the first merge; aim for buckets of a
    few hundred MB. Files of earlier versions stay, so a reader that began before a merge
    ends on what it began with.
    """

    def __init__(self, path: str, key: Sequence[str], buckets: int = DEFAULT_BUCKETS):
        self.path, self.key, self.buckets = path.rstrip("/"), list(key), buckets

    def version(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The newest version that was committed (``before`` another one, if given); null without any."""
        versions = [int(name) for name in list_folder(spark, f"{self.path}/commits") if name.isdigit()]
        versions = [v for v in versions if before is None or v < before]
        return max((v for v in versions if is_complete(spark, f"{self.path}/commits/{v}")), default=None)

    def _files(self, spark: SparkSession, version: int | None) -> dict[int, int]:
        """For each bucket with rows, the version that wrote it. At most one entry for each bucket."""
        if version is None:
            return {}
        return {row.bucket: row.written for row in spark.read.parquet(f"{self.path}/commits/{version}").collect()}

    def _read(self, spark: SparkSession, files: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.path}/rows/{written}/{BUCKET}={bucket}" for bucket, written in files.items()]
        return spark.read.parquet(*paths) if paths else None

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        """The rows of a version, the newest one unless given; null while there are none."""
        return self._read(spark, self._files(spark, self.version(spark) if version is None else version))

    def merge(
        self,
        changes: DataFrame,
        rule: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None,
        version: int | None = None,
        bucket_by: Sequence[str] | None = None,
        again: bool = False,
    ) -> int:
        """Merge ``changes``, which should be a written table, and commit the result as ``version``, the next one unless given; returns it.

        ``rule`` gets the stored rows of the touched buckets (or null) and the changes, and
        returns one row per key; without it changed rows replace stored ones. A version that
        is already committed is left as it is, so merging a replayed batch under its number
        changes nothing. With ``again`` it is written anew on the version before it, for
        tables that follow another one's versions. ``bucket_by`` deals rows by some of the
        key's columns only.
        """
        spark = changes.sparkSession
        current = self.version(spark, version if again else None)
        version = version if version is not None else 0 if current is None else current + 1
        if current is not None and version <= current:
            return version
        files = self._files(spark, current)
        bucket = F.pmod(F.xxhash64(*(bucket_by or self.key)), F.lit(self.buckets)).cast("int")
        touched = {row[0] for row in changes.select(bucket).distinct().collect()}
        stored = self._read(spark, {b: written for b, written in files.items() if b in touched})
        merged = (rule or replace_rows(self.key))(stored, changes).withColumn(BUCKET, bucket)
        rows = f"{self.path}/rows/{version}"
        merged.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(rows)
        written = {int(name.split("=")[1]) for name in list_folder(spark, rows) if name.startswith(BUCKET)}
        files = {b: v for b, v in files.items() if b not in touched} | dict.fromkeys(written, version)
        commit = spark.createDataFrame(list(files.items()), "bucket int, written int").coalesce(1)
        commit.write.mode("overwrite").parquet(f"{self.path}/commits/{version}")
        return version
