"""The snapshot catalog: Parquet datasets partitioned by repository and run date.

A dated snapshot is one ``(repository, run_date)`` partition. Reads name the
partition values so only those folders are listed and scanned; writes
replace only the partitions they carry; the latest snapshot is a query, not
a second copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ..functions.columns import clean_name, date_lit

PARTITION_TYPES = {"repository": StringType(), "run_date": DateType()}
PARTITION_COLUMNS = tuple(PARTITION_TYPES)


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Store rows in the catalog at ``path``, replacing only their partitions.

    Dynamic partition overwrite: a partition present in ``df`` is replaced
    as a whole, every other partition is left alone, so rewriting one run
    neither duplicates it nor touches other runs. Rows are not shuffled by
    partition value first: a hot repository would then land in one task;
    each task instead writes one file per partition value it holds.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_catalog(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a catalog with the merged schema of all its runs.

    A column that only some runs have reads as NULL in the others, and so does a
    column that only ``schema`` names. Repository and run date keep their types
    (a repository named ``01`` stays a string).
    """
    merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    fields = [StructField(f.name, PARTITION_TYPES.get(f.name, f.dataType), metadata=f.metadata) for f in merged]
    fields += [f for f in schema or () if f.name not in merged.names]
    return spark.read.schema(StructType(fields)).parquet(path)


def read_snapshot(
    spark: SparkSession,
    path: str,
    repository: str,
    run_date,
    schema: StructType | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One dated snapshot of one repository; filters prune to its partition."""
    df = read_catalog(spark, path, schema)
    df = df.where((F.col("repository") == repository) & (F.col("run_date") == date_lit(run_date)))
    if columns is not None:
        df = df.select(*columns)
    return df


def select_snapshot(df: DataFrame, repository: str, run_date) -> DataFrame:
    """Rows of one repository and run date from any snapshot table."""
    return df.where((F.col("repository") == repository) & (F.col("run_date") == date_lit(run_date)))


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Every row of each repository's newest run; older rows never show.

    The newest run per repository is a tiny aggregate (one row per
    repository, combined map-side), applied as a semi join; adaptive execution
    broadcasts it, so the snapshot rows are not shuffled.
    """
    newest = history.groupBy("repository").agg(F.max("run_date").alias("run_date"))
    return history.join(newest, ["repository", "run_date"], "left_semi").select(
        *history.columns
    )


def duplicate_keys(snapshot: DataFrame) -> DataFrame:
    """Keys ``(repository, trimmed package, run_date)`` held by two or more rows.

    Rows are first counted per key (combined map-side); only the keys that
    repeat are joined back to list their ids.
    """
    keyed = snapshot.select(
        "repository", clean_name("package").alias("package"), "run_date", "assessment_id"
    )
    counts = keyed.groupBy("repository", "package", "run_date").agg(F.count(F.lit(1)).alias("rows"))
    repeated = counts.where(F.col("rows") >= 2)
    return (
        keyed.join(repeated, ["repository", "package", "run_date"], "inner")
        .groupBy("repository", "package", "run_date", "rows")
        .agg(F.sort_array(F.collect_list("assessment_id")).alias("assessment_ids"))
        .select("repository", "package", "run_date", F.col("rows").cast("bigint"), "assessment_ids")
    )


def reassemble(parts: Sequence[DataFrame]) -> DataFrame:
    """Union parts by column name, filling what a part lacks with NULLs."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
