"""Reading the input tables and choosing where intermediate tables go."""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Default run date of the catalog: the last day of evidence.
DEFAULT_RUN_DATE = _dt.date(2025, 8, 12)

#: Names of the five bundled metrics, in scoring order.
METRICS = ("has_news", "yearly_downloads", "issue_close_rate", "days_idle", "test_coverage")

#: Metadata columns of an assessed snapshot, in published order.
META_COLUMNS = (
    "assessment_id",
    "repository",
    "package",
    "version",
    "run_date",
    "scorer_version",
    "runtime_version",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def as_date(value) -> _dt.date:
    """Accept a date or an ISO string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and checkpoints.

    This is the folder named by ``spark.checkpoint.dir``. Only a local session
    may do without: it gets a folder under its warehouse directory. On a
    cluster that could be a disk of one machine, so there it is an error.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    current = sc._jsc.sc().getCheckpointDir()
    if not conf_dir and current.isDefined():
        conf_dir = current.get()
    if not conf_dir and not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not conf_dir:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf_dir = f"{warehouse.rstrip('/')}/_pkgrisk_work"
    if not current.isDefined():
        sc.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the work folder (not created yet)."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as tables of several files are."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    Cuts the lineage in one job (a reliable RDD checkpoint computes the last
    stage twice), and a retried task downstream reads fixed data.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table at ``path`` was written to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def stage(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` at ``path`` unless an earlier run completed that, and read it back.

    The marker of a complete table appears when its job has committed, so a
    job that failed midway is repeated and a finished one never is.
    """
    if not is_complete(df.sparkSession, path):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``; none when it does not exist."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(folder)]
