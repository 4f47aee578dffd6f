"""Streaming jobs over the event tables, run until their input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import streaming as ST
from ..tables import fresh_dir, is_folder, read_table


def _stream_and_restart(spark, root, table, start, key_cols, columns, out_dir):
    """Run a stream over ``table`` to the end, restart it from its checkpoint, read ``columns`` of the keyed table.

    Streams read folders: a table of several files is one, and a table that is a single
    file is picked by its name from the folder it lies in.
    """
    out_dir = out_dir or fresh_dir(spark, f"{table}_stream")
    schema = read_table(spark, root, table).schema
    source, file_name = f"{root.rstrip('/')}/{table}.parquet", None
    if not is_folder(spark, source):
        source, file_name = root, f"{table}.parquet"
    for _ in range(2):
        q = start(spark, source, schema, f"{out_dir}/checkpoint", f"{out_dir}/table", file_name=file_name)
        ST.run_to_completion(q)
    found = ST.read_keyed_table(spark, f"{out_dir}/table", key_cols)
    empty = spark.createDataFrame([], columns)
    return empty if found is None else found.select(*empty.columns)


def downloads_daily_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Running daily download totals kept by a checkpointed stream over the downloads table.

    The stream is stopped and restarted from its checkpoint; the restart
    reads nothing twice.
    """
    key, columns = ["repository", "package", "day"], "repository string, package string, day date, downloads long, rows long"
    return _stream_and_restart(spark, root, "downloads", ST.daily_download_totals_stream, key, columns, out_dir)


def issue_state_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current issue states kept by a checkpointed stream over the issue events."""
    columns = "issue_id long, package string, state string, last_update timestamp, events long"
    return _stream_and_restart(spark, root, "issues", ST.issue_state_stream, ["issue_id"], columns, out_dir)
