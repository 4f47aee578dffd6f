"""Streaming daily download totals and current issue states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.columns import clean_name, clean_state
from ..operators.keyed import KeyedTable
from ..tables import materialize

#: Bytes of files in a micro-batch, unless a number of files is given. Each batch rewrites the
#: buckets that it changes, so many small batches would rewrite the whole table again and again.
BATCH_BYTES = 1 << 30


def _source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_name: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_name is not None:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(path)


def keyed_sink(target: KeyedTable):
    """``foreachBatch`` writer that puts a batch's changed rows in the place of the stored ones.

    A batch is merged as the table's version of that number, so one that is
    replayed after a failure changes nothing. A table belongs to one
    checkpoint: a new one numbers its batches from 0 again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # the merge reads the changes three times
        target.merge(materialize(batch, "stream-batch"), version=batch_id)

    return write


def read_keyed_table(spark: SparkSession, target: str, key_cols: Sequence[str]) -> DataFrame:
    """The current row of every key in a table that a stream maintains."""
    return KeyedTable(target, key_cols).read(spark)


#: Session setting that names the streaming state store.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
#: State store that keeps state in local RocksDB files with bounded memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _state_store_unchosen(spark: SparkSession) -> bool:
    """Whether neither the cluster nor the session has set a state store.

    Given a fallback, the session returns it for a setting nobody set.
    """
    return not spark.conf.get(STATE_STORE_KEY, "")


def _start(
    agg: DataFrame, checkpoint: str, target: str, key: Sequence[str], available_now: bool = True
) -> StreamingQuery:
    """Start ``agg`` in update mode into the keyed sink.

    The deduplication state holds every id seen, so when neither the cluster
    nor the session has chosen a state store, the session is set to RocksDB,
    which keeps state on local disk with bounded memory instead of on the
    JVM heap (the query reads its settings when its first batch runs, and
    the checkpoint records the choice for restarts). A chosen store is kept.
    """
    spark = agg.sparkSession
    if _state_store_unchosen(spark):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(keyed_sink(KeyedTable(target, key)))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_download_totals_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    checkpoint: str,
    target: str,
    file_name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the running daily totals per ``(repository, package, day)``.

    Repeated ``download_id`` rows count once whenever they arrive (the ids
    seen are kept in the streaming deduplication state); late rows are
    never dropped. NULL counts add nothing, negative counts subtract.
    """
    rows = _source(spark, source_path, schema, file_name, max_files_per_trigger)
    agg = (
        rows.dropDuplicates(["download_id"])
        .groupBy("repository", clean_name("package").alias("package"), "day")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("downloads"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
        )
    )
    return _start(agg, checkpoint, target, ["repository", "package", "day"])


def issue_state_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    checkpoint: str,
    target: str,
    file_name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the current state per issue from its change events.

    The state is a maximum over ``(updated_at, event_id, state)``, so an
    event arriving late never overwrites a newer state.
    """
    rows = _source(spark, source_path, schema, file_name, max_files_per_trigger)
    current = F.max(
        F.when(
            F.col("state").isNotNull(),
            F.struct(
                F.col("updated_at").alias("at"),
                F.col("event_id").alias("id"),
                F.col("state").alias("state"),
            ),
        )
    )
    agg = (
        rows.dropDuplicates(["event_id"])
        .groupBy("issue_id")
        .agg(
            F.max(clean_name("package")).alias("package"),
            current.alias("cur"),
            F.max("updated_at").alias("last_update"),
            F.count(F.lit(1)).cast("bigint").alias("events"),
        )
        .select(
            "issue_id",
            "package",
            clean_state(F.col("cur.state")).alias("state"),
            "last_update",
            "events",
        )
    )
    return _start(agg, checkpoint, target, ["issue_id"])


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its source and stop."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
