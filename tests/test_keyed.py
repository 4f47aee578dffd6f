"""Keyed tables: one row per key, merges that touch little and replays that change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pkgrisk.operators.keyed import KeyedTable
from pkgrisk.streaming.jobs import keyed_sink

SCHEMA = "id long, value string"


def rows(spark, table):
    return sorted(tuple(r) for r in table.read(spark).collect())


def test_merges_replace_rows_and_rewrite_only_their_buckets(spark, scratch):
    table = KeyedTable(f"{scratch}/keyed", ["id"], buckets=16)
    assert table.version(spark) is None and table.read(spark) is None
    table.merge(spark.range(200).withColumn("value", F.lit("old")))
    table.merge(spark.createDataFrame([(7, "new"), (900, "added")], SCHEMA))
    assert rows(spark, table) == sorted([(i, "old") for i in range(200) if i != 7] + [(7, "new"), (900, "added")])
    rewritten = [name for name in os.listdir(f"{scratch}/keyed/rows/1") if name.startswith("_bucket")]
    assert len(rewritten) <= 2
    assert table.read(spark, version=0).where("value = 'old'").count() == 200


def test_replayed_batches_change_nothing(spark, scratch):
    table = KeyedTable(f"{scratch}/replayed", ["id"], buckets=4)
    write = keyed_sink(table)
    write(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), 0)
    write(spark.createDataFrame([(1, "c")], SCHEMA), 1)
    write(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), 0)
    write(spark.createDataFrame([], SCHEMA), 2)
    assert rows(spark, table) == [(1, "c"), (2, "b")]


def test_merge_that_was_not_committed_stays_unseen_and_can_be_repeated(spark, scratch):
    table = KeyedTable(f"{scratch}/torn", ["id"], buckets=4)
    table.merge(spark.createDataFrame([(1, "a")], SCHEMA))
    # what a merge leaves that stopped before its commit
    torn = spark.createDataFrame([(1, "torn", 0)], f"{SCHEMA}, _bucket int")
    torn.write.partitionBy("_bucket").parquet(f"{scratch}/torn/rows/1")
    assert rows(spark, table) == [(1, "a")]
    table.merge(spark.createDataFrame([(1, "b")], SCHEMA))
    assert rows(spark, table) == [(1, "b")]


def test_rules_combine_stored_and_changed_rows(spark, scratch):
    table = KeyedTable(f"{scratch}/summed", ["id"], buckets=4)

    def add(stored, changes):
        both = changes if stored is None else stored.union(changes)
        return both.groupBy("id").agg(F.sum("count").alias("count"))

    for _ in range(3):
        table.merge(spark.createDataFrame([(1, 2), (1, 3), (2, 1)], "id long, count long"), add)
    assert rows(spark, table) == [(1, 15), (2, 3)]
