"""Streaming totals and issue states: independent of batching, safe to restart."""

from __future__ import annotations

import datetime as dt
import os

from pkgrisk import streaming as ST
from pkgrisk.operators.keyed import KeyedTable
from pkgrisk.operators.issues import issue_state_view, merge_issue_events
from pkgrisk.jobs import streams

UTC = dt.timezone.utc
DL_SCHEMA = (
    "download_id bigint, repository string, package string, version string, day date, "
    "country string, count bigint, ingested_at timestamp"
)
ISSUE_SCHEMA = (
    "event_id bigint, issue_id bigint, repository string, package string, opened_at timestamp, "
    "updated_at timestamp, state string, title string, labels array<string>"
)


def _dl(i, pkg, day, count, ingested_day):
    return (i, "public", pkg, "1.0", dt.date(2025, 1, day), "DE", count,
            dt.datetime(2025, 1, ingested_day, 12, tzinfo=UTC))


DOWNLOAD_FILES = [
    [_dl(1, "a", 1, 5, 1), _dl(2, "a ", 1, 3, 1), _dl(3, "b", 2, None, 2)],
    [_dl(4, "a", 2, -1, 3), _dl(1, "a", 1, 5, 1), _dl(5, "b", 2, 7, 4)],  # id 1 repeats
    [_dl(6, "a", 1, 10, 30), _dl(7, "c", 3, None, 30)],  # late rows for day 1
]


def _expected_totals(files):
    seen, totals = set(), {}
    for f in files:
        for r in f:
            if r[0] in seen:
                continue
            seen.add(r[0])
            key = (r[1], r[2].strip(), r[4])
            d, n = totals.get(key, (0, 0))
            totals[key] = (d + (r[6] or 0), n + 1)
    return {k + v for k, v in totals.items()}


def _write_files(spark, folder, files, schema, start=0):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{start + i:03d}"))


def test_daily_totals_survive_restart_and_batching(spark, scratch):
    base = os.path.join(scratch, "stream-downloads")
    src = os.path.join(base, "in")
    ckpt, target = os.path.join(base, "ckpt"), os.path.join(base, "out")
    os.makedirs(src)
    schema = spark.createDataFrame([], DL_SCHEMA).schema
    # first two files, one file per micro-batch, then stop
    _write_files(spark, src, DOWNLOAD_FILES[:2], DL_SCHEMA)
    q = ST.daily_download_totals_stream(spark, src + "/*", schema, ckpt, target, max_files_per_trigger=1)
    ST.run_to_completion(q)
    # restart on the same checkpoint after a third file arrived
    _write_files(spark, src, DOWNLOAD_FILES[2:], DL_SCHEMA, start=2)
    q = ST.daily_download_totals_stream(spark, src + "/*", schema, ckpt, target, max_files_per_trigger=1)
    ST.run_to_completion(q)
    # a restart with nothing new changes nothing
    q = ST.daily_download_totals_stream(spark, src + "/*", schema, ckpt, target)
    ST.run_to_completion(q)
    got = {tuple(r) for r in ST.read_keyed_table(spark, target, ["repository", "package", "day"]).collect()}
    assert got == _expected_totals(DOWNLOAD_FILES)


def test_daily_totals_of_a_table_of_several_files(spark, scratch):
    root = f"{scratch}/downloads-in-files"
    for rows in DOWNLOAD_FILES:
        spark.createDataFrame(rows, DL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/downloads.parquet")
    assert {tuple(r) for r in streams.downloads_daily_stream(spark, root).collect()} == _expected_totals(DOWNLOAD_FILES)
    spark.createDataFrame([], DL_SCHEMA).write.parquet(f"{root}/none/downloads.parquet")
    assert streams.downloads_daily_stream(spark, f"{root}/none").collect() == []


def _ev(eid, issue, updated_day, state):
    return (eid, issue, "public", " pkg", dt.datetime(2025, 1, 1, tzinfo=UTC),
            dt.datetime(2025, 1, updated_day, tzinfo=UTC), state, "t", ["bug"])


ISSUE_EVENTS = [
    _ev(1, 10, 2, "open"),
    _ev(2, 10, 5, " CLOSED"),
    _ev(3, 10, 4, "open"),  # late, older than the closing event
    _ev(2, 10, 5, " CLOSED"),  # repeated event
    _ev(4, 11, 3, None),
    _ev(5, 12, 6, "open"),
    _ev(6, 12, 6, "closed"),  # same time: the greater event id wins
]


def test_issue_stream_keeps_newest_state(spark, scratch):
    base = os.path.join(scratch, "stream-issues")
    src = os.path.join(base, "in")
    os.makedirs(src)
    schema = spark.createDataFrame([], ISSUE_SCHEMA).schema
    _write_files(spark, src, [ISSUE_EVENTS[:2], ISSUE_EVENTS[2:4]], ISSUE_SCHEMA)
    q = ST.issue_state_stream(spark, src + "/*", schema, f"{base}/ckpt", f"{base}/out", max_files_per_trigger=1)
    ST.run_to_completion(q)
    _write_files(spark, src, [ISSUE_EVENTS[4:]], ISSUE_SCHEMA, start=2)
    q = ST.issue_state_stream(spark, src + "/*", schema, f"{base}/ckpt", f"{base}/out", max_files_per_trigger=1)
    ST.run_to_completion(q)
    got = {r.issue_id: (r.package, r.state, r.events) for r in ST.read_keyed_table(spark, f"{base}/out", ["issue_id"]).collect()}
    assert got == {10: ("pkg", "closed", 3), 11: ("pkg", None, 1), 12: ("pkg", "closed", 2)}


def test_issue_states_of_a_table_of_several_files(spark, scratch):
    root = f"{scratch}/issues-in-files"
    for rows in (ISSUE_EVENTS[:3], ISSUE_EVENTS[3:]):
        spark.createDataFrame(rows, ISSUE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/issues.parquet")
    got = {r.issue_id: (r.package, r.state, r.events) for r in streams.issue_state_stream(spark, root).collect()}
    assert got == {10: ("pkg", "closed", 3), 11: ("pkg", None, 1), 12: ("pkg", "closed", 2)}


def _merged(spark, path, splits):
    for part in splits:
        states = merge_issue_events(path, spark.createDataFrame(part, ISSUE_SCHEMA))
    stored = states.read(spark)
    assert stored.count() == stored.select("issue_id").distinct().count()
    return sorted(tuple(r) for r in issue_state_view(stored).collect())


def test_merge_order_and_remerge_do_not_matter(spark, scratch):
    one = _merged(spark, f"{scratch}/merge-one", [ISSUE_EVENTS])
    reversed_in_two = _merged(spark, f"{scratch}/merge-two", [ISSUE_EVENTS[4:][::-1], ISSUE_EVENTS[:4][::-1]])
    remerged = _merged(spark, f"{scratch}/merge-again", [ISSUE_EVENTS, ISSUE_EVENTS])
    assert one == reversed_in_two == remerged
    # a merge that stopped after it had stored the ids of its events, but not their states
    torn = merge_issue_events(f"{scratch}/merge-torn", spark.createDataFrame(ISSUE_EVENTS[:2], ISSUE_SCHEMA))
    KeyedTable(f"{scratch}/merge-torn/seen", ["issue_id", "event_id"]).merge(
        spark.createDataFrame([(11, 4), (12, 5)], "issue_id long, event_id long"), bucket_by=["issue_id"]
    )
    assert torn.version(spark) == 0
    assert _merged(spark, f"{scratch}/merge-torn", [ISSUE_EVENTS[2:5], ISSUE_EVENTS]) == one
    states = {r[0]: (r[4], r[7]) for r in one}
    assert states == {10: ("closed", 3), 11: (None, 1), 12: ("closed", 2)}


def _recorded_state_store(checkpoint: str) -> str:
    import glob
    import json

    first = sorted(glob.glob(f"{checkpoint}/offsets/*"))[0]
    return json.loads(open(first).read().splitlines()[1])["conf"][ST.jobs.STATE_STORE_KEY]


def test_state_store_is_rocksdb_unless_chosen(spark, scratch):
    from pyspark.sql.types import StructType

    from .conftest import data_dir

    key = ST.jobs.STATE_STORE_KEY
    root = data_dir("odd")
    schema = StructType.fromDDL(DL_SCHEMA)
    hdfs = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    try:
        spark.conf.set(key, hdfs)
        chosen = os.path.join(scratch, "store-chosen")
        q = ST.daily_download_totals_stream(
            spark, root, schema, f"{chosen}/ck", f"{chosen}/t", file_name="downloads.parquet"
        )
        ST.run_to_completion(q)
        assert _recorded_state_store(f"{chosen}/ck") == hdfs
        spark.conf.unset(key)
        unset = os.path.join(scratch, "store-unset")
        q = ST.daily_download_totals_stream(
            spark, root, schema, f"{unset}/ck", f"{unset}/t", file_name="downloads.parquet"
        )
        ST.run_to_completion(q)
        assert _recorded_state_store(f"{unset}/ck") == ST.jobs.ROCKSDB_STATE_STORE
        a = ST.read_keyed_table(spark, f"{chosen}/t", ["repository", "package", "day"])
        b = ST.read_keyed_table(spark, f"{unset}/t", ["repository", "package", "day"])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and a.count() > 0
    finally:
        spark.conf.unset(key)
