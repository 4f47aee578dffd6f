"""Structured Streaming jobs that keep running totals and current states.

Both jobs read an append-only Parquet folder as a stream, drop repeated
events with streaming deduplication state, aggregate with keyed streaming
state, and hand each micro-batch's changed keys to ``foreachBatch``, which
merges them into a stored table with one row per key. A batch that runs
again after a failure finds its version there and changes nothing; the
checkpoint makes a stop and restart continue where it left off without
counting a row twice.
"""

from .jobs import (
    daily_download_totals_stream,
    issue_state_stream,
    read_keyed_table,
    run_to_completion,
)

__all__ = [
    "daily_download_totals_stream",
    "issue_state_stream",
    "read_keyed_table",
    "run_to_completion",
]
