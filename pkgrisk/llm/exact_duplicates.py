"""Exact duplicates among texts that may differ in white space.

Every task counts the fingerprints of its texts in a counting quotient filter, cut into
segments of the fingerprints' range. The segments of all tasks are merged, each in a
group of its own, and say which fingerprints occur more than once. Only those texts are
then compared by all their bytes, through their SHA-256 digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import materialize
from .quotient_filter import QuotientFilter, add_equal, build, items, merge

#: ASCII white space, which does not count when texts are compared.
SPACE = " \t\n\x0b\x0c\r"

#: Bits of a fingerprint beyond those that number the texts. One text in 2^16 shares its fingerprint with another by chance.
SPARE_BITS = 16

#: Texts whose fingerprints one merged segment holds at most, on average.
SEGMENT_TEXTS = 1 << 20

#: Fingerprints that a task gathers before it writes a filter.
FILTER_TEXTS = 1 << 22

FILTER_SCHEMA = "segment long, quotient_bits int, occupied binary, run_ends binary, digits binary, slots binary"


def _filters(batches: Iterator[pa.RecordBatch], segment_bits: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Filters of a task's fingerprints, one for each segment; ``bits`` is what remains of a fingerprint within its segment."""

    def flush(parts: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        segment = (values >> np.uint64(bits)).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(segment)) + 1), len(values)]
        inside = values & np.uint64((1 << bits) - 1)
        rows = [(segment[a], *build(inside[a:b], counts[a:b], bits)) for a, b in zip(cuts, cuts[1:])]
        kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 4]
        names = ["segment", *QuotientFilter._fields]
        return pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)

    parts, size = [], 0
    for batch in batches:
        if batch.num_rows:
            parts.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.uint64))
            size += batch.num_rows
        if size >= FILTER_TEXTS:
            yield flush(parts)
            parts, size = [], 0
    if parts:
        yield flush(parts)


def _repeated(segment: pa.Table, bits: int) -> pa.Table:
    """The fingerprints of one segment that occur more than once in all filters together."""
    filters = (QuotientFilter(*[row[name] for name in QuotientFilter._fields]) for row in segment.to_pylist())
    values, counts = items(merge(filters, bits), bits)
    values = values[counts > 1] | np.uint64(segment.column("segment")[0].as_py() << bits)
    return pa.table({"fingerprint": values.astype(np.int64)})


def repeated_fingerprints(fingerprints: DataFrame, bits: int, segment_bits: int) -> DataFrame:
    """The values of a column of ``bits``-bit integers that occur more than once, each in one row.

    The highest ``segment_bits`` bits number the segments that are merged apart.
    """
    inside = bits - segment_bits
    filters = fingerprints.mapInArrow(lambda b: _filters(b, segment_bits, inside), FILTER_SCHEMA)
    return filters.groupBy("segment").applyInArrow(lambda t: _repeated(t, inside), "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Say for each document which one stays of all that have its text.

    Reads doc_id and text; other columns may have any name. Texts are equal when
    nothing but ASCII white space differs. Of equal ones that with the most characters
    stays, then that with the smallest doc_id. Returns ``doc_id``, ``keep_id`` (the
    doc_id that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the text without
    white space).

    A null text is an empty one, so null, empty and blank texts are one group. Of rows
    that repeat an id with the same text, only one is kept; a null id comes after all
    others. Texts of any length are read whole. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.translate(text, SPACE, ""), 256))
    hashed = docs.select("doc_id", F.char_length(text).alias("chars"), digest.alias("digest"))
    hashed = materialize(hashed.withColumn("row", F.monotonically_increasing_id()), "digests")

    texts = hashed.count()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segment_bits = max(partitions, texts // SEGMENT_TEXTS).bit_length()
    bits = min(max(texts.bit_length(), segment_bits) + SPARE_BITS, 63)
    fingerprint = F.shiftrightunsigned(F.xxhash64("digest"), 64 - bits).alias("fingerprint")
    repeated = repeated_fingerprints(hashed.select(fingerprint), bits, segment_bits)

    suspects = hashed.select("*", fingerprint).join(repeated, "fingerprint", "left_semi")
    first = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = suspects.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    # a written table, so that the join below can split a text that very many documents have
    groups = materialize(groups.select("digest", "size", "first.doc_id", "first.row").toDF("digest", "size", "keep_id", "keep_row"), "groups")

    alone = F.col("size").isNull()
    return hashed.join(groups, "digest", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
