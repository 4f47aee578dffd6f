"""How filters that run one after another interact, for every order at once.

A document's failed filters form a bit mask. Each mask stands for one big integer with a
field for every step of every order; the field is 1 if that step removes the document.
Adding the integers of all documents counts the removals of all steps together, 600 for
five filters. Everything else follows from these counts: what a filter removes as the
first one is all that fails it, what it removes as the last one fails nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import materialize

#: Bits of a field. No count of documents fills them, so sums never carry into the next field.
FIELD_BITS = 64


@cache
def step_outcomes(filters: int) -> list[int]:
    """For each mask of failed filters, the integer that marks the removing step of each order."""
    orders = list(permutations(range(filters)))
    packed = [0] * (1 << filters)
    for mask in range(1, 1 << filters):
        for i, order in enumerate(orders):
            step = next(s for s, one in enumerate(order) if mask >> one & 1)
            packed[mask] |= 1 << FIELD_BITS * (i * filters + step)
    return packed


def _removals(masks: Sequence[int], counts: Sequence[int], filters: int) -> np.ndarray:
    """Documents that each step of each order removes (orders x steps)."""
    outcomes = step_outcomes(filters)
    total = sum(count * outcomes[mask] for mask, count in zip(masks, counts))
    orders = len(list(permutations(range(filters))))
    fields = total.to_bytes(orders * filters * FIELD_BITS // 8, "little")
    return np.frombuffer(fields, "<i8").reshape(orders, filters)


def _audit(part: pa.Table, filters: Sequence[str], lost: Sequence[str]) -> pa.Table:
    """All steps of all orders for the masks and counts of one part."""
    masks, counts = part.column("mask").to_pylist(), part.column("count").to_pylist()
    n = len(filters)
    order = np.array(list(permutations(range(n))))
    removed = _removals(masks, counts, n)
    fails, alone, shapley = (np.zeros(n, np.int64) for _ in range(3))
    fails[order[:, 0]], alone[order[:, -1]] = removed[:, 0], removed[:, -1]
    np.add.at(shapley, order, removed)
    columns = {
        "filter_order": [[filters[i] for i in one] for one in order for _ in range(n)],
        "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(order)),
        "kept": (sum(counts) - np.cumsum(removed, axis=1)).ravel(),
        "removed": removed.ravel(),
        "redundant": (fails[order] - removed).ravel(),
        "unique_fails": alone[order].ravel(),
        **{f"{one}_lost": _removals(masks, part.column(one).to_pylist(), n).ravel() for one in lost},
        "shapley": shapley[order].ravel(),
    }
    name = pa.array([part.column("part")[0].as_py()] * order.size, pa.string())
    return pa.table({"part": name, **columns})


def audit_filters(docs: DataFrame, filters: Sequence[str], lost: Sequence[str] = ()) -> DataFrame:
    """Count what each filter removes at each place of each order of the filters.

    ``docs`` has a string column ``part``, a boolean column for each of up to six filters
    (true: the document fails it) and one for each kind of document in ``lost`` whose
    losses are counted. Returns a row for each part, order and step: ``part``,
    ``filter_order`` (names), ``step`` (from 1; its filter is the one at that place),
    ``kept`` (documents left after it), ``removed``, ``redundant`` (fail its filter, but an
    earlier one removed them), ``unique_fails`` (fail no other), ``{kind}_lost`` (removed
    here) and ``shapley`` (what its filter removes in all orders together).

    Null flags are false, a null part is the part "". Rows that repeat count each time.
    An empty table gives an empty result. Only the counts of masks are shuffled, at most
    2^filters rows from each task for a part, however many documents it has.
    """
    mask = sum((F.coalesce(F.col(one), F.lit(False)).cast("int") * (1 << i) for i, one in enumerate(filters)), F.lit(0))
    counts = [F.count(F.lit(1)).alias("count"), *[F.count(F.when(F.col(one), 1)).alias(one) for one in lost]]
    part = F.coalesce("part", F.lit("")).alias("part")
    masks = docs.select(part, mask.alias("mask"), *lost).groupBy("part", "mask").agg(*counts)
    names = ["kept", "removed", "redundant", "unique_fails", *[f"{one}_lost" for one in lost], "shapley"]
    schema = "part string, filter_order array<string>, step int, " + ", ".join(f"`{name}` long" for name in names)
    return masks.groupBy("part").applyInArrow(lambda t: _audit(t, filters, lost), schema)


def text_failures(text: Column) -> dict[str, Column]:
    """Flags of texts that are short, repetitive, shouted or full of symbols.

    Short: under 50 words. Repetitive: under 65% of the words are distinct. Shouted: over
    5% of the characters are A-Z. Symbols: any of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "short": F.size(words) < 50,
        "repetitive": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "shouted": capitals * 100 > F.char_length(text) * 5,
        "symbols": text.rlike(r"[#$%&*|]"),
    }


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What ``audit_filters`` reads, for documents with five usual filters.

    Reads doc_id, text and source of ``docs`` and doc_id, quality and toxic of ``labels``.
    Returns ``doc_id``, ``part`` (the source), the four flags of ``text_failures``, ``copied``
    (a smaller doc_id has the same text), ``good`` (quality is 1) and ``toxic`` (toxic is 1).
    A null text is an empty one. Documents without a label are neither good nor toxic; of
    several labels one is enough. Texts are read once and never shuffled: the other
    steps work on their digests, and join by doc_id, which no large group shares.
    """
    text = F.coalesce("text", F.lit(""))
    flags = [flag.alias(name) for name, flag in text_failures(text).items()]
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    rows = materialize(docs.select("doc_id", F.col("source").alias("part"), digest, *flags), "failures")
    # the smallest id of each text; all others are copies
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    joined = rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    return joined.withColumn("copied", F.col("first").isNull()).drop("digest", "first")
