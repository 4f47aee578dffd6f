"""Statistics of bytes in their contexts, the ground of the text models.

A gram is a byte with the bytes before it, packed into one integer with the byte last.
Tasks count every gram of the text, and no context is left out however rare. Contexts
that end in the same two bytes form a subtree, and the subtrees are dealt into groups,
so one task never holds the tree. Readers of text keep the values of frequent
grams; all others are looked up in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .textarrays import per_text, text_bytes

#: Groups of subtrees that are computed at a time.
GROUPS = 256
#: Values that every task may hold, 4 bytes each.
HELD_VALUES = 2_000_000
#: Distinct keys that a task counts before it passes them on.
COUNTED_KEYS = 1_000_000
#: Marks free slots; no gram has this value, and a word's hash with a chance of 2^-64.
FREE = np.iinfo(np.int64).min


def grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``order`` bytes before it, and the offsets of each text's grams.

    A text begins after zero bytes and ends with one, which counts as its last byte.
    """
    data, at = text_bytes(texts)
    first = at + np.arange(len(at))
    # each text lies after as many zeros as a context has bytes, and before one zero of its own
    begins = (at + (order + 1) * np.arange(len(at)))[:-1]
    own = np.ones(len(data) + (order + 1) * len(begins), bool)
    for i in range(order):
        own[begins + i] = False
    is_text = own.copy()
    is_text[begins + np.diff(at) + order] = False
    padded = np.zeros(len(own), np.uint8)
    padded[is_text] = data
    packed = padded.astype(np.int64)
    for i in range(1, order + 1):
        packed[i:] |= padded[:-i].astype(np.int64) << (8 * i)
    return packed[own], first


def shorter(gram: np.ndarray, depth: int) -> np.ndarray:
    """The grams with ``depth`` bytes of context only."""
    return gram & ((1 << 8 * (depth + 1)) - 1)


def count_rows(keys: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Distinct keys of each part with their number, as rows (part, gram, n); counts are merged while a task can hold them."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def rows(part: int) -> pa.RecordBatch:
        found, n = merged.pop(part)
        return pa.record_batch({"part": np.full(len(found), part, np.int32), "gram": found, "n": n})

    for part, some in keys:
        found, n = np.unique(some, return_counts=True)
        if part in merged:
            both = np.concatenate([merged[part][0], found])
            found, at = np.unique(both, return_inverse=True)
            n = np.bincount(at, np.concatenate([merged[part][1], n]), len(found)).astype(np.int64)
        merged[part] = found, n
        if sum(len(held) for held, _ in merged.values()) > COUNTED_KEYS:
            yield from [rows(each) for each in list(merged)]
    yield from [rows(each) for each in list(merged)]


def last_bytes(counts: DataFrame) -> pa.Table:
    """How often each byte follows each single byte in each part: at most 65,536 rows (part, gram, n) for a part."""
    return counts.groupBy("part", F.col("gram").bitwiseAND(0xFFFF).alias("gram")).agg(F.sum("n").alias("n")).toArrow()


def subtree() -> Column:
    """The group that holds all contexts with the same last two bytes as ``gram``'s."""
    return F.pmod(F.xxhash64(F.shiftright("gram", 8).bitwiseAND(0xFFFF)), F.lit(GROUPS))


def look_up(asked: DataFrame, counts: DataFrame, evaluate: Callable[[np.ndarray, pa.Table], np.ndarray]) -> DataFrame:
    """The model's values of distinct grams, seen in training or not, as rows (gram, value array).

    ``evaluate`` gets grams and all counts of their subtrees, and returns a row of values for each gram.
    """

    def answer(one: pa.Table, other: pa.Table) -> pa.Table:
        gram = one.column("gram").to_numpy()
        value = evaluate(gram, other) if len(gram) else np.zeros((0, 1))
        at = np.arange(len(gram) + 1, dtype=np.int32) * value.shape[1]
        return pa.table({"gram": gram, "value": pa.ListArray.from_arrays(at, value.astype(np.float32).ravel())})

    return asked.groupBy(subtree()).cogroup(counts.groupBy(subtree())).applyInArrow(answer, "gram long, value array<float>")


def frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows (gram, n) whose count exceeds that of all but ``most`` rows at least."""
    by_count = counts.groupBy("n").agg(F.count("*").alias("rows")).orderBy(F.desc("n")).limit(most).toArrow()
    within = np.cumsum(by_count.column("rows").to_numpy()) <= most
    least = int(by_count.column("n").to_numpy()[within].min()) if within.any() else 2**62
    return counts.where(F.col("n") >= least)


class Held(NamedTuple):
    """Values of some keys for use in tasks: a hash table in arrays, at most half full, whose free slots hold ``FREE``."""

    keys: np.ndarray
    values: np.ndarray

    @staticmethod
    def collect(found: DataFrame, width: int) -> Held:
        """Bring distinct rows (gram, value array) to the driver."""
        table = found.toArrow().combine_chunks()
        keys = table.column("gram").to_numpy()
        values = table.column("value").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        size = 1 << (2 * len(keys) + 1).bit_length()
        held = Held(np.full(size, FREE), np.zeros((size, width), np.float32))
        left, slot = np.arange(len(keys)), held._slots(keys)
        while len(left):
            free = held.keys[slot] == FREE
            held.keys[slot[free]] = keys[left[free]]  # of several keys for one slot the last one gets it
            placed = held.keys[slot] == keys[left]
            held.values[slot[placed]] = values[left[placed]]
            left, slot = left[~placed], (slot[~placed] + 1) % size
        return held

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        scrambled = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (scrambled >> np.uint64(65 - len(self.keys).bit_length())).astype(np.int64)

    def sums(self, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Sum of the values of each text's keys, and the keys of each text that are not held."""
        slot = self._slots(keys)
        found = self.keys[slot]
        left = np.flatnonzero((found != keys) & (found != FREE))
        while len(left):
            slot[left] = (slot[left] + 1) % len(self.keys)
            found[left] = self.keys[slot[left]]
            left = left[(found[left] != keys[left]) & (found[left] != FREE)]
        total = np.zeros((len(at) - 1, self.values.shape[1]))
        for i in range(total.shape[1]):  # the values of free slots are zero
            total[:, i] = per_text(np.add, self.values[slot, i].astype(np.float64), at)
        other = found == FREE
        first = np.concatenate([[0], np.cumsum(other)])[at]
        return total, pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(keys[other]))


def joined_sums(texts: DataFrame, column: str, values: DataFrame, width: int) -> DataFrame:
    """Per ``row``, the element-wise sum of the values (gram, value array) of the keys in an array column, named like it."""
    asked = texts.select("row", F.explode(column).alias("gram"))
    total = F.array(*[F.sum(F.col("value")[i].cast("double")) for i in range(width)])
    return asked.join(values, "gram").groupBy("row").agg(total.alias(column))


def shared(spark, value) -> Callable:
    """A function that returns ``value`` in any task, sent once to each executor."""
    held = spark.sparkContext.broadcast(value)
    return lambda: held.value
