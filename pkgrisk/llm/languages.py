"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts. A byte that was seen after the longest known
context gets its share there; otherwise the model pays for an escape and tries the
next shorter context, down to all bytes alike. The language whose frozen statistics
give a text the shortest code is its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import materialize
from .contexts import HELD_VALUES, Held, count_rows, frequent, grams, joined_sums, last_bytes, look_up, shared, shorter
from .textarrays import chunks

#: Bytes of the longest context.
ORDER = 3
UNKNOWN = "und"
#: Where a key holds the language's number, above its gram.
_PART = 8 * (ORDER + 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def keys() -> Iterator[tuple[int, np.ndarray]]:
        for batch in chunks(batches, "text"):
            gram, at = grams(batch.column("text"), ORDER)
            part = np.repeat(batch.column("part").to_numpy(zero_copy_only=False), np.diff(at))
            for each in np.unique(part):
                yield each, gram[part == each]

    return count_rows(keys())


class Shares(NamedTuple):
    """Bytes in the contexts of one length, of all languages."""

    #: Language, context and byte of what was seen, with its share of probability.
    keys: np.ndarray
    share: np.ndarray
    #: Language and context, with the factor that an escape puts on the share in the next shorter context.
    contexts: np.ndarray
    escape: np.ndarray


def _key(part: np.ndarray | int, gram: np.ndarray, depth: int) -> np.ndarray:
    return (np.int64(part) << _PART) | shorter(gram, depth)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def context_shares(counts: pa.Table, depths: range, above: Shares | None) -> list[Shares]:
    """Shares in contexts of these lengths, shortest first, from all (part, gram, n) of their subtrees.

    ``above`` has the shares in the contexts one byte shorter than the first.
    """
    part, gram, n = (counts.column(name).to_numpy().astype(np.int64) for name in ("part", "gram", "n"))
    levels = []
    for depth in depths:
        keys, at = np.unique(_key(part, gram, depth), return_inverse=True)
        count = np.bincount(at, n, len(keys))
        contexts, own = np.unique(keys >> 8, return_inverse=True)
        total, kinds = np.bincount(own, count), np.bincount(own)
        if above:
            before = above.share[np.searchsorted(above.keys, _key(keys >> _PART, keys, depth - 1))]
        else:
            before = np.full(len(keys), 1 / 256)
        unseen = np.where(kinds == 256, 0, np.maximum(1 - np.bincount(own, before), 1e-15))
        paid = np.where(unseen > 0, kinds / (total + kinds), 0)
        above = Shares(keys, (1 - paid[own]) * count / total[own], contexts, paid / np.maximum(unseen, 1e-15))
        levels.append(above)
    return levels


def code_lengths(asked: np.ndarray, counts: pa.Table, short: list[Shares], languages: int) -> np.ndarray:
    """Bits of the last byte of each gram in each language, given all counts of its subtree and the short contexts."""
    levels = short + (context_shares(counts, range(2, ORDER + 1), short[-1]) if len(counts) else [])
    out = np.zeros((len(asked), languages))
    for part in range(languages):
        share = np.full(len(asked), 1 / 256)
        for depth, level in enumerate(levels):
            key = _key(part, asked, depth)
            place, seen = _find(level.keys, key)
            context, known = _find(level.contexts, key >> 8)
            share = np.where(seen, level.share[place], np.where(known, share * level.escape[context], share))
        out[:, part] = -np.log2(share)
    return out


class LanguageModel(NamedTuple):
    """What was learned of all languages."""

    languages: list[str]
    #: Every gram with its count in each language.
    counts: DataFrame | None = None
    #: Shares in contexts of no byte and of one.
    short: list[Shares] | None = None


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows (text, lang); rows with a null in either are ignored.

    All text is counted, and every context of every language is kept, in a table in the shared
    work folder. At most 65,536 pairs of bytes for each language reach the driver.
    Repeated rows count each time. An empty table gives an untrained model.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([])
    part = F.array_position(F.array(*[F.lit(x) for x in languages]), F.col("lang")) - 1
    counts = labelled.select("text", part.cast("int").alias("part")).mapInArrow(_count, "part int, gram long, n long")
    counts = materialize(counts.groupBy("part", "gram").agg(F.sum("n").alias("n")), "language-counts")
    return LanguageModel(languages, counts, context_shares(last_bytes(counts), range(2), None))


def has_letter(text: str) -> Column:
    """Whether a text holds any letter; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every text.

    Reads doc_id and text and ignores other columns. Returns a row for each row, repeated ones too:
    ``doc_id``, ``lang_pred`` (``und`` for null, for a text without any
    letter, and for an untrained model), ``score`` (the predicted language's share of
    probability among all learned ones; 0 for ``und``) and ``bits_per_byte`` of its code. Ties
    go to the language that sorts first. Whole texts are read, however long.
    """
    spark, size = docs.sparkSession, len(model.languages)
    docs = docs.select("doc_id", F.when(has_letter("text"), F.col("text")).alias("text"))
    if not size:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte"))
    short = shared(spark, model.short)

    def evaluate(asked: np.ndarray, counts: pa.Table) -> np.ndarray:
        return code_lengths(asked, counts, short(), size)

    common = frequent(model.counts.groupBy("gram").agg(F.sum("n").alias("n")), HELD_VALUES // size)
    held = shared(spark, Held.collect(look_up(common.select("gram"), model.counts, evaluate), size))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            gram, at = grams(batch.column("text"), ORDER)
            bits, rare = held().sums(gram, at)
            bits = pa.ListArray.from_arrays(np.arange(len(at), dtype=np.int32) * size, bits.ravel())
            known = batch.column("text").is_valid()
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "known": known, "n_bytes": np.diff(at), "bits": bits, "rare": rare})

    measured = docs.mapInArrow(measure, "doc_id long, known boolean, n_bytes long, bits array<double>, rare array<long>")
    measured = materialize(measured.withColumn("row", F.monotonically_increasing_id()), "measured")
    asked = measured.where("known").select(F.explode("rare").alias("gram")).distinct()
    others = materialize(look_up(asked, model.counts, evaluate), "rare-grams")
    others = joined_sums(measured.where("known"), "rare", others, size).withColumnRenamed("rare", "more")
    both = F.when(F.col("more").isNull(), F.col("bits")).otherwise(F.zip_with("bits", "more", lambda a, b: a + b))
    found = measured.join(others, "row", "left").select("doc_id", "known", "n_bytes", both.alias("bits"))
    found = found.withColumn("least", F.array_min("bits"))
    best = F.element_at(F.array(*[F.lit(x) for x in model.languages]), F.array_position("bits", F.col("least")).cast("int"))
    chances = F.aggregate("bits", F.lit(0.0), lambda total, b: total + F.pow(F.lit(2.0), F.col("least") - b))
    return found.select(
        "doc_id",
        F.when(F.col("known"), best).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("known"), 1 / chances).otherwise(0.0).alias("score"),
        F.when(F.col("known"), F.col("least") / F.col("n_bytes")).alias("bits_per_byte"),
    )
