"""Scoring texts by context-tree weighting, beside a word model as the base.

Bytes are coded as eight binary decisions. For every context of up to five bytes and
every decision there is a Krichevsky-Trofimov estimate of what follows. Weighting
mixes the estimates of all context lengths by how well each would have coded the
training text, so no length has to be chosen. The statistics are frozen after training.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import materialize
from .contexts import HELD_VALUES, Held, count_rows, frequent, grams, joined_sums, last_bytes, look_up, shared, shorter, subtree
from .textarrays import chunks, words

#: Bytes of the longest context.
ORDER = 5
#: Words whose counts every task holds; all others meet their counts in a join.
FREQUENT_WORDS = 200_000
#: Marks counts of words among counts of bytes.
WORD, BYTE = 1, 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def keys() -> Iterator[tuple[int, np.ndarray]]:
        for batch in chunks(batches, "text"):
            yield BYTE, grams(batch.column("text"), ORDER)[0]
            yield WORD, words(batch.column("text"))[0].view(np.int64)

    return count_rows(keys())


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series eight steps higher."""
    steps = np.ones_like(x)
    for i in range(8):
        steps *= x + i
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - np.log(steps)


#: Logarithms of the gamma function at i + 0.5 and i + 1, for the small counts that most contexts have.
_HALVES, _WHOLES = (_log_gamma(np.arange(1 << 14) + offset) for offset in (0.5, 1.0))


def _log_gamma_above(count: np.ndarray, table: np.ndarray, offset: float) -> np.ndarray:
    out = table[np.minimum(count, len(table) - 1).astype(np.int64)]
    large = count >= len(table)
    out[large] = _log_gamma(count[large] + offset)
    return out


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives so many zeros and ones."""
    either = _log_gamma_above(zeros, _HALVES, 0.5) + _log_gamma_above(ones, _HALVES, 0.5)
    return either - _log_gamma_above(zeros + ones, _WHOLES, 1.0) - np.log(np.pi)


class Decisions(NamedTuple):
    """Binary decisions in the contexts of one length: a key is the context and the bits decided before, after a leading one."""

    keys: np.ndarray
    #: Estimated probability of a one.
    chance: np.ndarray
    #: Weight of this estimate against those of longer contexts.
    share: np.ndarray
    #: Log probability of what followed, mixed over this context and all longer ones.
    whole: np.ndarray


def _decision(gram: np.ndarray, bit: int, depth: int) -> np.ndarray:
    return (shorter(gram, depth) & ~255) | ((gram & 255 | 256) >> (8 - bit))


def _counts_by_depth(counts: pa.Table, depths: range) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Each depth, longest first, with its distinct grams in order and their counts."""
    gram, n, out = counts.column("gram").to_numpy(), counts.column("n").to_numpy(), []
    for depth in depths:
        gram, at = np.unique(shorter(gram, depth), return_inverse=True)
        n = np.bincount(at, n, len(gram))
        out.append((depth, gram, n))
    return out


def _levels(by_depth: list[tuple[int, np.ndarray, np.ndarray]], bit: int, longer: tuple[np.ndarray, np.ndarray] | None = None) -> list[Decisions]:
    """Weigh the decisions on one bit in contexts of each depth; ``longer`` has keys and log probabilities of those one byte longer."""
    levels = []
    for depth, gram, n in by_depth:
        decision, one = _decision(gram, bit, depth), (gram >> (7 - bit)) & 1
        first = np.flatnonzero(np.diff(decision, prepend=-1))
        keys = decision[first]
        zeros, ones = (np.add.reduceat(n * taken, first) if len(n) else n for taken in (1 - one, one))
        own = whole = _estimate(zeros, ones)
        share = np.ones(len(keys))
        if longer:
            below = np.bincount(np.searchsorted(keys, shorter(longer[0], depth)), longer[1], len(keys))
            whole = np.logaddexp(own, below) - np.log(2)
            share = np.exp(own - np.log(2) - whole)
        levels.append(Decisions(keys, (ones + 0.5) / (zeros + ones + 1), share, whole))
        longer = keys, whole
    return levels


def _subtree_weights(counts: pa.Table) -> pa.Table:
    """Log probabilities of the contexts of two bytes, summed for each decision after one byte."""
    by_depth = _counts_by_depth(counts, range(ORDER, 1, -1))
    tops = [_levels(by_depth, bit)[-1] for bit in range(8)]
    keys, at = np.unique(shorter(np.concatenate([top.keys for top in tops]), 1), return_inverse=True)
    return pa.table({"decision": keys, "whole": np.bincount(at, np.concatenate([top.whole for top in tops]), len(keys))})


def short_contexts(counts: DataFrame) -> list[list[Decisions]]:
    """For each bit the decisions in contexts of one byte and of none; at most 65,536 rows reach the driver, twice."""
    longer = counts.groupBy(subtree()).applyInArrow(_subtree_weights, "decision long, whole double")
    longer = longer.groupBy("decision").agg(F.sum("whole").alias("whole")).orderBy("decision").toArrow()
    decision, whole = longer.column("decision").to_numpy(), longer.column("whole").to_numpy()
    by_depth, out = _counts_by_depth(last_bytes(counts), range(1, -1, -1)), []
    for bit in range(8):
        now = (decision & 255) >> bit == 1
        out.append(_levels(by_depth, bit, (decision[now], whole[now])))
    return out


def log_probabilities(asked: np.ndarray, counts: pa.Table, short: list[list[Decisions]]) -> np.ndarray:
    """Log10 probability of the last byte of each gram after the bytes before it, given all counts of its subtree."""
    by_depth = _counts_by_depth(counts, range(ORDER, 1, -1))
    order = np.argsort(asked)
    asked, out = asked[order], np.zeros(len(asked))
    for bit in range(8):
        chance, seen = np.full(len(asked), 0.5), np.zeros(len(asked), bool)
        for depth, level in zip(range(ORDER, -1, -1), _levels(by_depth, bit) + short[bit]):
            if not len(level.keys):
                continue
            key = _decision(asked, bit, depth)
            place = np.minimum(np.searchsorted(level.keys, key), len(level.keys) - 1)
            hit, own, share = level.keys[place] == key, level.chance[place], level.share[place]
            chance = np.where(hit, share * own + (1 - share) * np.where(seen, chance, own), chance)
            seen |= hit
        out += np.log10(np.where((asked >> (7 - bit)) & 1, chance, 1 - chance))
    found = np.empty((len(asked), 1))
    found[order, 0] = out
    return found


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every text in ``docs`` under models of the texts in ``training``.

    Reads doc_id and text; null is an empty text. Returns for each row ``doc_id``, ``n_tokens`` (words and one
    end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (words in lower case, each
    with its count plus one over all tokens plus the vocabulary plus one), ``score`` (context-tree weighting
    of the text as it stands) and ``bits_per_byte`` of that code, which includes the text's end. All
    training text is counted, and every context and word seen in it takes part, however many there are. Without
    training text every byte has the same probability. Repeated rows are scored each for itself, an
    empty table gives no rows, and texts of any length are read whole. Other columns are ignored.
    """
    spark = docs.sparkSession
    training = training.select("text")
    counts = training.mapInArrow(_count, "part int, gram long, n long").groupBy("part", "gram").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "counts")
    of_words, of_bytes = counts.where(F.col("part") == WORD), counts.where(F.col("part") == BYTE)
    ends = training.count()
    totals = of_words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, vocabulary = totals[0] + ends, totals[1] + (ends > 0)

    # a word's values: the logarithm that its count adds to the base, and that it is known
    word_values = F.array(F.log10(F.col("n") + 1), F.lit(1.0)).alias("value")
    short = shared(spark, short_contexts(of_bytes))

    def evaluate(asked: np.ndarray, counts: pa.Table) -> np.ndarray:
        return log_probabilities(asked, counts, short())

    held = shared(
        spark,
        (
            Held.collect(look_up(frequent(of_bytes, HELD_VALUES).select("gram"), of_bytes, evaluate), 1),
            Held.collect(frequent(of_words, FREQUENT_WORDS).select("gram", word_values), 2),
        ),
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_grams, held_words = held()
        for batch in chunks(batches, "text"):
            gram, at = grams(batch.column("text"), ORDER)
            word, first = words(batch.column("text"))[:2]
            model, rare_grams = held_grams.sums(gram, at)
            base, rare_words = held_words.sums(word.view(np.int64), first)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": np.diff(first) + 1,
                    "n_bytes": np.diff(at),
                    "model": model[:, 0],
                    "base": base[:, 0],
                    "known": base[:, 1],
                    "rare_grams": rare_grams,
                    "rare_words": rare_words,
                }
            )

    scored = docs.select("doc_id", "text").mapInArrow(
        score,
        "doc_id long, n_tokens long, n_bytes long, model double, base double, known double, rare_grams array<long>, rare_words array<long>",
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    asked = scored.select(F.explode("rare_grams").alias("gram")).distinct()
    of_grams = joined_sums(scored, "rare_grams", materialize(look_up(asked, of_bytes, evaluate), "rare-grams"), 1)
    of_rare_words = joined_sums(scored, "rare_words", of_words.select("gram", word_values), 2)
    found = scored.drop("rare_grams", "rare_words").join(of_grams, "row", "left").join(of_rare_words, "row", "left")

    def rare(column: str, i: int):
        return F.coalesce(F.col(column)[i], F.lit(0.0))

    log_size = float(np.log10(tokens + vocabulary + 1))
    base = F.col("base") + rare("rare_words", 0) + float(np.log10(ends + 1)) - F.col("n_tokens") * log_size
    found = found.withColumn("score", F.col("model") + rare("rare_grams", 0))
    return found.select(
        "doc_id",
        "n_tokens",
        (F.col("known") + rare("rare_words", 1) + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
