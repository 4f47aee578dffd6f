"""Passages that repeat across documents, by a sparse suffix array.

A suffix array of all text would hold an entry for each word. Here only suffixes
stay that begin at a minimiser: the place with the smallest hash among its neighbours,
which depends on the words there and not on the document. Any two copies of a long
enough passage therefore keep the same suffixes. Spark sorts these over all
documents; where neighbours in the order begin with the same words but come from
different texts, the match is extended word by word to the left and right, as long
as the passage that holds it is found elsewhere, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import materialize
from .textarrays import Sequences, chunks, mix, per_text, starts, words


def _sliding(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = ufunc(values[:-step], values[step:])
        done += step
    return values


def minimisers(values: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Indexes of values that are the smallest of some ``width`` consecutive ones of their text."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    least = _sliding(np.minimum, values, width)
    least[text[: len(least)] != text[width - 1 :]] = 0  # windows over the end of a text count for nothing
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero((_sliding(np.maximum, padded, width) == values) & (values > 0))


def _suffixes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Each document's name of its whole word sequence, and its kept suffixes as their first words' hash and place."""
    seed = least // 2
    for batch in chunks(batches, "text"):
        hashes, first = words(batch.column("text"))[:2]
        sequences = Sequences(hashes)
        start, text = starts(first, seed)
        value = sequences.runs(start, seed)
        kept = minimisers(value, text, least - seed + 1)
        at = np.searchsorted(text[kept], np.arange(batch.num_rows + 1))
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_words": np.diff(first),
                "name": sequences.runs(first[:-1], np.diff(first)).view(np.int64),
                "keys": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(value[kept].view(np.int64))),
                "places": pa.ListArray.from_arrays(
                    pa.array(at, pa.int32()), pa.array((start - first[text])[kept], pa.int32())
                ),
            }
        )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted suffixes (key, doc_id, place): those that share their first words with another document's.

    The first and last words of a slice may go on in the next slice, so these always stay.
    """
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    key, doc_id = table.column("key").to_numpy(), table.column("doc_id").to_numpy()
    begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    ends = np.append(begins[1:], len(key)) - 1
    matched = doc_id[begins] != doc_id[ends]
    matched[[0, -1]] = True
    yield from table.filter(pa.array(np.repeat(matched, ends - begins + 1))).select(["doc_id", "place"]).to_batches()


def _extend(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """All passages of ``least`` words that hold a matched suffix's first words."""
    seed = least // 2
    for batch in chunks(batches, "text"):
        hashes, first = words(batch.column("text"))[:2]
        places = batch.column("places")
        text = np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy()))
        place = places.flatten().to_numpy() + first[text]
        low = np.maximum(place - (least - seed), first[text])
        high = np.minimum(place, first[text + 1] - least)
        # each word where a passage may begin, once
        change = np.zeros(len(hashes) + 2, np.int64)
        np.add.at(change, low[high >= low], 1)
        np.add.at(change, high[high >= low] + 1, -1)
        start = np.flatnonzero(np.cumsum(change)[: len(hashes)] > 0)
        of = np.searchsorted(first, start, side="right") - 1
        yield pa.record_batch(
            {
                "passage": Sequences(hashes).runs(start, least).view(np.int64),
                "doc_id": batch.column("doc_id").to_numpy()[of],
                "start": (start - first[of]).astype(np.int32),
            }
        )


def _spans(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Join the passages of each document that overlap or touch and are alike in ``is_first``."""
    for batch in batches:
        rows = []
        for doc_id, is_first, found in zip(*(batch.column(c) for c in ("doc_id", "is_first", "starts"))):
            start = np.unique(found.values.to_numpy())
            new = np.flatnonzero(np.concatenate([[True], start[1:] > start[:-1] + least]))
            last = start[np.append(new[1:], len(start)) - 1] + least
            rows += [(doc_id.as_py(), int(a), int(b - a), is_first.as_py()) for a, b in zip(start[new], last)]
        names, kinds = ["doc_id", "start", "length", "is_first"], [pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        columns = [pa.array(x, k) for x, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
        yield pa.record_batch(columns, names=names)


def repeated_passages(docs: DataFrame, *, least_words: int = 50) -> DataFrame:
    """Find every passage of at least ``least_words`` words that more than one document holds.

    Reads doc_id and text. Case of A-Z and the kind of white space do not matter. Returns maximal spans:
    ``doc_id``, ``start`` (words before it), ``length`` (in words) and ``is_first``: true where no document
    with a smaller id holds the passage, so removing all spans that are not first leaves one copy of everything.
    Documents without such a passage have no row; nor do null, empty or shorter texts, or
    passages that repeat within one document only. Equal texts are compared once; every copy is one
    span over its whole length, beside which the first copy lists what smaller ids hold of it. Ids are meant to be unique: rows that share one are
    treated as one document. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    described = docs.mapInArrow(
        lambda b: _suffixes(b, least_words), "doc_id long, n_words long, name long, keys array<long>, places array<int>"
    )
    described = materialize(described.where(F.col("n_words") >= least_words), "suffixes")
    texts = described.groupBy("name", "n_words").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    copies = materialize(texts.where("n > 1"), "equal-texts")
    named = described.select("doc_id", "name", "n_words").join(copies, ["name", "n_words"])
    whole = named.select(
        "doc_id", F.lit(0).cast("long").alias("start"), F.col("n_words").alias("length"), (F.col("doc_id") == F.col("first_id")).alias("is_first")
    )
    later = named.where("doc_id <> first_id").select("doc_id")

    distinct = described.join(later, "doc_id", "left_anti")
    suffixes = distinct.select("doc_id", F.explode(F.arrays_zip("keys", "places")).alias("s"))
    suffixes = suffixes.select(F.col("s.keys").alias("key"), "doc_id", F.col("s.places").alias("place"))
    suffixes = materialize(suffixes, "suffix-rows")
    in_order = suffixes.repartitionByRange("key", "doc_id", "place").sortWithinPartitions("key", "doc_id", "place")
    matched = materialize(in_order.mapInArrow(_neighbours, "doc_id long, place int"), "matches")

    places = matched.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    passages = docs.join(places.hint("merge"), "doc_id").mapInArrow(
        lambda b: _extend(b, least_words), "passage long, doc_id long, start int"
    )
    passages = materialize(passages, "passages")
    shared = passages.groupBy("passage").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    # a written table, so that the join below can split a passage that very many documents hold
    shared = materialize(shared.where("first_id <> last_id"), "shared-passages")
    found = passages.join(shared, "passage").groupBy("doc_id", (F.col("doc_id") == F.col("first_id")).alias("is_first"))
    found = found.agg(F.collect_list("start").alias("starts"))
    spans = found.mapInArrow(lambda b: _spans(b, least_words), "doc_id long, start long, length long, is_first boolean")
    copied = copies.select(F.col("first_id").alias("doc_id"), F.lit(True).alias("is_first"))
    return spans.join(copied, ["doc_id", "is_first"], "left_anti").select(*whole.columns).union(whole)


def remove_repeats(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` without the words of the spans that are not first; documents with nothing left go.

    ``spans`` is what ``repeated_passages`` returned. All other text stays byte for byte; all columns stay.
    """
    cuts = spans.where("not is_first").groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("cuts"))
    kept = docs.join(cuts.select("doc_id"), "doc_id", "left_anti")
    cut = docs.select("doc_id", "text").join(cuts, "doc_id")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            _, first, begin, end = words(batch.column("text"))
            texts = []
            for i, (text, spans) in enumerate(zip(batch.column("text").to_pylist(), batch.column("cuts").to_pylist())):
                data, at, left = text.encode(), 0, []
                for span in sorted(spans, key=lambda s: s["start"]):
                    a, b = begin[first[i] + span["start"]], end[first[i] + span["start"] + span["length"] - 1]
                    left.append(data[at : max(a, at)])
                    at = max(b, at)
                texts.append(b"".join([*left, data[at:]]).decode())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "left": texts})

    left = cut.mapInArrow(remove, "doc_id long, left string").where(r"left rlike '[^\\x20\\x09-\\x0D]'")
    changed = docs.join(left, "doc_id").withColumn("text", F.col("left")).select(*docs.columns)
    return kept.select(*docs.columns).union(changed)
