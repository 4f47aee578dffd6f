"""Mixing document sources to target weights.

Each source gets a share of the words that the mix is to hold, in proportion to its
weight, but never more than its own words times the largest number of epochs. What a
capped source cannot take is shared among the others by weight, until no source is
above its cap. A source whose target is 1.4 times its size then enters once whole
and once as a seeded sample of 0.4 of its words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import cumulative_counts
from ..tables import materialize


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows (source, source_size), one for each source.

    Sources in code-point order, null last, take ``weights`` in turn; ``total`` is the
    size of the mix as a multiple of all sources' sizes. Filling works as with water:
    every source stands at the same level times its weight, unless its cap is lower.
    In the order of cap over weight the capped sources come first. Each row's level is
    what results if exactly the rows before it are capped, and the highest is the true one.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(whole) * F.lit(float(total)) - capped
    rows = rows.withColumn("level", left / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
    target = F.least("cap", F.max("level").over(whole) * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, *, weights: Sequence[float], total: float = 1.0, max_epochs: float = 4.0, seed: int = 0
) -> DataFrame:
    """Say how often each document enters a mix of the sources in ``docs``.

    Reads doc_id, text and source. Returns a row for each document: ``doc_id``, ``size``
    (words), ``source_size``, ``target`` (words the mix takes of its source), ``taken``
    (repeats times size), ``source`` and ``repeats``. Documents enter whole. The last,
    fractional epoch takes documents in the order of a seeded hash of id and text up to
    the source's target, so each source ends within half a document of it and reruns
    agree. Null and empty texts have size 0, and null is a source of its own. A source
    without words has target 0. An empty table gives an empty result.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select("doc_id", "source", key.alias("key"), word_count("text").alias("size"), order.alias("order"))
    sized = cumulative_counts(sized, ["key"], ["order", "doc_id"], "size")
    sized = materialize(sized.select("doc_id", "source", "key", "size", "before"), "sizes")

    sizes = sized.groupBy("source", "key").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, total, max_epochs).where("source_size > 0")
    plan = plan.withColumn("whole", F.floor(F.col("target") / F.col("source_size")))
    plan = plan.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = materialize(plan.withColumn("key", key).drop("source"), "targets")

    sampled = (F.col("rest") > 0) & (F.col("before") + F.col("size") / 2 <= F.col("rest"))
    mixed = sized.join(plan, "key", "left").withColumn(
        "repeats", F.coalesce(F.col("whole") + sampled.cast("long"), F.lit(0)).cast("long")
    )
    return mixed.select(
        "doc_id",
        "size",
        F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        (F.col("repeats") * F.col("size")).alias("taken"),
        "source",
        "repeats",
    )
