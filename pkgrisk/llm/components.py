"""Connected components of a graph that only exists as a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import materialize


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (``id``, ``component``) for every id that has a link; ``component`` is the smallest id reachable.

    Alternates two steps until nothing changes: hang the larger neighbours of each id
    onto its smallest neighbour, then do the same for the smaller neighbours. Each
    round about halves the remaining distances, so long chains end after a number of
    rounds that grows with their logarithm. Only minima per id are aggregated, links of a very
    connected id stay separate rows, and each round is a table in the shared work
    folder. Nulls and links of an id with itself are ignored.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a <> b")
    edges = materialize(edges.distinct(), "links")
    seen = None
    while (now := _signature(edges)) != seen:
        seen = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), a).alias("low"))
        edges = both.join(lowest, "a").where(b > a).select(b.alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        hung = edges.join(lowest, "a")
        edges = hung.select(F.explode(F.array(F.struct("a", "low"), F.struct(b.alias("a"), "low"))).alias("x"))
        edges = edges.select("x.a", F.col("x.low").alias("b")).where("a <> b").distinct()
        edges = materialize(edges, "links")
    top = edges.select(b.alias("id")).distinct()
    return edges.select(a.alias("id"), b.alias("component")).union(top.select("id", F.col("id").alias("component")))
