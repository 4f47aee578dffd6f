"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a sample is cut into parts of equal size with few edges
between them. A small classifier learns to tell a vector's part from the vector. It
deals out all vectors and sends each query to its most probable parts, where every
vector is compared. How many parts a query visits follows from the sample: as many as
hold the wanted share of its true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ..tables import materialize
from .vectors import matrix, sample, unit, usable

#: Vectors from which the parts are learned.
SAMPLED = 4000
PARTS = 32
#: Neighbours of each vector in the graph.
EDGES = 10
#: Vectors and queries that meet in one task at most, about.
BLOCK, QUERIES = 4096, 16384


class Router(NamedTuple):
    """Weights of the classifier and the number of parts that a query visits."""

    weights: np.ndarray
    visits: int

    def ranked(self, rows: np.ndarray) -> np.ndarray:
        """Parts of each vector, the most probable first."""
        return np.argsort(-_features(rows) @ self.weights, axis=1, kind="stable")


def _features(rows: np.ndarray) -> np.ndarray:
    return np.hstack([unit(rows), np.ones((len(rows), 1))])


def balanced_parts(edges: np.ndarray, points: np.ndarray, parts: int) -> np.ndarray:
    """Cut a neighbour graph (one row of neighbours for each vertex) into parts of nearly equal size.

    Starts from halving along random directions; then vertices move to the part that
    holds most of their neighbours, those with the most to gain first, while it has room.
    """
    n, random = len(edges), np.random.default_rng(0)
    part = np.zeros(n, np.int64)
    for _ in range(int(np.log2(parts))):
        along = points @ random.normal(size=points.shape[1])
        order = np.lexsort([along, part])
        size = np.bincount(part)
        place = np.empty(n, np.int64)
        place[order] = np.arange(n) - np.repeat(np.cumsum(size) - size, size)
        part = 2 * part + (place >= (size[part] + 1) // 2)
    room = int(np.ceil(1.05 * n / parts))
    source = np.repeat(np.arange(n), edges.shape[1])
    for _ in range(20):
        held = np.zeros((n, parts))
        np.add.at(held, (source, part[edges.ravel()]), 1)
        np.add.at(held, (edges.ravel(), part[source]), 1)
        wanted, gain = held.argmax(1), held.max(1) - held[np.arange(n), part]
        size, moved = np.bincount(part, minlength=parts), 0
        for v in np.argsort(-gain, kind="stable"):
            if gain[v] <= 0:
                break
            if size[wanted[v]] < room:
                size[part[v]] -= 1
                size[wanted[v]] += 1
                part[v], moved = wanted[v], moved + 1
        if not moved:
            break
    return part


def learn_router(points: np.ndarray, k: int, recall: float) -> Router:
    """Learn the parts from a sample of unit vectors."""
    n = len(points)
    if n <= 2 * PARTS:
        return Router(np.zeros((points.shape[1] + 1, 1)), 1)
    near = points @ points.T
    np.fill_diagonal(near, -np.inf)
    order = np.argsort(-near, axis=1)
    edges = order[:, :EDGES]
    part = balanced_parts(edges, points, PARTS)
    goal = np.zeros((n, PARTS))
    np.add.at(goal, (np.arange(n), part), EDGES)
    np.add.at(goal, (np.repeat(np.arange(n), EDGES), part[edges.ravel()]), 1)
    goal /= goal.sum(1, keepdims=True)
    x = _features(points)
    weights, first, second = (np.zeros((x.shape[1], PARTS)) for _ in range(3))
    for step in range(1, 201):
        score = x @ weights
        chance = np.exp(score - score.max(1, keepdims=True))
        slope = x.T @ (chance / chance.sum(1, keepdims=True) - goal) / n
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    ranked = Router(weights, 1).ranked(points)
    visit = np.argsort(ranked, axis=1)  # of each part, its place in the query's order
    own = ranked[:, 0]
    needed = visit[np.arange(n)[:, None], own[order[:, : min(k, n - 1)]]]
    share = np.cumsum(np.bincount(needed.ravel(), minlength=PARTS)) / needed.size
    return Router(weights, int(np.searchsorted(share, recall)) + 1)


def _once(vectors: pa.Table, name: str) -> pa.Table:
    """One row for each id."""
    return vectors.take(np.unique(vectors.column(name).to_numpy(), return_index=True)[1])


def _best(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k nearest candidates of each query of a block."""
    candidates, queries = _once(candidates, "vec_id"), _once(queries, "query_id")
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(candidates) and len(queries):
        ids, rows = candidates.column("vec_id").to_numpy(), matrix(candidates.column("embedding"))
        query_ids, asked = queries.column("query_id").to_numpy(), matrix(queries.column("embedding"))
        for at in range(0, len(asked) if asked.shape[1] == rows.shape[1] else 0, 256):
            score = asked[at : at + 256] @ rows.T
            score[query_ids[at : at + 256, None] == ids[None, :]] = -np.inf
            least = -np.partition(-score, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            for i, (line, bound) in enumerate(zip(score, least)):
                near = np.flatnonzero((line >= bound - 1e-9 * max(1.0, abs(bound))) & (line > -np.inf)) if bound > -np.inf else np.flatnonzero(line > -np.inf)
                exact = (rows[near] * asked[at + i]).sum(1)
                top = np.lexsort([ids[near], -exact])[:k]
                found["query_id"].append(np.full(len(top), query_ids[at + i]))
                found["vec_id"].append(ids[near[top]])
                found["score"].append(exact[top])
    kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
    return pa.table({name: np.concatenate([np.zeros(0, kind), *found[name]]) for name, kind in kinds.items()})


def nearest_neighbours(vectors: DataFrame, queries: Column, *, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``k`` rows with the largest inner product with each query, in double precision.

    Reads vec_id and embedding; ``queries`` is a condition that picks the rows to search for, and all other rows
    and queries are their candidates. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller
    vec_id. Vectors that are null, zero or hold null or non-finite components take no part, and
    vectors of another length than the query's are no candidates. ``recall`` is the share of true
    neighbours that the visited parts held in the sample. With fewer candidates than ``k`` all are returned.
    Repeated rows count once, and an empty table gives no rows.
    """
    vectors = materialize(vectors.where(usable("embedding")).select("vec_id", "embedding", queries.alias("asked")), "vectors")
    router = learn_router(sample(vectors, SAMPLED), k, recall)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            length = np.diff(column.offsets.to_numpy()).astype(np.int64)
            fits = length == len(router.weights) - 1
            parts = [[-each] for each in length]  # vectors of any other length have a part of their own
            if fits.any():
                ranked = router.ranked(matrix(column.filter(pa.array(fits))))[:, : router.visits]
                for i, visited in zip(np.flatnonzero(fits), ranked):
                    parts[i] = visited
            yield pa.record_batch([*batch.columns, pa.array(parts, pa.list_(pa.int64()))], names=[*batch.schema.names, "parts"])

    routed = materialize(vectors.mapInArrow(route, StructType([*vectors.schema]).add("parts", ArrayType(LongType()))), "routed")
    own = F.col("parts")[0]
    sizes = routed.groupBy(own.alias("part")).agg(F.count("*").alias("n"), F.count_if("asked").alias("asked")).collect()
    blocks = F.coalesce(*[F.when(F.col("part") == s.part, -(-s.n // BLOCK)) for s in sizes], F.lit(1)).cast("int")
    turns = -(-sum(s.asked for s in sizes) // QUERIES) or 1

    held = routed.select(own.alias("part"), "vec_id", "embedding").withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
    held = held.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    asked = routed.where("asked").select(F.col("vec_id").alias("query_id"), "embedding", F.explode("parts").alias("part"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    asked = asked.withColumn("turn", F.pmod(F.xxhash64("query_id"), F.lit(turns)).cast("int"))
    where = ["part", "block", "turn"]
    found = held.groupBy(*where).cogroup(asked.groupBy(*where)).applyInArrow(
        lambda one, other: _best(one, other, k), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
