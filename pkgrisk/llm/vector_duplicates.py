"""Near-duplicate vectors: all pairs above a cosine threshold, by comparing ball trees in pairs.

On unit vectors a cosine is a distance. The vectors are dealt into cells around a few
far-apart centres, and cells into blocks that fit a task. Each block has a ball tree. Two
leaves that are further apart than their radii plus the threshold's distance hold no
pair and are left at once; all others are compared by one matrix product. Cells are pruned
by the same bound before any of their vectors meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..tables import materialize
from .components import connected_components
from .vectors import matrix, sample, unit, usable

#: Cells around far-apart centres; these are picked from a sample of at most this many vectors.
CELLS, SAMPLED = 16, 2000
#: Components in a block, which are 32,768 vectors of 64. Each block is sent to every other one that it may have links with.
BLOCK = 1 << 21
#: Vectors of a ball tree's leaf, and leaves that another leaf is multiplied with at a time.
LEAF, MULTIPLIED = 512, 16
#: Added to every bound, so that rounding never prunes a pair.
SLACK = 1e-9


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers in the leaves of a ball tree. Each ball is halved between two of its rows that are far apart."""
    balls, found = [np.arange(len(points))], []
    while balls:
        rows = balls.pop()
        if len(rows) <= LEAF:
            found.append(rows)
            continue
        inside = points[rows]
        one = inside[(inside @ inside[0]).argmin()]
        other = inside[(inside @ one).argmin()]
        order = np.argpartition(inside @ (one - other), len(rows) // 2)
        balls += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return found


def _balls(points: np.ndarray, groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Centre and radius of each group of rows."""
    centre = np.array([points[rows].mean(0) for rows in groups])
    return centre, np.array([np.linalg.norm(points[rows] - c, axis=1).max() for rows, c in zip(groups, centre)])


def close_pairs(one: np.ndarray, other: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of all pairs of unit vectors with at least this cosine, one from each side, found from their ball trees.

    Leaves that are close enough are multiplied in single precision; cosines within its
    rounding error of the threshold are computed again in double precision.
    """
    left = leaves(one)
    right = left if other is one else leaves(other)
    (a, wide), (b, high) = _balls(one, left), _balls(other, right)
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    error = (one.shape[1] + 8) * 2.0**-23
    single = other.astype(np.float32)
    for rows, centre, radius in zip(left, a, wide):
        near = np.flatnonzero(np.linalg.norm(b - centre, axis=1) <= radius + high + reach)
        part = one[rows].astype(np.float32)
        for at in range(0, len(near), MULTIPLIED):
            columns = np.concatenate([right[k] for k in near[at : at + MULTIPLIED]])
            dots = part @ single[columns].T
            i, j = np.divmod(np.flatnonzero(dots >= np.float32(cosine - error)), len(columns))
            keep = dots[i, j] > cosine + error
            unsure = np.flatnonzero(~keep)
            for k in range(0, len(unsure), 1 << 16):
                again = unsure[k : k + (1 << 16)]
                keep[again] = np.einsum("ij,ij->i", one[rows[i[again]]], other[columns[j[again]]]) >= cosine
            if keep.any():
                yield rows[i[keep]], columns[j[keep]]


def _components(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest index that each index reaches through the pairs."""
    low = np.arange(size)
    while True:
        new = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links of two blocks: how many each vector has, and a vector it is connected with."""
    for batch in batches:
        for row in batch.to_pylist():
            same = row["a"] == row["b"]
            ids, many, rows = [], [], []
            for side in ("left",) if same else ("left", "right"):
                ids.append(np.frombuffer(row[side]["ids"], np.int64))
                many.append(np.frombuffer(row[side]["copies"], np.int64))
                rows.append(unit(np.frombuffer(row[side]["rows"], np.float32 if row["single"] else np.float64).reshape(len(ids[-1]), -1).astype(np.float64)))
            if rows[0].shape[1] != rows[-1].shape[1]:
                continue
            shift = 0 if same else len(ids[0])
            ids_of, copies = np.concatenate(ids), np.concatenate(many)
            count, tree = np.zeros(len(ids_of), np.int64), np.arange(len(ids_of))
            for i, j in close_pairs(rows[0], rows[-1], cosine):
                other = i != j if same else np.ones(len(i), bool)
                i, j = i[other], j[other] + shift
                np.add.at(count, i, copies[j])
                if not same:
                    np.add.at(count, j, copies[i])
                tree = _components(np.concatenate([i, np.arange(len(tree))]), np.concatenate([j, tree]), len(tree))
            linked = count > 0
            yield pa.record_batch({"vec_id": ids_of[linked], "links": count[linked], "with_id": ids_of[tree][linked]})


def vector_duplicates(vectors: DataFrame, *, cosine: float = 0.95) -> DataFrame:
    """Link all vectors with at least this cosine, in double precision.

    Reads vec_id and embedding. Returns a row for each row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id that links reach) and ``kept`` (whether it is that one). Vectors that are null, zero, or hold
    null or non-finite components link with nothing, nor do vectors of different lengths.
    Equal vectors are compared once and counted as often as they occur. An empty table
    gives an empty result. The result is exact for every threshold; vectors without
    any clusters cannot be pruned, and then all blocks meet.
    """
    vectors = vectors.select("vec_id", "embedding")
    single = "float" in vectors.schema["embedding"].dataType.simpleString()
    distinct = vectors.where(usable("embedding")).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = materialize(distinct, "distinct-vectors")
    points = sample(distinct, SAMPLED)
    centres = points[:1]
    while 0 < len(centres) < min(CELLS, len(points)):
        centres = np.vstack([centres, points[(points @ centres.T).max(1).argmin()]])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            length = np.diff(column.offsets.to_numpy())
            cell, apart = -length.astype(np.int64), np.zeros(len(length))
            fits = length == centres.shape[1]
            if fits.any():
                near = unit(matrix(column.filter(pa.array(fits)))) @ centres.T
                cell[fits] = near.argmax(1)
                apart[fits] = np.sqrt(np.maximum(2 - 2 * near.max(1), 0))
            yield pa.record_batch([*batch.columns, pa.array(cell), pa.array(apart)], names=[*batch.schema.names, "cell", "apart"])

    dealt = materialize(distinct.mapInArrow(deal, StructType([*distinct.schema]).add("cell", "long").add("apart", "double")), "cells")
    cells = dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).collect()
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    meet = [
        (a.cell, b.cell)
        for a in cells
        for b in cells
        if a.cell == b.cell
        or 0 <= a.cell < b.cell
        and np.sqrt(max(0.0, 2 - 2 * float(centres[a.cell] @ centres[b.cell]))) <= a.radius + b.radius + reach
    ]
    # a cell below 0 holds the vectors of another length, which is its number
    many = {c.cell: -(-c.n * (centres.shape[1] if c.cell >= 0 else -c.cell) // BLOCK) for c in cells}
    parts = F.coalesce(*[F.when(F.col("cell") == cell, n) for cell, n in many.items()], F.lit(1))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts))

    def pack(table: pa.Table) -> pa.Table:
        rows = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        ids, copies = (table.column(name).to_numpy() for name in ("vec_id", "copies"))
        block = {"copies": copies.tobytes(), "ids": ids.tobytes(), "rows": rows.tobytes()}
        first = {name: table.column(name)[0].as_py() for name in ("cell", "part")}
        return pa.Table.from_pylist([first | {"block": block}])

    blocks = dealt.groupBy("cell", "part").applyInArrow(
        pack, "cell long, part long, block struct<copies:binary,ids:binary,rows:binary>"
    )
    blocks = materialize(blocks.withColumn("name", F.col("cell") * (1 << 32) + F.col("part")), "blocks")
    pairs = vectors.sparkSession.createDataFrame(meet, "one long, other long")
    left = blocks.select(F.col("cell").alias("one"), F.col("name").alias("a"))
    right = blocks.select(F.col("cell").alias("other"), F.col("name").alias("b"))
    pairs = pairs.join(left, "one").join(right, "other").where((F.col("one") < F.col("other")) | (F.col("a") <= F.col("b")))
    pairs = pairs.join(blocks.select(F.col("name").alias("a"), F.col("block").alias("left")), "a")
    pairs = pairs.join(blocks.select(F.col("name").alias("b"), F.col("block").alias("right")), "b")
    pairs = pairs.select("a", "b", "left", "right", F.lit(single).alias("single"))
    pairs = pairs.repartition(max(sum(many[a] * many[b] for a, b in meet), 1), F.xxhash64("a", "b"))
    found = materialize(pairs.mapInArrow(lambda b: _compare(b, cosine), "vec_id long, links long, with_id long"), "links")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    component = connected_components(found, "vec_id", "with_id").select(F.col("id").alias("vec_id"), "component")
    named = distinct.join(links, "vec_id", "left").join(component, "vec_id", "left").select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    found = vectors.join(named, "embedding", "left")
    component_id = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component_id.alias("component_id"), (component_id == F.col("vec_id")).alias("kept"))
