"""Merkle trees over datasets: one root for all records, and a proof for each record.

Every collection of records has a tree, and the trees' roots, in the order of the
collections' names, are the leaves of the tree above them. Runs of three neighbours make
a node of the next level. A tree is built in steps of a few levels: only the nodes at the
end of each step are written. Proofs go the way back, from the top to the records. Each
step reads an aligned subtree's written nodes, computes the levels between them again,
hands every node its siblings, and forgets the levels.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.ranking import positions
from ..tables import materialize

#: Nodes that make one node of the next level.
ARITY = 3

#: Levels from one written level to the next.
STEP = 4

NODE = "tree string, position long, digest string, height int"


def record_digest(*values: Column) -> Column:
    """SHA-256 (hex) of a record: each value with its length in bytes before it, ``-`` for null."""
    texts = [value.cast("string") for value in values]
    parts = [F.when(x.isNull(), "-").otherwise(F.concat(F.octet_length(x), F.lit(":"), x)) for x in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_path(digest: Column, path: Column) -> Column:
    """The root that a record's digest leads to with the siblings in ``path``."""
    return F.aggregate(path, digest, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def _subtree(digests: list[str], height: int) -> list[list[str]]:
    """The levels of an aligned subtree from its lowest nodes up, ``STEP`` of them or as many as its tree has left."""
    levels = [digests]
    for _ in range(min(STEP, height)):
        below = levels[-1]
        runs = range(0, len(below), ARITY)
        levels.append([sha256("".join(below[i : i + ARITY]).encode()).hexdigest() for i in runs])
    return levels


def _climb(nodes: pa.Table) -> pa.Table:
    """The top node of one subtree."""
    nodes = nodes.sort_by("position")
    height = nodes.column("height")[0].as_py()
    top = _subtree(nodes.column("digest").to_pylist(), height)[-1][0]
    position, tree = nodes.column("subtree")[0].as_py(), nodes.column("tree")[0].as_py()
    left = pa.array([max(height - STEP, 0)], pa.int32())
    return pa.table({"tree": [tree], "position": [position], "digest": [top], "height": left})


def _descend(names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that gives the lowest nodes of one subtree their siblings up to the root.

    Its second argument is the subtree's top node with the same; columns named after ``path`` are handed down from it.
    """

    def siblings(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        levels = _subtree(nodes.column("digest").to_pylist(), nodes.column("height")[0].as_py())[:-1]
        top, paths = above.column("path")[0].as_py(), []
        for i in range(nodes.num_rows):
            path = []
            for level in levels:
                start = i - i % ARITY
                path.append({"left": "".join(level[start:i]), "right": "".join(level[i + 1 : start + ARITY])})
                i //= ARITY
            paths.append(path + top)
        sides = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        nodes = nodes.append_column("path", pa.array(paths, sides))
        for name in names[names.index("path") + 1 :]:
            nodes = nodes.append_column(name, pa.repeat(above.column(name)[0], nodes.num_rows))
        return nodes.select(names)

    return siblings


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """Write every ``STEP``-th level of the trees over rows with ``tree``, ``position`` (from 0) and ``digest``.

    The first level is the leaves, with all their columns and the ``height`` of what is
    above them; the last has one node for each tree.
    """
    size = F.max("position") + 1
    powers = F.array(*[F.lit(ARITY**i) for i in range(39)])
    height = F.size(F.filter(powers, lambda power: power < F.col("size"))).alias("height")
    heights = materialize(leaves.groupBy("tree").agg(size.alias("size")).select("tree", height), "tree-heights")
    levels = [materialize(leaves.join(heights, "tree"), "tree-leaves")]
    for _ in range(0, heights.agg(F.max("height")).first()[0] or 0, STEP):
        nodes = levels[-1].select("tree", "position", "digest", "height", _above())
        levels.append(materialize(nodes.groupBy("tree", "subtree").applyInArrow(_climb, NODE), "tree-level"))
    return levels


def _above() -> Column:
    """The position of a node's ancestor on the next written level."""
    return F.floor(F.col("position") / F.lit(ARITY**STEP)).cast("long").alias("subtree")


def node_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``path`` to the root: for each level the siblings on the left and on the right.

    ``above`` has a row for each tree with the path that continues above its root; its
    other columns are handed down to the leaves.
    """
    found = above.withColumn("position", F.lit(0).cast("long"))
    for nodes in levels[-2::-1]:
        handed = [field for field in found.schema if field.name in above.columns and field.name not in ("tree", "path")]
        schema = StructType([*nodes.schema, found.schema["path"], *handed])
        found = found.select("tree", F.col("position").alias("subtree"), "path", *[field.name for field in handed])
        below = nodes.select("*", _above()).groupBy("tree", "subtree").cogroup(found.groupBy("tree", "subtree"))
        found = below.applyInArrow(_descend(schema.names), schema)
    return found


def merkle_proofs(records: DataFrame, order: list[str]) -> DataFrame:
    """The proof of each record, that it belongs to the dataset.

    ``records`` has ``collection`` (a string or null), ``digest`` (hex) and the columns named
    in ``order``, by which the records of a collection follow each other. Adds ``path`` (for each level up to
    the dataset's root the digests left and right of the record's own), ``subroot`` (of its
    collection) and ``root``; ``fold_path`` leads from a digest along its path to the root.

    Collections come in the order of their UTF-8 bytes, null first. Records with null in
    ``order`` come first in their collection, and rows that repeat are leaves of their own.
    An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), "collection"), F.lit("")).alias("tree")
    # dealing records into ranges reads them twice, so their digests are computed before
    records = materialize(records.select("*", tree), "records")
    leaves = positions(records, ["tree"], [*order, "digest"])
    levels = tree_levels(leaves.withColumn("position", F.col("position") - 1))

    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = positions(subroots, [], ["name"]).withColumn("position", F.col("position") - 1)
    upper = tree_levels(subroots)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    root = upper[-1].select("tree", nothing.alias("path"), F.col("digest").alias("root"))
    if len(upper) == 1:
        found = upper[0].join(root, "tree")
    else:
        found = node_paths(upper, root)
    found = found.select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    proofs = node_paths(levels, found) if len(levels) > 1 else levels[0].join(found, "tree")
    return proofs.drop("tree", "position", "height")
