"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. For every document a fixed number of
minwise tokens is kept. A tree of document groups grows from them: at every node a
few token positions are drawn from the node's own seed, and each document goes to
one child per drawn position, named by its token there. On average a document takes
``1 / similarity`` branches, so two documents that are similar enough keep meeting
while others part. Groups with few differing documents are compared exhaustively,
the others branch on. Independent trees are repeated until the wanted share of
similar pairs meets somewhere: with 12 trees a pair at the threshold is missed once
in 100,000 at the first level and four times in 1,000 at the third.

Exhaustive does not mean listing all pairs of a group. Documents that resemble the
group's smallest id, and all documents of large groups, first meet a few pivots. Only
those that are then not connected with most of the group meet the documents of
other components, and only where the triangle inequality leaves room for a link: the
Jaccard distance is a metric, and every document's distance to the smallest id is known.
Thousands of near copies cost a few comparisons each. Sketches decide which pairs
are worth a look, the full sets decide every link.

A document that shares a group with a large component meets that component's documents
in blocks inside tasks, which give back links and no pairs. So do all members of a large
group in which nothing resembles the smallest id, as no distance to it tells them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import materialize
from .components import connected_components
from .textarrays import chunks, mix, per_text, shingles, words

#: Minwise tokens kept for each document. Its sketch has four bits of each.
TOKENS = 64
#: Documents with similarity 0.8 differ in 12 tokens of the sketch on average, and in more than this once in 10,000.
DIFFERENT = 24
#: A group branches on while more of its documents than this differ from its smallest one.
SMALL_GROUP = 64
#: Levels of a tree. Groups of the last level are compared whatever their size.
LEVELS = 4
#: Documents, beside the smallest id, that all others of a large group are compared with first.
PIVOTS = 1
#: Members of a large component, or of a large group, that meet others in one task.
BLOCK = 128


def _describe_sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each document's set size, fingerprint of the whole set, and minwise tokens."""
    seeds = mix(np.arange(1, TOKENS + 1, dtype=np.uint64))
    for batch in chunks(batches, "text"):
        values, at = shingles(*words(batch.column("text"))[:2], length)
        tokens = np.empty((batch.num_rows, TOKENS), np.uint64)
        for i, seed in enumerate(seeds):
            tokens[:, i] = per_text(np.minimum, (values ^ seed) * (seed | np.uint64(1)), at)
        tokens = (mix(tokens) >> np.uint64(32)).astype(np.uint32)
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_shingles": np.diff(at),
                "set_a": per_text(np.add, mix(values + np.uint64(1)), at).view(np.int64),
                "set_b": per_text(np.add, mix(values + np.uint64(2)), at).view(np.int64),
                "tokens": pa.array([x.tobytes() for x in tokens], pa.binary()),
            }
        )


def _sketches(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The minwise tokens of some documents, and their sketches as four integers each."""
    tokens = np.frombuffer(b"".join(tokens.to_pylist()), np.uint32).reshape(-1, TOKENS)
    halves = (tokens & 15).astype(np.uint8)
    return tokens, (halves[:, ::2] << 4 | halves[:, 1::2]).view(np.int64)


def _branch(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """One row for each document and child node, from rows (paths, doc_id, tokens) with the document's nodes."""
    drawn_below = np.uint64(int(2**64 / (similarity * TOKENS)))
    positions = mix(np.arange(1, TOKENS + 1, dtype=np.uint64))
    for batch in batches:
        for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
            path = part.column("paths").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            of = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("paths")))
            tokens, sketch = (x[of] for x in _sketches(part.column("tokens")))
            draw = mix(path[:, None] + positions)
            row, column = np.nonzero(draw < drawn_below)
            child = mix(draw[row, column] + mix(tokens[row, column] + np.uint64(1)))
            doc_id = part.column("doc_id").to_numpy(zero_copy_only=False)[of]
            bits = {f"s{i}": sketch[row, i] for i in range(4)}
            yield pa.record_batch({"path": child.view(np.int64), "doc_id": doc_id[row], **bits})


def _alike(one: str, other: str) -> Column:
    """Whether two sketches (structs of four integers) differ in few of their 64 four-bit tokens."""
    different = F.lit(0)
    for i in range(4):
        x = F.col(f"{one}.s{i}").bitwiseXOR(F.col(f"{other}.s{i}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(0x1111111111111111)
        different += F.bit_count(x)
    return different <= DIFFERENT


def _groups(sets: DataFrame, similarity: float, trees: int) -> DataFrame:
    """Members of the groups to compare: (path, doc_id, sketch, n, pivot, alike); pivot is the smallest of n ids."""
    roots = F.array(*[F.lit(i).cast("long") for i in range(trees)])
    nodes = sets.select(roots.alias("paths"), "doc_id", "tokens")
    done = []
    for level in range(LEVELS):
        nodes = nodes.mapInArrow(lambda b: _branch(b, similarity), "path long, doc_id long, s0 long, s1 long, s2 long, s3 long")
        nodes = nodes.select("path", "doc_id", F.struct("s0", "s1", "s2", "s3").alias("sketch"))
        pivots = nodes.groupBy("path").agg(
            F.count("*").alias("n"), F.min("doc_id").alias("pivot"), F.min_by("sketch", "doc_id").alias("first")
        )
        members = nodes.join(pivots.where("n > 1"), "path").withColumn("alike", _alike("sketch", "first"))
        members = materialize(members.select("path", "doc_id", "sketch", "n", "pivot", "alike"), "groups")
        large = members.where("not alike").groupBy("path").count().where(F.col("count") > SMALL_GROUP).select("path")
        if level == LEVELS - 1 or large.isEmpty():
            done.append(members)
            break
        done.append(members.join(large, "path", "left_anti"))
        # a document is in at most a few dozen groups; its tokens are looked up once for all of them
        nodes = members.join(large, "path", "left_semi").groupBy("doc_id").agg(F.collect_list("path").alias("paths"))
        nodes = nodes.join(sets, "doc_id").select("paths", "doc_id", "tokens")
    return reduce(DataFrame.union, done)


def _pairs(some: DataFrame, members: DataFrame, which: Column) -> DataFrame:
    """Pairs of alike documents that share a group, one of them (x) from ``some`` and the other (y) from ``members``."""
    x, y = some.alias("x"), members.alias("y")
    apart = (F.col("x.path") == F.col("y.path")) & (F.col("x.doc_id") != F.col("y.doc_id"))
    found = x.join(y, apart & _alike("x.sketch", "y.sketch") & which)
    return found.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))


def _pivots(large: DataFrame) -> DataFrame:
    """A few members of each large group: the first in orders that are the same everywhere, so groups share them."""
    orders = [F.xxhash64(F.lit(i), "doc_id") for i in range(PIVOTS)]
    picked = large.groupBy("path").agg(
        *[F.min_by("doc_id", order).alias(f"doc_{i}") for i, order in enumerate(orders)],
        *[F.min_by("sketch", order).alias(f"sketch_{i}") for i, order in enumerate(orders)],
    )
    each = [F.struct(F.col(f"doc_{i}").alias("doc_id"), F.col(f"sketch_{i}").alias("sketch")) for i in range(PIVOTS)]
    return picked.select("path", F.explode(F.array_distinct(F.array(*each))).alias("p")).select("path", "p.*")


def _named(members: DataFrame, component: DataFrame, compared: DataFrame) -> DataFrame:
    """Members of groups with several components: each with its component, whether that is large, and its distance to the group's smallest id."""
    to_pivot = compared.select(F.col("a").alias("pivot"), F.col("b").alias("doc_id"), "distance")
    named = members.join(component, "doc_id", "left").join(to_pivot, ["pivot", "doc_id"], "left")
    one, distance = F.coalesce("component", "doc_id"), F.coalesce("distance", F.lit(0.0))
    named = named.select("path", "doc_id", "sketch", one.alias("component"), distance.alias("distance"))
    mixed = named.groupBy("path").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    large = component.groupBy("component").count().where(F.col("count") > SMALL_GROUP).select("component", F.lit(True).alias("large"))
    named = named.join(mixed.select("path"), "path", "left_semi").join(large, "component", "left")
    return materialize(named.withColumn("large", F.coalesce("large", F.lit(False))), "named-groups")


def _apart(named: DataFrame, reach: float) -> DataFrame:
    """Pairs of alike documents that share a group and are in different small components.

    Documents that resemble each other share groups in most trees; a pair comes from the first of these alone.
    """
    near = F.abs(F.col("x.distance") - F.col("y.distance")) <= reach + 1e-9
    parted = near & (F.col("x.component") != F.col("y.component")) & (F.col("x.doc_id") < F.col("y.doc_id"))
    first = F.array_min(F.array_intersect("x.paths", "y.paths")) == F.col("x.path")
    small = named.where("not large").select("doc_id", "component", F.struct("path", "sketch", "distance").alias("group"))
    small = small.groupBy("doc_id", "component").agg(F.collect_list("group").alias("groups"))
    small = small.select("doc_id", "component", F.col("groups.path").alias("paths"), F.inline("groups"))
    return _pairs(small, small, parted & first)


def _spanning(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """As few of the links as connect the same documents."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    kept = []
    for a, b in links:
        if (one := top(a)) != (other := top(b)):
            above[one] = other
            kept.append((a, b))
    return kept


def _link_blocks(members: pa.Table, asked: pa.Table, percent: int) -> pa.Table:
    """Links between a block of members and the documents that ask for it."""
    links: list[tuple[int, int]] = []
    if len(members) and len(asked):
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in members.column("shingles")]
        ids, size = members.column("doc_id").to_numpy(), np.array([len(x) for x in sets])
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
        order = np.argsort(values)
        values, owner = values[order], owner[order]
        for doc_id, found in zip(asked.column("doc_id").to_numpy(), asked.column("shingles")):
            found = np.frombuffer(found.as_py(), np.uint64)
            low, high = np.searchsorted(values, found), np.searchsorted(values, found, side="right")
            many = high - low
            hits = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
            both = np.bincount(owner[hits], minlength=len(sets))
            linked = 100 * both >= percent * (size + len(found) - both)
            links += [(min(doc_id, x), max(doc_id, x)) for x in ids[linked] if x != doc_id]
    links = _spanning(links)
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_with_large(named: DataFrame, component: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of documents with the members of large components that they share a group with."""
    there = named.where("large").select("path", F.col("component").alias("other")).distinct()
    asked = named.join(there, "path").where((F.col("component") < F.col("other")) | ~F.col("large") & (F.col("component") != F.col("other")))
    asked = asked.select("doc_id", F.col("other").alias("component")).distinct()
    large = component.join(asked.select("component").distinct(), "component", "left_semi")
    parts = large.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    members = large.join(parts, "component").withColumn("part", part).join(sets, "doc_id")
    asked = asked.join(parts, "component").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).join(sets, "doc_id")
    members, asked = (x.select(*[F.col(c).alias(c) for c in ("component", "part", "doc_id", "shingles")]) for x in (members, asked))
    both = members.groupBy("component", "part").cogroup(asked.groupBy("component", "part"))
    return both.applyInArrow(lambda one, other: _link_blocks(one, other, percent), "a long, b long")


def _links_within(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the members of each group (path, doc_id, n): every block of a group meets itself and all later ones."""
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), parts).cast("int")
    groups = groups.select("path", "doc_id", part.alias("own"), (parts - 1).alias("last"))
    one = groups.select("path", F.col("own").alias("part"), F.explode(F.sequence(F.lit(0), "own")).alias("earlier"), "doc_id")
    other = groups.select("path", F.explode(F.sequence("own", "last")).alias("part"), F.col("own").alias("earlier"), "doc_id")
    where = ["path", "part", "earlier"]
    one, other = (x.join(sets, "doc_id").select(*[F.col(c).alias(c) for c in (*where, "doc_id", "shingles")]) for x in (one, other))
    both = one.groupBy(*where).cogroup(other.groupBy(*where))
    return both.applyInArrow(lambda one, other: _link_blocks(one, other, percent), "a long, b long")


def _full_sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        values, at = shingles(*words(batch.column("text"))[:2], length)
        found = [values[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "shingles": pa.array(found, pa.binary())})


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Jaccard distance of each pair's full sets, and whether it is a link."""
    for batch in batches:
        distance, linked = np.zeros(batch.num_rows), np.zeros(batch.num_rows, bool)
        for i, (one, other) in enumerate(zip(batch.column("set_of_a"), batch.column("set_of_b"))):
            one, other = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(other.as_py(), np.uint64)
            both = len(np.intersect1d(one, other, assume_unique=True))
            either = len(one) + len(other) - both
            distance[i], linked[i] = 1 - both / either, 100 * both >= percent * either
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "distance": distance, "linked": linked})


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_of_a"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_of_b"))
    both = pairs.join(one.hint("merge"), "a").join(other.hint("merge"), "b")
    return both.mapInArrow(lambda b: _compare(b, percent), "a long, b long, distance double, linked boolean")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, trees: int = 12) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns a row for each row of ``docs`` (columns doc_id and text are read, others may
    have any name): ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that
    links reach) and ``kept`` (whether the document is that one). A text with fewer
    than ``shingle_words`` words counts as one shingle. Null texts and texts without
    words have no shingles, link with nothing and are kept. An empty table gives an
    empty result. Ids are meant to be unique; rows that repeat an id and its text
    each get the same result.
    """
    similarity = percent / 100
    texts = docs.select("doc_id", "text")
    described = texts.mapInArrow(
        lambda b: _describe_sets(b, shingle_words),
        "doc_id long, n_shingles long, set_a long, set_b long, tokens binary",
    )
    described = materialize(described, "sets")
    same = ["set_a", "set_b", "n_shingles"]
    classes = described.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("first_id"), F.first("tokens").alias("tokens")
    )
    classes = materialize(classes, "distinct-sets")
    distinct = classes.select(F.col("first_id").alias("doc_id"), "tokens")

    members = materialize(_groups(distinct, similarity, trees), "members")
    large = F.col("n") > SMALL_GROUP
    with_pivot = members.where((F.col("alike") | large) & (F.col("doc_id") != F.col("pivot")))
    with_pivot = with_pivot.select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
    with_pivots = _pairs(members.where(large), _pivots(members.where(large)), F.lit(True))
    different = members.where(~large)
    different = _pairs(different.where("not alike"), different, F.col("y.alike") | (F.col("x.doc_id") < F.col("y.doc_id")))
    pairs = materialize(with_pivot.union(with_pivots).union(different).distinct(), "pairs")
    families = members.where(F.col("alike") & (F.col("doc_id") != F.col("pivot"))).select("path").distinct()
    unlike = materialize(members.where(large).join(families, "path", "left_anti").select("path", "doc_id", "n"), "unlike-groups")
    families = members.where(F.col("alike") | large).join(families, "path", "left_semi").select("path", "doc_id", "sketch", "pivot")
    families = materialize(families, "families")

    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(families.select("doc_id")).distinct()
    sets = texts.join(involved.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = materialize(sets.mapInArrow(lambda b: _full_sets(b, shingle_words), "doc_id long, shingles binary"), "full-sets")
    compared = materialize(_compared(pairs, sets, percent), "compared")
    links = compared.where("linked").select("a", "b")
    component = materialize(connected_components(links, "a", "b"), "components").withColumnRenamed("id", "doc_id")
    named = _named(families, component, compared)
    again = _apart(named, 1 - similarity).distinct().join(compared, ["a", "b"], "left_anti")
    more = _compared(materialize(again, "pairs"), sets, percent).where("linked").select("a", "b")
    more = more.union(_links_with_large(named, component, sets, percent)).union(_links_within(unlike, sets, percent))
    more = materialize(more, "more-links")
    if not more.isEmpty():
        component = connected_components(links.union(more), "a", "b").withColumnRenamed("id", "doc_id")

    component = component.select(F.col("doc_id").alias("first_id"), "component")
    named = classes.drop("tokens").join(component, "first_id", "left")
    named = named.select(*same, F.coalesce("component", "first_id").alias("component_id"))
    found = described.drop("tokens").join(named, same, "left")
    found = found.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
