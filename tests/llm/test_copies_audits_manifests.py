"""Exact duplicates, filter audits and manifests against plain computations, with odd rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pkgrisk.llm import exact_duplicates as copies
from pkgrisk.llm import manifest
from pkgrisk.llm import queries
from pkgrisk.llm import quotient_filter as qf
from pkgrisk.llm.filter_audit import audit_filters, document_failures

DOCUMENTS = "doc_id long, text string, source string, lang string, n_chars long"
# the extra columns have names that operators use inside
EXTRA = "digest string, row long, part string, tree string, position long, size long, path string"

# made-up texts: copies that differ in white space, case and accents, symbols, long and empty ones
TEXTS = [
    None, "", " \t\n", "a b", "ab", "a\nb\n", "A b", "a b", "été", "été", "a b", "x|y",
    "one two " * 40, "one two " * 40, " ".join(f"w{i}" for i in range(70)), "LOUD " * 3, "word\n" * 50_000,
]


def documents(spark, copies_of_ab=0):
    texts = TEXTS + ["a  b"] * copies_of_ab
    sources = ["a", "b", None, "é", "B"]
    rows = [(i, t, sources[i % 5], "en" if i % 3 else None, i if i % 4 else None, "x", 1, "x", "x", 1, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"{DOCUMENTS}, {EXTRA}")


def test_quotient_filters_keep_all_counts():
    random = np.random.default_rng(1)
    for bits in (4, 17, 33, 63):
        parts = [random.integers(0, 1 << bits, size, dtype=np.uint64) >> np.uint64(shift) for size, shift in ((0, 0), (1, 0), (900, 0), (900, bits // 2))]
        built = [qf.build(*qf.add_equal(part, np.ones(len(part), np.uint64)), bits) for part in parts]
        values, counts = qf.items(qf.merge([*built, built[2]], bits), bits)
        wanted = Counter(np.concatenate([*parts, parts[2]]).tolist())
        assert dict(zip(values.tolist(), counts.tolist())) == wanted
        assert values.tolist() == sorted(wanted)


@pytest.mark.parametrize("count", [1, 2, 257, 65_537, 2**40 + 3])
def test_quotient_filters_hold_large_counts(count):
    one = qf.build(np.array([5, 9], np.uint64), np.array([count, 1], np.uint64), 10)
    assert qf.items(qf.merge([one, one], 10), 10)[1].tolist() == [2 * count, 2]


def test_exact_duplicates_match_grouping_by_text(spark):
    docs = documents(spark, copies_of_ab=300).repartition(5)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    wanted = {
        (i, min(rows)[1], len(rows), i == min(rows)[1], sha256(text.encode()).hexdigest())
        for text, rows in groups.items()
        for _, i in rows
    }
    assert {tuple(r) for r in copies.exact_duplicates(docs).collect()} == wanted


def test_equal_fingerprints_of_unlike_texts_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(copies, "SPARE_BITS", -6)
    found = copies.exact_duplicates(spark.range(2000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")))
    assert found.where("group_size = 1 and kept and keep_id = doc_id").count() == 2000


def test_one_of_several_rows_with_one_id_stays(spark):
    rows = [(1, "x"), (1, "x"), (None, "x"), (None, "y"), (2, None)]
    found = copies.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.group_size) for r in found if r.kept) == [(0, 1), (1, 3), (2, 1)]


def audit_plainly(rows, filters):
    """Apply the filters in every order; rows are (part, failed filters, good, toxic)."""
    out, by_part = {}, defaultdict(list)
    for part, *row in rows:
        by_part[part or ""].append(row)
    for part, all_rows in by_part.items():
        steps, shapley = {}, Counter()
        for order in permutations(filters):
            left = all_rows
            for step, one in enumerate(order, 1):
                gone, left = [r for r in left if one in r[0]], [r for r in left if one not in r[0]]
                shapley[one] += len(gone)
                fails, alone = sum(one in r[0] for r in all_rows), sum(r[0] == {one} for r in all_rows)
                lost = sum(r[1] for r in gone), sum(r[2] for r in gone)
                steps["".join(order), step] = (one, len(left), len(gone), fails - len(gone), alone, *lost)
        out |= {(part, *key): (*row, shapley[one]) for key, (one, *row) in steps.items()}
    return out


def test_filter_audit_matches_applying_every_order(spark):
    docs = documents(spark)
    labels = [(3, 1, 0), (4, 1, 1), (10, 0, 1), (12, 1, None), (13, None, 1), (13, 1, 0), (99, 1, 1)]
    failures = document_failures(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    good, toxic, rows, seen = {3, 4, 12, 13}, {4, 10, 13}, [], set()
    for i, r in enumerate(docs.orderBy("doc_id").collect()):
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "short": len(words) < 50,
            "repetitive": 100 * len(set(words)) < 65 * len(words),
            "shouted": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "symbols": bool(re.search(r"[#$%&*|]", text)),
            "copied": text in seen,
        }
        seen.add(text)
        rows.append((r.source, {name for name, failed in fails.items() if failed}, i in good, i in toxic))
    names = list(fails)
    found = audit_filters(failures, names, lost=["good", "toxic"]).collect()
    assert {(r.part, "".join(r.filter_order), r.step): tuple(r)[3:] for r in found} == audit_plainly(rows, names)
    assert len(found) == 5 * 600


def test_filter_audit_of_few_filters_and_no_rows(spark):
    rows = spark.createDataFrame([("p", True), ("p", None), (None, False)], "part string, f boolean")
    found = sorted(tuple(r) for r in audit_filters(rows, ["f"]).collect())
    assert found == [("", ["f"], 1, 1, 0, 0, 0, 0), ("p", ["f"], 1, 1, 1, 0, 1, 1)]
    assert audit_filters(rows.limit(0), ["f"]).count() == 0


def hashed(text):
    return sha256(text.encode()).hexdigest()


def tree_plainly(nodes):
    """The root, and for each leaf its siblings from the bottom to the root."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(beside, at):
            start = i - i % 3
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 3])))
        nodes, at = [hashed("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], beside


# one leaf; full and broken runs; one more than a written step; several steps
@pytest.mark.parametrize("sizes", [[1], [1, 1], [3, 2], [81, 82, 4, 1], [7000, 30]])
def test_proofs_match_a_plain_tree(spark, sizes):
    names = [None, "", "B", "é"]
    rows = [(i, names[c], hashed(f"{c}-{i}")) for c, size in enumerate(sizes) for i in range(size)]
    trees = [tree_plainly([r[2] for r in rows if r[1] == name]) for name in names[: len(sizes)]]
    root, upper = tree_plainly([subroot for subroot, _ in trees])
    wanted = {(i, names[c]): (trees[c][1][i] + upper[c], trees[c][0], root) for c, size in enumerate(sizes) for i in range(size)}
    records = spark.createDataFrame(rows, "record long, collection string, digest string").repartition(4)
    found = manifest.merkle_proofs(records, ["record"]).withColumn("folded", manifest.fold_path(F.col("digest"), F.col("path")))
    found = found.collect()
    assert {(r.record, r.collection): ([tuple(x) for x in r.path], r.subroot, r.root) for r in found} == wanted
    assert all(r.folded == root for r in found)


def test_queries_read_all_documents_of_a_table(spark, scratch):
    root = f"{scratch}/audited"
    documents(spark).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(3, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    proofs = {r.doc_id: r for r in queries.document_proofs(spark, root).collect()}
    for i, text in enumerate(TEXTS):
        cut = text is not None and "\n" in text and zlib.crc32(str(i).encode()) % 2 == 0
        assert proofs[i].verified == (not cut) and (proofs[i].folded_root == proofs[i].root) == (not cut)
    fields = ["3", "é", "-", "3", "a b"]
    assert proofs[3].leaf == hashed("".join("-" if x == "-" else f"{len(x.encode())}:{x}" for x in fields))
    audits = queries.filter_orders(spark, root).collect()
    assert len({r.filter_order for r in audits}) == 120 and len({r.part for r in audits}) == 5
    assert queries.document_copies(spark, root).count() == len(TEXTS)


def test_empty_tables(spark):
    docs = documents(spark).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert copies.exact_duplicates(docs).count() == 0
    assert document_failures(docs, labels).count() == 0
    assert manifest.merkle_proofs(docs.select("doc_id", F.col("source").alias("collection"), "digest"), ["doc_id"]).count() == 0
