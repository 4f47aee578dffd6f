"""Archives, url rules and vector searches against round trips and brute force, with odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pkgrisk.llm.archives import digest, read_archives, write_archives
from pkgrisk.llm.nearest import nearest_neighbours
from pkgrisk.llm.url_rules import UrlRule, judge_urls
from pkgrisk.llm.vector_duplicates import LEAF, close_pairs, leaves, vector_duplicates

RULES = [UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/")]


def test_archives_return_what_was_written(spark, scratch):
    pages = [(1, "http://a/ü\r\nX: y", "<p>ä</p>"), (2, None, "<p>ä</p>"), (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n" * 300_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    rows = read_archives(write_archives(frame, f"file://{scratch}/archives")).collect()
    got = {r.page_id: r for r in rows}
    first = {1: None, 2: 1, 3: None, 4: 3, 5: None}
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), digest(payload), first[page_id])
        assert r.payload == (payload if r.record_type == "response" else None)
    assert write_archives(frame.where("false"), f"file://{scratch}/none").count() == 0


def test_urls_get_the_longest_rule_or_a_mined_one(spark):
    urls = ["http://Example.com/en/x", "https://www.example.com/en/", "http://b.com", "http://b.com/?q=/en/", None, "x", "http://spam.org/buy/1", "http://c.org/#/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = [(f"http://spam.org/buy/{i}", True) for i in range(20)] + [(f"http://c.org/{i}", False) for i in range(60)] + [(None, None)]
    labelled = spark.createDataFrame(seen, "url string, blocked boolean")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, RULES, labelled).collect()}
    assert got == {
        0: ("example.com", "/en/x", "example.com/en/", "block"),
        1: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        2: ("b.com", "", None, "allow"),
        3: ("b.com", "/", "com/", "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("spam.org", "/buy/1", None, "block"),
        7: ("c.org", "/", None, "allow"),
    }
    assert judge_urls(pages, RULES, labelled.where("false")).count() == len(urls)


def vectors(spark):
    """Made-up clusters, copies, and vectors without a direction."""
    random = np.random.default_rng(5)
    centre = random.normal(size=(40, 16))
    rows = [[float(x) for x in np.float32(c + random.normal(size=16) * 0.22)] for c in np.repeat(centre, 8, axis=0)]
    odd = [None, [], [0.0] * 16, [None, *rows[0][1:]], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [*rows, rows[3], rows[3], *odd]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>").withColumn("cell", F.lit("x"))
    return frame, np.array(rows[:322]), len(rows)


def test_vector_links_match_all_pairs(spark):
    frame, rows, n = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(rows))
    for _ in range(len(rows)):
        label = np.minimum(label, np.where(linked, label[None, :], n).min(1))
    got = {r.vec_id: tuple(r)[1:] for r in vector_duplicates(frame).collect()}
    assert linked.sum() > 100
    assert got == {i: (linked[i].sum(), label[i], label[i] == i) if i < len(rows) else (0, i, True) for i in range(n)}
    assert vector_duplicates(frame.where("false")).count() == 0


def test_pairs_across_leaves_match_all_pairs():
    """Made-up clusters that are larger than a leaf, and single vectors."""
    random = np.random.default_rng(3)
    rows = np.repeat(random.normal(size=(4, 24)), 700, axis=0) + random.normal(size=(2800, 24)) * 0.2
    rows = np.vstack([rows, random.normal(size=(700, 24))])
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    parts = leaves(rows)
    assert max(map(len, parts)) <= LEAF and sorted(np.concatenate(parts)) == list(range(len(rows)))
    for one, other in ((rows, rows), (rows[::2], rows[1::2])):
        found = np.zeros((len(one), len(other)), int)
        for i, j in close_pairs(one, other, 0.95):
            np.add.at(found, (i, j), 1)
        assert (found == (one @ other.T >= 0.95)).all() and found.sum() > 10_000


def test_nearest_match_brute_force(spark):
    frame, rows, _ = vectors(spark)
    found: dict[int, list] = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    right = 0
    for query in range(0, 322, 20):
        score = rows @ rows[query]
        order = [i for i in np.lexsort([np.arange(len(rows)), -score.round(9)]) if i != query][:5]
        right += len({i for i, _ in found[query]} & set(order))
        assert all(abs(score[i] - s) < 1e-9 for i, s in found[query]) and len(found[query]) == 5
    assert right >= 0.9 * 5 * 17
    assert nearest_neighbours(frame.where("false"), F.lit(True)).count() == 0
    assert nearest_neighbours(frame.where("vec_id < 3"), F.lit(True)).count() == 6


def test_nearest_with_repeated_rows_and_vectors_of_another_length(spark):
    """Made-up vectors: enough of one length to learn parts, eight of another, and every row twice."""
    random = np.random.default_rng(5)
    rows = [(i, random.normal(size=8).tolist()) for i in range(200)] + [(200 + i, random.normal(size=3).tolist()) for i in range(8)]
    frame = spark.createDataFrame(rows * 2, "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id").isin(0, 200), k=5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank) for r in found] == [(q, rank) for q in (0, 200) for rank in range(1, 6)]
    short = np.array([vector for _, vector in rows[200:]])
    score = short @ short[0]
    assert [r.vec_id for r in found[5:]] == [200 + i for i in np.argsort(-score) if i][:5]
    assert len({r.vec_id for r in found[:5]}) == 5
