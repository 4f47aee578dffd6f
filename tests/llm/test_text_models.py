"""Text models against plain computations that walk the contexts of each byte one by one."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from pkgrisk.llm import languages, scoring
from pkgrisk.llm.languages import identify_languages, learn_languages
from pkgrisk.llm.scoring import score_texts

# made-up texts, with one that repeats, an empty one, other scripts and an unknown character
KNOWN = ["abracadabra", "abracadabra", "a cab", "", "Él está aquí", "banana band"]
ASKED = ["abracadabra", "cabana", "Zürich", "", None, "aquí está", "abra" * 50]


def steps(text: str | None, order: int) -> list[tuple[bytes, int]]:
    """Every byte, and a closing zero, with the bytes before it."""
    data = bytes(order) + (text or "").encode() + b"\0"
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def tree_score(training: list[str], text: str | None) -> float:
    """Context-tree weighting by recursion over a table of all decisions."""
    order, seen, below = scoring.ORDER, defaultdict(lambda: [0, 0]), defaultdict(set)
    for known in training:
        for context, byte in steps(known, order):
            for depth in range(order + 1):
                for bit in range(8):
                    node = (context[order - depth :], (byte | 256) >> (8 - bit))
                    seen[node][byte >> (7 - bit) & 1] += 1
                    if depth < order:
                        below[node].add((context[order - depth - 1 :], node[1]))

    def own(node):
        zeros, ones = seen[node]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def whole(node):
        if len(node[0]) == order:
            return own(node)
        a, b = own(node), sum(whole(child) for child in below[node])
        return max(a, b) + math.log1p(math.exp(-abs(a - b))) - math.log(2)

    def one(context, prefix, depth):
        node = (context[order - depth :], prefix)
        zeros, ones = seen[node] if node in seen else (0, 0)
        chance = (ones + 0.5) / (zeros + ones + 1)
        if depth == order or (context[order - depth - 1 :], prefix) not in seen:
            longer = chance
        else:
            longer = one(context, prefix, depth + 1)
        share = 1 if depth == order else math.exp(own(node) - math.log(2) - whole(node)) if node in seen else 1
        return share * chance + (1 - share) * longer

    total = 0.0
    for context, byte in steps(text, order):
        for bit in range(8):
            chance = one(context, (byte | 256) >> (8 - bit), 0)
            total += math.log10(chance if byte >> (7 - bit) & 1 else 1 - chance)
    return total


def matching_bits(training: list[str], text: str) -> float:
    """Prediction by partial matching with the whole distribution of every context."""
    order, seen = languages.ORDER, defaultdict(Counter)
    for known in training:
        for context, byte in steps(known, order):
            for depth in range(order + 1):
                seen[context[order - depth :]][byte] += 1
    total = 0.0
    for context, byte in steps(text, order):
        share = [1 / 256] * 256
        for depth in range(order + 1):
            count = seen.get(context[order - depth :])
            if count:
                escape = len(count) / (count.total() + len(count))
                rest = sum(share[b] for b in range(256) if b not in count)
                share = [(1 - escape) * count[b] / count.total() if b in count else escape * share[b] / rest for b in range(256)]
        total -= math.log2(share[byte])
    return total


@pytest.mark.parametrize("held", [0, 40, 4_000_000])
def test_scores_equal_a_walk_through_the_tree(spark, monkeypatch, held):
    """Whether tasks hold no value, some or all must not matter."""
    monkeypatch.setattr(scoring, "HELD_VALUES", max(held, 1))
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", max(held, 1))
    docs = spark.createDataFrame(list(enumerate(ASKED)), "doc_id long, text string")
    training = spark.createDataFrame([(text,) for text in KNOWN], "text string")
    found = {r.doc_id: r.score for r in score_texts(docs, training).collect()}
    assert found == {i: pytest.approx(tree_score(KNOWN, text), rel=1e-5) for i, text in enumerate(ASKED)}


@pytest.mark.parametrize("held", [2, 60, 4_000_000])
def test_language_codes_equal_whole_distributions(spark, monkeypatch, held):
    monkeypatch.setattr(languages, "HELD_VALUES", held)
    texts = {"aa": KNOWN[:3], "bb": KNOWN[4:]}
    rows = [(text, lang) for lang, known in texts.items() for text in known]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = [text for text in ASKED if text]
    docs = spark.createDataFrame(list(enumerate(asked)) * 2, "doc_id long, text string")
    found = identify_languages(docs, model).collect()
    assert len(found) == 2 * len(asked)
    for row in found:
        bits = {lang: matching_bits(known, asked[row.doc_id]) for lang, known in texts.items()}
        best = min(bits, key=bits.get)
        assert row.lang_pred == best
        assert row.bits_per_byte == pytest.approx(bits[best] / len(steps(asked[row.doc_id], 1)), rel=1e-5)
        assert row.score == pytest.approx(1 / sum(2 ** (bits[best] - b) for b in bits.values()), rel=1e-3)


def test_a_rare_language_keeps_its_contexts(spark):
    """One short text among very many of another language, told apart by its longest contexts."""
    rows = [(f"abc bca cab {i}", "aa") for i in range(3000)] + [("acb bac cba", "bb")]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.counts.where("part = 1").count() == len(set(steps("acb bac cba", languages.ORDER)))
    docs = spark.createDataFrame([(1, "acb bac"), (2, "abc bca cab 7")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()} == {1: "bb", 2: "aa"}


def test_contexts_grow_with_the_text(spark):
    """No number of contexts is the most that a model takes in."""
    texts = [f"{i * 7919 % 100003:x} {i}" for i in range(20000)]
    model = learn_languages(spark.createDataFrame([(text, "aa") for text in texts], "text string, lang string"))
    wanted = {step for text in texts for step in steps(text, languages.ORDER)}
    assert model.counts.count() == len(wanted)
