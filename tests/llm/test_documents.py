"""Operators on documents against brute force, exact round trips and held-out accuracy, with odd rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from pkgrisk.llm import packing
from pkgrisk.llm.languages import identify_languages, learn_languages
from pkgrisk.llm.mixing import mix_sources
from pkgrisk.llm.near_duplicates import near_duplicates
from pkgrisk.llm.packing import best_fit, pack_documents
from pkgrisk.llm.queries import token_ranks
from pkgrisk.llm.repeated_passages import remove_repeats, repeated_passages
from pkgrisk.llm.scoring import score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# the extra columns have names that operators use inside
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id long, path string, row int"


def prose(seed: int, count: int, vocabulary: int = 3000) -> list[str]:
    """Made-up words."""
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(count)]


def frame(spark, texts, lang="en", source="a"):
    rows = [(i, t, lang, source, 0, 7, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies around the threshold, shared passages, and odd ones."""
    out = [None, "", " \t\n", "one", "ONE", "one two", "?", "one", None]
    for seed in range(12):
        words = prose(seed, 120)
        out += [" ".join(words), "  ".join(words).upper()]
        for changed in (2, 5, 8, 12, 16):
            near = list(words)
            for i in random.Random(seed).sample(range(120), changed):
                near[i] = f"new{seed}-{changed}-{i}"
            out.append(" ".join(near))
        out.append(" ".join(prose(100 + seed, 30) + words[20:75] + prose(200 + seed, 30)))
    return [*out, " ".join(prose(999, 60_000))]


def shingles(text, n):
    words = [w.lower() for w in WORD.findall(text or "")]
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = [shingles(t, 2) for t in texts]
    label = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    got = {r.doc_id: r for r in near_duplicates(frame(spark, texts), shingle_words=2).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [
        (len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, label))
    ]


def test_near_copies_meet_in_large_groups_of_unlike_documents(spark):
    # made-up texts: all hold the same 60 frequent words and most of them more words of their own; the last two are near copies
    # that share no small group in any of the four trees
    pick = random.Random(15)
    word = lambda: f"w{pick.randrange(10**9)}"
    frequent = [word() for _ in range(60)]
    texts = [" ".join(frequent + [word() for _ in range(66)]) for _ in range(1500)]
    texts += [" ".join([*frequent[:-1], word()]), " ".join(frequent)]
    found = near_duplicates(frame(spark, texts), shingle_words=2, trees=4).where("not kept")
    assert [(r.doc_id, r.component_id) for r in found.collect()] == [(1501, 1500)]


def covered(texts, least):
    """For every text, the words in passages that another text holds, too, and those that an earlier one holds."""
    words = [[w.lower() for w in WORD.findall(t or "")] for t in texts]
    holders: dict[tuple, set] = {}
    for i, w in enumerate(words):
        for s in range(len(w) - least + 1):
            holders.setdefault(tuple(w[s : s + least]), set()).add(i)
    shared, later = ([set() for _ in texts] for _ in range(2))
    for i, w in enumerate(words):
        for s in range(len(w) - least + 1):
            found = holders[tuple(w[s : s + least])]
            if len(found) > 1:
                shared[i] |= set(range(s, s + least))
                if min(found) < i:
                    later[i] |= set(range(s, s + least))
    return shared, later


def test_repeated_passages_match_all_windows(spark, texts):
    docs = frame(spark, texts)
    spans = repeated_passages(docs, least_words=50)
    shared, later = ([set() for _ in texts] for _ in range(2))
    for r in spans.collect():
        shared[r.doc_id] |= set(range(r.start, r.start + r.length))
        if not r.is_first:
            later[r.doc_id] |= set(range(r.start, r.start + r.length))
    assert (shared, later) == covered(texts, 50)
    left = {r.doc_id: WORD.findall(r.text or "") for r in remove_repeats(docs, spans).collect()}
    for i, text in enumerate(texts):
        words = [w for k, w in enumerate(WORD.findall(text or "")) if k not in later[i]]
        assert left.get(i, []) == words


def test_mix_meets_targets(spark):
    docs = [(i, " ".join(["w"] * (i % 90)), None, s, 0, 7, "x", 1) for i, s in enumerate(["a", "b", "c", None, "e"] * 200)]
    docs += [(5000, None, None, "f", 0, 7, "x", 1)]
    docs = spark.createDataFrame(docs, SCHEMA)
    rows, again = (mix_sources(docs, weights=(5, 2, 1), total=1.5, max_epochs=2).collect() for _ in range(2))
    assert set(rows) == set(again)
    targets = {r.source: r.target for r in rows}
    size = {r.source: r.source_size for r in rows}
    assert abs(sum(targets.values()) - 1.5 * sum(size.values())) < 1e-6
    assert all(r.taken <= 2 * r.size for r in rows)
    for source, target in targets.items():
        assert target <= 2 * size[source] and abs(sum(r.taken for r in rows if r.source == source) - target) <= 45


def test_best_fit_takes_the_tightest_sequence():
    lengths = sorted((random.Random(1).randrange(1, 101) for _ in range(600)), reverse=True)
    room: list[int] = []
    want = []
    for n in lengths:
        fits = [r for r in room if r >= n]
        at = room.index(min(fits)) if fits else len(room)
        if not fits:
            room.append(100)
        want.append(100 - room[at])
        room[at] -= n
    sequences, offsets = best_fit(lengths, 100)
    assert offsets == want and max(sequences) + 1 == len(room)


def test_pieces_hold_the_tokenizers_ids_without_gaps(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = [*texts[:12], texts[-1], "Ünï 😀   x\n\n\n  y", "it's 12345", "a <|endoftext|> b<|endoftext|>"]
    odd += [" " * 2_000_000, "x\n" + "\n" * 900_000 + "  y"]
    rows = pack_documents(frame(spark, odd), token_ranks()).collect()
    for i, text in enumerate(odd):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 2048 for r in pieces[1:])
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_packing_fills_sequences_whatever_the_group_size(spark, monkeypatch):
    docs = frame(spark, [" ".join(prose(seed, 40 + 60 * (seed % 9))) for seed in range(400)]).coalesce(1)
    total = None
    for group in (20_000, 100):
        monkeypatch.setattr(packing, "GROUP_PIECES", group)
        rows = pack_documents(docs.union(docs), token_ranks()).collect()
        total = total or sum(r.length for r in rows)
        assert len(rows) == len({(r.sequence_id, r.offset) for r in rows}) and sum(r.length for r in rows) == total
        assert len({r.sequence_id for r in rows}) <= 1.03 * total / 2048 + 2 * 800 / group + 2


def test_languages_of_held_out_texts(spark):
    # made-up languages: each has words of its own letters
    pick = random.Random(3)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "éèàçabij"}
    rows = [(lang, " ".join("".join(pick.choices(x, k=5)) for _ in range(30))) for _ in range(60) for lang, x in letters.items()]
    model = learn_languages(spark.createDataFrame(rows[:120] + [(None, "zz"), ("aa", None)], "lang string, text string"))
    found = {r.doc_id: r for r in identify_languages(frame(spark, [t for _, t in rows[120:]] + [None, "", "12 !"]), model).collect()}
    right = sum(found[i].lang_pred == lang for i, (lang, _) in enumerate(rows[120:]))
    assert right >= 57 and all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (60, 61, 62)] == ["und"] * 3


def test_scores_match_counts_and_bytes_sum_to_one(spark, texts):
    known, asked = frame(spark, texts[:40]), frame(spark, texts[30:60])
    words = [[w.lower() for w in WORD.findall(t or "")] + [""] for t in texts]
    count: dict[str, int] = {}
    for w in (w for text in words[:40] for w in text):
        count[w] = count.get(w, 0) + 1
    total = sum(count.values())
    for r in score_texts(asked, known).collect():
        want = sum(np.log10((count.get(w, 0) + 1) / (total + len(count) + 1)) for w in words[30 + r.doc_id])
        assert r.base_score == pytest.approx(want) and r.train_tokens == total
        assert r.n_known == sum(w in count for w in words[30 + r.doc_id]) and r.score < 0
    single = score_texts(frame(spark, ["a" + chr(i) for i in range(1, 128)]), frame(spark, ["ab ac"])).collect()
    assert sum(10**r.score for r in single) < 1


def test_empty_tables(spark):
    none = frame(spark, ["x"]).where("false")
    assert near_duplicates(none).count() == repeated_passages(none).count() == mix_sources(none, weights=[1]).count() == 0
    assert pack_documents(none, token_ranks()).count() == score_texts(none, none).count() == 0
    assert identify_languages(none, learn_languages(none)).count() == 0
