"""Removed lines against a comparison of all pairs of lines."""

from __future__ import annotations

import random

import numpy as np

from panelforge.llm import line_dedup as d
from tests.llm.conftest import invented_text


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j + 1] + 1, new[-1] + 1, row[j] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance():
    r = random.Random(1)
    for _ in range(300):
        a, b = ("".join(r.choice("abé") for _ in range(r.randrange(90))) for _ in range(2))
        b = b if r.random() < 0.5 else a[:20] + b[:3] + a[25:]
        assert d.edit_distance(a, b) == distance(a, b)


def test_simhash_takes_the_majority_of_each_bit():
    r = np.random.default_rng(1)
    words = r.integers(0, 2**63, 3000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    first = np.array([0, 1, 3, 900, 1155, 3000])
    for code, a, b in zip(d.simhash(words, first), first, first[1:]):
        assert int(code) == sum(1 << k for k in range(64) if 2 * sum(int(w) >> k & 1 for w in words[a:b]) > b - a)


def expected(texts):
    lines = []
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            plain = d.normal(line)
            if len(plain.split()) >= d.MIN_WORDS:
                lines.append((i, n, plain))
    group = list(range(len(lines)))
    for i, (_, _, a) in enumerate(lines):
        for j, (_, _, b) in enumerate(lines[:i]):
            if group[i] != group[j] and abs(len(a) - len(b)) <= 0.2 * max(len(a), len(b)) and 1 - distance(a, b) / max(len(a), len(b)) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {lines[i][:2] for i in range(len(lines)) if group[i] != i}


def test_removed_lines_equal_a_comparison_of_all_pairs(documents, monkeypatch):
    base = [invented_text(i, 1, 45) for i in range(4)]
    r = random.Random(7)
    texts = [None, "", "\n", "Yes.\nYes.", "\n".join(base), "Page 12 of the big report\nPage 7, of the BIG report!"]
    for i in range(40):
        words = base[i % 4].split(" ")
        words[r.randrange(len(words))] = r.choice(["new", "other", "é", words[0]])
        texts.append("short one\n" + " ".join(words) + "\n" + invented_text(i + 50, 1))
    want = expected(texts)
    for block in (2_000, 5):
        monkeypatch.setattr(d, "BATCH_LINES", block)
        assert {tuple(r) for r in d.repeated_lines(documents(texts)).collect()} == want
    assert len(want) > 20


def test_changed_words_in_short_and_long_lines(documents):
    r, texts = random.Random(3), []
    for i in range(60):
        words = ["".join(r.choice("abcdefghiklmnoprstu") for _ in range(r.randrange(2, 9))) for _ in range(10 + i % 25)]
        other = list(words)
        for _ in range(len(words) // 10):
            other[r.randrange(len(words))] = "changed"
        texts += [" ".join(words), " ".join(other)]
    want = expected(texts)
    assert len(want) > 50 and {tuple(r) for r in d.repeated_lines(documents(texts)).collect()} == want


def test_documents_keep_their_columns(documents):
    text = invented_text(3, 2)
    docs = documents([text, text, text + "\nYes.", None, text], [1, 1, 2, 3, None])
    rows = d.remove_repeated_lines(docs).select("row.*", "removed").collect()
    assert {(str(r["doc_id"]), r["text"]) for r in rows} == {("1", text), ("2", "Yes."), ("3", None), ("None", text)} and len(rows) == 5
    assert [text[s["start"]:s["start"] + s["length"]] for r in rows if r["doc_id"] == 2 for s in r["removed"]] == text.split("\n")
    assert d.remove_repeated_lines(docs.limit(0)).count() == 0


def test_quick_tests_of_long_lines_lose_no_similar_pair():
    r = random.Random(5)
    word = lambda: "".join(r.choice("etaoinshr") for _ in range(r.randrange(2, 9)))
    for changed in [*range(0, 60, 3)] * 3:
        a = [word() for _ in range(60)]
        b = a[:60 - changed] + [word() for _ in range(changed)]
        x, y = " ".join(a), " ".join(b)
        alike = d.edit_distance(x, y) <= 0.2 * max(len(x), len(y)) + 1e-9
        assert d.similar(d.as_compared(x), d.as_compared(y)) == alike


def test_aligned_changes_are_at_least_the_edit_distances():
    r = random.Random(11)
    for _ in range(500):
        a = [r.choice(["a", "the", "é", "house", "of ", "garden"]) for _ in range(r.randrange(1, 30))]
        b = list(a)
        for _ in range(r.randrange(6)):
            at = r.randrange(len(b))
            b[at:at + r.randrange(2)] = [r.choice(["new", "the", "a"]) for _ in range(r.randrange(1, 4))]
        letters, words = d.aligned_changes(a, b, 1_000)
        assert letters >= distance(" ".join(a), " ".join(b)) and words >= distance(a, b)


def test_lines_with_few_changed_words_need_no_comparison_by_letters(monkeypatch):
    words = invented_text(1, 1, 60).split(" ")
    other = ["more", "words", *words[:20], "changed", *words[21:40], *words[41:]]
    monkeypatch.setattr(d, "edit_distance", None)
    assert d.similar(d.as_compared(" ".join(words)), d.as_compared(" ".join(other)))
