"""Groups against a comparison of all pairs, and the signature against true similarity."""

from __future__ import annotations

import random
import re

import numpy as np

from panelforge.llm import near_dedup
from tests.llm.conftest import invented_text


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            a, b = sets[i], sets[j]
            if a and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def changed(text, n, seed):
    r, words = random.Random(seed), text.split(" ")
    for _ in range(n):
        words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
    return " ".join(words)


def copies():
    long, short = invented_text(1, 10, 20), invented_text(2, 2, 6)
    out = [None, "", " \n", "one", "One", "a b c", "a b  C", short, short + " end", short.upper()]
    out += [changed(long, i % 9, i) for i in range(60)] + [invented_text(i) for i in range(5, 15)]
    for i in range(12):  # a chain in which each text is near the next only
        out.append(changed(out[-1] if i else invented_text(99, 10, 20), 2, i + 100))
    return out


def test_groups_equal_a_comparison_of_all_pairs(documents, monkeypatch):
    texts = copies()
    for block in (1_000, 17):
        monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", block)
        rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(documents(texts)).collect()}
        assert [rows[i] for i in range(len(texts))] == expected(texts)


def test_lower_thresholds_group_more(documents):
    text = " ".join(f"w{i}" for i in range(104))
    texts = [text, text.replace("w40 ", "x ").replace("w60 ", "y ")]  # 90 of 110 runs are shared
    groups = lambda *percent: [r["component_id"] for r in near_dedup.near_duplicates(documents(texts), *percent).orderBy("doc_id").collect()]
    assert groups() == [0, 1] and groups(80) == [0, 0]
    for percent in (80, 85):
        rows = near_dedup.band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** (near_dedup.SLOTS // rows) <= 1e-5


def test_repeated_rows_missing_ids_and_no_rows(documents):
    text = invented_text(1)
    docs = documents([text, text, text, text, None], [3, 3, 5, None, None])
    kept = near_dedup.keep_one(docs)
    assert kept.columns == docs.columns and sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "3", "None", "None"]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    r = np.random.default_rng(1)
    pool = r.integers(0, 2**63, 40_000, dtype=np.uint64)
    off = []
    for i in range(200):
        own = pool[i * 190:i * 190 + 190]
        a, b = superminhash = near_dedup.superminhash([np.sort(own[:160]), np.sort(own[30:])])
        assert (superminhash != near_dedup._EMPTY).all()
        off.append((a == b).mean() - 130 / 190)
    assert abs(np.mean(off)) < 0.01 and np.std(off) < (130 / 190 * 60 / 190 / 256) ** 0.5
