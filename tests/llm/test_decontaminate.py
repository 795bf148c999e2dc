"""Verbatim matches against a scan of every window in Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from panelforge.llm import decontaminate


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def expected(text, items, size=10):
    own, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        k = min(size, len(w))
        for j in range(len(w) - k + 1 if k else 0):
            for i in range(len(own) - k + 1):
                if own[i:i + k] == w[j:j + k]:
                    hit |= set(range(i, i + k))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block", [2 << 20, 60])
def test_matches_equal_a_plain_scan(spark, documents, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
    r = random.Random(5)
    some = lambda n: " ".join(r.choice("aa b c dd É1 f".split()) for _ in range(n))
    items = [(1, some(14)), (2, some(30)), (3, "b C, dd"), (4, ""), (5, None), (12, some(10)), (12, some(10)), (7, "a a a a a a a a a a a a")]
    texts = [None, "", "b c", "x B--c dd y", some(300), items[1][1] + "!" + items[0][1], "z " * 5 + items[0][1].upper(), "a " * 50,
             " ".join(words(items[1][1])[:9]), "b", "c dd"]
    found = decontaminate.find_items(documents(texts), spark.createDataFrame(items, "item_id long, text string"))
    rows = {x["row"]["doc_id"]: x for x in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        x = rows[i]
        assert (x["n_words"], sum(s["end"] - s["start"] for s in x["spans"]), x["items"]) == expected(text, items), text


def test_clean_documents_keep_their_rows(spark, documents):
    leak = "one two three four five six seven eight nine ten eleven"
    docs = documents(["clean text", "see: " + leak, None, "clean text"], [1, 2, None, 1])
    items = spark.createDataFrame([(1, leak)], "item_id long, text string")
    kept = decontaminate.clean_documents(docs, items)
    assert kept.columns == docs.columns and sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "1", "None"]
    assert decontaminate.clean_documents(docs, items.limit(0)).count() == 4


def test_suffix_array_orders_suffixes():
    tokens = np.array([3, 1, 2, 1, 2, 1, 0, 3, 1])
    order = decontaminate.suffix_array(tokens, 16)
    assert [tuple(tokens[i:]) for i in order] == sorted(tuple(tokens[i:]) for i in range(len(tokens)))
