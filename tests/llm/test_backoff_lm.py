"""Scores against counts kept in dictionaries."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from panelforge.llm import backoff_lm
from tests.llm.conftest import invented_text


@pytest.mark.parametrize("number_bits", [0, 3, backoff_lm.NUMBER_BITS])
def test_scores_equal_a_plain_count(documents, number_bits):
    texts = [None, "", "a", "A b, a b c", "b a b x", "a b a b a b", invented_text(1), invented_text(1)]
    said = [backoff_words(t) for t in texts]
    pairs = Counter(p for w in said for p in zip([None, *w], w))
    before, words = Counter(), Counter(x for w in said for x in w)
    for (a, _), n in pairs.items():
        before[a] += n
    total = sum(words.values())
    rows = {r["doc_id"]: r for r in backoff_lm.score(documents(texts), number_bits).collect()}
    for i, w in enumerate(said):
        want = [math.log(pairs[p] / before[p[0]]) if pairs[p] > 1 else math.log(0.4 * words[p[1]] / total) for p in zip([None, *w], w)]
        assert rows[i]["n_words"] == len(w)
        assert rows[i]["log_score"] == (pytest.approx(sum(want) / len(w)) if w else None)
    assert backoff_lm.score(documents(["a"]).limit(0)).count() == 0


def backoff_words(text):
    return "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
