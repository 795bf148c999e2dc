"""Rows that the operators' tests share: small tables with missing, empty and repeated entries."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone light house green walk paper quiet seven der die le la".split()


def invented_text(seed: int, lines: int = 4, words: int = 12) -> str:
    """Made-up prose for the tests."""
    r = random.Random(seed)
    return "\n".join(" ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(words)) for _ in range(lines))


@pytest.fixture()
def documents(spark):
    """A function from a list of texts to a table of documents with a clashing extra column."""

    def make(texts, ids=None):
        rows = [(i, t, "x") for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, items string").repartition(3)

    return make
