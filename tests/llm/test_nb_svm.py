"""Held-out accuracy, and the dual descent against the hinge loss of other weights."""

from __future__ import annotations

import numpy as np

from panelforge.llm import nb_svm
from tests.llm.conftest import invented_text


def test_held_out_accuracy(spark, documents):
    noise = lambda i: " ".join(w + "###" for w in invented_text(i).split())
    texts = [invented_text(i) if i % 4 else noise(i) for i in range(240)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, quality int")
    docs = documents(texts)
    rows = {r["doc_id"]: r["score"] for r in nb_svm.score(docs, nb_svm.fit(docs, labels)).collect()}
    assert len(rows) == 242 and all(0 <= s <= 1 for s in rows.values()) and rows[240] == rows[241]
    assert np.mean([(rows[i] >= 0.5) == (i % 4 > 0) for i in range(120, 240)]) > 0.97
    assert {r["score"] for r in nb_svm.score(docs, nb_svm.fit(docs, labels.limit(0))).collect()} == {0.5}


def test_descent_minimises_the_hinge_loss():
    r = np.random.default_rng(3)
    rows = [np.unique(r.integers(0, 30, 8)) for _ in range(60)]
    good, scale = np.array([(3 in x) or r.random() < 0.3 for x in rows]), r.normal(size=30)

    def loss(weights):
        weigh = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
        slack = np.maximum(0, 1 - np.where(good, 1, -1) * np.array([nb_svm.margin(x, scale, weights) for x in rows]))
        return weights @ weights / 2 + nb_svm.PENALTY * weigh @ slack

    best = nb_svm.descend(rows, good, scale)
    assert all(loss(best) <= loss(best + r.normal(size=31) * size) + 0.05 for size in (0.02, 0.1, 0.5) for _ in range(50))
