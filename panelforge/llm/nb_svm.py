"""A quality classifier: naive Bayes features in a support vector machine.

A text is the set of its runs of four bytes.  Each run is scaled by the log of
how much more often it occurs in good than in bad texts, and a linear
hinge-loss model is fitted to the scaled indicators by dual coordinate
descent.  The margin becomes a probability by a logistic fit on texts that the
model hasn't seen.

The model is fitted on the driver to at most ``MAX_TEXTS`` labelled documents,
drawn by hash; every document is scored on the executors over its whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.words import joined, slices

MAX_TEXTS = 8_000
GRAM = 4
BUCKET_BITS = 18
PENALTY = 1.0
PASSES = 12


class Model(NamedTuple):
    weights: np.ndarray
    """Of each bucket of runs, the naive Bayes scale included; the last is the constant."""
    slope: float
    shift: float


def gram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct hashed runs of ``GRAM`` bytes of each text."""
    data, starts = joined(texts)
    value = np.zeros(max(0, len(data) - GRAM + 1), np.uint32)
    for i in range(GRAM):
        value = (value << np.uint32(8)) | data[i:i + len(value)]
    bucket = (value * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    seen = np.zeros(1 << BUCKET_BITS, bool)
    for a, b in zip(starts, starts[1:]):
        own = bucket[a:max(a, b - GRAM)]
        if len(own) > 1 << 14:
            seen[own] = True
            own = np.flatnonzero(seen)
            seen[own] = False
            yield own.astype(np.int32)
        else:
            yield np.unique(own).astype(np.int32)


def _collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column("good"), pa.array([g.tobytes() for g in gram_sets(batch.column("text"))], pa.binary())], names=["good", "grams"])


def descend(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Weights of the hinge-loss model, found one text at a time in the dual.

    Texts are scaled to length one.  The rarer class weighs more, so that both
    weigh the same in all.
    """
    weights, bias = np.zeros(len(scale)), 0.0
    sign = np.where(good, 1.0, -1.0)
    most = PENALTY * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    unit = [scale[r] / max(np.sqrt((scale[r] ** 2).sum()), 1e-9) for r in rows]
    alpha, order = np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            x = unit[i]
            slack = sign[i] * (weights[rows[i]] @ x + bias) - 1
            new = min(max(alpha[i] - slack / (x @ x + 1), 0.0), most[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[rows[i]] += step * x
                bias += step
                alpha[i] = new
    return np.append(weights, bias)


def margin(row: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> float:
    x = scale[row]
    return float(weights[row] @ x / max(np.sqrt(x @ x), 1e-9) + weights[-1])


def logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities, by Newton steps with a small penalty."""
    x, at = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        at = at - np.linalg.solve(curve, x.T @ (p - good) + 0.1 * (at - [1.0, 0.0]))
    return float(at[0]), float(at[1])


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Model]:
    """Fit to documents (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Returns the naive Bayes scale and the model.  Without labels, or with one
    class only, all weights are 0.  Documents without an id have no label.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(F.col("doc_id").alias("_id"), (F.col("quality") == 1).alias("good"))
              .orderBy(F.xxhash64("_id"), "good").limit(MAX_TEXTS))
    found = docs.join(chosen, F.col("doc_id") == F.col("_id")).select("good", "text").mapInArrow(_collect, "good boolean, grams binary").toArrow()
    found = found.take(np.argsort([zlib.crc32(g) for g in found.column("grams").to_pylist()]))  # the same order in every run
    rows = [np.frombuffer(g, np.int32) for g in found.column("grams").to_pylist()]
    good = np.array(found.column("good").to_pylist(), bool)
    if len(set(good.tolist())) < 2:
        return np.zeros(1 << BUCKET_BITS), Model(np.zeros((1 << BUCKET_BITS) + 1), 1.0, 0.0)
    counts = [1 + np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side]), minlength=1 << BUCKET_BITS) for side in (True, False)]
    scale = np.log(counts[0] / (good.sum() + 2)) - np.log(counts[1] / ((~good).sum() + 2))
    check = np.arange(len(rows)) % 5 == 0
    part = lambda mask: ([r for r, m in zip(rows, mask) if m], good[mask])
    trial = descend(*part(~check), scale)
    held, truth = part(check)
    slope, shift = logistic(np.array([margin(r, scale, trial) for r in held]), truth)
    return scale, Model(descend(rows, good, scale), slope, shift)


def _score(batches: Iterator[pa.RecordBatch], scale: np.ndarray, model: Model) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        margins = np.array([margin(g, scale, model.weights) for g in gram_sets(batch.column("text"))])
        scores = 1 / (1 + np.exp(-np.clip(model.slope * margins + model.shift, -30, 30)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])


def score(docs: DataFrame, fitted: tuple[np.ndarray, Model]) -> DataFrame:
    """``doc_id`` and ``score``, the probability of a good text, for every row.

    An empty or missing text gets the score of a text without any run.
    """
    sent = docs.sparkSession.sparkContext.broadcast(fitted)
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(lambda b: _score(b, *sent.value), f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
