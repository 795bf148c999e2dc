"""Benchmark decontamination with suffix arrays over the training texts.

Every task builds suffix arrays over its own slices of the training texts,
with words as letters.  Each suffix of the benchmark items is then found by
binary search, which gives all places where its first words occur verbatim.
The training texts are never shuffled.  The benchmark travels to the tasks in
blocks of bounded size; a larger benchmark takes more passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.words import ALPHANUMERIC, scan_words, slices
from panelforge.session import scratch_path

WINDOW = 10
BLOCK_CHARS = 2 << 20
"""Benchmark text that is sent to the tasks at once."""

_BITS = 20
"""A suffix array holds up to 2**20 words, so that two ranks and a position fit in 64 bits."""


class Windows(NamedTuple):
    """All windows of a block of benchmark items, each distinct one once."""

    vocabulary: np.ndarray
    """Sorted hashes of the items' words; a word's number is its index plus one."""
    tokens: np.ndarray
    """Word numbers of each window, padded with -1 after its end."""
    owner: np.ndarray
    """Index of the window's item, for each pair of window and item."""
    owner_first: np.ndarray
    """Where each window's items start in ``owner``."""
    ids: np.ndarray
    """Id of each item."""


def item_windows(ids: list, texts: list[str | None], size: int = WINDOW) -> Windows:
    """Cut items into windows of ``size`` words; a shorter item is one window."""
    words = scan_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    vocabulary = np.unique(words.hashes)
    numbers = np.searchsorted(vocabulary, words.hashes) + 1
    rows, owner = [], []
    for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
        padded = np.full(max(b - a, size), -1)
        padded[: b - a] = numbers[a:b]
        if b > a:
            rows.append(np.lib.stride_tricks.sliding_window_view(padded, size))
            owner.append(np.full(len(rows[-1]), i))
    if not rows:
        return Windows(vocabulary, np.zeros((0, size), int), np.zeros(0, int), np.zeros(1, int), np.array(ids))
    distinct, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.reshape(-1), np.concatenate(owner)]), axis=1)
    return Windows(vocabulary, distinct, pairs[1], np.searchsorted(pairs[0], np.arange(len(distinct) + 1)), np.array(ids))


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``tokens`` in the order of the ``depth`` (or more) tokens that start there.

    Ranks over one token give ranks over two, these over four, and so on.
    Rank, next rank and position are packed into one number, so each step is
    a plain sort.  There may be up to 2**20 tokens.
    """
    if tokens.max(initial=0) >> _BITS:
        tokens = np.unique(tokens, return_inverse=True)[1]
    low = np.uint64((1 << _BITS) - 1)
    place = np.arange(len(tokens), dtype=np.uint64)
    rank, width = tokens.astype(np.uint64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:]
        packed = np.sort((rank << np.uint64(2 * _BITS)) | (after << np.uint64(_BITS)) | place)
        order, key = (packed & low).astype(np.int64), packed >> np.uint64(_BITS)
        width *= 2
        if width >= depth:
            return order
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(key, prepend=key[:1]) != 0).astype(np.uint64)


def _bounds(tokens: np.ndarray, order: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Range of the suffix array in which suffixes start with each window."""
    size = windows.shape[1]
    padded = np.concatenate([tokens, np.zeros(size, tokens.dtype)])
    ends = []
    for upper in (False, True):
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = order[np.minimum(middle, len(order) - 1)]
            before, equal = np.zeros(len(windows), bool), np.ones(len(windows), bool)
            for i in range(size):
                here, want = padded[at + i], windows[:, i]
                before |= equal & (here < want)
                equal &= (here == want) | (want < 0)
            right = open_ & (before | equal if upper else before)
            low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
        ends.append(low)
    return ends[0], ends[1]


def find_windows(tokens: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (position, window) at which a window occurs in ``tokens``."""
    size, step = windows.shape[1], (1 << _BITS) - windows.shape[1]
    places, found = [], []
    for at in range(0, len(tokens), step):
        part = tokens[at:at + step + size - 1]
        order = suffix_array(part, size)
        low, high = _bounds(part, order, windows)
        n = high - low
        which = np.repeat(np.arange(len(windows)), n)
        place = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
        own = place < step
        places.append(place[own] + at)
        found.append(which[own])
    return np.concatenate(places), np.concatenate(found)


_RESULT = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def _search(batches: Iterator[pa.RecordBatch], items: Windows) -> Iterator[pa.RecordBatch]:
    size = items.tokens.shape[1]
    length = (items.tokens >= 0).sum(axis=1)
    for batch in slices(batches):
        words = scan_words(batch.column("text"), ALPHANUMERIC)
        n_words = np.diff(words.first)
        spans: list[list] = [[] for _ in n_words]
        owners: list[list] = [[] for _ in n_words]
        if len(words.hashes) and len(items.tokens):
            at = np.minimum(np.searchsorted(items.vocabulary, words.hashes), len(items.vocabulary) - 1)
            numbers = np.where(items.vocabulary[at] == words.hashes, at + 1, 0)
            doc = np.repeat(np.arange(len(n_words)), n_words)
            # One zero between texts: no window holds a zero, so none spans two texts.
            place, which = find_windows(np.insert(numbers, words.first[1:-1], 0), items.tokens)
            gaps = words.first[1:-1] + np.arange(len(n_words) - 1)
            place = place - np.searchsorted(gaps, place)
            change = np.zeros(len(numbers) + size + 1, np.int64)
            np.add.at(change, place, 1)
            np.add.at(change, place + length[which], -1)
            hit = np.cumsum(change)[: len(numbers)] > 0
            starts = np.flatnonzero(hit & ~(np.r_[False, hit[:-1]] & np.r_[False, doc[1:] == doc[:-1]]))
            stops = np.flatnonzero(hit & ~(np.r_[hit[1:], False] & np.r_[doc[1:] == doc[:-1], False])) + 1
            for a, b in zip(starts, stops):
                d = doc[a]
                spans[d].append({"start": int(a - words.first[d]), "end": int(b - words.first[d])})
            n = np.diff(items.owner_first)[which]
            owner = items.owner[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(items.owner_first[which], n)]
            for d, i in np.unique(np.stack([np.repeat(doc[place], n), owner]), axis=1).T:
                owners[d].append(str(items.ids[i]))
        columns = [batch.column(c) for c in batch.schema.names if c not in ("n_words", "spans", "items")]
        if "spans" in batch.schema.names:
            spans = [merged(a + b) for a, b in zip(batch.column("spans").to_pylist(), spans)]
            owners = [sorted({*a, *b}) for a, b in zip(batch.column("items").to_pylist(), owners)]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(n_words, pa.int64()), pa.array(spans, kind), pa.array(owners, pa.list_(pa.string()))],
            names=[*(c for c in batch.schema.names if c not in ("n_words", "spans", "items")), "n_words", "spans", "items"])


def merged(spans: list[dict]) -> list[dict]:
    """Join spans that overlap or touch."""
    out: list[dict] = []
    for x in sorted(spans, key=lambda x: x["start"]):
        if out and x["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], x["end"])
        else:
            out.append(dict(x))
    return out


def _blocks(items: DataFrame, size: int) -> Iterator[Windows]:
    """The distinct items, a bounded amount of text at a time."""
    items = items.select(F.col("item_id").cast("string").alias("id"), "text").where("id IS NOT NULL").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // BLOCK_CHARS + 1
    for i in range(n):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == i).collect()
        yield item_windows([r["id"] for r in rows], [r["text"] for r in rows], size)


def find_items(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Where benchmark items occur verbatim in documents.

    ``docs`` needs a column ``text``, ``items`` needs ``item_id`` and ``text``.
    Words are runs of ASCII letters and digits and of other characters, with
    A-Z as a-z.  Returns all columns of ``docs`` as a struct ``row`` and

    - ``n_words``: words of the text, 0 if it is missing or empty;
    - ``spans``: the longest stretches of words inside occurrences of windows
      of ``size`` words, as word positions (an item with fewer words is one
      window), ordered, apart from each other;
    - ``items``: ids, as sorted strings, of the items with such windows.

    Each input row gives one row, repeated rows included.  Items without an id
    or words match nothing; equal ids with different texts count as one item.
    """
    spark = docs.sparkSession
    out = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text"))
    kind = f"row {out.schema['row'].dataType.simpleString()}, text string, {_RESULT}"
    for k, block in enumerate(_blocks(items, size)):
        if k:
            path = scratch_path(spark, "decontaminate")
            out.write.parquet(path)
            out = spark.read.parquet(path)
        sent = spark.sparkContext.broadcast(block)
        out = out.mapInArrow(lambda batches, sent=sent: _search(batches, sent.value), kind)
    return out.select("row", "n_words", "spans", F.array_sort("items").alias("items"))


def clean_documents(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents in which no benchmark item occurs, unchanged."""
    return find_items(docs, items, size).where(F.size("spans") == 0).select("row.*")
