"""Taking lines and runs of words out of documents and saying where they stood."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_lines(text: str, drop: set[int]) -> tuple[str, list[dict]]:
    """The text without the lines numbered in ``drop``, and their places in code points."""
    kept, spans, at = [], [], 0
    for i, line in enumerate(text.split("\n")):
        if i in drop:
            spans.append({"start": at, "length": len(line)})
        else:
            kept.append(line)
        at += len(line) + 1
    return "\n".join(kept), spans


_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_runs(text: str, drop: set[int], runs: list[int], size: int) -> tuple[str, list[dict]]:
    """As ``without_lines``, and without the ``size`` words from each word numbered in ``runs`` on.

    A line that loses all its words goes as a whole.
    """
    words = [m.span() for m in _WORD.finditer(text)]
    gone = [False] * len(words)
    for a in runs:
        gone[a:a + size] = [True] * len(gone[a:a + size])
    kept, spans, at, i = [], [], 0, 0
    for number, line in enumerate(text.split("\n")):
        end, first = at + len(line), i
        while i < len(words) and words[i][0] < end:
            i += 1
        if number in drop or i > first and all(gone[first:i]):
            spans.append({"start": at, "length": len(line)})
        else:
            rest, done, a = [], at, first
            while a < i:
                b = a
                while b < i and gone[b]:
                    b += 1
                if b > a:
                    start, stop = (words[a][0], words[b][0]) if b < i else (words[a - 1][1], end)
                    rest.append(text[done:start])
                    spans.append({"start": start, "length": stop - start})
                    done = stop
                a = b + 1
            kept.append("".join([*rest, text[done:end]]))
        at = end + 1
    return "\n".join(kept), spans


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def _rewrite(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = batch.column("text").to_pylist(), []
        for i, (drop, runs) in enumerate(zip(batch.column("_drop").to_pylist(), batch.column("_runs").to_pylist())):
            spans: list[dict] = []
            if runs:
                texts[i], spans = without_runs(texts[i] or "", set(drop), runs, size)
            elif drop:
                texts[i], spans = without_lines(texts[i] or "", set(drop))
            removed.append(spans)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), pa.array(removed, _SPANS)], names=["row", "text", "removed"])


def remove_lines(docs: DataFrame, drop: DataFrame, runs: DataFrame | None = None, size: int = 0) -> DataFrame:
    """Remove lines from documents.

    ``drop`` has one row per line to remove: ``doc_id`` and ``line``, its
    number in the text from 0.  ``runs`` has one row per run of ``size`` words to
    remove: ``doc_id`` and ``word``, the number of its first word.  Returns the documents as a struct ``row`` with
    the new text in it, and ``removed``: start and length, in code points of
    the old text, of each line or part of a line that went.
    """
    drop = drop.select("doc_id", "line", F.lit(None).cast("int").alias("word"))
    if runs is not None:
        drop = drop.unionByName(runs.select("doc_id", F.lit(None).cast("int").alias("line"), "word"))
    lists = drop.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_drop"), F.collect_set("word").alias("_runs"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text", F.col("doc_id").alias("_doc"))
    kind = f"row {rows.schema['row'].dataType.simpleString()}, text string, removed array<struct<start:long,length:long>>"
    out = rows.join(lists, rows["_doc"] == lists["_id"], "left").select("row", "text", "_drop", "_runs").mapInArrow(lambda b: _rewrite(b, size), kind)
    order = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    return out.select(F.struct(*order).alias("row"), "removed")
