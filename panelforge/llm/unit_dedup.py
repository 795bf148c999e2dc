"""Removing passages that repeat across documents, by hashing lines and runs of words.

Lines are normalised and hashed; equal digests are grouped over all documents.
So are runs of 40 words, wherever they start: of every 11 neighbouring runs the
one with the smallest hash is taken, so equal passages of 50 words or more give
at least one equal run whatever stands around them.  Up to ten words at either
end of such a passage can lie outside the runs taken, and stay.

The occurrence in the document with the smallest id, and there the first, is
kept; all others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.lines import remove_lines
from panelforge.llm.words import scan_words, slices, window_hashes
from panelforge.session import scratch_path

MIN_WORDS = 5
"""Shorter lines ("Yes.", a closing bracket) carry structure and stay."""

RUN = 40
NEIGHBOURS = 11


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs with the smallest hash among any ``NEIGHBOURS`` neighbours of a text."""
    for batch in slices(batches):
        words = scan_words(batch.column("text"))
        hashes = window_hashes(words.hashes, RUN)
        n = len(hashes) - NEIGHBOURS + 1
        if n <= 0:
            continue
        text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        least = hashes[:n].copy()
        for i in range(1, NEIGHBOURS):
            np.minimum(least, hashes[i:i + n], out=least)
        inside = text[:n] == text[RUN + NEIGHBOURS - 2:]
        taken = np.zeros(len(hashes), bool)
        for i in range(NEIGHBOURS):
            taken[i:i + n] |= inside & (hashes[i:i + n] == least)
        at = np.flatnonzero(taken)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(text[at])), pa.array(at - words.first[text[at]], pa.int32()), pa.array(hashes[at].view(np.int64))],
            names=["doc_id", "word", "digest"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of runs of ``RUN`` words that an earlier place has, too.

    A run that overlaps its first occurrence stays.
    """
    path = scratch_path(docs.sparkSession, "runs")
    given = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    given.mapInArrow(_runs, "doc_id long, word int, digest long").write.parquet(path)
    runs = docs.sparkSession.read.parquet(path)
    place = F.struct("doc_id", "word")
    first = (runs.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first < last").select(F.col("digest").alias("_digest"), "first"))
    return (runs.join(first, F.col("digest") == F.col("_digest"))
            .where((F.col("first.doc_id") < F.col("doc_id")) | (F.col("first.word") + RUN <= F.col("word"))).select("doc_id", "word"))


def unit_digests(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``line`` and ``digest`` of every line of at least ``min_words`` words.

    Case and white space don't count.
    """
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "unit"))
    plain = F.btrim(F.regexp_replace(F.lower("unit"), r"[\x20\x09-\x0D]+", " "))
    units = lines.select("doc_id", "line", plain.alias("unit"))
    spaces = F.length("unit") - F.length(F.replace("unit", F.lit(" "), F.lit("")))
    return units.where((spaces >= min_words - 1) & (F.col("unit") != "")).select("doc_id", "line", F.unhex(F.md5("unit")).alias("digest"))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Keep the earliest occurrence of every line and long passage and remove the others.

    Returns the documents as a struct ``row`` with the remaining text, and
    ``removed``: start and length of each line or part of a line that went,
    in code points of the old text.  Every document stays, if need be with an empty text.  Rows
    that repeat a ``doc_id`` are one document and lose the same lines; rows
    without a ``doc_id``, a missing or an empty text come back unchanged.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "units")
    unit_digests(docs, min_words).write.parquet(path)
    units = spark.read.parquet(path)
    place = F.struct("doc_id", "line")
    first = (units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first < last").select(F.col("digest").alias("_digest"), "first"))
    later = units.join(first, F.col("digest") == F.col("_digest")).where(F.col("first") < place)
    return remove_lines(docs, later.select("doc_id", "line"), repeated_runs(docs), RUN)
