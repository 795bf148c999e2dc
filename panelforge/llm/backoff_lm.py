"""How predictable a document's words are: stupid-backoff scores as joins.

The score of a word after another is the share of that pair among all pairs
with the same first word.  A pair that occurs only once in all documents is
left out of the table; its word then scores 0.4 times its own share of all
words.  Counts cover all documents; words are 64-bit hashes, so the tables are
partitioned by hash.

The pairs of all texts are shuffled once.  Each task first gathers the
documents of a pair for some megabytes of text, so a pair that nearly every
document holds becomes one row for each such slice, not one for each document.

The commonest words, a table of fixed size, are known to all tasks.  Short
numbers replace their hashes, and their counts need no shuffle; the counts of
all other words are joined by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.words import ALPHANUMERIC, scan_words, slices
from panelforge.session import scratch_path

BACKOFF = 0.4
MIN_PAIRS = 2
SLICE_BYTES = 16 << 20
"""Text whose pairs are gathered at once."""
NUMBER_BITS = 18
"""The 2**18 - 1 commonest words have numbers, from 1."""
UNITS = 10**7
"""Log scores are added as whole numbers of this fraction, so that sums don't depend on the order of rows."""

_FIRST = np.uint64(0)
"""Stands before the first word of a text."""


def _ranked(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different words in order, the ranks in them of each word and of the one before it, and each text's number of words."""
    words = scan_words(texts, ALPHANUMERIC)
    hashes, first = np.append(words.hashes, _FIRST), words.first
    del words  # as large as all that follows
    known, rank = np.unique(hashes, return_inverse=True)
    before, n_words = np.roll(rank, 1)[:-1], np.diff(first)
    before[first[:-1][n_words > 0]] = rank[-1]
    return known, rank[:-1], before, n_words


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, and how often as the first of a pair."""
    for batch in slices(batches):
        known, word, before, _ = _ranked(batch.column("text"))
        counts = [np.bincount(part, minlength=len(known)) for part in (word, before)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (known.view(np.int64), *counts)], names=["word", "n_word", "n_start"])


def _pairs(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The distinct word pairs of a slice of texts, in order, with the document of each occurrence.

    ``common`` holds the hashes of the numbered words.  A pair of two such
    words is one number in ``before``, and ``word`` is 0.
    """
    order_of_common = np.argsort(common)
    ordered = common[order_of_common]
    for batch in slices(batches, limit=SLICE_BYTES):
        known, word, before, n_words = _ranked(batch.column("text"))
        _, there, place = np.intersect1d(known, ordered, assume_unique=True, return_indices=True)
        names, numbered = known.view(np.int64).copy(), np.zeros(len(known), bool)
        names[there], numbered[there] = order_of_common[place] + 1, True
        pair = before * len(known) + word
        del before, word
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        doc = np.repeat(np.arange(batch.num_rows), n_words)[order]
        docs = pa.ListArray.from_arrays(pa.array(np.append(first, len(pair)), pa.int32()), batch.column("doc_id").take(pa.array(doc)))
        a, b = np.divmod(pair[first], len(known))
        both = numbered[a] & numbered[b]
        before = np.where(both, (names[a] << NUMBER_BITS) | names[b], names[a])
        yield pa.RecordBatch.from_arrays([pa.array(before), pa.array(np.where(both, 0, names[b])), docs], names=["before", "word", "docs"])


def score(docs: DataFrame, number_bits: int = NUMBER_BITS) -> DataFrame:
    """Mean log score per word of each document.

    Returns ``doc_id``, ``n_words`` and ``log_score``; a text without words
    has 0 words and a NULL score.  Rows that repeat a ``doc_id`` are scored as
    one document; so are all rows without one.

    A pair in the table needs the count of its first word, any other pair that
    of its second.  Words that occur once are left out of the joined table,
    since a missing count can only be 1.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    path = scratch_path(spark, "words")
    (docs.mapInArrow(_count_words, "word long, n_word long, n_start long")
     .groupBy("word").agg(F.sum("n_word").alias("n_word"), F.sum("n_start").alias("n_start")).write.parquet(path))
    words = spark.read.parquet(path)
    total = words.agg(F.sum("n_word")).first()[0] or 1
    top = words.orderBy(F.greatest("n_word", "n_start").desc(), "word").limit((1 << number_bits) - 1).toArrow()
    sent = spark.sparkContext.broadcast(top.column("word").to_numpy().view(np.uint64))
    numbers = pa.table({"number": pa.array(np.arange(1, len(top) + 1)), "n_word": top.column("n_word"), "n_start": top.column("n_start")})

    in_table, packed = F.col("n_pair") >= MIN_PAIRS, F.col("word") == 0
    key = F.when(in_table, F.when(packed, F.shiftright("before", NUMBER_BITS)).otherwise(F.col("before"))).otherwise(
        F.when(packed, F.col("before").bitwiseAND((1 << NUMBER_BITS) - 1)).otherwise(F.col("word")))
    pairs = (docs.mapInArrow(lambda b: _pairs(b, sent.value), "before long, word long, docs array<long>")
             .withColumn("n_pair", F.sum(F.size("docs")).over(Window.partitionBy("before", "word")))
             .select(key.alias("key"), "n_pair", "docs"))

    share = F.when(in_table, F.col("n_pair") / F.col("n_start")).otherwise(BACKOFF * F.coalesce("n_word", F.lit(1)) / F.lit(total))
    units = F.round(F.log(share) * UNITS).cast("long")
    rare = F.col("number").isNull()
    # One row for each document's numbered words together, one for each other word.
    scored = (pairs.join(F.broadcast(spark.createDataFrame(numbers)), F.col("key") == F.col("number"), "left")
              .select(F.when(rare, F.col("key")).alias("rare"), F.when(rare, F.col("n_pair")).alias("n_pair"),
                      F.when(~rare, units).alias("known"), F.explode("docs").alias("_id"))
              .groupBy("_id", "rare", "n_pair").agg(F.sum("known").alias("known"), F.count(F.lit(1)).alias("times"))
              .withColumn("key", F.coalesce("rare", F.xxhash64("_id"))))  # spreads the rows that need no count
    repeated = words.where((F.col("n_word") > 1) | (F.col("n_start") > 1)).withColumnRenamed("word", "_word")
    found = (scored.join(repeated, F.col("key") == F.col("_word"), "left")
             .groupBy("_id").agg(F.sum("times").alias("n_words"), F.sum(F.coalesce("known", F.col("times") * units)).alias("units")))
    return docs.select("doc_id").distinct().join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"), (F.col("units") / UNITS / F.col("n_words")).alias("log_score"))
