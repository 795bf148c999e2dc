"""How far the sources of each language diverge from one another in their words.

Every document becomes an exact sparse vector of term counts.  The vectors are
summed per source, and the sums are compared pair by pair.

A vocabulary grows with its corpus, so no task and no broadcast holds it whole.
Each task numbers the terms of a slice of texts, counts them per document and
adds up the vectors of each source.  Spark merges these sums by term and drops
terms that too few documents of their language hold.

All arithmetic is on whole numbers.  A group's share of a term is
``1 + floor(SCALE * (count + 1) / (N + V))``, with ``N`` counted terms in the
group and ``V`` kept terms in its language.  The divergence of share ``p`` from
share ``q`` is ``floor((p - q)^2 / q)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.words import byte_table, scan_words, slices
from panelforge.session import scratch_path

MIN_DOCUMENTS = 3
SCALE = 10**9
TOP_TERMS = 200
SLICE_BYTES = 16 << 20
"""Text whose vectors are summed at once."""

LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
"""Terms are runs of ASCII letters and non-ASCII characters; only A-Z is lower-cased."""


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts of each source of a slice, and how many of its documents hold the term."""
    for batch in slices(batches, limit=SLICE_BYTES):
        words = scan_words(batch.column("text"), LETTERS)
        folded = LETTERS[words.data]
        ends = np.append(0, np.cumsum(words.ends - words.starts))
        terms = pa.Array.from_buffers(pa.large_string(), len(words.starts), [None, pa.py_buffer(ends), pa.py_buffer(folded[folded != 0])]).dictionary_encode()
        size = max(len(terms.dictionary), 1)
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], names=["lang", "source"]).to_pylist()
        number = {g: i for i, g in enumerate(dict.fromkeys((g["lang"], g["source"]) for g in groups))}
        group = np.array([number[g["lang"], g["source"]] for g in groups])

        row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        entries, count = np.unique(row * size + terms.indices.to_numpy(), return_counts=True)  # the documents' vectors
        row, term = np.divmod(entries, size)
        sums, at = np.unique(group[row] * size + term, return_inverse=True)
        of, term = np.divmod(sums, size)
        langs, sources = (pa.array([g[i] for g in number], pa.string()).take(pa.array(of)) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [langs, sources, terms.dictionary.cast(pa.string()).take(pa.array(term)),
             pa.array(np.bincount(at, count, len(sums)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(sums)))],
            names=["lang", "source", "term", "count", "documents"])


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """How often the sources use each kept term of their language.

    Returns ``lang``, ``term`` and ``uses``, an array of ``source`` and
    ``count`` (above 0).  A term is kept if at least ``min_documents`` rows of
    its language hold it.  A missing text, language or source counts as an
    empty one; rows that repeat count each time.
    """
    sums = _texts(docs).mapInArrow(_sum_vectors, "lang string, source string, term string, count long, documents long")
    return (sums.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "count")).alias("uses"))
            .where(F.col("documents") >= min_documents).drop("documents"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])


def _share(count: Column, total: Column) -> Column:
    # Decimals, since SCALE * count can exceed 64 bits.
    return F.call_function("div", (count + 1).cast("decimal(38,0)") * SCALE, total.cast("decimal(38,0)")) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def audit(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: how far the source diverges from each other source
      (``item``) of its language, over all kept terms;
    * part ``term``: the terms that the source uses more than its language as a
      whole and that diverge most, ``top_terms`` at most.

    Ranks go from 1 by falling value; ties by ``item``.  A source without any
    kept term is still compared.  An empty table gives no rows.

    Terms that neither of two sources uses all add the same amount to their
    divergence, and a term that only one uses adds an amount that depends on
    its count alone.  So only terms that both use are looked at one by one.
    """
    spark, f, c = docs.sparkSession, _divergence, F.col
    stored = scratch_path(spark, "term-counts")
    term_counts(docs, min_documents).write.parquet(stored)
    used = spark.read.parquet(stored)
    uses = used.select("lang", "term", F.inline("uses"))
    zero = F.lit(0).cast("long")
    per_lang = used.groupBy("lang").agg(F.sum(F.aggregate("uses", zero, lambda n, x: n + x["count"])).alias("n_lang"), F.count(F.lit(1)).alias("v"))
    sources = (_texts(docs).select("lang", "source").distinct()
               .join(uses.groupBy("lang", "source").agg(F.sum("count").alias("n")), ["lang", "source"], "left").join(per_lang, "lang", "left")
               .select("lang", "source", F.coalesce("v", zero).alias("v"), (F.coalesce("n", zero) + F.coalesce("v", zero)).alias("total"),
                       (c("n_lang") + c("v")).alias("lang_total"))
               .withColumn("unused", F.when(c("v") > 0, _share(zero, c("total"))).otherwise(1)))
    stored = scratch_path(spark, "sources")
    sources.write.parquet(stored)
    sources = spark.read.parquet(stored)

    stored = scratch_path(spark, "term-shares")
    (uses.join(sources, ["lang", "source"])
     .groupBy("lang", "term").agg(F.sum("count").alias("n"), F.first("lang_total").alias("lang_total"),
                                  F.collect_list(F.struct("source", _share(c("count"), c("total")).alias("p"), "unused")).alias("uses"))
     .write.parquet(stored))
    terms = spark.read.parquet(stored)

    # ``there`` is the source's divergence from the item, ``back`` the item's from the source.
    other = sources.select("lang", c("source").alias("item"), c("unused").alias("q"))
    neither = sources.join(other, "lang").where(c("source") < c("item")).select(
        "lang", "source", "item", (c("v") * f(c("unused"), c("q"))).alias("there"), (c("v") * f(c("q"), c("unused"))).alias("back"))
    alike = terms.select("lang", F.inline("uses")).groupBy("lang", "source", "unused", "p").agg(F.count(F.lit(1)).alias("n"))
    one = (alike.join(other, "lang").where(c("source") != c("item"))
           .select("lang", "source", "item", (c("n") * (f(c("p"), c("q")) - f(c("unused"), c("q")))).alias("there"),
                   (c("n") * (f(c("q"), c("p")) - f(c("q"), c("unused")))).alias("back")))
    a, b = c("a"), c("b")
    beyond = lambda x, y: f(x["p"], y["p"]) - f(x["p"], y["unused"]) - f(x["unused"], y["p"]) + f(x["unused"], y["unused"])
    both = (terms.select("lang", F.explode("uses").alias("a"), "uses").select("lang", "a", F.explode("uses").alias("b")).where(a["source"] < b["source"])
            .select("lang", a["source"].alias("source"), b["source"].alias("item"), beyond(a, b).alias("there"), beyond(b, a).alias("back")))
    sums = neither.union(both).union(one).groupBy("lang", "source", "item").agg(F.sum("there").alias("there"), F.sum("back").alias("back"))
    pairs = (sums.select("lang", F.inline(F.array(F.struct("source", "item", c("there").alias("value")), F.struct(c("item").alias("source"), c("source").alias("item"), c("back").alias("value")))))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    q = _share(c("n"), c("lang_total"))
    telling = (terms.select("lang", c("term").alias("item"), q.alias("q"), F.explode("uses").alias("a")).where(a["p"] > c("q"))
               .select("lang", a["source"].alias("source"), "item", f(a["p"], c("q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [x.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
              for part, x in (("pair", pairs), ("term", telling))]
    return ranked[0].union(ranked[1].where(c("rank") <= top_terms))
