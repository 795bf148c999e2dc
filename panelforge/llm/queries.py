"""The operators over a folder of tables, each with its production settings.

Every function takes a session and a folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm import (
    backoff_lm, chat, decontaminate, html_extract, id_archive, line_dedup, nb_svm, near_dedup, packing, quality_rules, source_audit, token_alignment, unit_dedup)
from panelforge.session import scratch_path
from panelforge.sources.tables import table_path


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.judge(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Layout of the training sequences into which all documents are cut."""
    return packing.pack(_read(spark, folder, "documents"), with_ids=False).drop("ids")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document has, and where these stood."""
    out = unit_dedup.remove_repeats(_read(spark, folder, "documents"))
    return out.select("row.doc_id", "row.text", F.size("removed").cast("long").alias("n_removed"), "removed")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item, and the items."""
    found = decontaminate.find_items(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "row.doc_id", F.col("n_words"), n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans", "items")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document; the first document of each is kept."""
    out = near_dedup.near_duplicates(_read(spark, folder, "documents"))
    return out.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def similar_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that nearly repeat an earlier one, and where these stood."""
    out = line_dedup.remove_repeated_lines(_read(spark, folder, "documents"))
    return out.select("row.doc_id", "row.text", F.size("removed").cast("long").alias("n_removed"), "removed")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    out = html_extract.extract_text(_read(spark, folder, "pages"))
    return out.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Expand conversations into training examples and say what these hold."""
    return chat.read_back(chat.examples(conversations))


def document_predictability(spark: SparkSession, folder: str) -> DataFrame:
    """How well the word pairs of all documents predict each document."""
    return backoff_lm.score(_read(spark, folder, "documents"))


def predicted_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the labels, chosen by id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    out = nb_svm.score(docs, nb_svm.fit(docs, _read(spark, folder, "labels").where(~held_out)))
    return out.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to a compressed archive and read back."""
    path = scratch_path(spark, "token-ids")
    id_archive.write_archive(_read(spark, folder, "documents"), path)
    return id_archive.read_archive(spark, path, with_ids=False).drop("ids")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language diverge, and the words that set each apart."""
    return source_audit.audit(_read(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_alignment.align(_read(spark, folder, "documents"))
