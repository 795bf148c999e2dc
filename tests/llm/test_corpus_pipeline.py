"""The whole pipeline on a small table with each kind of unwanted document."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.conftest import invented_text


def prose(seed):
    """Made-up text that passes the quality rules."""
    return "\n".join("The " + line + " of the house" for line in invented_text(seed, 8, 12).split("\n"))


@pytest.fixture()
def folder(spark, tmp_path):
    leak = "One two three four five six seven eight nine ten eleven twelve"
    texts = [prose(1), prose(2), prose(1), prose(3) + "\n" + leak, "# $ %" * 40, None, "", prose(2) + "\nA line of its own that no other text has", prose(4)]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
    assert kept == [[0, 1, 2, 3, 7, 8], [0, 1, 3, 7, 8], [0, 1, 3, 7, 8], [0, 1, 7, 8]]
    assert {r["doc_id"]: r["n_chars"] for r in docs.collect()}[7] == len("A line of its own that no other text has")
    if "TOKENIZER_DIR" in os.environ:
        assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == {0, 1, 7, 8}


def test_copies_with_few_changes_go(spark, folder):
    text = " ".join(f"w{i}" for i in range(104))
    copy = text.replace("w40 ", "x ").replace("w60 ", "y ")
    docs = spark.createDataFrame([(1, text), (2, copy)], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.without_near_duplicates(spark, docs, folder).collect()] == [1]
