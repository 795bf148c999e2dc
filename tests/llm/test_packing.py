"""Packed sequences against the tokenizer's own ids, and back to the text."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from panelforge.llm import packing
from tests.llm.conftest import invented_text

TEXTS = [None, "", "a", "  two  spaces \n and\ttabs ", "a <|endoftext|> inside<|endoftext|>", "it's 2027 ñandú 日本 😀\x1c\x85 x", "word " * 3000, invented_text(3, 40)]


@pytest.fixture(scope="module")
def tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_join_to_the_tokenizer_s_ids(documents, tokenizer):
    rows = packing.pack(documents(TEXTS)).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows) and {r["offset"] for r in rows} == {0}
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [x for r in own for x in r["ids"]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert tokenizer.decode(ids[:-1], skip_special_tokens=False) == (text or "")
        for r in own:
            assert r["length"] == len(r["ids"]) <= 1024 and r["length"] & (r["length"] - 1) == 0
            assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["doc_tokens"] == len(ids)


def test_repeated_rows_and_missing_ids(documents, tokenizer):
    rows = packing.pack(documents(["a b", "a b", "a b"], [1, 1, None]), with_ids=False).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["1", "1", "1", "1", "None", "None"] and rows[0]["ids"] is None
    assert packing.pack(documents(["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 1023, 1024, 1025, 5000])
def test_lengths_sum_up(n):
    out = packing.binary_lengths(n)
    assert sum(out) == n and out == sorted(out, reverse=True) and len(out) <= n // 1024 + 10
