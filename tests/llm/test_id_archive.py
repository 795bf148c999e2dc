"""Archives of token ids: exact round trips, and ids equal to the tokenizer's own."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from panelforge.llm import id_archive
from panelforge.session import scratch_path
from tests.llm.conftest import invented_text


@pytest.mark.parametrize("n", [1, 2, 1023, 1024, 1025, 3 * 1024 * 256 + 77])
def test_any_stretch_decodes_alone(n):
    ids = np.minimum(np.random.default_rng(n).geometric(0.01, n), 5000).astype(np.int32)
    values, counts = np.unique(ids, return_counts=True)
    table = id_archive.frequencies(dict(zip(values.tolist(), counts.tolist())))
    assert table.size.sum() == 1 << id_archive.SCALE_BITS and table.size[values].min() >= 1
    coded = id_archive.encode(ids, table)
    order = random.Random(n).sample(range(len(coded.marks)), len(coded.marks))
    parts = {s: id_archive.decode(coded, table, s) for s in order}
    assert np.array_equal(np.concatenate([parts[s] for s in sorted(parts)]), ids)
    if n > 100_000:
        share = counts / n
        assert len(coded.data) * 8 < 1.01 * n * -(share * np.log2(share)).sum()  # close to the entropy
        damaged = coded._replace(data=coded.data[:1000] + bytes([coded.data[1000] ^ 1]) + coded.data[1001:])
        with pytest.raises(ValueError, match="damaged"):
            id_archive.decode(damaged, table, 0)


# Made-up texts with odd white space, letters that change when lower-cased, marks that combine, and the vocabulary's control strings.
TEXTS = [None, "", " \n\t ", "a", "Don't  STOP, it's 2027!\r\n\x0b\x0cend", "İstanbul ΟΔΟΣ Σ é ́x Å", "a b c　d\x1ce\x85f",
         "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <| endoftext|>", "日本語 😀😀", "x" * 3000, "word " * 40000, invented_text(5, 60)]


@pytest.fixture(scope="module")
def tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizers.Tokenizer.from_file(id_archive.default_vocabulary())


def test_documents_come_back(spark, documents, tokenizer, monkeypatch):
    ids = [None, 90, -4, 7, 7, 12, 13, 14, 15, 3, 2, 1]
    path = scratch_path(spark, "ids")
    id_archive.write_archive(documents(TEXTS, ids), path)
    rows = id_archive.read_archive(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted(ids, key=lambda x: (x is not None, x or 0))
    start, wanted = 0, {}
    for doc_id, text in zip(ids, TEXTS):
        wanted.setdefault(doc_id, []).append(tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
    for r in rows:
        wanted[r["doc_id"]].remove(r["ids"])
        assert r["start"] == start and r["n_tokens"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        start += r["n_tokens"]
    assert not any(wanted.values())
    assert id_archive.read_archive(spark, path, with_ids=False).where("ids is not null").count() == 0


def test_empty_table(spark, documents, tokenizer):
    path = scratch_path(spark, "ids")
    id_archive.write_archive(documents(["a"]).limit(0), path)
    assert id_archive.read_archive(spark, path).count() == 0
