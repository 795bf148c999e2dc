"""Aligned tokens against a plain calculation, token by token."""

from __future__ import annotations

import hashlib
import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelforge.llm import packing, token_alignment
from tests.llm.conftest import invented_text

# Made-up texts with odd white space, control strings, and characters that one side can't give back.
TEXTS = [None, "", " ", "a", "two  spaces   and\ttabs \n\n end ", " starts with one", "no break 　wide \u0085 x  y   z", "<|endoftext|> </s> <s> <unk> <0x41>",
         "a ▁ b", "▁", "nul \x00 \x1c x", "日本語 のテキスト 😀 ñandú été — “quoted” text", "x" * 700, "ab" * 5000, "the same the same the same", "the same the same the same",
         invented_text(8, 30), invented_text(9, 30), "word " * 30000]


def brute_force(texts):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    first = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=token_alignment.default_pieces())
    entries = token_alignment.byte_tokenizer(packing.default_vocabulary())[1].to_pylist()

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, entries[i]) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in second.encode(text or "")]
        if not text or any(b"".join(x for _, x in side) != whole for side in (a, b)):
            found.append(None)
            continue
        groups, i, j = [], 0, 0
        while i < len(a):
            group, ends = ([a[i][0]], [b[j][0]]), [len(a[i][1]), len(b[j][1])]
            i, j = i + 1, j + 1
            while ends[0] != ends[1]:
                if ends[0] < ends[1]:
                    group[0].append(a[i][0])
                    ends[0], i = ends[0] + len(a[i][1]), i + 1
                else:
                    group[1].append(b[j][0])
                    ends[1], j = ends[1] + len(b[j][1]), j + 1
            groups.append(group)
        found.append((len(a), len(b), groups, Counter((x, y) for g in groups for x in g[0] for y in g[1])))
    counts = Counter(pair for f in found if f for pair in f[3])
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    out = []
    for f in found:
        if f is None:
            out.append((0,) * 6 + ("",))
            continue
        n_a, n_b, groups, links = f
        line = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((n_a, n_b, len(groups), links.total(), sum(n for p, n in links.items() if counts[p] == best[p[0]]),
                    sum(n * counts[p] for p, n in links.items()), hashlib.sha256(line.encode()).hexdigest()))
    return out


@pytest.fixture(autouse=True)
def _needs_tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


@pytest.mark.parametrize("common_pairs", [1 << 18, 5, 0])
def test_equals_plain_alignment(documents, common_pairs):
    rows = token_alignment.align(documents(TEXTS), common_pairs=common_pairs).collect()
    found = {r["doc_id"]: tuple(r)[1:] for r in rows}
    for i, wanted in enumerate(brute_force(TEXTS)):
        assert found[i] == wanted, TEXTS[i] and TEXTS[i][:40]


def test_repeated_rows_and_missing_ids(documents):
    rows = token_alignment.align(documents(["a b", "a b", "a b"], [1, 1, None])).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["1", "1", "None"]
    assert {r["count_sum"] for r in rows} == {3 * r["n_links"] for r in rows}


def test_empty_table(documents):
    assert token_alignment.align(documents(["a"]).limit(0)).count() == 0


def peak_memory(batches):
    """The batches, and the most memory that Python and NumPy held while they were made."""
    tracemalloc.start()
    try:
        return list(batches), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_does_not_grow_with_the_documents_of_a_batch():
    files = packing.default_vocabulary(), token_alignment.default_pieces()
    text = [invented_text(i, 3000) for i in range(20)]  # made up for the test
    batch = pa.record_batch({"doc_id": np.arange(len(text)), "text": text})
    assert batch.nbytes > 3 << 20
    list(token_alignment._align(iter([batch.slice(0, 1)]), files))  # loads both tokenizers
    _, peak = peak_memory(token_alignment._align(iter([batch]), files))
    assert peak < 40 << 20, peak

    n, per_document = 2000, 1000
    pairs = np.tile(np.arange(per_document), n)
    lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * per_document, pairs)
    common = np.arange(0, per_document, 2), np.full(per_document // 2, 3), np.ones(per_document // 2, np.int64)
    weighed, peak = peak_memory(token_alignment._weigh(iter([pa.record_batch({"row": np.arange(n), "pairs": lists, "links": lists})]), common))
    assert peak < 40 << 20, peak
    table = pa.Table.from_batches(weighed)
    assert table["row"].to_pylist() == list(range(n))
    assert set(table["count_sum"].to_pylist()) == {3 * sum(range(0, per_document, 2))}
    assert {len(rest) for rest in table["rest"].to_pylist()} == {per_document // 2}
