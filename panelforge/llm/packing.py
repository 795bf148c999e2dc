"""Packing documents into training sequences by power-of-two decomposition.

A document's token count is written as a sum of powers of two, none above the
sequence length, and the document is cut into pieces of these lengths.  Each
piece is a sequence of its own: no sequence crosses documents, none needs
padding, and pieces of equal length form one bucket from which batches are
drawn.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.words import slices

SEQUENCE = 1024
END_OF_TEXT = 0
VOCABULARY = "byte_bpe_50k"
CONTROL = "<|endoftext|>"

#: How the byte-level vocabulary cuts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """The byte-level vocabulary, as ranks, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{VOCABULARY}.tiktoken")


@lru_cache(maxsize=1)
def encoding(file: str):
    """The tokenizer of a file of ranks; its one control string has the first free id."""
    import tiktoken

    with open(file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(VOCABULARY, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={CONTROL: len(ranks)})


def encoder(file: str):
    """A function from text to token ids; the control string in a text becomes its own id, as the vocabulary defines it."""
    tokenizer = encoding(file)
    return lambda text: tokenizer.encode_to_numpy(text, allowed_special="all")


def binary_lengths(n: int, longest: int = SEQUENCE) -> list[int]:
    """Powers of two, falling, none above ``longest``, that sum to ``n``."""
    return [longest] * (n // longest) + [1 << k for k in range(longest.bit_length() - 2, -1, -1) if n % longest >> k & 1]


_PIECES = "doc_id long, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long"
_TYPES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.list_(pa.int32())),
                    ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())])


def _cut(batches: Iterator[pa.RecordBatch], file: str, longest: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encode = encoder(file)
    for batch in slices(batches):
        rows: list[list] = [[] for _ in _TYPES.names]
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = memoryview(encode(text or "").astype("<u4", copy=False).tobytes() + END_OF_TEXT.to_bytes(4, "little"))
            start, total = 0, len(ids) // 4
            for length in binary_lengths(total, longest):
                piece = ids[4 * start:4 * (start + length)]
                own = np.frombuffer(piece, "<i4") if with_ids else None
                for column, value in zip(rows, (doc_id, start, length, own, zlib.crc32(piece), total)):
                    column.append(value)
                start += length
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, _TYPES.types)], schema=_TYPES)


def pack(docs: DataFrame, vocabulary: str | None = None, longest: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """Cut every document into sequences of power-of-two lengths.

    Returns one row per sequence: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (always 0).  Each document ends with id 0, so an empty or
    missing text gives one sequence of one id.  Repeated rows are packed each
    on their own, under other sequence ids; a missing ``doc_id`` stays NULL.

    ``vocabulary`` is a file of ranks that every executor can open.  ``with_ids=False``
    leaves ``ids`` NULL where only the layout is needed.  Sequence ids are
    unique within one run of the returned plan; store the result before
    reading it twice.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    file = vocabulary or default_vocabulary()
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _cut(batches, file, longest, with_ids), _PIECES)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(packed: DataFrame, path: str) -> None:
    """Store packed sequences in one folder per length, from which equal batches are read."""
    packed.write.partitionBy("length").parquet(path)
