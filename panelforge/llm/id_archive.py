"""Token ids of all documents as a compressed archive, coded by static range asymmetric numerals.

One table of id frequencies, counted over all documents, serves the whole
archive.  Documents lie in ascending order of their ids, in blocks that are
coded and decoded on their own.  Within a block up to ``LANES`` coders take
turns: the first codes ids 0, 1024, ..., the second 1, 1025, ..., so NumPy
moves all of them a step at once.  Every ``CHECKPOINT_STEPS`` steps a block
notes the coders' states and the place in its data.  From each such checkpoint
a reader can start without what comes before, and each stretch has a checksum.

An archive is a folder with two Parquet tables, ``frequencies`` and ``blocks``.
Spark's writer commits whole tasks only, so a lost executor leaves no half
blocks behind.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.words import slices
from panelforge.session import scratch_path

END_OF_DOCUMENT = 2
VOCABULARY = "word_bpe_49k.json"

SCALE_BITS = 20
"""Frequencies are whole numbers that add up to 2**20."""
LANES = 1024
CHECKPOINT_STEPS = 256
BLOCK_IDS = 1 << 20
"""A block closes with the document that reaches this many ids."""
SLICE_BYTES = 16 << 20
KNOWN_WORDS = 1 << 19
"""Words whose ids a worker remembers."""

_LOW = np.uint64(1 << 31)
"""States stay at or above this; below it a coder takes 32 more bits."""


# -- token ids ----------------------------------------------------------------


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


@lru_cache(maxsize=1)
def _tokenizer(file: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(file)


def _id_type(file: str) -> str:
    """How ids are stored until they are coded: in 16 bits if these hold the whole vocabulary."""
    return "<u2" if _tokenizer(file).get_vocab_size() <= 1 << 16 else "<u4"


_MARKS = "!#$%&()*+,-./:;=?@"
"""Some characters that no letter before them joins in a token."""


class WordEncoder:
    """Finds the ids of a word, as bytes, and remembers those of the first words it meets.

    Normalising and cutting a word takes most of the tokenizer's time, and
    leaves a word of Latin letters whole.  So such words go straight to the
    tokenizer's model, in lower case, also if marks follow them.
    """

    def __init__(self, file: str):
        self.tokenizer, self.letters, self.type = _tokenizer(file), _byte_letters(), _id_type(file)
        self.merge, self.known = self.tokenizer.model.tokenize, {}

    def __call__(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            found = self._encode(word)
            if len(self.known) < KNOWN_WORDS:
                self.known[word] = found
        return found

    def _encode(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = [token.id for token in self.merge(word.lower())]
        elif word.isalpha() and max(word) <= "\xff":
            ids = [token.id for token in self.merge("".join([self.letters[b] for b in word.lower().encode()]))]
        else:
            head = word.rstrip(_MARKS)
            if head != word and head.isalpha() and max(head) <= "\xff":
                return self(head) + self(word[len(head):])
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array("H" if self.type == "<u2" else "I", ids).tobytes()


word_encoder = lru_cache(maxsize=1)(WordEncoder)


def _encode(batches: Iterator[pa.RecordBatch], file: str, end: int) -> Iterator[pa.RecordBatch]:
    """The ids of each document, the end included, as little-endian numbers of ``_id_type``.

    This vocabulary ignores white space and joins nothing across it, so a
    text's ids are those of its words.  Each word of a slice is looked up once.
    """
    find = word_encoder(file)
    width = np.dtype(find.type).itemsize
    for batch in slices(batches, limit=SLICE_BYTES):
        lists = pc.ascii_split_whitespace(batch.column("text").cast(pa.large_string()).fill_null(""))
        words = lists.flatten().dictionary_encode()
        parts = [find(word) for word in words.dictionary.to_pylist()]
        known = pa.LargeListArray.from_arrays(
            pa.array(np.append(0, np.cumsum([len(x) for x in parts], dtype=np.int64) // width)), pa.array(np.frombuffer(b"".join(parts), find.type)))
        every = known.take(words.indices)
        at = every.offsets.to_numpy()[lists.offsets.to_numpy()]
        ids = np.insert(every.values.to_numpy(), at[1:], end)
        bounds = width * (at + np.arange(len(at)))
        coded = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), coded.cast(pa.binary())], names=["doc_id", "ids"])


def _count(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "ids", SLICE_BYTES):
        counts = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])


# -- range coding -------------------------------------------------------------


class Frequencies(NamedTuple):
    """The table that coder and decoder share: each id owns ``size`` numbers from ``start`` on."""

    size: np.ndarray
    start: np.ndarray


def frequencies(counts: dict[int, int]) -> Frequencies:
    """Scale counts to whole numbers of at least 1 that add up to 2**SCALE_BITS."""
    total, spare = sum(counts.values()), (1 << SCALE_BITS) - len(counts)
    if spare < 0:
        raise ValueError(f"more than 2**{SCALE_BITS} different ids")
    size = np.zeros(max(counts, default=-1) + 1, np.uint64)
    for i, n in counts.items():
        size[i] = 1 + n * spare // total
    if counts:
        size[size.argmax()] += np.uint64(1 << SCALE_BITS) - size.sum()
    return Frequencies(size, np.cumsum(size) - size)


class Coded(NamedTuple):
    """A coded run of ids."""

    n: int
    data: bytes
    marks: list[int]
    """Where in ``data`` each stretch starts, in 32-bit units."""
    states: bytes
    """The coders' states at the start of each stretch."""
    checks: list[int]
    """CRC-32 of each stretch's ids as little-endian 32-bit numbers."""


def encode(ids: np.ndarray, table: Frequencies) -> Coded:
    """Code a run of ids; the coder works from the last step to the first."""
    n, lanes = len(ids), min(LANES, len(ids))
    size, start = table.size[ids], table.start[ids]
    x = np.full(lanes, _LOW)
    out, marks, states, written = [], [], [], 0
    for step in range(-(-n // lanes) - 1, -1, -1) if n else ():
        f, c = size[step * lanes:(step + 1) * lanes], start[step * lanes:(step + 1) * lanes]
        own = x[:len(f)]
        full = np.flatnonzero(own >= f << np.uint64(63 - SCALE_BITS))
        over = own[full]
        out.append(over.astype("<u4"))
        written += len(full)
        own[full] = over >> np.uint64(32)
        own += own // f * (np.uint64(1 << SCALE_BITS) - f) + c
        if step % CHECKPOINT_STEPS == 0:
            marks.append(written)
            states.append(x.astype("<u8").tobytes())
    stretch = lanes * CHECKPOINT_STEPS
    checks = [zlib.crc32(ids[a:a + stretch].astype("<u4")) for a in range(0, n, stretch or 1)]
    return Coded(n, b"".join(x.tobytes() for x in reversed(out)), [written - m for m in reversed(marks)], b"".join(reversed(states)), checks)


@lru_cache(maxsize=1)
def _owners(sizes: bytes) -> np.ndarray:
    """The id that owns each of the 2**SCALE_BITS numbers."""
    size = np.frombuffer(sizes, np.uint64).astype(np.int64)
    return np.repeat(np.arange(len(size), dtype=np.int32), size)


def decode(coded: Coded, table: Frequencies, stretch: int) -> np.ndarray:
    """The ids from one checkpoint to the next; no other stretch is read."""
    lanes = min(LANES, coded.n)
    owner = _owners(table.size.tobytes())
    x = np.frombuffer(coded.states, "<u8")[stretch * lanes:(stretch + 1) * lanes].astype(np.uint64)
    data, at = np.frombuffer(coded.data, "<u4"), coded.marks[stretch]
    begin = stretch * lanes * CHECKPOINT_STEPS
    out = np.empty(min(coded.n - begin, lanes * CHECKPOINT_STEPS), np.int32)
    for a in range(0, len(out), lanes):
        own = x[:min(lanes, len(out) - a)]
        low = own & np.uint64((1 << SCALE_BITS) - 1)
        ids = owner[low]
        out[a:a + lanes] = ids
        own[:] = table.size[ids] * (own >> np.uint64(SCALE_BITS)) + low - table.start[ids]
        short = np.flatnonzero(own < _LOW)
        own[short] = (own[short] << np.uint64(32)) | data[at:at + len(short)]
        at += len(short)
    if zlib.crc32(out.astype("<i4", copy=False)) != coded.checks[stretch]:
        raise ValueError(f"the archive is damaged: checksum of stretch {stretch}")
    return out


# -- archives -----------------------------------------------------------------

_BLOCKS = "part int, before long, doc_ids array<long>, lengths array<long>, n_ids long, data binary, marks array<long>, states binary, checks array<long>"


def _write_blocks(batches: Iterator[pa.RecordBatch], kind: str, table: Frequencies) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part, before, held, doc_ids, total = TaskContext.get().partitionId(), 0, [], [], 0

    def close():
        coded = encode(np.concatenate(held), table)
        row = {"part": part, "before": before, "doc_ids": doc_ids, "lengths": [len(x) for x in held], "n_ids": coded.n,
               "data": coded.data, "marks": coded.marks, "states": coded.states, "checks": coded.checks}
        return pa.RecordBatch.from_pylist([row], schema=_SCHEMA)

    for batch in batches:
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
            ids = np.frombuffer(ids.as_buffer(), kind)
            held.append(ids)
            doc_ids.append(doc_id)
            total += len(ids)
            if total >= BLOCK_IDS:
                yield close()
                before, held, doc_ids, total = before + total, [], [], 0
    if held:
        yield close()


_LONGS = pa.list_(pa.int64())
_SCHEMA = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", _LONGS), ("lengths", _LONGS), ("n_ids", pa.int64()),
                     ("data", pa.binary()), ("marks", _LONGS), ("states", pa.binary()), ("checks", _LONGS)])


def write_archive(docs: DataFrame, path: str, vocabulary: str | None = None, end: int = END_OF_DOCUMENT) -> None:
    """Write the token ids of all documents to a new archive.

    Documents lie in ascending order of ``doc_id``, those without one first.
    Each ends with the id ``end``, so a missing or empty text is that id alone.
    Repeated rows are stored each.  The ids are first written to shared
    storage, so that a text is encoded once although its ids are read twice: to
    count them and to code them.

    ``vocabulary`` is a file that every executor can open.  It must be one that
    drops white space, like the default.
    """
    spark, file = docs.sparkSession, vocabulary or default_vocabulary()
    kind, encoded = _id_type(file), scratch_path(spark, "encoded")
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(lambda b: _encode(b, file, end), "doc_id long, ids binary").write.option("compression", "zstd").parquet(encoded))
    docs = spark.read.parquet(encoded)
    counts = docs.select("ids").mapInArrow(lambda b: _count(b, kind), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts.write.parquet(f"{path}/frequencies")
    table = _read_table(spark, path)
    # Documents that share an id, or have none, are spread by what they hold.
    order = ["doc_id", F.xxhash64("ids")]
    docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lambda b: _write_blocks(b, kind, table), _BLOCKS).write.parquet(f"{path}/blocks")


def _read_table(spark: SparkSession, path: str) -> Frequencies:
    """The shared frequencies: one row for each id that occurs, so never more than the vocabulary has."""
    return frequencies({r["id"]: r["n"] for r in spark.read.parquet(f"{path}/frequencies").collect()})


_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<long>"
_DOCUMENTS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", _LONGS)])


def _read_blocks(batches: Iterator[pa.RecordBatch], table: Frequencies, with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            coded = Coded(row["n_ids"], row["data"], row["marks"], row["states"], row["checks"])
            ids = np.concatenate([decode(coded, table, s) for s in range(len(coded.marks))])
            ends = np.cumsum(row["lengths"])
            own = np.split(ids, ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - row["lengths"]), pa.array(row["lengths"], pa.int64()),
                 pa.array([zlib.crc32(x) for x in own], pa.int64()),
                 pa.array(own if with_ids else [None] * len(own), _LONGS)], schema=_DOCUMENTS_SCHEMA)


def read_archive(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode an archive: one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers)
    and ``ids``, which ``with_ids=False`` leaves NULL.  A damaged block raises
    an error.
    """
    blocks, table = spark.read.parquet(f"{path}/blocks"), _read_table(spark, path)
    # One number for each part, the ids of all parts before it.
    sizes = sorted(blocks.groupBy("part").agg(F.sum("n_ids")).collect())
    firsts = spark.createDataFrame([(part, int(first)) for (part, _), first in zip(sizes, np.cumsum([0] + [n for _, n in sizes]))], "part int, first long")
    placed = blocks.join(F.broadcast(firsts), "part").withColumn("start", F.col("first") + F.col("before"))
    return placed.mapInArrow(lambda b: _read_blocks(b, table, with_ids), _DOCUMENTS)
