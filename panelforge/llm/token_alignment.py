"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut the same bytes.  Wherever a token of each ends, a group
ends, and all tokens of a group are linked across the tokenizers.  How many
documents link a pair of token ids tells how firmly the ids belong together.

The work on tokens is done on whole Arrow columns: lists are flattened with the
index of their parent, token lengths are summed up within each parent, and the
ends of both sides are joined.  Neither tokenizer joins anything across a single
space between two visible characters.  So texts are first cut there into
phrases, and each different phrase of a slice is encoded and aligned once.

Pairs are counted per slice, and Spark merges the counts.  The commonest pairs,
a table of fixed size, are known to all tasks; the counts of all others are
joined.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm import packing
from panelforge.llm.words import joined, slices
from panelforge.session import scratch_path

SLICE_BYTES = 1 << 20
"""Text aligned at once; a task needs about 100 times as much memory."""
SLICE_PAIRS = 1 << 17
"""Pairs weighed at once; a document with more is a slice of its own."""
COMMON_PAIRS = 1 << 18
"""Pairs whose counts all tasks know."""
_SECOND = 1 << 20
"""A pair is one number, first id * _SECOND + second id."""


def default_pieces() -> str:
    """The second tokenizer's model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=1)
def byte_tokenizer(file: str):
    """A function from phrases to lists of ids, and the bytes of each id."""
    tokenizer = packing.encoding(file)
    entries = [tokenizer.decode_single_token_bytes(i) for i in range(tokenizer.n_vocab)]
    return lambda phrases: list(map(tokenizer.encode_ordinary, phrases)), pa.array(entries, pa.large_binary())


@lru_cache(maxsize=1)
def piece_tokenizer(file: str):
    """The same for a tokenizer that puts a space before each text by itself."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=file)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    entries = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return lambda phrases: pieces.encode([phrase[1:] for phrase in phrases], num_threads=1), pa.array(entries, pa.large_binary())


_VISIBLE = np.arange(256) > 0x20
_STARTS_VISIBLE = _VISIBLE & ~np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
"""No white space beyond ASCII starts with any other byte."""
_WHITE_BEFORE_LAST = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])
"""The last byte but one of any white space beyond ASCII."""


def phrases(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts, a space before each, cut before single spaces; and the first phrase of each text."""
    data, starts = joined(texts)
    data = np.append(np.uint8(0x20), data[:-1])
    data[starts[:-1]] = 0x20
    space = np.flatnonzero(data[2:-1] == 0x20) + 2
    white = _WHITE_BEFORE_LAST[data[space - 2]] & (data[space - 1] >= 0x80)
    single = space[_VISIBLE[data[space - 1]] & ~white & _STARTS_VISIBLE[data[space + 1]]]
    offsets = np.sort(np.concatenate([single, starts]), kind="stable")
    offsets = offsets[np.diff(offsets, prepend=-1) > 0]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]), np.searchsorted(offsets, starts)


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), values)


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def _tokens(lists: list, entries: pa.Array, texts: pa.Array) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The tokens of all phrases with the byte where each ends, tokens per phrase, and whether they give the phrase back."""
    size = np.fromiter(map(len, lists), np.int64, len(lists))
    ids = pa.array(np.fromiter(chain.from_iterable(lists), np.int64, size.sum()))
    nested = _lists(_offsets(size), ids)
    phrase = pc.list_parent_indices(nested)
    total = pc.cumulative_sum(pc.binary_length(entries).take(ids))
    before = pa.array(np.append(0, total.to_numpy())[_offsets(size)[:-1]]).take(phrase)
    same = pc.equal(pc.binary_join(_lists(_offsets(size), entries.take(ids)), pa.scalar(b"", pa.large_binary())), texts.cast(pa.large_binary()))
    return pa.table({"phrase": phrase, "end": pc.subtract(total, before), "id": ids}), size, same.to_numpy(zero_copy_only=False)


def _joined_ids(tokens: pa.Table, per_group: np.ndarray) -> pa.Array:
    return pc.binary_join(_lists(_offsets(per_group), tokens["id"].combine_chunks().cast(pa.large_string())), pa.scalar(",", pa.large_string()))


def _key(tokens: pa.Table) -> np.ndarray:
    return (tokens["phrase"].to_numpy() << 32) + tokens["end"].to_numpy()


def _align(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    tokenizers = byte_tokenizer(files[0]), piece_tokenizer(files[1])
    for batch in slices(batches, limit=SLICE_BYTES):
        every, first = phrases(batch.column("text"))
        every = every.dictionary_encode()
        known, at = every.dictionary, every.indices.to_numpy()
        texts = known.to_pylist()
        sides, sizes, same = zip(*(_tokens(encode(texts), entries, known) for encode, entries in tokenizers))
        good = same[0] & same[1]
        sides = [t.filter(pa.array(good[t["phrase"].to_numpy()])) for t in sides]

        # Groups, in order: each is known by the phrase and byte where it ends.
        ends = _key(sides[0].select(["phrase", "end"]).join(sides[1].select(["phrase", "end"]), ["phrase", "end"], join_type="inner", use_threads=False))
        ends.sort()
        groups = [np.searchsorted(ends, _key(t)) for t in sides]
        per_group = [np.bincount(g, minlength=len(ends)) for g in groups]
        n_groups = np.bincount(ends >> 32, minlength=len(known))
        in_phrase = _offsets(n_groups)
        n_links = np.diff(_offsets(per_group[0] * per_group[1])[in_phrase])
        written = pc.binary_join_element_wise(*(_joined_ids(t, n) for t, n in zip(sides, per_group)), pa.scalar("|", pa.large_string()))
        semicolon = pa.scalar(";", pa.large_string())
        written = pc.binary_join(_lists(in_phrase, written), semicolon)

        # Different pairs of each phrase.  Repeated ids of a group are counted before they are paired.
        counted = [pa.table({"group": g, name: t["id"]}).group_by(["group", name], use_threads=False).aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"])
                   for g, t, name in zip(groups, sides, "ab")]
        pairs = counted[0].join(counted[1], "group", join_type="inner", use_threads=False)
        phrase = ends[pairs["group"].to_numpy()] >> 32
        order = np.argsort(phrase, kind="stable")
        pair = (pairs["a"].to_numpy() * _SECOND + pairs["b"].to_numpy())[order]
        links = (pairs["n_a"].to_numpy() * pairs["n_b"].to_numpy())[order]
        in_phrase = _offsets(np.bincount(phrase, minlength=len(known)))

        # From phrases to documents.
        whole = np.logical_and.reduceat(good[at], first[:-1]) & (pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False) > 0)
        sums = [np.where(whole, np.add.reduceat(n[at], first[:-1]), 0) for n in (*sizes, n_groups, n_links)]
        lines = pc.binary_join(_lists(first, written.take(pa.array(at))), semicolon)
        digests = [hashlib.sha256(line.as_buffer()).hexdigest() if ok else "" for line, ok in zip(lines, whole)]
        size = np.where(np.repeat(whole, np.diff(first)), np.diff(in_phrase)[at], 0)
        source = np.repeat(in_phrase[at] - _offsets(size)[:-1], size) + np.arange(size.sum())
        doc = np.repeat(np.repeat(np.arange(batch.num_rows), np.diff(first)), size)
        held = pa.table({"doc": doc, "pair": pair[source], "links": links[source]}).group_by(["doc", "pair"], use_threads=False).aggregate([("links", "sum")])
        order = pa.array(np.argsort(held["doc"].to_numpy(), kind="stable"))
        in_doc = _offsets(np.bincount(held["doc"].to_numpy(), minlength=batch.num_rows))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, sums), pa.array(digests),
             *(_lists(in_doc, held[c].combine_chunks().take(order)).cast(pa.list_(pa.int64())) for c in ("pair", "links_sum"))],
            names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a batch each pair is linked."""
    for batch in batches:
        counts = pa.table({"pair": batch.column("pairs").flatten()}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
        yield from counts.rename_columns(["pair", "n"]).combine_chunks().to_batches()


def _few_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about SLICE_PAIRS pairs, or one document."""
    for batch in batches:
        group = np.cumsum(np.diff(batch.column("pairs").offsets.to_numpy()), dtype=np.int64) // SLICE_PAIRS
        cuts = np.flatnonzero(np.diff(group, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def _weigh(batches: Iterator[pa.RecordBatch], common: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of the common pairs of each document and list its other pairs."""
    known, n, best = common
    for batch in _few_pairs(batches):
        pairs, links = (batch.column(c).flatten().to_numpy() for c in ("pairs", "links"))
        bounds = batch.column("pairs").offsets.to_numpy()
        bounds = bounds - bounds[0]
        at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
        hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
        at = at[hit]
        sums = []
        for value in (best[at], n[at]):
            each = np.zeros(len(pairs), np.int64)
            each[hit] = links[hit] * value
            sums.append(pa.array(np.diff(_offsets(each)[bounds])))
        rest = pa.StructArray.from_arrays([pa.array(pairs[~hit]), pa.array(links[~hit])], names=["pair", "links"])
        rest = _lists(_offsets(~hit)[bounds], rest)
        kept = [c for c in batch.schema.names if c not in ("pairs", "links")]
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, kept), *sums, rest.cast(pa.list_(rest.type.value_type))], names=[*kept, "n_best", "count_sum", "rest"])


_SUMS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def align(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a) and a piece tokenizer (b) in every document.

    Returns ``doc_id``, tokens of each (``n_a``, ``n_b``), ``n_groups``,
    ``n_links``, ``groups_sha256`` (of the groups written as
    ``a1,a2|b1;a3|b2,b3``), and two figures on how usual the links are.  A
    pair of ids counts once for each document that links it.  ``count_sum``
    adds up the counts of all links; ``n_best`` is the number of links whose
    pair has the highest count of all pairs with the same first id.

    Both tokenizers see a space before the text.  A missing or empty text, or
    one that either tokenizer doesn't give back exactly, has zeros and an empty
    digest.  Repeated rows count each, also where their ``doc_id`` is NULL.
    Both files must be ones that every executor can open.
    """
    spark = docs.sparkSession
    files = vocabulary or packing.default_vocabulary(), pieces or default_pieces()
    aligned, counts, weighed = (scratch_path(spark, name) for name in ("aligned", "pair-counts", "weighed"))
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(lambda b: _align(b, files), f"{_SUMS}, pairs array<long>, links array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(aligned))
    stored = spark.read.parquet(aligned)

    n = stored.select("pairs").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    first = Window.partitionBy(F.shiftright("pair", _SECOND.bit_length() - 1))  # never more rows than the second vocabulary
    n.withColumn("best", (F.col("n") == F.max("n").over(first)).cast("long")).write.parquet(counts)
    pairs = spark.read.parquet(counts)
    top = pairs.orderBy(F.desc("n"), "pair").limit(common_pairs).toArrow().sort_by("pair")
    sent = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("pair", "n", "best")))

    (stored.mapInArrow(lambda b: _weigh(b, sent.value), f"{_SUMS}, row long, n_best long, count_sum long, rest array<struct<pair: long, links: long>>")
     .write.parquet(weighed))
    found = spark.read.parquet(weighed)
    rare = (found.select("row", F.inline("rest")).join(pairs, "pair").groupBy("row")
            .agg(F.sum(F.col("links") * F.col("best")).alias("rare_best"), F.sum(F.col("links") * F.col("n")).alias("rare_sum")))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return found.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "rare_best"), plus("count_sum", "rare_sum"), "groups_sha256")
