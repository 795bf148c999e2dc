"""Near-duplicate documents: SuperMinHash signatures, banding, verification, grouping.

1. Each document becomes a set of hashed word runs and a signature.  Documents
   with equal sets form a class, of which one document goes on.
2. Documents that agree on one band of the signature are candidates.  Each is
   tied to the first document of its bucket only; components of these ties are
   clusters outside of which no links exist.
3. Clusters are compared on full sets, large ones in pairs of bounded blocks.
   Within a block a search from document to document stops as soon as all are
   reached, so neither buckets nor groups are expanded into pairs.
4. Components of the confirmed links are the groups of near-duplicates.

Bands are as long as the wanted similarity allows: a pair that just reaches it is
missed with a probability below one in 100,000, and a more similar pair less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.words import mix, scan_words, slices, window_hashes
from panelforge.operators.graph import connected_components
from panelforge.session import scratch_path

SHINGLE = 5
PERCENT = 85
SLOTS = 256
"""Length of a signature, a power of two."""
MISSED = 1e-5
"""Highest probability that no band of two documents agrees which are just similar enough."""
BLOCK_SHINGLES = 500_000
BLOCK_DOCUMENTS = 1_000

_EMPTY = np.uint64(2**64 - 1)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted hashes of each text's runs of ``size`` words.

    A text with fewer words has its whole sequence as one run; a text without
    words has none.
    """
    words = scan_words(texts)
    out = []
    for a, b in zip(words.first, words.first[1:]):
        out.append(np.unique(window_hashes(words.hashes[a:b], min(size, b - a))) if b > a else np.zeros(0, np.uint64))
    return out


def superminhash(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """One signature per set; two signatures agree in a slot as often as the sets are similar.

    An element visits the slots in an order of its own, drawn from its hash,
    and offers its rank in that order plus a random fraction.  The smallest
    offer stays.  Later visits only offer more, so a set is done as soon as
    all its slots are taken: after one visit for a large set.
    """
    sizes = np.array([len(s) for s in sets])
    out = np.full((len(sets), slots), _EMPTY)
    doc = np.repeat(np.arange(len(sets)), sizes)
    element = np.concatenate([*sets, np.zeros(0, np.uint64)])
    step, shift, last = mix(element) | np.uint64(1), mix(element + _GOLDEN), np.uint64(slots - 1)
    for rank in range(slots):
        if not len(element):
            break
        slot = ((step * np.uint64(rank) + shift) & last).astype(np.int64)
        offer = (np.uint64(rank) << np.uint64(48)) | (mix(element + np.uint64((rank + 2) * int(_GOLDEN) % 2**64)) >> np.uint64(16))
        np.minimum.at(out.reshape(-1), doc * slots + slot, offer)
        present = doc[np.flatnonzero(np.diff(doc, prepend=-1))]
        open_ = np.zeros(len(sets), bool)
        open_[present] = (out[present] == _EMPTY).any(axis=1)
        if not open_[present].all():
            stay = open_[doc]
            doc, element, step, shift = doc[stay], element[stay], step[stay], shift[stay]
    return out


def band_rows(percent: int) -> int:
    """The most slots in a band with which pairs at ``percent`` still meet."""
    alike = percent / 100
    return max([r for r in range(1, SLOTS + 1) if (1 - alike**r) ** (SLOTS // r) <= MISSED], default=1)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """A hash of every ``rows`` consecutive slots and of their place."""
    bands = signatures.shape[1] // rows
    parts = signatures[:, : bands * rows].reshape(len(signatures), bands, rows)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for i in range(rows):
        key = mix(key * _GOLDEN + parts[:, :, i])
    return key


_SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))])


def _sign(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"))
        keys = band_keys(superminhash(sets), rows).view(np.int64)
        digest = lambda salt: pa.array(np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64))
        offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), digest(1), digest(2),
             pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1)))], schema=_SIGNED)


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set, the index of the first set that links of at least ``percent`` reach."""
    group = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    values, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(tokens, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(values), bool)
    left = np.arange(len(sets))
    while len(left) > 1:
        seed, queue = left[0], [left[0]]
        tokens, left = tokens[sizes[seed]:], left[1:]
        while queue and len(left):
            x = queue.pop()
            marked[own[x]] = True
            common = np.add.reduceat(marked[tokens], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
            marked[own[x]] = False
            near = 100 * common >= percent * (sizes[x] + sizes[left] - common)
            if near.any():
                group[left[near]] = seed
                queue.extend(left[near])
                tokens, left = tokens[np.repeat(~near, sizes[left])], left[~near]
    return group


def _verify(table: pa.Table, percent: int) -> pa.Table:
    table = table.combine_chunks().sort_by("node")
    ids = table.column("node").to_numpy()
    group = linked(shingle_sets(pa.concat_arrays(table.column("text").chunks)), percent)
    return pa.table({"src": ids, "dst": ids[group]})


def _in_blocks(clusters: DataFrame) -> DataFrame:
    """Give each row of (node, component, n_shingles) the pairs of blocks in which it is compared."""
    size = clusters.groupBy(F.col("component").alias("_c")).agg(
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return clusters.join(size, F.col("component") == F.col("_c")).select("node", "component", "blocks", own.alias("own"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of word runs are at least ``percent`` % alike.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that can be reached over such links, one row per input row.
    Texts without words are linked with nothing.  Rows that repeat a
    ``doc_id`` are one document; a row without one has no ``component_id``.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    rows = band_rows(percent)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(docs.mapInArrow(lambda b: _sign(b, rows), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")
    classes = (signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b", "n_shingles")
               .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    classes = stored(classes, "classes")

    keys = classes.select("node", F.explode("bands").alias("key"))
    buckets = (keys.groupBy(F.col("key").alias("_key")).agg(F.min("node").alias("first"), F.max("node").alias("last"))
               .where("first < last").select("_key", "first"))
    ties = keys.join(buckets, F.col("key") == F.col("_key")).select(F.col("node").alias("src"), F.col("first").alias("dst"))
    clusters = connected_components(ties).join(classes.select("node", "n_shingles"), "node")

    placed = _in_blocks(clusters)
    texts = docs.withColumnRenamed("doc_id", "node")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("own")))
    tasks = placed.join(texts, "node").withColumn("other", F.explode(others)).select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "text")
    links = tasks.groupBy("component", "i", "j").applyInArrow(lambda t: _verify(t, percent), "src long, dst long")
    groups = connected_components(links).select(F.col("node").alias("_node"), "component")

    classes = classes.select(F.col("set_a").alias("_a"), F.col("set_b").alias("_b"), F.col("n_shingles").alias("_n"), "node")
    found = classes.join(groups, F.col("node") == F.col("_node"), "left").select("_a", "_b", "_n", F.coalesce("component", "node").alias("component"))
    same = (F.col("set_a") == F.col("_a")) & (F.col("set_b") == F.col("_b")) & (F.col("n_shingles") == F.col("_n"))
    return signed.join(found, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def keep_one(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near-duplicates, unchanged, and all others; rows without an id stay."""
    spare = near_duplicates(docs, percent).where("component_id < doc_id").select(F.col("doc_id").alias("_spare")).distinct()
    return docs.join(spare, docs["doc_id"] == spare["_spare"], "left_anti")
