"""Removing lines that nearly repeat, across and within documents.

Lines are normalised (case, digits and punctuation don't count).  Two lines are
linked if their edit similarity is 0.8 or more.  Of each group of linked lines
the earliest occurrence stays.

The SimHash of a line has four blocks of 64 bits, one for each quarter of its
words.  By the pigeonhole principle, changes in up to three places leave a block
as it was.  So lines meet that have a block in common, and among lines that meet
edit similarity alone decides.  Blocks of the first half are counted from the
line's start, the others from its end, so a word more or less moves few of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import repeat
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.lines import remove_lines
from panelforge.llm.words import ALPHANUMERIC, Words, byte_table, joined, mix, scan_words, sequence_hashes, slices
from panelforge.operators.graph import connected_components
from panelforge.session import scratch_path

MIN_WORDS = 5
"""Shorter lines carry structure and stay."""
BLOCKS = 4
BITS = 72
"""Most bits of 256 in which lines with a common block may differ; strangers differ in some 90."""
SIMILARITY = 0.8
MANY_WORDS = 32
CHANGED_WORDS = 0.35
"""Lines of many words are compared letter by letter only if at most this share of the words changed.

Lines with an edit similarity of 0.8 have some 0.3 at most, since few letters stay when a word is replaced.
"""
BATCH_LINES = 2_000
"""Lines with a common block are compared in batches of this size, each with each."""

_FOLDED = byte_table(bytes(np.flatnonzero(ALPHANUMERIC == 0).tolist()), digits_alike=True)
_LENGTHS = np.array([3, 4, 5, *(m << k for k in range(40) for m in (6, 8, 10))])
"""Words of a block: few different numbers, so that lines of nearly equal length mostly have the same."""
_STEPS = sorted(((p, q) for p in range(5) for q in range(5) if p or q), key=lambda s: (max(s), -min(s)))
"""How many words of two lines may be passed over to reach equal ones, nearest first."""
_SPREAD = np.array([sum(1 << 8 * k for k in range(8) if byte >> k & 1) for byte in range(256)], dtype="<u8")


def simhash(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bit k of a run's code says whether most of its word hashes have bit k set.

    Eight counters of one byte share a number, so runs are counted in stretches
    of up to 255 words.
    """
    n = np.diff(first)
    stretches = -(-n // 255)
    lead = np.cumsum(stretches) - stretches
    starts = np.repeat(first[:-1], stretches) + 255 * (np.arange(stretches.sum()) - np.repeat(lead, stretches))
    code = np.zeros(len(n), np.uint64)
    for b in range(8 if len(n) else 0):
        lanes = np.add.reduceat(_SPREAD[((words >> np.uint64(8 * b)) & np.uint64(255)).astype(np.int64)], starts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), lead, axis=0)
        code |= np.packbits(2 * counts > n[:, None], axis=1, bitorder="little").reshape(-1).astype(np.uint64) << np.uint64(8 * b)
    return code


def block_codes(words: Words, bounds: np.ndarray) -> np.ndarray:
    """The SimHashes of each line's four blocks; blocks of short lines overlap."""
    quarter = np.maximum(np.diff(bounds) // BLOCKS, _LENGTHS[0])
    size = np.minimum(_LENGTHS[np.searchsorted(_LENGTHS, quarter, side="right") - 1], np.diff(bounds))
    start, end = bounds[:-1], bounds[1:]
    first = np.append(0, np.cumsum(size))
    codes = []
    for at in (start, np.minimum(start + size, end - size), np.maximum(end - 2 * size, start), end - size):
        codes.append(simhash(words.hashes[np.repeat(at - first[:-1], size) + np.arange(first[-1])], first))
    return np.stack(codes, axis=1)


def _places(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each line in ``data``, its text and its number in the text."""
    starts = np.concatenate([[0], np.flatnonzero(data == 10) + 1])[:-1]
    text = np.searchsorted(text_starts, starts, side="right") - 1
    return starts, text, np.arange(len(starts)) - np.searchsorted(starts, text_starts)[text]


def _long_lines(batch: pa.RecordBatch, min_words: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the lines with at least ``min_words``, where each line's begin, its text and its number."""
    words = scan_words(batch.column("text"), _FOLDED)
    starts, text, number = _places(words.data, words.text_starts)
    first = np.searchsorted(words.starts, np.append(starts, len(words.data)))
    n = np.diff(first)
    long = n >= max(min_words, 1)
    stay = np.repeat(long, n)
    words = words._replace(hashes=words.hashes[stay], starts=words.starts[stay], ends=words.ends[stay])
    return words, np.concatenate([[0], np.cumsum(n[long])]), text[long], number[long]


def _scan(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, bounds, text, number = _long_lines(batch, min_words)
        form, codes = sequence_hashes(words.hashes, bounds), block_codes(words, bounds)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(text)), pa.array(number, pa.int32()),
             *(pa.array(np.ascontiguousarray(c).view(np.int64)) for c in (form, *codes.T))], names=["doc_id", "line", "form", *_CODES])


_CODES = [f"code{i}" for i in range(BLOCKS)]


def normal(line: str) -> str:
    """The line's words as they are compared."""
    return b" ".join(line.encode().translate(_FOLDED.tobytes()).replace(b"\0", b" ").split()).decode()


def edit_distance(a: Sequence[str], b: Sequence[str]) -> int:
    """Fewest insertions, deletions and replacements of characters, or words, that turn ``a`` into ``b``.

    A column of the usual table is two numbers, whose bits say where it rises
    and falls, so a column takes a few operations on whole numbers.
    """
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[:len(a) - end], b[:len(b) - end]
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    if not a or not b:
        return len(a) + len(b)
    at: dict[str, int] = {}
    for i, c in enumerate(a):
        at[c] = at.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    rise, fall = full, 0
    for same in map(at.get, b, repeat(0)):
        level = ((((same & rise) + rise) ^ rise) | same | fall) & full
        up = (fall | full ^ (level | rise)) << 1 | 1
        rise = ((rise & level) << 1 | full ^ (level | up)) & full
        fall = level & up
    return len(b) + rise.bit_count() - fall.bit_count()


class Line(NamedTuple):
    text: str
    words: list[str]


def as_compared(line: str) -> Line:
    text = normal(line)
    return Line(text, text.split(" "))


def aligned_changes(a: Sequence[str], b: Sequence[str], most: float) -> tuple[int, int]:
    """Letters and words that change if words of ``a`` and ``b`` are matched from left to right.

    The edit distances of the letters and of the words are at most this.  After
    a change, matching goes on at the nearest equal words.  It ends early once
    more than ``most`` letters changed.
    """
    i, j, letters, words = 0, 0, 0, 0
    while letters <= most:
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j = i + 1, j + 1
        if i == len(a) and j == len(b):
            break
        p, q = next(((p, q) for p, q in _STEPS if i + p < len(a) and j + q < len(b) and a[i + p] == b[j + q]), (len(a) - i, len(b) - j))
        old, new = (sum(map(len, part)) + len(part) for part in (a[i:i + p], b[j:j + q]))
        letters += max(old, new) - (p > 0 and q > 0)
        words += max(p, q)
        i, j = i + p, j + q
    return letters, words


def similar(a: Line, b: Line) -> bool:
    """Whether the edit similarity is high enough; quick tests come first."""
    longest = max(len(a.text), len(b.text))
    allowed = (1 - SIMILARITY) * longest + 1e-9
    if abs(len(a.text) - len(b.text)) > allowed:
        return False
    letters, words = aligned_changes(a.words, b.words, allowed)
    if letters <= allowed and words <= CHANGED_WORDS * max(len(a.words), len(b.words)):
        return True
    x, y = a.text.split(), b.text.split()
    if min(len(x), len(y)) > MANY_WORDS:
        most = max(len(x), len(y))
        changed = CHANGED_WORDS * most
        if most - (Counter(x) & Counter(y)).total() > changed or edit_distance(x, y) > changed:
            return False
    return edit_distance(a.text, b.text) <= allowed


def _link(ids: np.ndarray, lines: list[Line], codes: np.ndarray, block: int) -> Iterator[tuple[int, int]]:
    """Links that connect all lines which chains of similar lines connect.

    The lines share the given block.  Two that share an earlier one too are
    compared there, not here.  Lines whose SimHashes differ in as many bits as
    those of strangers need no closer look.
    """
    size, left = np.array([len(x.text) for x in lines]), np.arange(len(ids))
    while len(left) > 1:
        seed, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            other = codes[:, left] ^ codes[:, x, None]
            far = np.abs(size[left] - size[x]) > (1 - SIMILARITY) * np.maximum(size[left], size[x]) + 1e-9
            here = np.flatnonzero(~far & (other[:block] != 0).all(axis=0) & (np.bitwise_count(other).sum(axis=0, dtype=np.int64) <= BITS))
            near = [i for i in here if similar(lines[x], lines[left[i]])]
            if not near:
                continue
            yield from ((ids[i], ids[seed]) for i in left[near])
            queue.extend(left[near])
            left = np.delete(left, near)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the lines of each group; rows of a group follow one another."""
    held: list[pa.RecordBatch] = []

    def links(rows: pa.Table) -> pa.RecordBatch:
        group = np.stack([rows.column(c).to_numpy() for c in ("key", "i", "j")])
        starts = np.flatnonzero(np.r_[True, (group[:, 1:] != group[:, :-1]).any(axis=0)]) if rows.num_rows else np.zeros(0, int)
        ids, lines = rows.column("node").to_numpy(), [as_compared(x) for x in rows.column("text").to_pylist()]
        block, codes = rows.column("block").to_numpy(), np.stack([rows.column(c).to_numpy() for c in _CODES]).view(np.uint64)
        found = {pair for a, b in zip(starts, [*starts[1:], len(ids)])
                 for pair in _link(ids[a:b], lines[a:b], codes[:, a:b], block[a])}
        return pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], names=["src", "dst"])

    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(c)[-1] for c in ("key", "i", "j")]
        cut = batch.num_rows
        while cut and [batch.column(c)[cut - 1] for c in ("key", "i", "j")] == last:
            cut -= 1
        if cut:
            yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = [batch.slice(cut)]
        elif held and [held[-1].column(c)[-1] for c in ("key", "i", "j")] != last:
            yield links(pa.Table.from_batches(held))
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield links(pa.Table.from_batches(held))


_FILTER_BITS = 26
"""Size of the filter of wanted lines: 8 MB, however many lines there are."""


def _filter_bits(doc: np.ndarray, line: np.ndarray) -> np.ndarray:
    return mix(mix(doc.astype(np.uint64)) + line.astype(np.uint64)) & np.uint64((1 << _FILTER_BITS) - 1)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = _filter_bits(batch.column("doc_id").to_numpy(), batch.column("line").to_numpy())
        mask = np.uint64(1) << (bits & np.uint64(63))
        yield pa.RecordBatch.from_arrays([pa.array((bits >> np.uint64(6)).view(np.int64)), pa.array(mask.view(np.int64))], names=["slot", "mask"])


def _pick(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The lines that the filter lets through: all wanted ones and a few others."""
    for batch in slices(batches):
        data, text_starts = joined(batch.column("text"))
        starts, text, number = _places(data, text_starts)
        ids = batch.column("doc_id").to_numpy()[text]
        bits = _filter_bits(ids, number)
        hit = np.flatnonzero(marks[(bits >> np.uint64(6)).astype(np.int64)] >> (bits & np.uint64(63)) & np.uint64(1))
        ends = np.append(starts[1:], len(data)) - 1
        lines = [data[a:b].tobytes().decode() for a, b in zip(starts[hit], ends[hit])]
        yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(number[hit], pa.int32()), pa.array(lines, pa.string())], names=["_id", "_line", "text"])


def _line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add the text of each line (``doc_id``, ``line``) of ``wanted``.

    A filter of fixed size goes to every task, so that only wanted lines, not
    whole documents, are shuffled for the join.
    """
    slots = wanted.select("doc_id", "line").mapInArrow(_mark, "slot long, mask long").groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    marks = np.zeros(1 << _FILTER_BITS - 6, np.uint64)
    marks[slots.column("slot").to_numpy()] = slots.column("mask").to_numpy().view(np.uint64)
    sent = docs.sparkSession.sparkContext.broadcast(marks)
    texts = docs.mapInArrow(lambda b: _pick(b, sent.value), "_id long, _line int, text string").dropDuplicates(["_id", "_line"])
    return wanted.join(texts, (F.col("doc_id") == F.col("_id")) & (F.col("line") == F.col("_line")))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id`` and ``line`` of every line that has an earlier equal or linked one.

    Earlier means a smaller ``doc_id`` or, within it, a smaller line number.
    Documents without an id or text have no such lines.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    codes = ", ".join(f"{c} long" for c in _CODES)
    lines = stored(docs.mapInArrow(lambda b: _scan(b, min_words), f"doc_id long, line int, form long, {codes}"), "lines")
    place = F.struct("doc_id", "line")
    forms = lines.groupBy("form").agg(*(F.any_value(c).alias(c) for c in _CODES), F.min(place).alias("first"), F.max(place).alias("last"))
    forms = stored(forms.withColumn("node", F.monotonically_increasing_id()), "forms")

    keys = forms.select("node", *_CODES, F.posexplode(F.array(*_CODES)).alias("block", "code")).withColumn("key", F.xxhash64("block", "code"))
    # Lines that all share an earlier block too have met there.
    again = [(F.col("block") > i) & (F.min(c) == F.max(c)) for i, c in enumerate(_CODES[:-1])]
    shared = (keys.groupBy("block", F.col("key").alias("_key")).agg(F.count(F.lit(1)).alias("n"), reduce(or_, again).alias("again"))
              .where("n > 1 AND NOT again").select("_key", "n"))
    met = stored(keys.join(shared, F.col("key") == F.col("_key"))
                 .select("node", "key", "block", *_CODES, F.ceil(F.col("n") / BATCH_LINES).cast("int").alias("parts")), "met")
    texts = _line_texts(docs, forms.join(met.select("node").distinct(), "node").select("node", "first.*")).select("node", "text")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: i != F.col("own")))
    tasks = met.join(texts, "node").withColumn("own", own).withColumn("other", F.explode(others)).select(
        "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "block", *_CODES, "node", "text")
    tasks = tasks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "key", "i", "j").sortWithinPartitions("key", "i", "j", "node")
    groups = connected_components(tasks.mapInArrow(_compare, "src long, dst long"))

    joined = forms.join(groups.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
    grouped = joined.where("component IS NOT NULL")
    keep = grouped.groupBy(F.col("component").alias("_component")).agg(F.min("first").alias("keep"))
    again = (joined.where("component IS NULL").select(F.col("form").alias("_form"), F.col("first").alias("keep"), "last")
             .union(grouped.join(keep, F.col("component") == F.col("_component")).select("form", "keep", "last"))
             .where("keep < last"))
    return lines.join(again, F.col("form") == F.col("_form")).where(F.col("keep") < place).select("doc_id", "line")


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without nearly repeated lines.

    Returns each document as a struct ``row`` with the remaining text, and
    ``removed``: start and length of each line that went, in code points of
    the old text.  Every row stays, if need be with an empty text.  Rows that
    repeat a ``doc_id`` are one document; rows without one, or without a text,
    come back unchanged.
    """
    return remove_lines(docs, repeated_lines(docs, min_words))
