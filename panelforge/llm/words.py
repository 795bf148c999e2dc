"""Finding and hashing the words of many texts at once with NumPy.

Texts arrive as Arrow columns inside Spark tasks.  A byte table says which
bytes separate words and how the others are folded (lower case, say); the
words of a whole slice of texts are then found and hashed without a Python
loop over words.  UTF-8 makes this exact: bytes of ASCII characters never
occur inside other characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
"""Text handled at once; a longer text is a slice of its own."""

_CHUNK = 1 << 17
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    if base not in _tables or len(_tables[base]) < n:
        _tables[base] = _powers(base, max(n, _CHUNK + 1))
    return _tables[base][:n]


def byte_table(separators: bytes, digits_alike: bool = False) -> np.ndarray:
    """How each byte is folded: 0 for separators, A-Z as a-z, others as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    if digits_alike:
        table[ord("0"):ord("9") + 1] = ord("0")
    table[list(separators)] = 0
    return table


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
SPACED = byte_table(WHITE_SPACE)
"""Words are runs of anything but ASCII white space."""
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
"""Words are runs of ASCII letters, digits and non-ASCII characters."""


class Words(NamedTuple):
    """Words of a slice of texts, in order."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    """Byte positions in ``data``."""
    first: np.ndarray
    """Index of the first word of each text, and the number of words at the end."""
    data: np.ndarray
    """The texts' UTF-8 bytes, each text followed by a line feed."""
    text_starts: np.ndarray
    """Byte position of each text, and the length of ``data`` at the end."""


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one text."""
    for batch in batches:
        size = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(group, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with a line feed after each, and where each text starts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(size + 1)])
    one = pa.LargeListArray.from_arrays(pa.array([0, len(texts)], pa.int64()), texts)
    data = pc.binary_join(one, pa.scalar("\n", pa.large_string())).cast(pa.large_binary())[0].as_buffer()
    out = np.frombuffer(data, dtype=np.uint8)
    return (np.concatenate([out, np.frombuffer(b"\n", np.uint8)]) if len(texts) else out), starts


def scan_words(texts: pa.Array, table: np.ndarray = SPACED) -> Words:
    """Find and hash all words of ``texts``; a missing text has none."""
    data, text_starts = joined(texts)
    hashes, starts, ends = [], [], []
    at, n = 0, len(data)
    while at < n:
        stop = min(n, at + _CHUNK)
        folded = table[data[at:stop]]
        while stop < n and folded[-1]:
            gaps = np.flatnonzero(folded == 0)
            if len(gaps):
                folded = folded[: gaps[-1] + 1]
            else:
                folded = np.concatenate([folded, table[data[at + len(folded):at + len(folded) + _CHUNK]]])
            stop = at + len(folded)
        edges = np.flatnonzero(np.diff(folded != 0, prepend=False, append=False))
        a, b = edges[::2], edges[1::2]
        total = np.zeros(len(folded) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[folded] * _power_table(_MULTIPLIER, len(folded)), out=total[1:])
        hashes.append(mix((total[b] - total[a]) * _power_table(_INVERSE, len(folded) + 1)[a]))
        starts.append(a + at)
        ends.append(b + at)
        at = stop
    cat = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts_, ends_ = cat(starts, np.int64), cat(ends, np.int64)
    return Words(cat(hashes, np.uint64), starts_, ends_, np.searchsorted(starts_, text_starts), data, text_starts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words (none if there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_MULTIPLIER) + words[i:i + n]
    return mix(total)


def sequence_hashes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[first[i]:first[i + 1]]``, order included."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_MULTIPLIER, len(values)), out=total[1:])
    return mix((total[first[1:]] - total[first[:-1]]) * _power_table(_INVERSE, len(values) + 1)[first[:-1]])
