"""Arrow string columns as flat byte arrays: words, hashes and window anchors with numpy.

These helpers run inside tasks. A block holds whole texts, so nothing depends on how Spark
cut the batches, and memory follows ``BLOCK_BYTES`` or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z turned into a-z and all others as they are."""
    return _LOWER[data]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


class Spans:
    """Hashes of any [start, end) of a sequence of 64-bit values, from prefix sums."""

    def __init__(self, values: np.ndarray):
        forward, _ = _power_tables(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * forward[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _powers[1]
        return mix((self.sums[ends] - self.sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


class ByteSpans(Spans):
    """Hashes of spans of bytes. Spans of more than 128 bytes are hashed one by one with BLAKE2, since the
    sums of two long words can be equal (two letters in the Thue-Morse order and its opposite)."""

    def __init__(self, data: np.ndarray):
        super().__init__(_BYTE_VALUE[data])
        self.data = data

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = super().__call__(starts, ends)
        for k in np.flatnonzero(ends - starts > 128):
            hashes[k] = int.from_bytes(blake2b(self.data[starts[k] : ends[k]], digest_size=8).digest(), "little")
        return hashes


def byte_spans(data: np.ndarray) -> ByteSpans:
    return ByteSpans(data)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1 + column.offset)[column.offset :]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8, size, int(offsets[0])), offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows again in slices whose texts hold about BLOCK_BYTES at most (or one text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, ...]:
    """Start and end byte of every word, and for each text the index of its first word."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~breaks[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element of the flat sequence, the index of the text that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def anchored_runs(
    values: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the windows of ``window`` values into runs that share an anchor.

    The anchor of a window is the leftmost of its smallest ``gram``-value hashes, so equal
    windows have equal anchors at the same distance, wherever they stand. Returns first and last
    window start of each run, the anchor's hash and the text's index.
    """
    none = np.empty(0, np.int64)
    n = len(values) - window + 1
    if n <= 0:
        return none, none, np.empty(0, np.uint64), none
    spans = Spans(values)
    at = np.arange(len(values) - gram + 1)
    grams = spans(at, at + gram)
    bits = np.uint64(max(1, len(values)).bit_length())
    low = ((grams >> bits) << bits) | at.astype(np.uint64)
    width, reach = window - gram + 1, 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if width > reach:
        low = np.minimum(low[: len(low) - (width - reach)], low[width - reach :])
    anchor = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = owners(offsets)
    fits = np.flatnonzero(text[:n] == text[window - 1 :])
    if not len(fits):
        return none, none, np.empty(0, np.uint64), none
    anchor = anchor[fits]
    new = np.ones(len(fits), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(fits) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(fits)) - 1
    return fits[first], fits[last], grams[anchor[first]], text[fits[first]]
