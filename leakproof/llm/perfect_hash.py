"""Minimal perfect hashing: n keys to the numbers 0 to n - 1, in a few bits a key."""

from __future__ import annotations

import numpy as np

from leakproof.llm.text_arrays import mix

_ROOM = 2  # places for each key that a level still has to place


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key, to tell a stored key from one that was never stored."""
    return (mix(keys.astype(np.int64).view(np.uint64) ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """Levels of bits. A key sets the bit of its place if no other key of the level wants it; the
    others go to the next level. A key's number is the count of bits set before its own."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(bits) - bits for bits in (x.astype(np.int64) for x in levels)]
        self.before = np.cumsum([0] + [int(x.sum()) for x in levels])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """From distinct 64-bit integer keys."""
        left, levels = keys.astype(np.int64).view(np.uint64), []
        while len(left):
            size = _ROOM * len(left)
            place = _places(left, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[place]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; -1, or any number, for a key that wasn't there at the start."""
        keys, number = keys.astype(np.int64).view(np.uint64), np.full(len(keys), -1, np.int64)
        for level, bits in enumerate(self.levels):
            open_ = np.flatnonzero(number < 0)
            place = _places(keys[open_], level, len(bits))
            hit = bits[place]
            number[open_[hit]] = self.before[level] + self.ranks[level][place[hit]]
        return number

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], "<u4")
        return sizes.tobytes() + b"".join(np.packbits(x).tobytes() for x in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        count = int(np.frombuffer(data, "<u4", 1)[0])
        sizes, at, levels = np.frombuffer(data, "<u4", count, 4), 4 + 4 * count, []
        for size in sizes.tolist():
            width = (size + 7) // 8
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, width, at), count=size).astype(bool))
            at += width
        return cls(levels)
