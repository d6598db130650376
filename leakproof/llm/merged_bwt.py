"""Repeated substrings from Burrows-Wheeler transforms that are merged, not rebuilt.

Letters are stretches of ``letter`` bytes, numbered in the order of their hashes; a suffix is read
one letter at a time. Each shard of strings is sorted on its own and leaves its transform: for
every suffix, in order, the letter before it. Shards are then merged by refining an interleave:
a guess that names, for each place of the joint order, the shard whose next suffix stands
there. One round reads the transforms along the interleave and deals the places out by the
letters found, which makes the order right for one more letter. Places that no round has
parted after all rounds have a common prefix of that many letters: the repeated intervals.
"""

from __future__ import annotations

import numpy as np

from leakproof.llm.text_arrays import byte_spans, owners

SHARD_BYTES = 1_000_000


def _deal(letters: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable order by letter, and the new block numbers: equal letter and equal old block."""
    key = (letters.astype(np.uint64) << np.uint64(32)) | np.arange(len(letters), dtype=np.uint64)
    key.sort()  # the place in the low half keeps equal letters in order
    order = (key & np.uint64(0xFFFFFFFF)).astype(np.int32)
    letters, block = letters[order], block[order]
    new = np.zeros(len(order), np.int32)
    np.cumsum((letters[1:] != letters[:-1]) | (block[1:] != block[:-1]), out=new[1:])
    return order, new


def _letters(data: np.ndarray, offsets: np.ndarray, letter: int) -> np.ndarray:
    """A number for the stretch that starts at each place; those cut short by a string's end are alike."""
    names = np.zeros(len(data), np.uint32)
    whole = np.flatnonzero(offsets[1:][owners(offsets)] - np.arange(len(data)) >= letter)
    hashes = byte_spans(data)(whole, whole + letter)
    order = np.argsort(hashes)
    hashes = hashes[order]
    new = np.ones(len(order), np.uint32)
    new[1:] = hashes[1:] != hashes[:-1]
    names[whole[order]] = np.cumsum(new)
    return names


class Shard:
    """The suffixes of some strings in order, as string and position, and the letters before them."""

    def __init__(self, letters: np.ndarray, offsets: np.ndarray, letter: int, rounds: int):
        string = owners(offsets).astype(np.int32)
        start, length = offsets[string], np.diff(offsets)[string]
        at = np.arange(len(letters)) - start
        back = (start + (at - letter) % length).astype(np.int32)
        order, block = np.arange(len(letters), dtype=np.int32), np.zeros(len(letters), np.int32)
        for _ in range(rounds):
            before = back[order]
            moved, block = _deal(letters[before], block)
            order = before[moved]
        self.before, self.string, self.at = letters[back[order]], string[order], at[order].astype(np.int32)


def repeated_intervals(
    data: np.ndarray, offsets: np.ndarray, letter: int, rounds: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every place of every string, in joint order: interval number, string and position.

    Places in one interval share their next ``letter * rounds`` bytes. Those nearer than that to
    their string's end come back too, and their intervals mean nothing.
    """
    letters = _letters(data, offsets, letter)
    cuts = [0]
    while cuts[-1] < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[cuts[-1]] + SHARD_BYTES, "right")) - 1
        cuts.append(min(max(end, cuts[-1] + 1), len(offsets) - 1))
    shards = [
        Shard(letters[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], letter, rounds)
        for a, b in zip(cuts, cuts[1:])
    ]
    if not shards:
        return (np.empty(0, np.int32),) * 3
    first = np.cumsum([0] + [len(s.at) for s in shards])
    before = np.concatenate([s.before for s in shards])
    place = np.arange(len(before), dtype=np.int32)
    shard = np.repeat(np.arange(len(shards), dtype=np.uint16), np.diff(first))
    block = np.zeros(len(before), np.int32)
    for _ in range(rounds):
        moved, block = _deal(before[place], block)
        shard = shard[moved]
        for k in range(len(shards)):
            place[shard == k] = np.arange(first[k], first[k + 1], dtype=np.int32)
    string = np.concatenate([s.string + np.int32(a) for s, a in zip(shards, cuts)])[place]
    return block, string, np.concatenate([s.at for s in shards])[place]
