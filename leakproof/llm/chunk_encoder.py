"""Tokenize texts by reusing what was already encoded, with the exact ids of the tokenizer.

A text is cut where its content says so: at white space, and between an ASCII letter and ASCII
punctuation. Each chunk is named by its rolling hash, and a chunk seen before, in whatever
document, is not encoded again. A join between chunks is trusted only after its kind (the byte
before, the two after, white space between or not) has been tried on real chunks: where the
tokenizer gives other ids for the joined text, all chunks joined that way are put together
again and encoded as one. Texts that hold a special token's string are encoded whole.

The table of known chunks lives in the Python worker and is started anew when it is full.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa

from leakproof.llm.text_arrays import byte_spans, lower_ascii, words

_SLOTS = 1 << 21
_FULL = 3_000_000
_GROUP = 64
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[[k for k in range(33, 127) if not chr(k).isalnum()]] = True
_encoders: dict[int, ChunkEncoder] = {}


def encoder(tokenizer_json: str) -> ChunkEncoder:
    """This worker's encoder for a tokenizer, given as the text of its JSON file."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChunkEncoder(tokenizer_json)
    return _encoders[key]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range, one after the other."""
    until = np.cumsum(lengths)
    return np.repeat(starts - until + lengths, lengths) + np.arange(until[-1] if len(until) else 0)


class ChunkEncoder:
    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content.encode() for t in added.values()]
        self.mark = next(((i, t.content) for i, t in added.items() if t.special and not t.lstrip and not t.rstrip), None)
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        # Where the tokenizer lower-cases anyway, chunks that differ in case have the same ids.
        self.same_case = '"Lowercase"' in json.dumps(json.loads(tokenizer_json).get("normalizer"))
        self.joins = np.zeros(1 << 25, np.uint8)  # 0 not tried yet, 1 exact, 2 to be repaired
        self._forget()

    def _forget(self) -> None:
        self.keys, self.entry = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32)
        self.ids, self.n_ids = np.zeros(1 << 20, np.uint32), 0
        self.start, self.length = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int32)
        self.n = 0

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        """The tokenizer's own ids, without reuse."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def decode(self, ids: np.ndarray) -> str:
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks one after the other, and how many each has."""
        if self.mark is None:
            each = self.encode_whole(chunks)
            return np.array([i for ids in each for i in ids], np.uint32), np.array([len(ids) for ids in each], np.int32)
        number, text = self.mark
        groups = [text.join(chunks[k : k + _GROUP]) + text for k in range(0, len(chunks), _GROUP)]
        ids = np.array([i for ids in self.encode_whole(groups) for i in ids], np.uint32)
        stops = np.flatnonzero(ids == number)
        return ids[ids != number], np.diff(stops, prepend=-1).astype(np.int32) - 1

    def _learn(self, names: np.ndarray, chunks: list[str]) -> np.ndarray:
        ids, lengths = self._encode_chunks(chunks)
        while self.n_ids + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.n + len(names) > len(self.start):
            self.start = np.concatenate([self.start, np.zeros_like(self.start)])
            self.length = np.concatenate([self.length, np.zeros_like(self.length)])
        entries = np.arange(self.n, self.n + len(names), dtype=np.int32)
        self.ids[self.n_ids : self.n_ids + len(ids)] = ids
        self.start[entries] = self.n_ids + np.cumsum(lengths) - lengths
        self.length[entries] = lengths
        self.n_ids, self.n = self.n_ids + len(ids), self.n + len(names)
        slot = (names & np.uint64(_SLOTS - 1)).astype(np.int64)
        self.keys[slot], self.entry[slot] = names, entries
        return entries

    def _entries(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The table's entry for each chunk; new chunks are encoded."""
        names = byte_spans(lower_ascii(data) if self.same_case else data)(starts, ends)
        slot = (names & np.uint64(_SLOTS - 1)).astype(np.int64)
        entries = self.entry[slot]
        new = np.flatnonzero(self.keys[slot] != names)
        if len(new):
            names, first, again = np.unique(names[new], return_index=True, return_inverse=True)
            first = new[first]
            length = ends[first] - starts[first]
            text = data[_ranges(starts[first], length)]
            cuts = np.append(0, np.cumsum(length))
            chunks = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(cuts), pa.py_buffer(text)])
            entries[new] = self._learn(names, chunks.to_pylist())[again]
        return entries

    def _chunks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each chunk, and each text's first chunk, after joins are repaired."""
        starts, ends, _ = words(data, offsets)
        cut = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]] & (data[1:] != 39)) + 1
        inner = np.zeros(len(data) + 1, bool)
        inner[cut] = True
        inner[offsets] = False
        cut = np.flatnonzero(inner)
        starts, ends = np.sort(np.append(starts, cut)), np.sort(np.append(ends, cut))
        # White space at a text's ends belongs to its outer chunks; a text of nothing else is one.
        filled = offsets[:-1][np.diff(offsets) > 0]
        until = offsets[1:][np.diff(offsets) > 0]
        first, after = np.searchsorted(starts, filled), np.searchsorted(starts, until)
        blank = first == after
        starts[first[~blank]], ends[after[~blank] - 1] = filled[~blank], until[~blank]
        starts = np.sort(np.append(starts, filled[blank]))
        ends = np.sort(np.append(ends, until[blank]))
        text = np.searchsorted(offsets, starts, "right")
        join = np.flatnonzero(text[1:] == text[:-1])
        left, right = ends[join] - 1, starts[join + 1]
        kind = data[left].astype(np.int64) << 17 | data[right].astype(np.int64) << 9
        kind |= data[np.minimum(right + 1, ends[join + 1] - 1)].astype(np.int64) << 1 | (right > left + 1)
        fresh, at = np.unique(kind[self.joins[kind] == 0], return_index=True)
        if len(fresh):
            k = join[np.flatnonzero(self.joins[kind] == 0)[at]]
            piece = lambda a, b: [data[x:y].tobytes().decode() for x, y in zip(a, b)]
            joined = self.encode_whole(piece(starts[k], ends[k + 1]))
            parts = zip(self.encode_whole(piece(starts[k], ends[k])), self.encode_whole(piece(starts[k + 1], ends[k + 1])))
            self.joins[fresh] = [1 if a + b == ab else 2 for ab, (a, b) in zip(joined, parts)]
        parted = np.ones(len(starts), bool)
        parted[join[self.joins[kind] == 2] + 1] = False
        starts, ends = starts[parted], ends[np.append(parted[1:], True)[: len(ends)]]
        return starts, ends, np.searchsorted(starts, offsets)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and each text's offset among them."""
        if self.n > _FULL:
            self._forget()
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts, ends, first = self._chunks(data, offsets)
        whole = self._with_special(data, offsets)
        if len(whole):
            kept = ~np.isin(np.searchsorted(offsets, starts, "right") - 1, whole)
            starts, ends = starts[kept], ends[kept]
            first = np.searchsorted(starts, offsets)
        entries = self._entries(data, starts, ends)
        lengths = self.length[entries].astype(np.int64)
        ids = self.ids[_ranges(self.start[entries], lengths)]
        until = np.append(0, np.cumsum(lengths))[first]
        if not len(whole):
            return ids, until
        parts = [ids[a:b] for a, b in zip(until[:-1], until[1:])]
        for k in whole:
            text = data[offsets[k] : offsets[k + 1]].tobytes().decode()
            parts[k] = np.array(self.encode_whole([text])[0], np.uint32)
        return np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))

    def _with_special(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw, found = data.tobytes(), set()
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                found.add(int(np.searchsorted(offsets, at, "right")) - 1)
                at = raw.find(token, at + 1)
        return np.array(sorted(found), np.int64)
