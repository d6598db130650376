"""Sets of word shingles, and signatures that two similar sets can't help sharing.

Columns of the document by shingle matrix are dealt into blocks by their hash. Two sets whose
Jaccard similarity reaches a limit differ in a bounded number of shingles; with one block more
than that bound, some block holds the same shingles of both. A block's content, hashed, is a
signature: similar sets share one, and sets that aren't similar hardly ever do.

There are some blocks more than needed. So each set can leave out its emptiest ones, which say least: of
d + s blocks, d of which may differ, two similar sets share one among the first d + 1 in any common order.
The block that is the same may still be an empty one, so sets with few filled blocks get some single
shingles as well.
"""

from __future__ import annotations

import numpy as np

from leakproof.llm.text_arrays import Spans, byte_spans, lower_ascii, mix, owners, words



def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and each text's offset among them.

    Words are lower-cased (A-Z). A text of fewer words than a shingle has one, all its words.
    """
    starts, ends, first = words(data, offsets)
    values = byte_spans(lower_ascii(data))(starts, ends)
    counts = np.diff(first)
    text = owners(first)
    begin = np.arange(len(values))
    end = np.minimum(begin + size, first[1:][text]) if len(text) else begin
    whole = (end - begin == size) | ((counts[text] < size) & (begin == first[:-1][text]))
    hashes, text = Spans(values)(begin[whole], end[whole]), text[whole]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(offsets)))


def size_bounds(share: int, whole: int) -> np.ndarray:
    """Largest set size of each size class. A set that is similar to a smaller one is in its class or the next."""
    bounds = [0]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * whole // share))
    return np.array(bounds)


def set_digests(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    return Spans(hashes)(offsets[:-1], offsets[1:])


def histograms(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """How many shingles of each set fall into each of 2^k ranges of hashes (16-bit integers).

    With 4 to 8 shingles to a range, and fewer in small sets, the histograms of sets that have little in common differ
    by far more than those of similar sets can.
    """
    spread, out = mix(hashes ^ np.uint64(0x2545F4914F6CDD1D)), []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        size = max(b - a, 1)
        width = 1 << max((size // 4).bit_length(), min(size.bit_length(), 8)) - 1
        counts = np.bincount((spread[a:b] & np.uint64(width - 1)).astype(np.int64), minlength=width)
        out.append(counts.astype(np.uint16).tobytes())
    return out


def signatures(hashes: np.ndarray, offsets: np.ndarray, share: int, whole: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets and the set each belongs to, for a similarity of ``share / whole``.

    The larger of two similar sets decides on the blocks, so a set is cut for its own size class
    and for each class that a similar larger set can be in. The shingles of a set must be sorted.
    """
    sizes = np.diff(offsets)
    bounds = size_bounds(share, whole)
    own = np.searchsorted(bounds, sizes)
    last = np.searchsorted(bounds, sizes * whole // share)
    text_of = owners(offsets)
    out, sets = [], []
    sparse = np.zeros(len(sizes), bool)
    for step in range(int((last - own).max(initial=0)) + 1):
        level = own + step
        used = np.flatnonzero((level <= last) & (sizes > 0))
        if not len(used):
            continue
        # |A| + |B| is at most twice the class's bound; (1 - t) / (1 + t) of it can differ at similarity t.
        differ = 2 * bounds[level] * (whole - share) // (whole + share)
        blocks = (differ + differ // 3 + 1).astype(np.uint64)
        take = np.isin(text_of, used) if len(used) < len(sizes) else slice(None)
        text, h = text_of[take], hashes[take]
        block = mix(h ^ np.uint64(0x5851F42D4C957F2D)) % blocks[text]
        key = (text.astype(np.uint64) << np.uint64(40)) | block
        order = np.argsort(key, kind="stable")
        key, h = key[order], h[order]
        cuts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        total = np.add.reduceat(mix(h), cuts)
        text, block = text[order][cuts], block[order][cuts]
        filled = np.bincount(text, minlength=len(sizes))
        sparse[used] |= filled[used] <= differ[used]
        # The fullest blocks come first, then the order is that of their content.
        content = mix(mix(total ^ block) + level[text].astype(np.uint64))
        order = np.lexsort((content, -np.diff(np.append(cuts, len(h))), text))
        start = np.append(0, np.cumsum(filled))[text]
        first = np.arange(len(text)) - start <= differ[text]
        out.append(content[order][first])
        sets.append(text[first])
    if not out:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    # All filled blocks of these can differ. Of n shingles, a similar set has all but n - ceil(t n),
    # so the least shingle that both have is among the first n - ceil(t n) + 1 of either.
    first = sizes + (-sizes * share // whole) + 1
    least = np.flatnonzero(sparse[text_of] & (np.arange(len(hashes)) - offsets[text_of] < first[text_of]))
    out.append(mix(hashes[least]))
    sets.append(text_of[least])
    return np.concatenate(out), np.concatenate(sets)
