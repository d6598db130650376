"""Find benchmark questions in documents, also when their numbers, names and units were changed.

Texts are turned into templates: numbers, capitalised words and units become typed placeholders.
Windows of the benchmark's templates are looked up in every document's, and so are windows of the
plain lower-cased words, as names can't be told in text of another case. Where enough windows of a
question are found close together, the words behind its placeholders must have been replaced consistently,
each by one other word throughout, or the match is chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.llm.text_arrays import Spans, blocks, byte_spans, flat, owners, words

#: Window sizes in words. A question gets the largest up to a third of its length, so that one
#: changed word leaves half of its windows.
SIZES = np.array([2, 3, 5, 8, 12])
#: A question of fewer template words can't be told from chance and is never found;
#: nor is one of which a document holds fewer words.
LEAST_WORDS = 5
#: Share of a question's windows that a document must hold.
COVERAGE = 0.5
#: Benchmark text that is sent to the tasks at a time; a larger benchmark takes more passes.
PASS_BYTES = 8_000_000
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound "
    "pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years dollar dollars euro euros cent cents percent degree degrees"
).split()

_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_BREAK = np.ones(256, bool)
_BREAK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (11, 22, 33))


def _hashes_of(strings: list[str]) -> np.ndarray:
    data, offsets = flat(pa.array(strings, pa.string()))
    return np.sort(byte_spans(data)(offsets[:-1], offsets[1:]))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words of letters and digits. A point or comma between digits belongs to the number."""
    joined = data.copy()
    if len(data) > 2:
        inner = _DIGIT[data[:-2]] & _DIGIT[data[2:]] & ((data[1:-1] == 44) | (data[1:-1] == 46))
        joined[1:-1][inner] = 48
    return words(joined, offsets, _BREAK)


class Templates:
    """The words of some texts, and what their templates hold in their places."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = flat(texts)
        starts, _, self.offsets = _words(data, text_offsets)
        # Lower case can take more or fewer bytes, but the words stay the same in number.
        lower, lower_offsets = flat(pc.utf8_lower(texts))
        self.raw = byte_spans(lower)(*_words(lower, lower_offsets)[:2])
        kind = np.zeros(len(starts), np.uint64)
        if len(starts):
            kind[_CAPITAL[data[starts]]] = _NAME
            number = _DIGIT[data[starts]]
            kind[number] = _NUMBER
            after = np.flatnonzero(number[:-1]) + 1
            kind[after[np.isin(self.raw[after], _hashes_of(UNITS)) & ~number[after]]] = _UNIT
        self.slot = kind > 0
        self.values = np.where(self.slot, kind, self.raw)

    def plain_windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each window of lower-cased words that lies in one text."""
        text, n = owners(self.offsets), max(0, len(self.raw) - size + 1)
        start = np.flatnonzero(text[:n] == text[size - 1 :][:n])
        return start, Spans(self.raw)(start, start + size)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each window that lies in one text and is words for a third at least."""
        n = len(self.values) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        text, open_ = owners(self.offsets), np.append(0, np.cumsum(self.slot))
        start = np.flatnonzero((text[:n] == text[size - 1 :]) & (3 * (open_[size:] - open_[:n]) <= 2 * size))
        return start, Spans(self.values)(start, start + size)


class Index:
    """The benchmark's windows, by size, sorted by hash: those of templates and of plain words."""

    def __init__(self, texts: pa.Array):
        self.items = Templates(texts)
        self.length = np.diff(self.items.offsets)
        fitting = SIZES[np.maximum(np.searchsorted(SIZES, (self.length + 1) // 3, "right") - 1, 0)]
        self.size = np.where(self.length >= LEAST_WORDS, fitting, 0)
        self.n_windows = np.zeros(len(self.length), np.int64)
        self.by_size = {}
        item_of = owners(self.items.offsets)
        for size in np.unique(self.size[self.size > 0]).tolist():
            start, hashes = self.items.windows(size)
            own = self.size[item_of[start]] == size
            start, hashes = start[own], hashes[own]
            self.n_windows += np.bincount(item_of[start], minlength=len(self.length))
            plain = Spans(self.items.raw)(start, start + size)
            self.by_size[size] = [self._table(h, start, item_of[start]) for h in (hashes, plain)]

    @staticmethod
    def _table(hashes: np.ndarray, start: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.argsort(hashes)
        likely = np.zeros(1 << 20, bool)
        likely[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        return hashes[order], start[order], item[order], likely

    def find(self, texts: pa.Array) -> list[tuple[int, int, float, bool]]:
        """(text, item, share of the item's windows found, whether it is a verbatim copy)."""
        docs, best = Templates(texts), {}
        for size, (templates, plain) in self.by_size.items():
            for table, windows in ((templates, docs.windows(size)), (plain, docs.plain_windows(size))):
                for doc, item, share, same in self._matches(docs, size, table, *windows):
                    known = best.get((doc, item), (0.0, False))
                    best[doc, item] = max(share, known[0]), same or known[1]
        return [(*pair, *found) for pair, found in best.items()]

    def _matches(
        self, docs: Templates, size: int, table: tuple[np.ndarray, ...], at: np.ndarray, found: np.ndarray
    ) -> Iterator[tuple[int, int, float, bool]]:
        hashes, starts, items, likely = table
        k = np.flatnonzero(likely[(found & np.uint64((1 << 20) - 1)).astype(np.int64)])
        at, found = at[k], found[k]
        low, high = np.searchsorted(hashes, found, "left"), np.searchsorted(hashes, found, "right")
        count = high - low
        at = np.repeat(at, count)
        if not len(at):
            return
        hit = np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(at))
        item, start, doc = items[hit], starts[hit], owners(docs.offsets)[at]
        order = np.lexsort((at - start, item, doc))
        at, item, start, doc = at[order], item[order], start[order], doc[order]
        # Parts of one copy are shifted by less than a question's length against each other.
        apart = np.diff(at - start) > self.length[item[1:]]
        cuts = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | apart))
        ends = np.append(cuts[1:], len(at))
        enough = ends - cuts >= COVERAGE * self.n_windows[item[cuts]]
        for a, b in zip(cuts[enough], ends[enough]):
            own = np.unique(start[a:b])
            share = len(own) / self.n_windows[item[a]]
            if share >= COVERAGE and len(np.unique(own[:, None] + np.arange(size))) >= LEAST_WORDS:
                same = self._replaced(docs, int(doc[a]), int(item[a]), at[a:b], start[a:b], size)
                if same is not None:
                    yield int(doc[a]), int(item[a]), float(share), same

    def _replaced(self, docs: Templates, doc: int, item: int, at: np.ndarray, start: np.ndarray, size: int) -> bool | None:
        """Whether all words behind placeholders are the same; None if they changed inconsistently.

        A document may hold the question several times: each distance between document and
        question is one copy, and one consistent copy is enough. Words next to the windows found
        count as well, as far as they fit the template.
        """
        verdict = None
        for shift in np.unique(at - start):
            own = start[at - start == shift]
            first = max(self.items.offsets[item], docs.offsets[doc] - shift)
            place = np.arange(first, min(self.items.offsets[item + 1], docs.offsets[doc + 1] - shift))
            fits = (self.items.raw[place] == docs.raw[place + shift]) | (self.items.values[place] == docs.values[place + shift])
            run = np.cumsum(~fits)
            fits &= np.isin(run, run[np.unique(own[:, None] + np.arange(size)) - first])
            place = place[fits & self.items.slot[place]]
            asked, given = self.items.raw[place], docs.raw[place + shift]
            if (asked == given).all():
                return True
            pairs = np.unique(np.stack([asked, given]), axis=1)
            if len(np.unique(pairs[0])) == pairs.shape[1]:
                verdict = False
        return verdict


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Questions of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    One row for each pair found: doc_id, item_id, coverage (share of the question's windows) and
    verbatim. Equal questions count as one, under the least item_id. Null and empty texts match
    nothing; repeated documents and those without an id are each reported.
    """
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, coverage double, verbatim boolean"
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).orderBy("item_id").collect()
        texts, ids = [r["text"] for r in part], [r["item_id"] for r in part]

        def search(batches: Iterator[pa.RecordBatch], texts=texts, ids=ids) -> Iterator[pa.RecordBatch]:
            index = Index(pa.array(texts, pa.string()))
            for block in blocks(batches):
                rows = index.find(block.column("text"))
                doc = block.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [
                        doc,
                        pa.array([ids[r[1]] for r in rows], pa.int64()),
                        pa.array([r[2] for r in rows], pa.float64()),
                        pa.array([r[3] for r in rows], pa.bool_()),
                    ],
                    names=["doc_id", "item_id", "coverage", "verbatim"],
                )

        rows = docs.mapInArrow(search, schema)
        found = rows if found is None else found.unionByName(rows)
    return found


def decontaminate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark question found in a document."""
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    return find_leaks(read("documents"), read("benchmark"))
