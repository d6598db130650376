"""Passages of a fixed length that occur more than once in a corpus.

Both substring operators start here. Windows are not shuffled one by one: consecutive windows
with the same anchor travel as one run, 20 to 30 bytes for some 40 windows. Runs with equal
anchors meet in one partition. Equal runs are settled there; runs that share an anchor but
differ need a closer look at their text, and of equal ones a single run stands for all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.llm.text_arrays import BLOCK_BYTES, Spans, anchored_runs, blocks, flat
from leakproof.session import materialize

#: Turns a block's bytes and text offsets into values and value offsets (bytes or words).
Reader = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
RUN = "anchor long, body long, doc_id long, first int, windows int"
#: An anchor with more different runs than this is looked at window by window, spread by content.
HOT_RUNS = 10_000


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _find_runs(read: Reader, window: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            values, offsets = read(*flat(block.column("text")))
            first, last, anchor, text = anchored_runs(values, offsets, window, gram)
            body = Spans(values)(first, last + window)
            doc = block.column("doc_id").to_numpy()[text]
            first, count = first - offsets[text], last - first + 1
            order = np.lexsort((first, doc, body, anchor))
            anchor, body, doc, first, count = (c[order] for c in (anchor, body, doc, first, count))
            # Of equal runs in this block the first two decide for all; the others only need to be
            # reported, so they take a random way (a negative count) instead of crowding one key.
            third = np.zeros(len(order), bool)
            third[2:] = (anchor[2:] == anchor[:-2]) & (body[2:] == body[:-2])
            anchor = np.where(third, body + np.arange(len(order), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), anchor)
            yield _table(
                anchor=anchor.view(np.int64),
                body=np.where(third, np.uint64(0), body).view(np.int64),
                doc_id=doc,
                first=first.astype(np.int32),
                windows=np.where(third, -count, count).astype(np.int32),
            )

    return find


def _match_runs(keep_first: bool):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        anchor, body, doc, first, count = (
            np.concatenate([b.column(k).to_numpy() for b in parts]) for k in range(5)
        )
        order = np.lexsort((first, doc, body, anchor))
        anchor, body, doc, first, count = (c[order] for c in (anchor, body, doc, first, count))
        known = count < 0
        new_anchor, new_body = np.ones(len(order), bool), np.ones(len(order), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new_body[1:] = new_anchor[1:] | (body[1:] != body[:-1]) | known[1:] | known[:-1]
        group = np.cumsum(new_anchor) - 1
        bodies = np.bincount(group, weights=new_body & ~known)[group].astype(np.int64)
        copied = ~new_body
        if not keep_first:
            copied[:-1] |= ~new_body[1:]
        covered = copied | known
        asked = new_body & ~known & (bodies > 1)
        for chosen, runs in ((covered, np.zeros(len(order), np.int64)), (asked, bodies)):
            k = np.flatnonzero(chosen)
            yield _table(
                anchor=np.where(runs[k] > 0, anchor[k], 0),
                doc_id=doc[k],
                first=first[k],
                windows=np.abs(count[k]),
                runs=runs[k].astype(np.int32),
            )

    return match


def _cut_asked(read: Reader, window: int, pick: Callable):
    """For each asked run: its text's values go to ``pick``, which makes the rows to return."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, text_offsets = flat(block.column("text"))
            values, offsets = read(data, text_offsets)
            asked = block.column("asked")
            text = np.repeat(np.arange(block.num_rows), asked.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            runs = asked.flatten()
            anchor, first, count, hot = (runs.field(k).to_numpy(zero_copy_only=False) for k in range(4))
            yield from pick(data, values, offsets, block.column("doc_id").to_numpy(), text, anchor, first, count, hot)

    return cut


def single_windows(window: int):
    """Pick each window of the asked runs as (digest, doc_id, first)."""

    def pick(data, values, offsets, ids, text, anchor, first, count, hot) -> Iterator[pa.RecordBatch]:
        spans = Spans(values)
        size = max(1, BLOCK_BYTES // 20)
        for k in range(0, len(text), size):
            t, f, c = text[k : k + size], first[k : k + size], count[k : k + size]
            own = np.repeat(np.arange(len(t)), c)
            at = f[own] + np.arange(len(own)) - np.repeat(np.cumsum(c) - c, c)
            start = offsets[t[own]] + at
            yield _table(
                digest=spans(start, start + window).view(np.int64), doc_id=ids[t[own]], first=at.astype(np.int32)
            )

    return pick


def repeated_windows(windows: DataFrame, keep_first: bool) -> DataFrame:
    """Windows (digest, doc_id, first) that have an equal, as rows (doc_id, first, windows = 1).

    With ``keep_first`` the earliest of equal windows is left out. The counts are combined before
    they are shuffled, so a window that a third of all documents share is one row a task.
    """
    shared = (
        windows.groupBy("digest")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first")).alias("earliest"))
        .where("n > 1")
    )
    found = windows.join(shared, "digest")
    if keep_first:
        found = found.where(F.struct("doc_id", "first") > F.col("earliest"))
    return found.select("doc_id", "first", F.lit(1).alias("windows"))


def settle_runs(docs: DataFrame, read: Reader, window: int, gram: int, keep_first: bool) -> DataFrame:
    """Match the runs of ``docs`` (doc_id, text): rows (anchor, doc_id, first, windows, runs).

    ``runs`` 0: all windows of the run occur elsewhere (earlier, with ``keep_first``). Else the
    run stands for its equals among that many different runs of the anchor, still to be compared.
    """
    runs = docs.select("doc_id", "text").mapInArrow(_find_runs(read, window, gram), RUN)
    matched = runs.repartition("anchor").mapInArrow(
        _match_runs(keep_first), "anchor long, doc_id long, first int, windows int, runs int"
    )
    return materialize(matched, "runs")


def asked_texts(docs: DataFrame, settled: DataFrame) -> DataFrame:
    """Documents with runs to compare: (doc_id, text, asked: array of anchor, first, windows, hot)."""
    asked = (
        settled.where("runs > 0")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("anchor", "first", "windows", (F.col("runs") > HOT_RUNS).alias("hot"))).alias("asked"))
    )
    return docs.join(asked.hint("shuffle_hash"), "doc_id")


def cut_asked(texts: DataFrame, read: Reader, window: int, pick: Callable, schema: str) -> DataFrame:
    return texts.mapInArrow(_cut_asked(read, window, pick), schema)


def with_repeats(docs: DataFrame, *found: DataFrame) -> DataFrame:
    """All documents with their repeated windows: (doc_id, text, firsts, counts), null where none."""
    rows = found[0].select("doc_id", "first", "windows")
    for more in found[1:]:
        rows = rows.unionByName(more.select("doc_id", "first", "windows"))
    spans = rows.groupBy("doc_id").agg(F.collect_list("first").alias("firsts"), F.collect_list("windows").alias("counts"))
    return docs.join(spans.hint("shuffle_hash"), "doc_id", "left")


def covered(firsts: pa.Array, counts: pa.Array, offsets: np.ndarray, window: int) -> np.ndarray:
    """For each value of a block, whether a repeated window covers it."""
    lengths = firsts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    start = np.repeat(offsets[:-1], lengths) + firsts.flatten().to_numpy(zero_copy_only=False)
    end = start + counts.flatten().to_numpy(zero_copy_only=False) + window - 1
    depth = np.zeros(int(offsets[-1]) + 1, np.int32)
    np.add.at(depth, start, 1)
    np.add.at(depth, end, -1)
    return np.cumsum(depth[:-1]) > 0
