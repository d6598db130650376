"""Remove every byte that an earlier 100-byte string already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.llm import repeats
from leakproof.llm.keys import documents_by_id, with_original_ids
from leakproof.llm.merged_bwt import repeated_intervals
from leakproof.llm.text_arrays import _BYTE_VALUE, blocks, flat

LETTER, ROUNDS = 25, 4
WINDOW = LETTER * ROUNDS
GRAM = 32
#: Bytes of text that one task merges at a time.
BUCKET_BYTES = 4_000_000


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _BYTE_VALUE[data], offsets


def _pick_strings(data, values, offsets, ids, text, anchor, first, count, hot) -> Iterator[pa.RecordBatch]:
    """The text of each asked run whose anchor isn't hot."""
    k = np.flatnonzero(~hot.astype(bool))
    start = offsets[text[k]] + first[k]
    length = count[k] + WINDOW - 1
    ends = np.cumsum(length)
    for a in range(0, len(k), 20_000):
        b = min(a + 20_000, len(k))
        base = ends[a] - length[a]
        own = np.repeat(start[a:b] - (ends[a:b] - length[a:b]) + base, length[a:b]) + np.arange(ends[b - 1] - base)
        cuts = np.append(0, ends[a:b] - base).astype(np.int32)
        strings = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(cuts), pa.py_buffer(data[own])])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[k[a:b]]), pa.array(ids[text[k[a:b]]]), pa.array(first[k[a:b]]), strings],
            names=["anchor", "doc_id", "first", "string"],
        )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows among the strings of one bucket, but for the earliest of each interval."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    doc, first = table["doc_id"].to_numpy(), table["first"].to_numpy().astype(np.int64)
    strings = table["string"].combine_chunks().cast(pa.large_binary()).cast(pa.large_string(), safe=False)
    data, offsets = flat(strings)
    block, string, at = repeated_intervals(data, offsets, LETTER, ROUNDS)
    whole = np.flatnonzero(at + WINDOW <= np.diff(offsets)[string])
    block, string, at = block[whole], string[whole], at[whole]
    alike = np.bincount(block, minlength=1)[block] > 1 if len(block) else np.empty(0, bool)
    block, string, at = block[alike], string[alike], at[alike]
    doc, first = doc[string], first[string] + at
    order = np.lexsort((first, doc, block))
    later = np.zeros(len(order), bool)
    later[1:] = block[order][1:] == block[order][:-1]
    doc, first = doc[order][later], first[order][later]
    order = np.lexsort((first, doc))
    doc, first = doc[order], first[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (np.diff(first) > 1)
    start = np.flatnonzero(new)
    last = np.append(start[1:], len(doc)) - 1
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(doc[start]),
            pa.array(first[start].astype(np.int32)),
            pa.array((first[last] - first[start] + 1).astype(np.int32) if len(start) else np.empty(0, np.int32)),
        ],
        names=["doc_id", "first", "windows"],
    )


def earlier_strings(docs: DataFrame) -> DataFrame:
    """``docs`` (from documents_by_id) with the windows that start earlier, as ``firsts`` and ``counts``."""
    settled = repeats.settle_runs(docs, _bytes, WINDOW, GRAM, keep_first=True)
    texts = repeats.asked_texts(docs, settled)
    size = settled.where(f"runs between 1 and {repeats.HOT_RUNS}").agg(F.sum(F.col("windows") + WINDOW)).first()[0]
    strings = repeats.cut_asked(
        texts, _bytes, WINDOW, _pick_strings, "anchor long, doc_id long, first int, string binary"
    )
    merged = strings.repartition((size or 0) // BUCKET_BYTES + 1, "anchor").mapInArrow(
        _merge, "doc_id long, first int, windows int"
    )
    found = [settled.where("runs = 0"), merged]
    hot = settled.where(f"runs > {repeats.HOT_RUNS}")
    if not hot.isEmpty():
        windows = repeats.cut_asked(
            repeats.asked_texts(docs, hot),
            _bytes,
            WINDOW,
            repeats.single_windows(WINDOW),
            "digest long, doc_id long, first int",
        )
        found.append(repeats.repeated_windows(windows, keep_first=True))
    return repeats.with_repeats(docs, *found)


def _removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        data, offsets = flat(block.column("text"))
        gone = repeats.covered(block.column("firsts"), block.column("counts"), offsets, WINDOW)
        rows = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            cut = gone[a:b]
            spans = int(np.count_nonzero(cut[1:] & ~cut[:-1]) + (len(cut) > 0 and cut[0]))
            rows.append((b - a, int(np.count_nonzero(cut)), spans, data[a:b][~cut].tobytes()))
        size, removed, spans, kept = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [
                block.column("doc_id"),
                pa.array(size, pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(spans, pa.int64()),
                pa.array(kept, pa.binary()),
            ],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_earlier_strings(docs: DataFrame) -> DataFrame:
    """Cut from each text the bytes covered by a 100-byte string that starts earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and an earlier start. Texts are UTF-8
    bytes, so what is left may split a character: ``kept`` is binary. Returns doc_id, n_bytes,
    n_removed, n_spans and kept, one row per document (see keys.documents_by_id for repeated or
    missing ids). A null or empty text has no bytes; one under 100 bytes loses none.
    """
    docs, ids = documents_by_id(docs)
    found = earlier_strings(docs)
    kept = found.mapInArrow(_removal, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return with_original_ids(kept, ids)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What byte-level substring removal leaves of each document, as counts and a digest."""
    result = remove_earlier_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
