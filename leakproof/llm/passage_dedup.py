"""Remove every word that lies in a 35-word passage found anywhere else.

Windows are never stored one by one. Consecutive windows with a common anchor travel as one run; a join on
the anchor finds equal runs by their hash. Only runs whose surroundings differ are cut into single windows
and joined again. Source coordinates (document and word position) then place the repeated windows in each
text, where neighbours become one span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.llm import repeats
from leakproof.llm.keys import documents_by_id, with_original_ids
from leakproof.llm.text_arrays import blocks, byte_spans, flat, words

WINDOW = 35
GRAM = 8


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, word_offsets = words(data, offsets)
    return byte_spans(data)(starts, ends), word_offsets


def _removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        data, text_offsets = flat(block.column("text"))
        starts, ends, offsets = words(data, text_offsets)
        gone = repeats.covered(block.column("firsts"), block.column("counts"), offsets, WINDOW)
        rows = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            left = np.flatnonzero(~gone[a:b]) + a
            # Words that follow each other keep one space between them, whatever stood there.
            length = ends[left] - starts[left] + 1
            until = np.cumsum(length)
            place = np.repeat(starts[left] - until + length, length) + np.arange(until[-1] if len(left) else 0)
            text = data[np.minimum(place, len(data) - 1)]
            text[until - 1] = 32
            rows.append((b - a, b - a - len(left), text[:-1].tobytes()))
        size, removed, kept = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [
                block.column("doc_id"),
                pa.array(size, pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ],
            names=["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every word covered by a 35-word window whose words also start anywhere else.

    All copies go, the first included. Words are what white space (ASCII) parts. Returns doc_id,
    n_words, n_removed and kept (the words left, one space between them), one row per document (see
    keys.documents_by_id for repeated or missing ids). A null text has no words; one with fewer
    than 35 loses none.
    """
    docs, ids = documents_by_id(docs)
    settled = repeats.settle_runs(docs, _words, WINDOW, GRAM, keep_first=False)
    edges = repeats.cut_asked(
        repeats.asked_texts(docs, settled),
        _words,
        WINDOW,
        repeats.single_windows(WINDOW),
        "digest long, doc_id long, first int",
    )
    branched = repeats.repeated_windows(edges, keep_first=False)
    found = repeats.with_repeats(docs, settled.where("runs = 0"), branched)
    kept = found.mapInArrow(_removal, "doc_id long, n_words long, n_removed long, kept string")
    return with_original_ids(kept, ids)


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What word-level passage removal leaves of each document, as counts and a digest."""
    result = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
