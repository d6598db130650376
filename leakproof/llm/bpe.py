"""Token ids of whole texts and the texts that the ids decode to."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.llm.chunk_encoder import encoder
from leakproof.llm.text_arrays import blocks, flat

WORD_BPE = "word_bpe_49k.json"


def tokenizer_text(name: str = WORD_BPE, folder: str | None = None) -> str:
    """A tokenizer's JSON, read once where the job starts; tasks get the text and need no file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per row: doc_id, ids (little-endian unsigned 32-bit integers) and the decoded text.

    Ids are those the tokenizers library gives for the whole text without special tokens added,
    found by reusing chunks (see chunk_encoder). A null text counts as empty, which has no ids.
    Repeated rows and rows without an id are encoded like any other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(tokenizer_json)
        for block in blocks(batches):
            ids, offsets = codec.encode(*flat(block.column("text")))
            each = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array([x.astype("<u4").tobytes() for x in each], pa.binary()),
                    pa.array([codec.decode(x) for x in each], pa.string()),
                ],
                names=["doc_id", "ids", "decoded"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids binary, decoded string"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of each document."""
    encoded = encode_and_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_text())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
