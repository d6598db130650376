"""Token ids in binary segments that a document's key opens in constant time.

A shard is a range of doc_ids. It is written as segments of about a megabyte: a payload of raw
little-endian ids, and an index that maps a document's key to its place in the payload by a
minimal perfect hash, with a fingerprint that tells keys the segment doesn't hold. Segments are
rows of a Parquet table, which any store that Spark writes can keep; their least and greatest
keys let a reader skip all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakproof.llm.bpe import tokenizer_text
from leakproof.llm.chunk_encoder import encoder
from leakproof.llm.keys import documents_by_id, with_original_ids
from leakproof.llm.perfect_hash import PerfectHash, fingerprints
from leakproof.llm.text_arrays import blocks, flat
from leakproof.session import scratch_path
from leakproof.sources.sinks import path_exists

SEGMENT = (
    "shard int, segment int, first_key long, last_key long, n_documents int, n_ids long, "
    "id_bytes int, keys binary, hash binary, entries binary, payload binary"
)
ENTRY = np.dtype([("fingerprint", "<u4"), ("length", "<u4"), ("start", "<u8")])
SEGMENT_IDS = 500_000
END_ID = 2


def _segment(shard: int, number: int, keys: np.ndarray, parts: list[np.ndarray], kind: str) -> dict:
    lengths = np.array([len(p) for p in parts])
    hashed = PerfectHash.build(keys)
    entries = np.zeros(len(keys), ENTRY)
    at = hashed(keys)
    entries["fingerprint"][at], entries["length"][at] = fingerprints(keys), lengths
    entries["start"][at] = np.cumsum(lengths) - lengths
    return {
        "shard": shard,
        "segment": number,
        "first_key": int(keys[0]),
        "last_key": int(keys[-1]),
        "n_documents": len(keys),
        "n_ids": int(lengths.sum()),
        "id_bytes": int(kind[-1]),
        "keys": keys.astype("<i8").tobytes(),
        "hash": hashed.to_bytes(),
        "entries": entries.tobytes(),
        "payload": np.concatenate(parts).astype(kind).tobytes(),
    }


def write_token_shards(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode the texts, end each with ``end_id`` and write them to ``path`` by ascending doc_id.

    A null text counts as empty and is only the end id. The path must be new. Documents without an id of
    their own (see keys.documents_by_id) come last; their ids are kept beside the segments.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(tokenizer_json)
        kind = "<u2" if max(len(codec.tokens), end_id + 1) <= 1 << 16 else "<u4"
        schema = pa.schema(
            [(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in SEGMENT.split(", "))]
        )
        shard, number = TaskContext.get().partitionId(), 0
        keys, parts, size = [], [], 0
        end = np.array([end_id], np.uint32)
        for block in blocks(batches):
            ids, offsets = codec.encode(*flat(block.column("text")))
            for key, a, b in zip(block.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                keys.append(key)
                parts.append(np.append(ids[a:b], end))
                size += len(parts[-1])
                if size >= SEGMENT_IDS:
                    yield pa.RecordBatch.from_pylist([_segment(shard, number, np.array(keys), parts, kind)], schema)
                    number, keys, parts, size = number + 1, [], [], 0
        if keys:
            yield pa.RecordBatch.from_pylist([_segment(shard, number, np.array(keys), parts, kind)], schema)

    docs, ids = documents_by_id(docs)
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, SEGMENT).write.mode("errorifexists").parquet(path)
    if ids is not None:
        ids.write.parquet(f"{path}/{_IDS}")


def _reader(wanted: np.ndarray | None):
    """Opens each segment's documents, or those among ``wanted``, by their keys."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                keys = np.frombuffer(row["keys"], "<i8") if wanted is None else wanted
                entries = np.frombuffer(row["entries"], ENTRY)
                payload = np.frombuffer(row["payload"], f"<u{row['id_bytes']}").astype("<u4")
                at = PerfectHash.from_bytes(row["hash"])(keys)
                held = (at >= 0) & (entries["fingerprint"][at] == fingerprints(keys))
                keys, entries = keys[held], entries[at[held]]
                start, length = entries["start"].astype(np.int64), entries["length"].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(keys), row["shard"], np.int32)),
                        pa.array(np.full(len(keys), row["segment"], np.int32)),
                        pa.array(keys),
                        pa.array(start),
                        pa.array([payload[a : a + n].tobytes() for a, n in zip(start, length)], pa.binary()),
                    ],
                    names=["shard", "segment", "doc_id", "offset", "ids"],
                )

    return read


#: Spark leaves this folder out when it reads the segments.
_IDS = "_ids"
_READ = "shard int, segment int, doc_id long, offset long, ids binary"


def look_up(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """(doc_id, ids) of a few documents. Only segments whose key range holds one are read."""
    if not keys:
        return spark.createDataFrame([], "doc_id long, ids binary")
    in_range = [F.lit(k).between(F.col("first_key"), F.col("last_key")) for k in keys]
    while len(in_range) > 1:  # a balanced tree of conditions
        in_range = [a | b for a, b in zip(in_range[::2], in_range[1::2])] + in_range[len(in_range) & ~1 :]
    segments = spark.read.parquet(path).where(in_range[0])
    segments = segments.select(*[F.lit(None).cast("binary").alias(c) if c == "keys" else c for c in segments.columns])
    return segments.mapInArrow(_reader(np.array(sorted(set(keys)), np.int64)), _READ).select("doc_id", "ids")


def _few(bases: DataFrame, most: int = 1_000_000) -> bool:
    """Whether the segments are few enough to send a number for each to every executor."""
    return bases.count() <= most


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (ids of all documents before it) and its ids."""
    segments = spark.read.parquet(path)
    totals = segments.groupBy("shard").agg(F.sum("n_ids").alias("total"))  # a row a shard
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_base"))
    before = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    bases = segments.select("shard", "segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    bases = bases.join(totals, "shard").select("shard", "segment", (F.col("base") + F.col("shard_base")).alias("base"))
    found = segments.mapInArrow(_reader(None), _READ)
    found = found.join(F.broadcast(bases) if _few(bases) else bases, ["shard", "segment"]).select(
        "doc_id", (F.col("offset") + F.col("base")).alias("start"), "ids"
    )
    return with_original_ids(found, spark.read.parquet(f"{path}/{_IDS}") if path_exists(spark, f"{path}/{_IDS}") else None)


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards and report what the files hold for each."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_text(), END_ID)
    return read_documents(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
