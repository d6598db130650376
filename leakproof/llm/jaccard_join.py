"""Groups of documents whose sets of word shingles are alike, with no link lost.

The join is a product of the sparse document by shingle matrix with itself, kept to the parts
that can matter. Signatures of column blocks (see shingle_sets) first split the documents into
families: similar sets always fall into one. Each family's rows are then multiplied in a task,
or block by block where a family is large: overlap counts add up over the shingles of one
document at a time, and size bounds discard the pairs that can't reach the threshold.

Long documents with passages in common often share a signature by chance, and the more documents, the more
of them such chance links tie into one family. So a large family is first multiplied by the documents' histograms of
shingles, a small part of their sets: only documents whose histograms are near enough stay together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.llm.components import components
from leakproof.llm.keys import documents_by_id, with_original_ids
from leakproof.llm.shingle_sets import histograms, set_digests, shingle_sets, signatures
from leakproof.llm.text_arrays import blocks, flat, mix, owners
from leakproof.session import materialize

#: Shingles of one block of a family; a task multiplies two blocks at most.
BLOCK_SHINGLES = 2_000_000
#: The same where only histograms are multiplied.
HISTOGRAM_SHINGLES = 8_000_000
_ROW = "key long, doc_id long, other long, size long, counts binary"


def _rows(
    key: np.ndarray, doc: np.ndarray, other: np.ndarray, size: np.ndarray, counts: list[bytes] | None = None
) -> pa.RecordBatch:
    arrays = [pa.array(np.asarray(x).astype(np.int64)) for x in (key.view(np.int64), doc, other, size)]
    arrays.append(pa.nulls(len(doc), pa.binary()) if counts is None else pa.array(counts, pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=["key", "doc_id", "other", "size", "counts"])


def _hubs(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows by key and document, and for each the first document of its key."""
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    return key, doc, doc[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(key) else doc


def _sign(batches: Iterator[pa.RecordBatch], words: int, share: int, whole: int) -> Iterator[pa.RecordBatch]:
    """Signatures of each set, once a block of texts; who shares one there is an edge already.

    Rows with size -1 are signatures and with -2 edges (doc_id, other); others give a document's
    set size, histogram and, in ``other``, the set's digest.
    """
    for block in blocks(batches):
        hashes, offsets = shingle_sets(*flat(block.column("text")), words)
        ids, sizes = block.column("doc_id").to_numpy(), np.diff(offsets)
        spread = mix(ids.view(np.uint64))
        yield _rows(spread, ids, set_digests(hashes, offsets).view(np.int64), sizes, histograms(hashes, offsets))
        found, sets = signatures(hashes, offsets, share, whole)
        # Of equal sets, one needs signatures.
        different = np.zeros(len(ids), bool)
        different[np.unique(set_digests(hashes, offsets), return_index=True)[1]] = True
        key, doc, hub = _hubs(found[different[sets]], ids[sets[different[sets]]])
        first = doc == hub
        yield _rows(key[first], doc[first], doc[first], np.full(int(first.sum()), -1))
        edges = np.unique(np.stack([doc[~first], hub[~first]]), axis=1)
        yield _rows(mix(edges[0].view(np.uint64)), edges[0], edges[1], np.full(edges.shape[1], -2))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the signatures of a partition into edges; other rows pass."""
    keys, docs = [], []
    for batch in batches:
        size = batch.column("size").to_numpy()
        signs = size == -1
        yield batch.filter(pa.array(~signs))
        keys.append(batch.column("key").to_numpy()[signs])
        docs.append(batch.column("doc_id").to_numpy()[signs])
    if keys:
        key, doc, hub = _hubs(np.concatenate(keys), np.concatenate(docs))
        edges = np.unique(np.stack([doc[doc != hub], hub[doc != hub]]), axis=1)
        yield _rows(edges[0].view(np.uint64), edges[0], edges[1], np.full(edges.shape[1], -2))


def _cut_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        hashes, offsets = shingle_sets(*flat(block.column("text")), words)
        sets = [hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(block.column(c) for c in ("family", "blocks", "doc_id")), pa.array(sets, pa.binary())],
            names=["family", "blocks", "doc_id", "shingles"],
        )


def similar_groups(sets: list[np.ndarray], share: int, whole: int) -> np.ndarray:
    """For each set, the first set of its group: groups are joined by links of ``share / whole`` or more.

    A set is multiplied with those that no group has yet, so links inside a group cost nothing.
    """
    sizes = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    rows = np.split(column, np.cumsum(sizes)[:-1])
    group, free = np.full(len(sets), -1), np.ones(len(sets), bool)

    def postings() -> tuple[np.ndarray, np.ndarray]:
        kept = free[row]
        order = np.argsort(column[kept], kind="stable")
        return row[kept][order], np.append(0, np.cumsum(np.bincount(column[kept], minlength=column.max(initial=-1) + 1)))

    (by_column, start), built = postings(), len(sets)
    for seed in range(len(sets)):
        if group[seed] >= 0:
            continue
        group[seed], free[seed] = seed, False
        waiting = [seed]
        while waiting and free.any():
            own = rows[x := waiting.pop()]
            length = start[own + 1] - start[own]
            until = np.cumsum(length)
            at = np.repeat(start[own] - until + length, length) + np.arange(until[-1] if len(own) else 0)
            shared = np.bincount(by_column[at], minlength=len(sets))
            fits = free & (whole * np.minimum(sizes, sizes[x]) >= share * np.maximum(sizes, sizes[x]))
            linked = np.flatnonzero(fits & (whole * shared >= share * (sizes + sizes[x] - shared)))
            group[linked], free[linked] = seed, False
            waiting += linked.tolist()
            if (left := int(free.sum())) < built // 2:
                (by_column, start), built = postings(), left
    return group


def near_groups(counts: list[np.ndarray], share: int, whole: int) -> np.ndarray:
    """``similar_groups`` by the sets' histograms alone: no link is missing, but some groups can be too large.

    Two sets differ in as many shingles as their histograms, or in more.
    """
    sizes, widths = np.array([c.sum(dtype=np.int64) for c in counts]), np.array([len(c) for c in counts])
    by_width = {}
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        rows = rows[np.argsort(sizes[rows], kind="stable")]
        by_width[width] = rows, sizes[rows], {width: np.stack([counts[i] for i in rows]).astype(np.int16)}
    group, free = np.full(len(counts), -1), np.ones(len(counts), bool)
    for seed in range(len(counts)):
        if group[seed] >= 0:
            continue
        group[seed], free[seed] = seed, False
        waiting = [seed]
        while waiting:
            x = waiting.pop()
            for width, (rows, ordered, tables) in by_width.items():
                low = np.searchsorted(ordered, -(-sizes[x] * share // whole))
                high = np.searchsorted(ordered, sizes[x] * whole // share, "right")
                fits = low + np.flatnonzero(free[rows[low:high]])
                if not len(fits):
                    continue
                common = min(width, int(widths[x]))
                if common not in tables:
                    tables[common] = tables[width].reshape(len(rows), -1, common).sum(axis=1, dtype=np.int16)
                own = counts[x].reshape(-1, common).sum(axis=0, dtype=np.int16)
                apart = np.abs(tables[common][fits] - own).sum(axis=1, dtype=np.int64)
                linked = rows[fits[apart * (whole + share) <= (whole - share) * (ordered[fits] + sizes[x])]]
                group[linked], free[linked] = seed, False
                waiting += linked.tolist()
    return group


def _multiply(
    batches: Iterator[pa.RecordBatch], share: int, whole: int, groups: Callable = similar_groups, kind: type = np.uint64
) -> Iterator[pa.RecordBatch]:
    """Links that hold each group together, for every family or pair of blocks in the partition."""

    def links(docs: list[int], sets: list[bytes]) -> pa.RecordBatch:
        group, ids = groups([np.frombuffer(s, kind) for s in sets], share, whole), np.array(docs, np.int64)
        other = np.flatnonzero(group != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[group[other]])], names=["a", "b"])

    part, docs, sets = None, [], []
    for batch in batches:
        for *key, doc, shingles in zip(*(c.to_pylist() for c in batch.columns)):
            if key != part and docs:
                yield links(docs, sets)
                docs, sets = [], []
            part = key
            docs.append(doc)
            sets.append(shingles)
    if docs:
        yield links(docs, sets)


def _block_pairs(members: DataFrame, content: str, parts: int | None = None) -> DataFrame:
    """Rows of ``members`` (family, blocks, doc_id and ``content``) dealt out so that any two of a family meet.

    A block of a large family meets each other block once: one copy of a row for each.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.when(F.col("blocks") > 1, F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), own))
    pairs = members.withColumn("other", F.explode(F.coalesce(others, F.array(F.lit(0).cast("long")))))
    pairs = pairs.select("family", F.least("other", own).alias("x"), F.greatest("other", own).alias("y"), "doc_id", content)
    keys = ["family", "x", "y"]
    return pairs.repartition(*([parts] if parts else []), *keys).sortWithinPartitions(*keys)


def _with_blocks(members: DataFrame, shingles: int) -> DataFrame:
    """``members`` (doc_id, family, size) and the number of blocks of ``shingles`` that each family has."""
    return members.join(members.groupBy("family").agg(F.expr(f"sum(size) div {shingles} + 1").alias("blocks")), "family")


def _split_large(members: DataFrame, signed: DataFrame, share: int, whole: int) -> DataFrame:
    """``members`` with every family of several blocks split into those whose histograms hold together."""
    members = materialize(_with_blocks(members, BLOCK_SHINGLES), "families")
    large = members.where("blocks > 1").drop("blocks")
    if large.isEmpty():
        return members
    blocks = _with_blocks(large, HISTOGRAM_SHINGLES)
    pairs = F.sum(F.expr("blocks * (blocks + 1) div 2"))
    parts = blocks.select("family", "blocks").distinct().agg(pairs).first()[0]
    counts = signed.where("size > 0").select("doc_id", "counts")
    dealt = _block_pairs(blocks.join(counts, "doc_id"), "counts", min(parts, 2000))
    near = components(dealt.mapInArrow(lambda rows: _multiply(rows, share, whole, near_groups, np.uint16), "a long, b long"))
    split = near.select(F.col("node").alias("doc_id"), F.col("component").alias("family")).join(large.drop("family"), "doc_id")
    return members.where("blocks = 1").unionByName(_with_blocks(split, BLOCK_SHINGLES))


def similarity_components(docs: DataFrame, words: int = 3, similarity: float = 0.9) -> DataFrame:
    """(doc_id, n_shingles, component_id) for ``docs`` (doc_id, text).

    component_id is the least doc_id that links lead to: pairs whose sets of ``words``-word shingles
    have a Jaccard similarity of ``similarity`` or more. A text without words has an empty set and
    links with nothing. One row per document (see keys.documents_by_id).
    """
    share, whole = Fraction(str(similarity)).as_integer_ratio()
    docs, ids = documents_by_id(docs)
    signed = docs.mapInArrow(lambda rows: _sign(rows, words, share, whole), _ROW).repartition("key").mapInArrow(_meet, _ROW)
    signed = materialize(signed.drop("key"), "signatures")

    # Equal sets count as one document, the first: all copies share its group.
    sized = signed.where("size >= 0").select("doc_id", F.col("other").alias("digest"), "size")
    first = sized.where("size > 0").groupBy("digest", "size").agg(F.min("doc_id").alias("first"))
    classes = sized.join(first, ["digest", "size"], "left").select("doc_id", "size", F.coalesce("first", "doc_id").alias("first"))
    classes = materialize(classes, "classes")
    edges = signed.where("size = -2").select("doc_id", "other").distinct()
    of = lambda node, name: classes.select(F.col("doc_id").alias(node), F.col("first").alias(name))
    edges = edges.join(of("doc_id", "a"), "doc_id").join(of("other", "b"), "other").select("a", "b")
    families = components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))

    members = families.join(classes.select("doc_id", "size"), "doc_id")
    members = _split_large(members, signed, share, whole).select("doc_id", "family", "blocks")
    sets = docs.join(members.hint("shuffle_hash"), "doc_id").select("family", "blocks", "doc_id", "text")
    sets = sets.mapInArrow(lambda rows: _cut_sets(rows, words), "family long, blocks long, doc_id long, shingles binary")
    pairs = _block_pairs(sets, "shingles")
    linked = components(pairs.mapInArrow(lambda rows: _multiply(rows, share, whole), "a long, b long"))

    linked = linked.select(F.col("node").alias("first"), "component")
    grouped = classes.join(linked, "first", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )
    return with_original_ids(grouped, ids, "component_id")


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The similarity group of every document."""
    return similarity_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
