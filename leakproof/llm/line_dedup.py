"""Delete blocks of lines that a document shares with an earlier one.

Lines of five words or more lead from each document to the first one that holds them, so a line
makes one pair a document however many share it. Each pair is aligned by patience: lines that are
unique on both sides and keep their order are fixed points, equal neighbours join them, and
the gaps between are aligned again. Common blocks that stand in another order are matched last. All
these blocks leave the later document, so no line of five words or more stays that an earlier one has.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.llm.columns import SPACES, let
from leakproof.llm.keys import documents_by_id, with_original_ids
from leakproof.session import materialize

#: Words that a line needs to tell a copy from chance.
LEAST_WORDS = 5


def _line_hashes(text: Column) -> Column:
    """A hash for each line without its outer white space: 0 if blank, odd if it has enough words."""
    many = rf"[^\x20\x09-\x0D](?:[^\x20\x09-\x0D]*[\x20\x09-\x0D]+[^\x20\x09-\x0D]){{{LEAST_WORDS - 1}}}"

    def hashed(line: Column) -> Column:
        even = F.xxhash64(line).bitwiseAND(F.lit(-4)).bitwiseOR(F.lit(2))
        return F.when(line == "", F.lit(0)).otherwise(even + line.rlike(many).cast("long"))

    return F.transform(F.split(text, "\n"), lambda line: let(F.btrim(line, F.lit(SPACES)), hashed))


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest selection of (i, j), sorted by i, whose j increase."""
    tops, at, before = [], [], [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before[k] = at[pile - 1] if pile else -1
        tops[pile : pile + 1], at[pile : pile + 1] = [j], [k]
    k, out = at[-1] if at else -1, []
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def _numbered(lines: list[int], start: int, end: int, wanted: set[int]) -> dict[tuple[int, int], int]:
    """The place of each (line, n), the n-th copy of a wanted line from ``start`` on."""
    seen, places = Counter(), {}
    for k in range(start, end):
        if lines[k] in wanted:
            places[lines[k], seen[lines[k]]] = k
            seen[lines[k]] += 1
    return places


def aligned_lines(a: list[int], b: list[int]) -> list[int]:
    """Places in ``b`` of the blocks that patience aligns with ``a``.

    A block is a run of lines that follow each other on both sides; it counts if one of them has
    enough words. Blank lines between two lines of a block belong to it.
    """
    a_at, b_at = ([k for k, h in enumerate(x) if h] for x in (a, b))
    a, b = [a[k] for k in a_at], [b[k] for k in b_at]
    matched: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            matched.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matched.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        left, right = Counter(a[i:i_end]), Counter(b[j:j_end])
        alone = {h for h in right if right[h] == 1 == left[h]}
        # Where no line is unique on both sides, first copies are matched with first ones, second with second.
        common = alone or right.keys() & left.keys()
        start, place = _numbered(a, i, i_end, common), _numbered(b, j, j_end, common)
        fixed = _in_order(sorted((start[copy], place[copy]) for copy in start.keys() & place.keys()))
        # Each gap starts at a fixed point, which the next look at it matches first.
        for (x, y), (x_end, y_end) in zip(fixed, [*fixed[1:], (i_end, j_end)]):
            todo.append((x, x_end, y, y_end))
        if fixed:
            todo.append((i, fixed[0][0], j, fixed[0][1]))
    matched.sort()
    out, k = [], 0
    while k < len(matched):
        end = k + 1
        while end < len(matched) and matched[end] == (matched[end - 1][0] + 1, matched[end - 1][1] + 1):
            end += 1
        if any(b[j] & 1 for _, j in matched[k:end]):
            out += range(b_at[matched[k][1]], b_at[matched[end - 1][1]] + 1)
        k = end
    return out


def moved_lines(a: list[int], b: list[int], aligned: list[int]) -> list[int]:
    """Places in ``b`` of further blocks that ``a`` has too, but in another order or fewer times.

    Each long line that is not ``aligned`` leads to its first place in ``a``; equal neighbours join it.
    """
    gone = set(aligned)
    a, b_at = [h for h in a if h], [k for k, h in enumerate(b) if h and k not in gone]
    place = {a[k]: k for k in range(len(a) - 1, -1, -1) if a[k] & 1}
    out, free = [], 0  # lines before ``free`` are settled
    for j, k in enumerate(b_at):
        if j < free or b[k] not in place:
            continue
        i, first, last = place[b[k]], j, j
        while first > free and i > j - first and a[i - (j - first) - 1] == b[b_at[first - 1]]:
            first -= 1
        while last + 1 < len(b_at) and i + last - j + 1 < len(a) and a[i + last - j + 1] == b[b_at[last + 1]]:
            last += 1
        out += b_at[first : last + 1]
        free = last + 1
    return out


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
            earlier, own = part.column("earlier").to_pylist(), part.column("lines").to_pylist()
            aligned = [aligned_lines(a, b) for a, b in zip(earlier, own)]
            cuts = [cut + moved_lines(a, b, cut) for a, b, cut in zip(earlier, own, aligned)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(cuts, pa.list_(pa.int32()))], names=["doc_id", "cut"])


def shared_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, cut): the line numbers to delete, for each document of ``docs`` that has any."""
    lines = docs.where("text is not null").select("doc_id", _line_hashes(F.col("text")).alias("lines"))
    lines = materialize(lines, "lines")
    long_lines = lines.select("doc_id", F.explode(F.array_distinct(F.filter("lines", lambda h: h.bitwiseAND(F.lit(1)) == 1))).alias("line"))
    first = long_lines.groupBy("line").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = long_lines.join(first, "line").where("doc_id > first").select("doc_id", "first").distinct()
    pairs = pairs.join(lines, "doc_id").join(lines.select(F.col("doc_id").alias("first"), F.col("lines").alias("earlier")), "first")
    cuts = pairs.select("doc_id", "lines", "earlier").mapInArrow(_align, "doc_id long, cut array<int>")
    cuts = cuts.where(F.size("cut") > 0).groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("cut"))).alias("cut"))
    return cuts


def remove_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the line blocks that an earlier document (smaller doc_id) already has.

    All columns stay; ``n_lines`` and ``n_removed`` are added, or replaced. A null text stays null
    and has no lines. Copies within one document stay, unless an earlier one has the line too. One row per document (see
    keys.documents_by_id for repeated or missing ids).
    """
    docs, ids = documents_by_id(docs.drop("n_lines", "n_removed"), carry=True)
    found = docs.join(shared_lines(docs).withColumnRenamed("cut", "_cut").hint("shuffle_hash"), "doc_id", "left")

    def kept(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_cut"))
        return F.array_join(F.transform(left, lambda k: F.get(lines, k)), "\n")

    n_lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0))
    kept_rows = (
        found.withColumn("n_lines", n_lines)
        .withColumn("n_removed", F.coalesce(F.size("_cut"), F.lit(0)))
        .withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), kept)))
        .drop("_cut")
    )
    return with_original_ids(kept_rows, ids)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines found and removed in each document, and a digest of what is left."""
    result = remove_shared_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return result.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
