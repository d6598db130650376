"""Hard negatives of anchors: vectors of another label that score nearly as high as the anchor's positives.

A score is the inner product of two vectors. Scoring every candidate against every anchor is mostly wasted,
as only a narrow window of scores counts. The anchors of a group form a spanning tree of short edges. From the score s
at a parent anchor, a candidate x scores between s - |edge| |x| and s + |edge| |x| at the child. Only
candidates whose range meets the child's window are scored exactly.

Anchors are taken in groups of ``GROUP``, which each task holds along with one batch of candidates. Two
passes over the candidates serve a group: the first finds each anchor's positives and with them the
windows, the second the negatives. A task keeps the few best for each anchor, whatever it reads, and Spark
merges these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from leakproof.session import materialize

GROUP = 2048
#: Candidates scored at once; a task holds this many score ranges for each anchor of a group.
BATCH = 1024
POSITIVES = 5
NEGATIVES = 5
#: Negatives score from 80 to 100 percent of the positive.
LOWEST, HIGHEST = 80, 100


@dataclass
class Tree:
    """A group's anchors, parents before children; ``edge`` is the distance to the parent."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """The spanning tree with the shortest edges, grown from the first anchor."""
    count = len(ids)
    squares = (vectors**2).sum(axis=1)
    order, parent, edge = np.zeros(count, int), np.full(count, -1), np.zeros(count)
    near, via, place = np.full(count, np.inf), np.full(count, -1), np.zeros(count, int)
    at = 0
    for i in range(count):
        order[i], place[at] = at, i
        if i:
            parent[i] = place[via[at]]
            edge[i] = np.linalg.norm(vectors[at] - vectors[via[at]])
        near[at] = -1.0  # in the tree
        distance = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = distance < near
        near[closer], via[closer] = distance[closer], at
        at = int(np.argmin(np.where(near == -1.0, np.inf, np.maximum(near, 0.0))))
    return Tree(ids[order], labels[order], vectors[order], parent, edge)


def _overlapping(tree: Tree, batch: np.ndarray, needed) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the candidates that may lie in its window, with their exact scores.

    ``needed(anchor, low, high)`` says which score ranges meet the window.
    """
    norms = np.linalg.norm(batch, axis=1)
    low = np.empty((len(tree.ids), len(batch)))
    high = np.empty_like(low)
    for i, vector in enumerate(tree.vectors):
        if i:
            reach = tree.edge[i] * norms * (1 + 1e-9) + 1e-6
            low[i], high[i] = low[tree.parent[i]] - reach, high[tree.parent[i]] + reach
            chosen = np.flatnonzero(needed(i, low[i], high[i]))
        else:
            chosen = np.arange(len(batch))
        scores = batch[chosen] @ vector
        low[i, chosen] = high[i, chosen] = scores
        yield i, chosen, scores


class _Best:
    """The ``size`` best (score, then smaller id) of each list."""

    def __init__(self, lists: int, size: int):
        self.size = size
        self.scores = [np.zeros(0)] * lists
        self.ids = [np.zeros(0, np.int64)] * lists

    def floor(self, i: int) -> float:
        """Scores below this one can't enter list ``i``."""
        return self.scores[i][-1] if len(self.scores[i]) == self.size else -np.inf

    def add(self, i: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[i], scores]), np.concatenate([self.ids[i], ids])
        first = np.lexsort((ids, -scores))[: self.size]
        self.scores[i], self.ids[i] = scores[first], ids[first]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lists = np.repeat(np.arange(len(self.ids)), [len(x) for x in self.ids])
        return lists, np.concatenate(self.ids), np.concatenate(self.scores).astype(np.int64)


def _batches(batches, width: int):
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            vectors = np.asarray(part.column("vector").flatten(), np.float64).reshape(-1, width)
            yield part.column("id").to_numpy(), part.column("label").to_numpy(), vectors


def _positives(rows: DataFrame, tree: Tree, width: int, count: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score): each anchor's best others of its label."""

    def run(batches):
        best = _Best(len(tree.ids), count)
        for ids, labels, vectors in _batches(batches, width):

            def needed(i, low, high):
                return (high >= best.floor(i)) & (labels == tree.labels[i])

            for i, chosen, scores in _overlapping(tree, vectors, needed):
                fits = (labels[chosen] == tree.labels[i]) & (ids[chosen] != tree.ids[i])
                best.add(i, scores[fits], ids[chosen][fits])
        at, found, scores = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (tree.ids[at], found, scores)], ["anchor_id", "positive_id", "positive_score"])

    found = rows.mapInArrow(run, "anchor_id long, positive_id long, positive_score long")
    return _first(found, ["anchor_id"], "positive_score", "positive_id", count).drop("rank")


def _first(found: DataFrame, key: list[str], score: str, other: str, count: int) -> DataFrame:
    """The ``count`` best of each key over all tasks' lists, with their rank."""
    best = Window.partitionBy(*key).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def _negatives(rows: DataFrame, tree: Tree, width: int, pairs: pa.Table, count: int) -> DataFrame:
    """The best rows of other labels in the window of each (anchor, positive) of ``pairs``."""
    place = {anchor: i for i, anchor in enumerate(tree.ids.tolist())}
    anchors, positives, tops = (pairs.column(c).to_numpy() for c in ("anchor_id", "positive_id", "positive_score"))
    windows: list[list[int]] = [[] for _ in tree.ids]
    for k, anchor in enumerate(anchors.tolist()):
        if tops[k] >= 0:  # below zero, 80 percent is more than 100 percent
            windows[place[anchor]].append(k)
    bottom = np.array([min((tops[k] * LOWEST / HIGHEST for k in w), default=np.inf) for w in windows])
    top = np.array([max((tops[k] for k in w), default=-np.inf) for w in windows])

    def run(batches):
        best = _Best(len(tops), count)
        for ids, labels, vectors in _batches(batches, width):

            def needed(i, low, high):
                return (high >= bottom[i] - 1) & (low <= top[i]) & (labels != tree.labels[i])

            for i, chosen, scores in _overlapping(tree, vectors, needed):
                other = labels[chosen] != tree.labels[i]
                scores, found = scores[other], ids[chosen][other]
                for k in windows[i]:
                    inside = (HIGHEST * scores >= LOWEST * tops[k]) & (scores <= tops[k]) & (scores >= best.floor(k))
                    if inside.any():
                        best.add(k, scores[inside], found[inside])
        at, found, scores = best.rows()
        columns = [anchors[at], positives[at], tops[at], found, scores]
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = rows.mapInArrow(run, schema)
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", count)


def mine(
    rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, group: int = GROUP
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``anchors``, some of ``rows``.

    Both have id (unique), label and vector, an array of whole numbers. An anchor's positives are its best
    ``positives`` other rows of the same label; each gets up to ``negatives`` rows of other labels that score
    from 80 to 100 percent of it. Higher scores come first, then smaller ids. Scores are exact up to 2^53.
    Rows with a null anywhere, or a vector of another length than the commonest one, take no part.
    """
    spark = rows.sparkSession
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    columns = [F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")]

    def usable(df: DataFrame) -> DataFrame:
        return df.select(*columns).dropna().where(~F.exists("vector", lambda v: v.isNull()))

    rows = materialize(usable(rows), "candidates")
    sizes = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    width = sizes["width"]
    rows = rows.where(F.size("vector") == width)
    # Groups by place in the order of ids; each is read for itself, so the driver holds one at a time.
    chosen = usable(anchors).where(F.size("vector") == width)
    count = chosen.count()
    groups = max(1, -(-count // group))
    chosen = materialize(chosen.withColumn("_group", F.pmod(F.xxhash64("id"), F.lit(groups))), "anchors")
    found = []
    for number in range(groups):
        own = chosen.where(F.col("_group") == number).orderBy("id").toArrow()
        if not own.num_rows:
            continue
        vectors = np.asarray(own.column("vector").combine_chunks().flatten(), np.float64).reshape(-1, width)
        tree = spanning_tree(own.column("id").to_numpy(), own.column("label").to_numpy(), vectors)
        pairs = _positives(rows, tree, width, positives).toArrow()
        if pairs.num_rows:
            path = materialize(_negatives(rows, tree, width, pairs, negatives), "negatives")
            found.append(path.inputFiles())
    if not found:
        return spark.createDataFrame([], schema)
    names = [c.split(" ")[0] for c in schema.split(", ")]
    return spark.read.parquet(*[file for files in found for file in files]).select(*names)


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, among all embeddings, in steps of 1/256.

    Every seventh row's label is moved to the next class first, as labels with mistakes are what mining
    has to bear. Vectors that hold a null or a value that is not finite are left out.
    """
    table = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label")
    double = F.transform("embedding", lambda c: c.cast("double"))
    # NaN is above infinity in Spark's order.
    finite = F.forall(double, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table.where(finite).select(
        F.col("vec_id").alias("id"), label.alias("label"), F.transform(double, lambda c: F.floor(c * 256)).alias("vector")
    )
    return mine(rows, rows.where(F.col("id") % 100 == 0))
