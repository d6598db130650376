"""Whitening of embeddings: coordinates along the leading components, each with variance 1.

The components are the leading eigenvectors of the covariance matrix, which is never formed. A
Jacobi-Davidson iteration needs only its products with a few vectors, and each product is one pass of
Spark over the centred rows:

1. The search space's best approximations (Ritz pairs) are taken from its projected matrix.
2. Each pair that is not exact yet gets a correction from (V - value) t = -residual, with t at right angles
   to all wanted pairs. Some MINRES steps solve that, for all corrections in the same passes.
3. The corrections widen the search space; when it is full, it shrinks to its best directions.

Pairs whose residual has reached double precision are locked: they take no more corrections. Only vectors
of the embedding's length reach the driver, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.session import materialize

COMPONENTS = 8
INNER_STEPS = 6
OFFSET = 100_000


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, width)


def _summed(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(matrix of rows)`` over all rows: one matrix a task, added up by cell."""

    def run(batches):
        total = None
        for batch in batches:
            found = part(_matrix(batch.column("x"), width))
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "part"])

    cells = rows.select("x").mapInArrow(run, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    out = np.zeros(cells.num_rows)
    out[cells.column("cell").to_numpy()] = cells.column("total").to_numpy()
    return out


def _orthogonal(new: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Unit vectors for what ``new`` adds to the orthonormal ``base``."""
    for _ in range(2):
        new = new - base @ (base.T @ new)
        norms = np.linalg.norm(new, axis=0)
        new = new[:, norms > 1e-14] / norms[norms > 1e-14]
        vectors, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = vectors[:, sizes > 1e-10]
    return new


def _minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(t) = right``, a column each, after ``steps`` Lanczos steps: those
    with the smallest remainder in the space the steps span."""
    size = np.linalg.norm(right, axis=0)
    basis, beside = [right / size], np.zeros((steps + 1, steps, right.shape[1]))
    for j in range(steps):
        following = product(basis[j])
        if j:
            following = following - beside[j, j - 1] * basis[j - 1]
        beside[j, j] = np.sum(following * basis[j], axis=0)
        following = following - beside[j, j] * basis[j]
        length = np.linalg.norm(following, axis=0)
        beside[j + 1, j] = length
        if j + 1 < steps:
            beside[j, j + 1] = length
        basis.append(following / np.where(length > 0, length, 1.0))
    solved = np.zeros_like(right)
    for c in range(right.shape[1]):
        goal = np.zeros(steps + 1)
        goal[0] = size[c]
        weights = np.linalg.lstsq(beside[:, :, c], goal, rcond=None)[0]
        solved[:, c] = sum(w * basis[j][:, c] for j, w in enumerate(weights))
    return solved


def leading_pairs(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    ``product`` multiplies the matrix, which has no negative eigenvalue, by the columns given.
    """
    wanted = min(wanted, width)
    most = min(width, 6 * wanted + 8)
    start = np.random.default_rng(0).standard_normal((width, min(width, wanted + 4)))
    space = np.linalg.qr(start)[0]
    image = product(space)
    for _ in range(200):
        small = space.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        pairs = space @ turn[:, :wanted]
        residuals = image @ turn[:, :wanted] - pairs * values[:wanted]
        exact = np.linalg.norm(residuals, axis=0) <= 4 * width * np.finfo(float).eps * max(values[0], np.finfo(float).tiny)
        if exact.all() or space.shape[1] == width:
            return values[:wanted], pairs
        open_values, right = values[:wanted][~exact], -residuals[:, ~exact]

        def outside(vectors: np.ndarray) -> np.ndarray:
            return vectors - pairs @ (pairs.T @ vectors)

        def shifted(vectors: np.ndarray) -> np.ndarray:
            vectors = outside(vectors)
            return outside(product(vectors) - vectors * open_values)

        corrections = _minres(shifted, outside(right), INNER_STEPS)
        if space.shape[1] + corrections.shape[1] > most and most < width:
            keep = turn[:, : 2 * wanted]
            space, image = space @ keep, image @ keep
        new = _orthogonal(corrections, space)[:, : width - space.shape[1]]
        if not new.shape[1]:
            return values[:wanted], pairs
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    raise ArithmeticError("the components did not settle")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The columns of ``vectors`` but for ``x``, then component, n, deviation, whitened, explained and
    identity_error: a row for each vector and component.

    ``x`` holds whole numbers. Rows take no part where it is null or holds a null, and where its length is
    not the commonest one. Repeated rows count each time. Directions without any spread can't be whitened
    and are left out, so equal vectors give no rows. ``deviation``, the squared distance from the
    mean times n squared, is exact; an error is raised where it would not fit a bigint.
    """
    spark = vectors.sparkSession
    whole = vectors.where(F.col("x").isNotNull() & (F.size("x") > 0) & ~F.exists("x", lambda v: v.isNull()))
    rows = materialize(whole.withColumn("x", F.col("x").cast("array<bigint>")), "vectors")
    others = [f for f in rows.schema if f.name not in ("x", "component", "n", "deviation", "whitened", "explained", "identity_error")]
    added = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [added])
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    width, n = lengths["width"], lengths["count"]
    rows = rows.where(F.size("x") == width)

    sums = _summed(rows, width, lambda x: x.sum(axis=0))  # whole numbers below 2^53: exact
    mean = sums / n
    spread = _summed(rows, width, lambda x: np.array([((x - mean) ** 2).sum()]))[0] / n

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)

        return _summed(rows, width, part).reshape(columns.shape) / n

    values, directions = leading_pairs(product, width, components) if spread > 0 else (np.zeros(0), np.zeros((width, 0)))
    useful = values > 1e-12 * spread
    values, directions = values[useful], directions[:, useful]
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    totals, count = sums.astype(np.int64), len(values)

    def run(batches):
        for batch in batches:
            matrix = np.asarray(batch.column("x").flatten(), np.int64).reshape(-1, width)
            away = matrix * n - totals
            if len(away) and (away.astype(float) ** 2).sum(axis=1).max() >= 2.0**63:
                raise OverflowError("deviation does not fit a bigint")
            each = np.repeat(np.arange(len(matrix)), count)
            kept = [batch.column(f.name).take(pa.array(each)) for f in others]
            size = len(each)
            new = [
                np.tile(np.arange(1, count + 1, dtype=np.int32), len(matrix)), np.full(size, n), (away**2).sum(axis=1)[each],
                ((matrix - mean) @ scaled).ravel(), np.tile(values / (spread), len(matrix)), np.full(size, error),
            ]
            names = [f.name for f in others] + ["component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays(kept + [pa.array(a) for a in new], names)

    return rows.mapInArrow(run, schema)


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's coordinates along the eight leading components of all embeddings, in steps of
    1/1024. Vectors that hold a null or a value that is not finite are left out."""
    table = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    double = F.transform("embedding", lambda c: c.cast("double"))
    # NaN is above infinity in Spark's order.
    finite = F.forall(double, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    steps = F.transform(double, lambda c: F.floor(c * 1024) + OFFSET)
    return whiten(table.where(finite).select("vec_id", steps.alias("x")), COMPONENTS)
