"""Whitening against a dense eigenvalue solver, and odd tables."""

import numpy as np
import pytest

from leakproof.llm.whitening import leading_pairs, whiten


@pytest.mark.parametrize("width, gap", [(12, 0.0), (64, 1e-3), (300, 1e-2)])
def test_leading_pairs_equal_a_dense_solver(width, gap):
    numbers = np.random.default_rng(width)
    turn = np.linalg.qr(numbers.standard_normal((width, width)))[0]
    values = 5.0 - gap * np.arange(width) if gap else np.repeat([3.0, 1.0], width // 2)  # close, or repeated
    matrix = (turn * values) @ turn.T
    found, vectors = leading_pairs(lambda columns: matrix @ columns, width, 8)
    assert np.allclose(found, np.sort(values)[::-1][: len(found)], atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_whitened_rows_equal_a_dense_solver(spark):
    numbers = np.random.default_rng(1)
    x = (numbers.standard_normal((400, 10)) * np.arange(10, 110, 10) * 5).astype(int) + 100_000
    x[50:150] = x[0]  # a quarter of the rows are copies
    odd = [(900, None, 1), (901, [1, None], 1), (902, [], 1), (903, [5, 6], 1)]
    rows = [(i, v.tolist(), 7) for i, v in enumerate(x)] + odd
    table = spark.createDataFrame(rows, "vec_id long, x array<long>, n int").repartition(5)
    found = whiten(table, 4).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 1600 and set(found["n"]) == {400} and found["identity_error"].max() < 1e-9
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found["whitened"].to_numpy().reshape(400, 4)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum())
    exact = [sum((400 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert found["deviation"].tolist() == [d for d in exact for _ in range(4)]


def test_tables_without_spread_give_no_rows(spark):
    schema = "vec_id long, x array<long>"
    for rows in ([], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])]):
        found = whiten(spark.createDataFrame(rows, schema), 8)
        assert found.count() == 0 and found.columns[:3] == ["vec_id", "component", "n"]
    one_direction = whiten(spark.createDataFrame([(1, [0, 0]), (2, [6, 8])], schema), 8).collect()
    assert [(r["component"], round(abs(r["whitened"]), 9)) for r in one_direction] == [(1, 1.0), (1, 1.0)]
