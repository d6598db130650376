"""Feature vectors hold what the encoders say, and the logistic model learns from categories."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from leakproof.operators import training
from leakproof.operators.features import fit_preprocessing


@pytest.fixture(scope="module")
def rows(spark):
    # Made up for the test: the label follows the category c alone.
    table = spark.range(400).select(
        F.col("id").alias("row_index"), F.rand(1).alias("a"),
        F.when(F.col("id") % 11 != 0, F.concat(F.lit("k"), (F.col("id") * 7 % 5).cast("string"))).alias("c"),
        (F.col("id") % 3 == 0).alias("flag"),
    )
    return table.withColumn("y", F.coalesce(F.col("c").isin("k1", "k3"), F.lit(False)).cast("int")).cache()


def test_vectors_equal_the_slots_of_each_category(rows):
    pre = fit_preprocessing(rows.where("row_index > 30 and c != 'k4'"), ["a", "c", "flag"])
    assert pre.numeric == ["a"] and pre.categorical == ["c", "flag"]
    slots = [pre.slot(c).alias(f"slot_{c}") for c in pre.categorical]
    dense = rows.select("row_index", pre.standardized("a").alias("a"), *slots, training.onehot_array(pre).alias("v"))
    sparse = training.sparse_vectors(rows, pre, ["row_index"]).select("row_index", vector_to_array("features").alias("s"))
    widths = [len(pre.vocab[c]) for c in pre.categorical]
    unseen = 0
    for r in dense.join(sparse, "row_index").collect():
        expected = np.zeros(1 + sum(widths))
        expected[0] = r["a"]
        for start, slot in ((1, r["slot_c"]), (1 + widths[0], r["slot_flag"])):
            if slot is not None:
                expected[start + slot] = 1.0
            else:
                unseen += 1
        assert r["v"] == expected.tolist() == r["s"]
    assert unseen > 0


def test_logistic_weights_equal_a_direct_solve(rows):
    """Newton steps on vectors built without Spark."""
    pre = fit_preprocessing(rows, ["a", "c", "flag"])
    model = training._logistic(rows, "y", pre)
    table = rows.toPandas()
    text = table["c"].where(table["c"].notna(), "__MISSING__")
    blocks = [(table["a"] - table["a"].mean()) / table["a"].std(ddof=0)]
    blocks += [(text == v).astype(float) for v in pre.vocab["c"]]
    blocks += [(table["flag"].astype(str) == v).astype(float) for v in pre.vocab["flag"]]
    x = np.column_stack([*blocks, np.ones(len(table))])
    penalty, weights = np.diag([1.0] * (x.shape[1] - 1) + [0.0]), np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (chance - table["y"]) + penalty @ weights
        weights -= np.linalg.solve((x.T * (chance * (1 - chance))) @ x + penalty, slope)
    assert np.allclose([*model.coefficients, model.intercept], weights, atol=5e-3)
    assert abs(weights[2]) > 1


def test_indicators_are_not_made_slot_by_slot(rows):
    pre = fit_preprocessing(rows, ["a", "c", "flag"])
    plan = rows.select(training.onehot_array(pre))._jdf.queryExecution().analyzed().toString()
    assert "array_repeat" in plan and "lambda" not in plan


def test_a_category_is_looked_up_once(rows):
    pre = fit_preprocessing(rows.where("c != 'k4'"), ["a", "c", "flag"])
    for index, vocab, unseen in ((pre.restricted_index, pre.raw_vocab, len(pre.raw_vocab["c"])), (pre.code, pre.vocab, -1)):
        found = rows.select("c", index("c").alias("i"))
        assert found._jdf.queryExecution().optimizedPlan().toString().count("array_position") == 1
        assert {r["i"] for r in found.where("c = 'k4'").collect()} == {unseen}
        assert {r["i"] for r in found.where("c = 'k1'").collect()} == {vocab["c"].index("k1")}
