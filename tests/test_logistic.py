"""Logistic regression finds the exact weights in a few passes over the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leakproof.operators import training
from leakproof.operators.features import fit_preprocessing


@pytest.fixture(scope="module")
def rows(spark):
    # Made up for the test: the label follows a number and a category, with noise.
    table = spark.range(500).select(
        F.col("id").alias("row_index"), F.rand(1).alias("a"), (F.rand(2) * 9).alias("b"),
        F.concat(F.lit("k"), (F.col("id") * 7 % 5).cast("string")).alias("c"), (F.col("id") % 3).alias("d"),
    )
    label = F.col("a") + F.when(F.col("c") == "k1", 0.7).otherwise(0.0) + F.rand(3) > 1.1
    return table.withColumn("y", label.cast("int")).cache()


def test_very_many_categories_are_fitted_by_gradients(rows, monkeypatch):
    pre = fit_preprocessing(rows, ["a", "b", "c", "d"])
    exact = training._logistic(rows, "y", pre)
    monkeypatch.setattr(training, "MOST_WEIGHTS", 0)
    assert np.allclose(training._logistic(rows, "y", pre).coefficients, exact.coefficients, atol=5e-3)
