"""Operators on a hand-sized train/test pair whose answers were worked out by hand or with
plain pandas / NumPy."""

import math

import pytest
from pyspark.sql import functions as F

from leakproof.operators import  features, metrics, profile

TRAIN = [
    (0, 1, 1.0, "a", 0, 0.1),
    (1, 2, 1.0, "a", 1, 0.4),
    (2, 3, 2.0, "b", 0, 0.4),
    (3, 4, None, None, 1, 0.8),
    (4, 5, 4.0, "b", 1, 0.35),
    (5, 6, 8.0, "a", 0, 0.2),
    (6, 7, 100.0, None, 1, 0.9),
    (7, 8, None, None, 1, 0.4),
]
TEST = [(0, 9, 1.0, "a"), (1, 10, None, None), (2, 11, -5.0, "z"), (3, 12, 200.0, "b")]
FEATURES = ["x", "c"]


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN, "row_index long, id long, x double, c string, y tinyint, score double")


@pytest.fixture(scope="module")
def test_side(spark):
    return spark.createDataFrame(TEST, "row_index long, id long, x double, c string")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def by_column(df):
    return {r["column"]: r.asDict() for r in df.collect()}


def close(a, b, tol=1e-5):
    return a is not None and abs(a - b) <= tol * max(1.0, abs(b))


def test_completeness_and_top_value(train):
    x = by_column(profile.completeness(train, ["x", "c"]))["x"]
    assert (x["non_null_count"], x["missing_count"], x["unique_count"]) == (6, 2, 5)
    assert (x["top_value"], x["top_frequency"]) == ("1.0", 2)


def test_moments_quantiles_outliers(train):
    m = by_column(profile.moments(train, ["x"]))["x"]
    assert close(m["mean"], 19.333333) and close(m["std"], 39.606397) and close(m["skew"], 2.425498)
    q = by_column(profile.quantiles(train, ["x"]))["x"]
    expected = [1, 1, 1.25, 3, 7, 77, 95.4]
    assert all(close(q[n], e) for n, e in zip(profile.QUANTILE_NAMES, expected))
    assert by_column(profile.outliers(train, ["x"]))["x"]["iqr_outlier_count"] == 1


def test_median_and_ordinal_codes(train, test_side):
    fitted = features.fit_preprocessing(train, FEATURES, threshold=20)
    assert fitted.categorical == ["x", "c"]
    numeric = features.fit_preprocessing(train, ["x"], threshold=0)
    assert numeric.medians["x"] == 3.0
    codes = test_side.select("id", fitted.on(test_side).code("c").alias("code")).collect()
    train_codes = train.select("id", fitted.code("c").alias("code")).collect()
    assert {r["id"]: r["code"] for r in codes}[11] == -1
    assert fitted.vocab["c"] == ["__MISSING__", "a", "b"]
    assert {r["id"]: r["code"] for r in train_codes} == {1: 1, 2: 1, 3: 2, 4: 0, 5: 2, 6: 1, 7: 0, 8: 0}


def test_exact_auc(train):
    auc = metrics.auc_by(train.select(F.lit(1).alias("g"), "score", F.col("y").alias("target")), ["g"], score="score")
    assert close(one(auc)["auc"], 0.866667)


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.2, 1), (1, 0.4, 1)], "g int, prediction double, target int")
    assert one(metrics.auc_by(df, ["g"]))["auc"] is None


def test_skew_of_constant_and_tiny_columns(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 2.0), (2.0, None)], "k double, t double")
    m = by_column(profile.moments(df, ["k", "t"]))
    assert m["k"]["skew"] == 0.0 and m["t"]["skew"] is None and not math.isnan(m["k"]["std"])
