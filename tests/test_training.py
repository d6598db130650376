"""Cross-validation laws: each row predicted once by a model that never saw it, the prior
baseline scores 0.5 per fold, learned models beat it, and validation rows never leak."""

import random

import pytest
from pyspark.sql import functions as F

from leakproof.operators import features, metrics, training


@pytest.fixture(scope="module")
def frames(spark):
    # Made-up learnable data for the test: the label follows a and the category c, with noise.
    rng = random.Random(3)
    rows = []
    for i in range(600):
        a = rng.gauss(0, 1)
        c = rng.choice(["p", "q", "r", None])
        y = 1 if a + (0.8 if c == "p" else 0) + rng.gauss(0, 0.5) > 0.3 else 0
        rows.append((i, 10_000 + i, a if i % 17 else None, c, rng.random(), y))
    train = spark.createDataFrame(rows, "row_index long, id long, a double, c string, z double, y tinyint")
    test = spark.createDataFrame([(i, 50_000 + i, rng.gauss(0, 1), "s", rng.random()) for i in range(50)],
                                 "row_index long, id long, a double, c string, z double")
    fold_rows = [(r[0], r[1], r[5], r[0] % 5) for r in rows]
    folds = spark.createDataFrame(fold_rows, "row_index long, id long, target tinyint, fold int")
    return train, test, folds


def test_prior_baseline_scores_one_half(spark, frames):
    train, _, folds = frames
    oof = training.prior_predictions(train, folds.select("row_index", "fold"), "y")
    aucs = metrics.auc_by(oof, ["fold"]).collect()
    assert all(abs(r["auc"] - 0.5) < 1e-12 for r in aucs)


@pytest.mark.parametrize("model", ["logistic", "xgboost", "lightgbm", "catboost"])
def test_models_predict_every_row_once_and_learn(frames, model):
    train, test, folds = frames
    cv = training.cross_validate(train, test, folds, "id", "y", ["a", "c", "z"], model, rounds=5, parallelism=2)
    oof = cv.oof
    assert oof.count() == 600 and oof.select("row_index").distinct().count() == 600
    assert oof.where((F.col("prediction") < 0) | (F.col("prediction") > 1) | F.isnan("prediction")).count() == 0
    assert cv.full_auc > 0.7
    assert cv.test.count() == 50
    if model != "logistic":
        for f in cv.folds:
            assert 1 <= f.best_iteration <= f.rounds_run <= 5


def test_fitted_statistics_ignore_validation_rows(spark, frames):
    train, _, folds = frames
    fit = train.join(folds.where("fold != 0").select("row_index"), "row_index", "left_semi")
    a = features.fit_preprocessing(fit, ["a", "c", "z"])
    changed = train.withColumn("a", F.when(F.col("row_index") % 5 == 0, F.lit(1e6)).otherwise(F.col("a")))
    fit2 = changed.join(folds.where("fold != 0").select("row_index"), "row_index", "left_semi")
    b = features.fit_preprocessing(fit2, ["a", "c", "z"])
    assert (a.medians, a.means, a.stds, a.vocab) == (b.medians, b.means, b.stds, b.vocab)


def test_values_are_counted_once_for_all_folds(spark, frames, monkeypatch):
    train, _, folds = frames
    # Made up for the test: "t" has its 21st number in fold 1 alone, so its kind differs between the fits.
    rows = train.join(folds.select("row_index", "fold"), "row_index").withColumn(
        "t", F.when(F.col("fold") == 0, F.lit(0)).otherwise(F.col("row_index") % 21)
    ).where("fold < 2 or t < 20").cache()
    direct = [features.fit_preprocessing(rows.where(F.col("fold") != f), ["a", "c", "z", "t"]) for f in range(5)]
    assert {"t" in pre.numeric for pre in direct} == {True, False}
    calls, count = [], features.value_counts
    monkeypatch.setattr(features, "value_counts", lambda *args: calls.append(args) or count(*args))
    together = features.fit_preprocessing_by_fold(rows, "fold", ["a", "c", "z", "t"])
    assert len(calls) == 1
    for one, other in zip(direct, together, strict=True):
        assert (one.numeric, one.medians, one.minimums) == (other.numeric, other.medians, other.minimums)
        assert (one.vocab, one.raw_vocab) == (other.vocab, other.raw_vocab)
        assert one.means == pytest.approx(other.means) and one.stds == pytest.approx(other.stds)


def test_missing_v1_rejects_name_collisions(spark):
    df = spark.createDataFrame([(1.0, 2)], "x double, missing_count int")
    with pytest.raises(ValueError):
        features.missing_features(df, ["x", "missing_count"])


def test_fold_average_is_order_free(spark):
    preds = spark.createDataFrame([(0, 0.2), (0, 0.6), (1, 0.1), (1, 0.3)], "row_index long, prediction double")
    rows = spark.createDataFrame([(0, 7), (1, 8)], "row_index long, id long")
    a = training.average_fold_predictions(preds, rows).orderBy("row_index").collect()
    b = training.average_fold_predictions(preds.orderBy(F.desc("prediction")), rows).orderBy("row_index").collect()
    assert a == b and abs(a[0]["prediction"] - 0.4) < 1e-12


def test_prior_baseline_broadcasts_no_table_of_rows(spark):
    train = spark.range(20).selectExpr("id as row_index", "id", "int(id % 2) as target")
    folds = spark.range(20).selectExpr("id as row_index", "int(id % 5) as fold")
    rows = training.prior_predictions(train, folds, "target")
    assert rows.where("prediction = 0.5").count() == 20
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [row_index" in plan and "BroadcastHashJoin [row_index" not in plan
