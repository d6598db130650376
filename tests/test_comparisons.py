"""Jobs that compare rows, folds, classes, slices and runs, against plain recomputation."""

import itertools
import statistics

import pytest
from compare import diff
from pyspark.sql import functions as F

from leakproof.functions.columns import MISSING_CATEGORY
from leakproof.operators import blending, folds, metrics, ordering, profile
from leakproof.plans import audit, data, runs


def test_overlap_rows_agree_with_the_overlap_count(spark, sf001):
    rows = audit.train_test_overlap_rows(spark, sf001)
    count = audit.train_test_overlap(spark, sf001).first()["train_test_overlap_without_id_count"]
    sides = rows.groupBy("tuple_id").agg(F.count_distinct("side").alias("sides")).collect()
    assert len(sides) == count and all(r["sides"] == 2 for r in sides)


def test_profile_by_class_is_the_profile_of_each_class(spark, sf0001):
    train = data.load_train(spark, sf0001)
    got = profile.profile_by_class(train, "addicted_label")
    alone = profile.profile_columns(train.where("addicted_label = 1").drop("addicted_label"))
    ours = got.where("addicted_label = 1").drop("addicted_label")
    assert not diff([tuple(r) for r in ours.collect()], [tuple(r) for r in alone.collect()])


def test_error_slices_match_pairwise_comparison(spark):
    cells = [(0, "a", 1, 0.9), (1, "a", 0, 0.9), (2, "a", 0, 0.1), (3, None, 1, 0.4), (4, "b", 1, 0.2), (5, "b", 0, 0.7)]
    train = spark.createDataFrame([(i, i, s, y) for i, s, y, _ in cells], "row_index long, id long, s string, y int")
    rows = [(run, i, i, y, p if run == "good" else 2.0) for i, _, y, p in cells for run in ("good", "bad")]
    oof = spark.createDataFrame(rows, "experiment_id string, row_index long, id long, target int, prediction double")
    got = {(r["experiment_id"], r["value"]): r for r in metrics.error_slices(train, oof, ["s"], "id", "y").collect()}
    for value in ("a", None, "b"):
        own = [(y, p) for _, s, y, p in cells if s == value]
        pairs = [(p > q) + (p == q) / 2 for (y, p), (z, q) in itertools.product(own, own) if y == 1 and z == 0]
        row = got["good", value or MISSING_CATEGORY]
        assert row["rows"] == len(own) and row["mean_prediction"] == pytest.approx(statistics.fmean(p for _, p in own))
        assert row["auc"] == (pytest.approx(statistics.fmean(pairs)) if pairs else None)
        broken = got["bad", value or MISSING_CATEGORY]
        assert broken["rows"] == len(own) and broken["auc"] is None and broken["mean_prediction"] is None
    with pytest.raises(ValueError, match="do not match"):
        metrics.error_slices(train.where("id < 5"), oof, ["s"], "id", "y")


def test_only_whole_and_valid_runs_are_blended(spark):
    rows = [("a", 0, 0.2), ("a", 1, 0.4), ("a", 1, 0.4), ("b", 0, 0.6), ("b", 1, 1.0), ("c", 0, 0.5), ("d", 0, 1.5), ("d", 1, 0.5)]
    preds = spark.createDataFrame(rows, "experiment_id string, row_index long, prediction double")
    candidates = preds.select("experiment_id").distinct()
    assert sorted(r[0] for r in blending.whole_and_valid(candidates, preds).collect()) == ["a", "b"]
    mean = dict(blending.blend(preds, ["a", "b"], []).collect())
    assert mean == {0: pytest.approx(0.4), 1: pytest.approx(0.7)}


def test_a_blend_is_kept_as_a_run(spark, sf0001, tmp_path):
    scores = {r["experiment_id"]: r for r in runs.blend_runs(spark, sf0001, str(tmp_path)).collect()}
    kept = spark.read.parquet(f"{tmp_path}/{data.OOF}.parquet")
    again = metrics.cv_scores(kept).first()
    assert again["experiment_id"] == "blend" and again["full_oof_auc"] == pytest.approx(scores["blend"]["full_oof_auc"])
    tested = spark.read.parquet(f"{tmp_path}/{data.TEST_PREDICTIONS}.parquet")
    assert tested.count() == spark.read.parquet(f"{sf0001}/survey_test.parquet").count()


def test_grouped_folds_and_id_blocks_keep_their_laws(spark):
    rows = [(i, 1000 - i // 2, None if i % 7 == 0 else i % 9, i % 2) for i in range(103)]
    train = spark.createDataFrame(rows, "row_index long, id long, x int, y int")
    groups = folds.with_feature_group(train, ["x"], "id", "y").cache()
    grouped = folds.grouped_folds(groups)
    assert folds.rows_shared_between_folds(groups, grouped) == 0
    sizes = [r["count"] for r in grouped.groupBy("fold").count().collect()]
    assert sum(sizes) == 103 and max(sizes) - min(sizes) <= groups.agg(F.max("size")).first()[0]
    blocks = sorted(folds.id_blocks(groups).collect(), key=lambda r: (r["id"], r["row_index"]))
    assert [r["fold"] for r in blocks] == [0] * 21 + [1] * 21 + [2] * 21 + [3] * 20 + [4] * 20


def test_a_blend_of_more_rows_takes_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 100)
    preds = spark.range(2_000).selectExpr("if(id % 2 = 0, 'a', 'b') as experiment_id", "id div 2 as row_index", "id / 2000 as prediction")
    blended = blending.blend(preds, ["a", "b"], [])
    assert blended.count() == 1_000 and blended.rdd.getNumPartitions() == 20
    candidates = spark.createDataFrame([("a",), ("b",)], "experiment_id string")
    assert blending.whole_and_valid(candidates, preds.where("row_index > 0 or experiment_id = 'a'")).collect() == [("a",)]
