"""Streaming jobs give the batch answer, whatever the batch sizes, and resume from their
checkpoint without double counting."""

import os

from leakproof.operators import ledger, metrics
from leakproof.session import scratch_path
from leakproof.streaming import jobs


def test_leaderboard_stream_matches_batch_and_restarts(spark, sf001):
    path = f"{sf001}/experiment_ledger.parquet"
    state = scratch_path(spark, "test-stream")
    first = [tuple(r) for r in jobs.streaming_run_leaderboard(spark, path, state).collect()]
    batch = ledger.leaderboard(ledger.latest_runs(spark.read.parquet(path)))
    expected = [tuple(r[c] for c in ["rank", "experiment_id", "model", "feature_version", "full_oof_auc", "std_fold_auc"]) for r in batch.collect()]
    assert first == expected
    again = [tuple(r) for r in jobs.streaming_run_leaderboard(spark, path, state).collect()]
    assert again == first


def test_prediction_checks_stream_matches_batch(spark, sf001, tmp_path):
    oof = spark.read.parquet(f"{sf001}/oof_predictions.parquet")
    # Split the table into several files so the stream sees several batches.
    folder = scratch_path(spark, "test-oof-files")
    oof.repartition(6, "row_index").write.parquet(folder)
    state = scratch_path(spark, "test-oof-stream")
    got = {r["experiment_id"]: r.asDict() for r in jobs.streaming_prediction_checks(spark, folder, state, 2).collect()}
    checks = {r["experiment_id"]: r.asDict() for r in metrics.probability_checks(oof, "experiment_id").collect()}
    for run, row in checks.items():
        bad = row["null_count"] + row["nan_count"] + row["infinite_count"] + row["out_of_range"]
        assert got[run]["rows"] == row["rows"] and got[run]["invalid"] == bad
        assert got[run]["distinct_row_index"] == row["rows"]
    again = {r["experiment_id"]: r.asDict() for r in jobs.streaming_prediction_checks(spark, folder, state, 2).collect()}
    assert again == got


def test_prediction_checks_keep_little_state_and_count_each_row_once(spark):
    folder, state = scratch_path(spark, "test-oof-repeats"), scratch_path(spark, "test-oof-repeats-stream")
    # Made-up predictions: each row_index twice, negative and missing ones too.
    rows = spark.range(80_000).selectExpr(
        "'a' as experiment_id", "if(id < 2, null, id div 2 - 5) as row_index", "0.5D as prediction", "int(id % 2) as target"
    )
    rows.repartition(3).write.parquet(folder)
    got = jobs.streaming_prediction_checks(spark, folder, state, 1).collect()
    assert [tuple(r) for r in got] == [("a", 80_000, 40_000, 0, 0.5, 0.5, 40_000)]
    assert 0 < jobs._latest_snapshot(spark, f"{state}/sink", "x int").count() < 10


def test_leaderboard_state_has_few_parts_over_many_files(spark, sf001):
    folder, state = scratch_path(spark, "test-ledger-files"), scratch_path(spark, "test-ledger-stream")
    spark.read.parquet(f"{sf001}/experiment_ledger.parquet").repartition(12, "experiment_id").write.parquet(folder)
    found = jobs.streaming_run_leaderboard(spark, folder, state).collect()
    expected = ledger.leaderboard(ledger.latest_runs(spark.read.parquet(folder))).collect()
    assert [r["experiment_id"] for r in found] == [r["experiment_id"] for r in expected]
    local = state.removeprefix("file:")
    assert len([d for d in os.listdir(f"{local}/checkpoint/state/0") if d.isdigit()]) == jobs.LEADERBOARD_TASKS
    assert len([d for d in os.listdir(f"{local}/sink") if d.startswith("batch=")]) == 1
