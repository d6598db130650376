"""Slices of many ranges of scores, with scores that many rows share."""

import pytest
from pyspark.sql import functions as F

from leakproof.operators import metrics


def test_rows_are_dealt_out_once_and_ties_count_half(spark, monkeypatch):
    # Made up for the test: run "a" has 40 scores, run "b" has two and so very frequent ones.
    train = spark.range(3000).select(
        F.col("id").alias("row_index"), "id", (F.col("id") * 7 % 3 == 0).cast("int").alias("y"),
        (F.col("id") % 4).cast("string").alias("s"), F.when(F.col("id") % 5 > 0, F.col("id") % 2 == 0).alias("t"),
    )
    score = F.when(F.col("run") == "a", (F.col("id") * 31 % 37 + 3 * F.col("y")) / 40).otherwise(F.col("id") % 2 / 2)
    oof = train.crossJoin(spark.createDataFrame([("a",), ("b",)], "run string")).select(
        F.col("run").alias("experiment_id"), "row_index", "id", F.col("y").alias("target"), score.alias("prediction")
    )
    written, materialize = [], metrics.materialize

    def counted(df, purpose):
        written.append((table := materialize(df, purpose)).count())
        return table

    monkeypatch.setattr(metrics, "RANGE_ROWS", 300, raising=False)
    monkeypatch.setattr(metrics, "materialize", counted)
    found = {(r["experiment_id"], r["column"], r["value"]): r for r in metrics.error_slices(train, oof, ["s", "t"], "id", "y").collect()}
    assert max(written) == 6000
    rows = oof.join(train.select("row_index", "s", F.col("t").cast("string").alias("t")), "row_index").toPandas().fillna("__MISSING__")
    assert len(found) == 2 * (4 + 3)
    for (run, column, value), r in found.items():
        own = rows[(rows["experiment_id"] == run) & (rows[column] == value)]
        high, low = (own[own["target"] == label]["prediction"].to_numpy() for label in (1, 0))
        wins = (high[:, None] > low).mean() + (high[:, None] == low).mean() / 2
        assert r["rows"] == len(own) and r["auc"] == pytest.approx(wins, abs=1e-12)
        assert r["mean_prediction"] == pytest.approx(own["prediction"].mean())
