"""Constant columns, CSV text, submission order, the stopping rule and restarts."""

import pytest
from pyspark.sql import functions as F
from leakproof.operators.profile import column_moments
from leakproof.plans import modeling, runs
from leakproof.sources import sinks
from leakproof.sources.tables import read_table


def test_a_constant_column_has_no_spread(spark):
    row = column_moments(spark.createDataFrame([(0.1,)] * 3, "x double")).first()
    assert (row["mean"], row["std"], row["skew"]) == (0.1, 0.0, 0.0)


def test_csv_keeps_quotes_spaces_and_line_breaks(spark, tmp_path):
    rows = [('say "hi", ok', " iOS"), ("two\nlines", "Android ")]
    df = spark.createDataFrame(rows, "a string, b string")
    back = sinks.write_table(df, str(tmp_path / "t.csv"), "csv")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    assert sorted(tuple(r) for r in read_table(spark, str(tmp_path / "t.csv")).collect()) == sorted(rows)


def test_a_submission_of_many_parts_comes_back_in_order(spark, tmp_path):
    df = spark.range(5000).select(F.col("id").alias("row_index"), ((F.col("id") * 7919) % 5000).alias("id")).repartition(8)
    _, back = sinks.write_submission(df, str(tmp_path / "s.csv"), order_col="row_index")
    assert [r[0] for r in back.collect()] == [(i * 7919) % 5000 for i in range(5000)]


def test_written_submission_has_the_template_order(spark, sf0001):
    template = [r[0] for r in spark.read.parquet(f"{sf0001}/submission_template.parquet").select("id").collect()]
    assert [r[0] for r in runs.write_submission(spark, sf0001).select("id").collect()] == template


def test_artifacts_of_a_stopped_run_keep_their_name(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "runs" / "E000_x"))
    assert sinks.unique_run_id(spark, "E000_x", [], f"{tmp_path}/runs/").startswith("E000_x_")
    assert sinks.unique_run_id(spark, "E001_x", [], f"{tmp_path}/runs/") == "E001_x"


def test_a_fold_outside_the_range_is_rejected(spark):
    folds = spark.createDataFrame([(i, i, i % 5 if i else 7, i % 2) for i in range(50)], "row_index long, id long, fold int, target int")
    with pytest.raises(ValueError, match="fold table"):
        modeling._check_folds(folds, folds)
