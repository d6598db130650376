"""Every job with reference SQL returns the rows DuckDB computes over the same tables."""

import os

import pytest
from compare import diff, duckdb_rows

from leakproof.operators.ledger import refit_rounds
from leakproof.plans import audit, data, modeling, runs
from leakproof.plans.oracles import ORACLE_SQL

JOBS = {}
for module in (audit, modeling, runs):
    for name in ORACLE_SQL:
        fn = getattr(module, name, None)
        if fn is not None and getattr(fn, "__module__", "") == module.__name__:
            JOBS[name] = fn


# Rounds for each ledger run; fitting that many is tested in test_study.
JOBS["refit_full"] = lambda spark, root: refit_rounds(data.raw(spark, root, data.LEDGER))


def test_fold_average_matches_reference_formula(spark, sf001):
    from pyspark.sql import functions as F

    from leakproof.plans import data
    from leakproof.operators.training import average_fold_predictions

    test = data.load_test(spark, sf001, with_index=True)
    folds = spark.range(5).select(F.col("id").cast("int").alias("f"))
    preds = test.crossJoin(folds).select(
        "row_index", (F.pmod(F.col("id") * 7919 + F.col("f") * 104729, F.lit(1000)) / 999.0).alias("prediction")
    )
    got = average_fold_predictions(preds, test.select("row_index", "id"))
    cols, ref = duckdb_rows(
        sf001,
        "WITH t AS (SELECT row_number() OVER () - 1 AS row_index, id FROM survey_test) "
        "SELECT row_index, id, avg(((id * 7919 + f * 104729) % 1000) / 999.0) AS prediction "
        "FROM t CROSS JOIN (SELECT range AS f FROM range(5)) GROUP BY ALL",
    )
    assert not diff([tuple(r) for r in got.collect()], ref)


ODD_JOBS = [
    "column_completeness", "column_moments", "column_quantiles", "exact_duplicates", "feature_duplicates",
    "train_test_overlap", "check_folds_match", "check_probabilities", "cv_scores", "rolling_positive_rate",
    "id_target_spearman", "missing_patterns", "category_drift",
]
