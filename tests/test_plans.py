"""Plan checks: built-in expressions only (no Python UDF), and filters reach the scan."""

import pytest

from leakproof.plans import audit, modeling, runs

JOBS = [
    audit.column_completeness, audit.missing_rates, audit.train_test_summary, audit.feature_duplicates,
    audit.rolling_positive_rate, modeling.stratified_folds, modeling.one_hot, runs.cv_scores, runs.leaderboard,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_in_plan(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_run_filter_is_pushed_to_the_scan(spark, sf0001):
    df = runs._test_preds(spark, sf0001).where("experiment_id = 'E000_dummy_raw_v1_seed42'").select("row_index")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(experiment_id), EqualTo(experiment_id," in plan
