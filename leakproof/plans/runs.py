"""Jobs over stored runs: scores, prediction checks, ledger analytics, reports and
submissions, each taking (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.functions.columns import numeric_text
from leakproof.operators import ledger as led
from leakproof.operators import blending, metrics, submission
from leakproof.operators.contracts import check_id_alignment
from leakproof.operators.profile import classify_columns
from leakproof.plans import data
from leakproof.session import materialize, scratch_path
from leakproof.sources import sinks
from leakproof.sources.tables import table_path


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return data.raw(spark, root, data.LEDGER)


def _oof(spark: SparkSession, root: str) -> DataFrame:
    return data.raw(spark, root, data.OOF)


def _test_preds(spark: SparkSession, root: str) -> DataFrame:
    return data.raw(spark, root, data.TEST_PREDICTIONS)


# --- scores ---------------------------------------------------------------------------


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(_oof(spark, root))


def cv_scores(spark: SparkSession, root: str) -> DataFrame:
    return metrics.cv_scores(_oof(spark, root))


def prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.prediction_summary(_oof(spark, root), _test_preds(spark, root))


def check_probabilities(spark: SparkSession, root: str) -> DataFrame:
    n = data.raw(spark, root, data.TRAIN).count()
    return metrics.probability_checks(_oof(spark, root), "experiment_id", n).orderBy("experiment_id")


def read_predictions(spark: SparkSession, root: str) -> DataFrame:
    n = data.raw(spark, root, data.TEST).count()
    return submission.prediction_file_checks(_test_preds(spark, root), n)


def verify_ledger_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed AUCs of each stored run against the ledger's recorded text scores."""
    scores = metrics.cv_scores(_oof(spark, root))
    ledger = led.with_scores(_ledger(spark, root)).select(
        "experiment_id",
        F.col("full_oof_auc").alias("_rec"),
        *[F.col(f"fold_{k}_auc").alias(f"_rec{k}") for k in range(5)],
    )
    j = scores.join(ledger, "experiment_id", "left")
    gaps = F.array(*[F.abs(F.col(f"_rec{k}") - F.col(f"fold_{k}_auc")) for k in range(5)])
    worst = F.array_max(F.filter(gaps, lambda x: x.isNotNull()))
    rec, cmp = F.col("_rec"), F.col("full_oof_auc")
    matches = (
        rec.isNotNull() & cmp.isNotNull() & (F.abs(rec - cmp) <= 1e-9) & F.coalesce(worst <= 1e-9, F.lit(True))
    )
    return j.select(
        "experiment_id",
        rec.alias("recorded_auc"),
        cmp.alias("recomputed_auc"),
        worst.alias("worst_fold_gap"),
        F.coalesce(matches, F.lit(False)).alias("matches"),
    ).orderBy("experiment_id")


def error_slices(spark: SparkSession, root: str) -> DataFrame:
    """Where each run ranks or calibrates badly: its scores within every category of every
    categorical feature."""
    r = data.roles(spark, root)
    train = data.load_train(spark, root, with_index=True)
    kinds = classify_columns(train, list(r.features)).where("kind = 'categorical'").collect()
    return metrics.error_slices(train, _oof(spark, root), [k["column"] for k in kinds], r.id, r.target)


def blend_runs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Average the best valid run of each tree model and score the blend beside its members.

    The blend's predictions are kept in ``out_dir`` as those of a run named 'blend', in the layout
    that the submission jobs read.
    """
    out = out_dir or scratch_path(spark, "blend")
    oof, test = _oof(spark, root), _test_preds(spark, root)
    latest = led.latest_runs(_ledger(spark, root)).where(F.col("model").isin(*led.TREE_MODELS))
    valid = blending.whole_and_valid(blending.whole_and_valid(latest, oof), test)
    members = [r["experiment_id"] for r in led.best_per_model(valid).collect()]
    if not members:
        raise ValueError("no tree model has a complete run with valid predictions")
    keep = ["id", "fold", "target"]
    blended = sinks.write_table(blending.blend(oof, members, keep), f"{table_path(out, data.OOF)}/experiment_id=blend")
    sinks.write_table(blending.blend(test, members, ["id"]), f"{table_path(out, data.TEST_PREDICTIONS)}/experiment_id=blend")
    columns = ["experiment_id", "row_index", *keep, "prediction"]
    rows = oof.where(F.col("experiment_id").isin(members)).select(columns)
    scores = metrics.cv_scores(rows.unionByName(blended.withColumn("experiment_id", F.lit("blend")).select(columns)))
    return scores.select("experiment_id", "mean_fold_auc", "std_fold_auc", "full_oof_auc")


# --- ledger analytics -------------------------------------------------------------------


def latest_runs(spark: SparkSession, root: str) -> DataFrame:
    return led.latest_runs_table(_ledger(spark, root))


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return led.leaderboard(led.latest_runs(_ledger(spark, root)))


def best_run(spark: SparkSession, root: str) -> DataFrame:
    return led.best_run(_ledger(spark, root))


def best_run_per_model(spark: SparkSession, root: str) -> DataFrame:
    return led.best_run_per_model(_ledger(spark, root))


def model_family_gap(spark: SparkSession, root: str) -> DataFrame:
    return led.model_family_gap(_ledger(spark, root))


def feature_ablation(spark: SparkSession, root: str) -> DataFrame:
    return led.feature_ablation(_ledger(spark, root))


def ledger_seed_spread(spark: SparkSession, root: str) -> DataFrame:
    """How far the score of each model and feature version moves with the seed in the sweep runs."""
    return led.seed_spread(_ledger(spark, root))


def hardest_fold(spark: SparkSession, root: str) -> DataFrame:
    return led.hardest_fold(_ledger(spark, root))


def most_stable_run(spark: SparkSession, root: str) -> DataFrame:
    return led.most_stable_run(_ledger(spark, root))


def failure_triage(spark: SparkSession, root: str) -> DataFrame:
    """The newest failures of each class, written as a table and returned as read back."""
    rows = sinks.write_table(led.failure_triage(_ledger(spark, root)), f"{scratch_path(spark, 'reports')}/failure_triage")
    return rows.orderBy("triage", F.desc("timestamp"), F.desc("experiment_id"))


def run_health(spark: SparkSession, root: str) -> DataFrame:
    return led.run_health(_ledger(spark, root))


def oof_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How alike the best runs of the models predict, written as a table and returned as read back."""
    rows = oof_correlation_of(_ledger(spark, root), _oof(spark, root))
    return sinks.write_table(rows, f"{scratch_path(spark, 'reports')}/oof_correlation").orderBy("model_a", "model_b")


def oof_correlation_of(ledger: DataFrame, oof: DataFrame) -> DataFrame:
    """Pearson correlation of the out-of-fold predictions of each model's best latest run,
    aligned on row_index; every ordered pair, the diagonal included (1.0)."""
    best = led.best_run_per_model(ledger).select("model", "experiment_id")
    preds = oof.join(F.broadcast(best), "experiment_id").select(
        "model", "row_index", F.when(~F.isnan("prediction"), F.col("prediction")).alias("p")
    )
    # One column per model; a copy of a row is the same prediction.
    models = led.PREDICTIVE_MODELS
    wide = preds.where("row_index is not null").groupBy("row_index").agg(
        *[F.first(F.when(F.col("model") == m, F.col("p")), ignorenulls=True).alias(m) for m in models]
    )

    def pair(a: str, b: str) -> F.Column:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        spread = F.stddev_samp(F.when(both, F.col(a))) * F.stddev_samp(F.when(both, F.col(b)))
        corr = F.try_divide(F.covar_samp(a, b), spread)
        return F.struct(
            F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
            (F.when(corr.isNotNull(), F.lit(1.0)) if a == b else corr).alias("correlation"),
            F.count_if(both).alias("n"),
        )

    pairs = wide.agg(F.array(*[pair(a, b) for a in models for b in models]).alias("pairs")).select(F.inline("pairs"))
    return pairs.where("n > 0").drop("n").orderBy("model_a", "model_b")


def generate_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the leaderboard, the prediction correlation and the failure triage, and return one
    summary row of the ledger's state."""
    ledger = _ledger(spark, root)
    out = (out_dir or scratch_path(spark, "reports")).rstrip("/")
    runs = materialize(led.latest_runs(ledger), "latest-runs")
    sinks.write_table(led.leaderboard(runs), f"{out}/leaderboard")
    sinks.write_table(oof_correlation_of(ledger, _oof(spark, root)), f"{out}/oof_correlation")
    sinks.write_table(led.failure_triage(ledger), f"{out}/failure_triage")
    best = runs.orderBy(F.desc_nulls_last("full_oof_auc"), F.asc_nulls_last("std_fold_auc"), "experiment_id").limit(1)
    stable = (
        runs.where(F.col("model") != "dummy")
        .orderBy(F.asc_nulls_last("std_fold_auc"), "experiment_id")
        .limit(1)
        .select(F.col("experiment_id").alias("most_stable"))
    )
    gap = led.model_family_gap(ledger).select(F.col("gap").alias("family_gap"))
    abl = runs.agg(
        (
            F.max(F.when((F.col("model") == "lightgbm") & (F.col("feature_version") == "missing_v1"), F.col("full_oof_auc")))
            - F.max(F.when((F.col("model") == "lightgbm") & (F.col("feature_version") == "raw_v1"), F.col("full_oof_auc")))
        ).alias("ablation")
    )
    hard = led.hardest_fold(ledger).where("hardest").select(F.col("fold").alias("hardest_fold"))
    status = runs.agg(led.stage_status(F.count("*")).alias("status"))
    one = spark.range(1)
    summary = (
        one.join(best.select(F.col("experiment_id").alias("best_run")), how="left")
        .crossJoin(gap)
        .crossJoin(abl)
        .join(hard, how="left")
        .join(stable, how="left")
        .crossJoin(status)
        .crossJoin(led.failure_counts(ledger))
        .select(
            "best_run", "family_gap", "ablation", F.col("hardest_fold").cast("int"), "most_stable", "status",
            "unresolved", "historical",
        )
    )
    return sinks.write_table(summary, f"{out}/summary")


# --- submissions --------------------------------------------------------------------------


def _fill(spark: SparkSession, root: str, experiment_id: str) -> DataFrame:
    """The template filled with one run's test predictions; raises on a missing or invalid one."""
    r = data.roles(spark, root)
    tpl = data.load_template(spark, root, with_index=True)
    preds = _test_preds(spark, root).where(F.col("experiment_id") == experiment_id)
    problems = submission.fill_problems(tpl, preds, r.id).first()
    if problems["unmatched"] or problems["invalid"] or problems["duplicated"]:
        raise ValueError(f"cannot fill the template from {experiment_id}: {problems.asDict()}")
    return submission.fill_submission(tpl, preds, r.id, r.target)


def _fill_ordered(spark: SparkSession, root: str, experiment_id: str, results: str | None = None) -> DataFrame:
    r = data.roles(spark, root)
    tpl = data.load_template(spark, root, with_index=True)
    preds = _test_preds(spark, results or root).where(F.col("experiment_id") == experiment_id)
    problems = submission.fill_problems(tpl, preds, r.id).first()
    if problems["unmatched"] or problems["invalid"] or problems["duplicated"]:
        raise ValueError(f"cannot fill the template from {experiment_id}: {problems.asDict()}")
    p = preds.select(F.col("id").alias("_pid"), F.col("prediction").alias("_pred"))
    j = tpl.join(p, tpl[r.id] == p["_pid"], "left")
    cols = [F.col("_pred").cast("double").alias(c) if c == r.target else F.col(c) for c in tpl.columns if c != "row_index"]
    return j.select("row_index", *cols)


def best_completed_run(ledger: DataFrame) -> str:
    row = led.best_run(ledger).where(F.col("scope") == "all").first()
    if row is None:
        raise ValueError("no completed run in the ledger")
    return row["experiment_id"]


def fill_submission(spark: SparkSession, root: str, experiment_id: str | None = None) -> DataFrame:
    experiment_id = experiment_id or best_completed_run(_ledger(spark, root))
    return _fill(spark, root, experiment_id)


def write_submission(spark: SparkSession, root: str, experiment_id: str | None = None, path: str | None = None) -> DataFrame:
    """Write the filled template under a fresh name and return it as read back (in order)."""
    experiment_id = experiment_id or best_completed_run(_ledger(spark, root))
    filled = _fill_ordered(spark, root, experiment_id)
    path = path or f"{scratch_path(spark, 'submission')}/submission_{experiment_id}.csv"
    _, back = sinks.write_submission(filled, path, order_col="row_index")
    return back


def submission_metadata(spark: SparkSession, root: str, experiment_id: str | None = None) -> DataFrame:
    """Write the filled template and, beside it, the facts of its run; return the facts."""
    ledger = _ledger(spark, root)
    experiment_id = experiment_id or best_completed_run(ledger)
    filled = _fill_ordered(spark, root, experiment_id)
    _, meta = _submit(spark, filled, ledger, experiment_id, data.roles(spark, root).target, scratch_path(spark, "submission"))
    return meta.drop("submission_file")


def _submit(
    spark: SparkSession, filled: DataFrame, ledger: DataFrame, run: str, target: str, out: str
) -> tuple[DataFrame, DataFrame]:
    """Write a submission and its metadata under fresh names in ``out``; both as read back."""
    path, back = sinks.write_submission(filled, f"{out}/submission_{run}.csv", order_col="row_index")
    meta = submission.submission_metadata(back, ledger, run, target).withColumn("submission_file", F.lit(path))
    return back, sinks.write_table(meta, f"{path.removesuffix('.csv')}_metadata")


def make_submission(
    spark: SparkSession, root: str, out_dir: str | None = None, results: str | None = None, run: str | None = None
) -> DataFrame:
    """Pick the best completed run (or take ``run``), validate its test predictions against the test table and
    the template, write the submission under a fresh name, read it back, write metadata.
    ``results`` is the folder with the ledger and the predictions, ``root`` by default."""
    r = data.roles(spark, root)
    results = results or root
    ledger = _ledger(spark, results)
    run = run or best_completed_run(ledger)
    n = data.raw(spark, root, data.TEST).count()
    preds = _test_preds(spark, results).where(F.col("experiment_id") == run)
    check = submission.prediction_file_checks(preds, n).first()
    if check is None or not check["valid"]:
        raise ValueError(f"test predictions of {run} are not valid: {check.asDict() if check else 'none'}")
    te = data.load_test(spark, root, with_index=True)
    ids_ok = (
        te.select("row_index", F.col(r.id).alias("_tid"))
        .join(preds.select("row_index", F.col("id").alias("_pid")), "row_index", "full_outer")
        .where(~F.col("_tid").eqNullSafe(F.col("_pid")))
        .isEmpty()
    )
    if not ids_ok:
        raise ValueError(f"test predictions of {run} do not match the test ids by position")
    tpl = data.load_template(spark, root, with_index=True)
    if not check_id_alignment(te, tpl, r.id).first()["aligned"]:
        raise ValueError("template ids do not match test ids in order")
    out = (out_dir or scratch_path(spark, "submission")).rstrip("/")
    return _submit(spark, _fill_ordered(spark, root, run, results), ledger, run, r.target, out)[0]


def ledger_scores(ledger: DataFrame) -> DataFrame:
    return ledger.select("experiment_id", numeric_text(F.col("full_oof_auc")).alias("full_oof_auc"))


def write_table(spark: SparkSession, root: str, experiment_id: str | None = None, path: str | None = None) -> DataFrame:
    """Write one run's out-of-fold rows to a folder that must not exist yet; return the
    read-back table (equal to the input as a multiset, NaN included)."""
    oof = _oof(spark, root)
    if experiment_id is None:
        experiment_id = oof.agg(F.min("experiment_id")).first()[0]
    rows = oof.where(F.col("experiment_id") == experiment_id)
    return sinks.write_table(rows, path or f"{scratch_path(spark, 'table')}/oof_{experiment_id}")
