"""Fold, feature and training jobs over a data folder, each taking (spark, root).

Fold-fitted feature jobs learn from the train rows outside one stored fold (``fold``,
default 0) and apply the fit to every train and test row; their output is long, one row per
(side, row_index, column). Training jobs cross-validate over the stored folds.
"""

from __future__ import annotations

import datetime as dt
import statistics
import traceback
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.operators import features as feat
from leakproof.operators import folds as fold_ops
from leakproof.operators.adversarial import tell_apart
from leakproof.operators import saved_runs, training
from leakproof.operators.ledger import refit_rounds
from leakproof.operators.metrics import probability_checks
from leakproof.operators.profile import is_stat_numeric
from leakproof.plans import data
from leakproof.session import materialize, scratch_path
from leakproof.sources import sinks
from leakproof.sources.tables import table_path


# --- folds ----------------------------------------------------------------------------


def _stored_folds(spark: SparkSession, root: str) -> DataFrame:
    return data.raw(spark, root, data.FOLDS)


def stratified_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42, shuffle: bool = True) -> DataFrame:
    r = data.roles(spark, root)
    tr = data.load_train(spark, root, with_index=True)
    return fold_ops.stratified_folds(tr, r.id, r.target, k, seed, shuffle)


def _check_folds(folds: DataFrame, train: DataFrame, k: int = 5) -> None:
    """Raise unless every train row has one fold from 0 to k - 1 and every fold both classes."""
    failed = [row for row in fold_ops.check_folds(folds, train.agg(F.count("*").alias("n")), k).collect() if not row["passed"]]
    if failed:
        raise ValueError(f"fold table failed validation: {failed}")


def make_folds(spark: SparkSession, root: str, out_path: str | None = None, k: int = 5, seed: int = 42) -> DataFrame:
    """Assign folds, persist them once (an existing different table is an error), validate
    each row once / folds 0..k-1 / both classes per fold, and write the per-fold balance.
    ``out_path`` is the study's folder: its experiments use these folds."""
    out_path = out_path or scratch_path(spark, "folds")
    r = data.roles(spark, root)
    tr = data.load_train(spark, root, with_index=True)
    folds = fold_ops.stratified_folds(tr, r.id, r.target, k, seed).select("row_index", "id", "fold", "target")
    _check_folds(folds, tr, k)
    stored = sinks.persist_folds(folds, table_path(out_path, data.FOLDS))
    fold_ops.fold_balance(stored).write.mode("ignore").parquet(table_path(out_path, "fold_balance"))
    return stored.select("row_index", "id", "fold", "target").orderBy("row_index")


def fold_balance(spark: SparkSession, root: str) -> DataFrame:
    return fold_ops.fold_balance(_stored_folds(spark, root))


def split_fold(spark: SparkSession, root: str, fold: int = 0) -> DataFrame:
    r = data.roles(spark, root)
    tr = data.load_train(spark, root, with_index=True)
    return fold_ops.split_fold(tr, _stored_folds(spark, root), fold, r.id, r.target)


def check_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    n = data.raw(spark, root, data.TRAIN).agg(F.count("*").alias("n"))
    return fold_ops.check_folds(_stored_folds(spark, root), n, k)


def check_folds_match(spark: SparkSession, root: str) -> DataFrame:
    r = data.roles(spark, root)
    tr = data.load_train(spark, root, with_index=True)
    return fold_ops.check_folds_match(tr, _stored_folds(spark, root), r.id, r.target)


# --- features ---------------------------------------------------------------------------


def _sides(spark: SparkSession, root: str):
    r = data.roles(spark, root)
    tr = data.load_train(spark, root, with_index=True)
    te = data.load_test(spark, root, with_index=True)
    feat.align_features(tr, te, list(r.features))
    return r, tr, te


def _widen(tr: DataFrame, te: DataFrame, features: list[str]) -> dict[str, str]:
    """Numeric features whose type differs between sides are compared as double."""
    out = {}
    for c in features:
        a, b = tr.schema[c].dataType, te.schema[c].dataType
        if a != b and is_stat_numeric(a) and is_stat_numeric(b):
            out[c] = "double"
    return out


def raw_features(spark: SparkSession, root: str, version: str = "raw_v1") -> DataFrame:
    r, tr, te = _sides(spark, root)
    if version not in feat.FEATURE_VERSIONS:
        raise ValueError(f"unknown feature version {version!r}")
    fs = list(r.features)
    widen = _widen(tr, te, fs)
    keep = ["side", "row_index", r.id]
    a = feat.raw_features(tr.withColumn("side", F.lit("train")), fs, keep, widen)
    b = feat.raw_features(te.withColumn("side", F.lit("test")), fs, keep, widen)
    return a.unionByName(b)


def missing_features(spark: SparkSession, root: str) -> DataFrame:
    r, tr, te = _sides(spark, root)
    fs = list(r.features)
    widen = _widen(tr, te, fs)
    keep = ["side", "row_index", r.id]
    a = feat.missing_features(feat.raw_features(tr.withColumn("side", F.lit("train")), fs, keep, widen), fs, keep)
    b = feat.missing_features(feat.raw_features(te.withColumn("side", F.lit("test")), fs, keep, widen), fs, keep)
    return a.unionByName(b)


def _fitted(spark: SparkSession, root: str, fold: int):
    r, tr, te = _sides(spark, root)
    folds = _stored_folds(spark, root).where(F.col("fold") != fold).select("row_index")
    fit_rows = tr.join(folds, "row_index", "left_semi")
    pre = feat.fit_preprocessing(fit_rows, list(r.features))
    return pre, tr.withColumn("side", F.lit("train")), te.withColumn("side", F.lit("test"))


def _long(pre, tr: DataFrame, te: DataFrame, columns_of, make) -> DataFrame:
    keep = ["side", "row_index"]
    parts = []
    for df in (tr, te):
        p = pre.on(df)
        parts.append(feat.long_rows(df, columns_of(p), make(p), keep))
    return parts[0].unionByName(parts[1])


def fill_categories(spark: SparkSession, root: str, fold: int = 0) -> DataFrame:
    pre, tr, te = _fitted(spark, root, fold)
    return _long(pre, tr, te, lambda p: p.categorical, lambda p: {"value": p.text})


def impute_median(spark: SparkSession, root: str, fold: int = 0) -> DataFrame:
    pre, tr, te = _fitted(spark, root, fold)
    return _long(
        pre, tr, te, lambda p: p.numeric,
        lambda p: {"value": p.imputed, "median": lambda c: F.lit(p.medians.get(c)).cast("double")},
    )


def standardize(spark: SparkSession, root: str, fold: int = 0) -> DataFrame:
    pre, tr, te = _fitted(spark, root, fold)
    return _long(pre, tr, te, lambda p: p.numeric, lambda p: {"value": p.standardized})


def one_hot(spark: SparkSession, root: str, fold: int = 0) -> DataFrame:
    pre, tr, te = _fitted(spark, root, fold)
    return _long(
        pre, tr, te, lambda p: p.categorical,
        lambda p: {"width": lambda c: F.lit(len(p.vocab[c])).cast("int"), "slot": p.slot},
    )


def ordinal_encode(spark: SparkSession, root: str, fold: int = 0) -> DataFrame:
    pre, tr, te = _fitted(spark, root, fold)
    return _long(pre, tr, te, lambda p: p.categorical, lambda p: {"code": lambda c: p.code(c).cast("int")})


def restrict_categories(spark: SparkSession, root: str, fold: int = 0) -> DataFrame:
    pre, tr, te = _fitted(spark, root, fold)
    return _long(pre, tr, te, lambda p: p.categorical, lambda p: {"value": p.restricted})


def assemble_features(spark: SparkSession, root: str, fold: int = 0) -> DataFrame:
    pre, tr, te = _fitted(spark, root, fold)
    parts = [
        df.select("side", "row_index", training.onehot_array(pre.on(df)).alias("features")) for df in (tr, te)
    ]
    return parts[0].unionByName(parts[1])


# --- training -----------------------------------------------------------------------------


def _typed_sides(spark: SparkSession, root: str):
    """Roles, train and test rows; a number typed otherwise on one side would be another category there
    (5, 5.0)."""
    r, tr, te = _sides(spark, root)
    widen = {c: F.col(c).cast(t) for c, t in _widen(tr, te, list(r.features)).items()}
    return r, tr.withColumns(widen), te.withColumns(widen)


def _cv(
    spark: SparkSession, root: str, model: str, version: str = "raw_v1", rounds: int | None = None,
    folds: DataFrame | None = None, with_all_rows: bool = False, seed: int = 42, journal: str | None = None,
):
    r, tr, te = _typed_sides(spark, root)
    folds = folds or _stored_folds(spark, root)
    fold_ops.assert_folds_match(tr, folds, r.id, r.target)
    _check_folds(folds, tr)
    return training.cross_validate(tr, te, folds, r.id, r.target, list(r.features), model, version, rounds, seed, with_all_rows=with_all_rows, journal=journal)


def prior_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Each train row's prediction by the positive rate of the other folds; the test rows' prediction,
    the mean of the folds' rates, is written as a table."""
    r = data.roles(spark, root)
    tr = data.load_train(spark, root, with_index=True).withColumnRenamed(r.id, "id")
    oof = training.prior_predictions(tr, _stored_folds(spark, root), r.target)
    rate = oof.groupBy("fold").agg(F.max("prediction").alias("rate")).agg(F.avg("rate").alias("prediction"))
    test = data.load_test(spark, root, with_index=True).select("row_index", F.col(r.id).alias("id")).crossJoin(rate)
    sinks.write_table(test, f"{scratch_path(spark, 'prior')}/test_predictions")
    return oof.orderBy("row_index")


def logistic_baseline(spark: SparkSession, root: str) -> DataFrame:
    return _cv(spark, root, "logistic").oof.orderBy("row_index")


def gbt_native_categories(spark: SparkSession, root: str) -> DataFrame:
    return _cv(spark, root, "lightgbm").oof.orderBy("row_index")


def gbt_string_categories(spark: SparkSession, root: str) -> DataFrame:
    return _cv(spark, root, "catboost").oof.orderBy("row_index")


def gbt_ordinal(spark: SparkSession, root: str) -> DataFrame:
    return _cv(spark, root, "xgboost").oof.orderBy("row_index")


def early_stopping(spark: SparkSession, root: str, model: str = "xgboost", rounds: int | None = None) -> DataFrame:
    """The round that each fold's validation AUC chose, and how many rounds were trained to find it."""
    cv = _cv(spark, root, model, rounds=rounds)
    rows = [(f.fold, f.best_iteration, f.rounds_run, f.best_auc) for f in cv.folds]
    return spark.createDataFrame(rows, "fold int, best_iteration int, rounds_run int, best_auc double").select(
        F.col("fold").cast("tinyint").alias("fold"), "best_iteration", "rounds_run", "best_auc"
    )


def feature_importance(spark: SparkSession, root: str, model: str = "lightgbm") -> DataFrame:
    return _cv(spark, root, model).importances.orderBy("fold", "feature")


def adversarial_validation(spark: SparkSession, root: str) -> DataFrame:
    """How well test rows can be told from train rows, and by which features."""
    r, tr, te = _sides(spark, root)
    return tell_apart(tr, te, list(r.features), r.id)


def compare_validation_schemes(
    spark: SparkSession, root: str, model: str = "logistic", out_dir: str | None = None
) -> DataFrame:
    """Cross-validate one model under the stored folds, under folds that keep equal feature rows
    together and under blocks of ids. A score that falls under the other two was flattered by
    duplicates or by the order of ids. The new fold tables are kept in ``out_dir``."""
    out = out_dir or scratch_path(spark, "validation-schemes")
    r = data.roles(spark, root)
    features = list(r.features)
    tr = data.load_train(spark, root, with_index=True)
    stored = _stored_folds(spark, root)
    fold_ops.assert_folds_match(tr, stored, r.id, r.target)
    groups = materialize(fold_ops.with_feature_group(tr, features, r.id, r.target), "feature-groups")
    schemes = {
        "stratified": stored,
        "grouped": sinks.write_table(fold_ops.grouped_folds(groups), table_path(out, "grouped_folds")),
        "id_blocks": sinks.write_table(fold_ops.id_blocks(groups), table_path(out, "id_block_folds")),
    }
    rows = []
    for scheme, folds in schemes.items():
        _check_folds(folds, tr)
        cv = training.cross_validate(tr, None, folds, r.id, r.target, features, model)
        shared = fold_ops.rows_shared_between_folds(groups, folds)
        rows.append((scheme, statistics.fmean(cv.fold_aucs), statistics.pstdev(cv.fold_aucs), cv.full_auc, shared))
    return spark.createDataFrame(
        rows, "scheme string, mean_fold_auc double, std_fold_auc double, full_oof_auc double, shared_rows bigint"
    )


def refit_full(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit the all-rows model of every completed tree run, for the median of its folds' best rounds.

    A shorter fit is the beginning of a longer one, so runs that share model, features and seed share one
    fit of the longest of their round counts. The folder ``out_dir`` gets these models and the table
    ``all_rows_models``: for each run its model's folder and how many of the trees it uses.
    """
    out = (out_dir or scratch_path(spark, "all-rows")).rstrip("/")
    ledger = data.raw(spark, root, data.LEDGER)
    recipe = ["model", "feature_version", "seed"]
    runs = materialize(refit_rounds(ledger).join(ledger.select("experiment_id", *recipe), "experiment_id"), "refits")
    r, tr, _ = _typed_sides(spark, root)
    built = {v: feat.build_features(tr, list(r.features), v, ["row_index", r.target]) for v in feat.FEATURE_VERSIONS}
    rows = {v: (materialize(df, "refit-rows"), names) for v, (df, names) in built.items()}

    def fit(longest) -> tuple:
        model, version, seed = (longest[c] for c in recipe)
        whole = training.fit_full(*rows[version], r.target, model, longest["rounds"], seed)
        path = f"{out}/all_rows/{model}_{version}_seed{seed}"
        saved_runs.save_model(spark, whole.model, whole.preprocessing, path)
        return model, version, seed, path

    # One small row for each recipe, not for each run.
    longest = runs.groupBy(*recipe).agg(F.max("rounds").alias("rounds")).orderBy(F.desc("rounds")).collect()
    with ThreadPoolExecutor(max_workers=8) as pool:
        models = list(pool.map(fit, longest))
    paths = spark.createDataFrame(models, "model string, feature_version string, seed bigint, path string")
    fitted = sinks.write_table(runs.join(paths, recipe), table_path(out, "all_rows_models"))
    return fitted.select("experiment_id", "rounds").orderBy("experiment_id")


# --- experiments ---------------------------------------------------------------------------

PLANS = [
    ("E000", "dummy", "raw_v1"),
    ("E001", "logistic", "raw_v1"),
    ("E002", "lightgbm", "raw_v1"),
    ("E003", "lightgbm", "missing_v1"),
    ("E004", "catboost", "raw_v1"),
    ("E005", "xgboost", "raw_v1"),
]

LEDGER_SCHEMA = (
    "experiment_id string, planned_experiment_id string, timestamp timestamp, status string, model string, "
    "feature_version string, seed bigint, fold_version string, mean_fold_auc string, std_fold_auc string, "
    "full_oof_auc string, fold_0_auc string, fold_1_auc string, fold_2_auc string, fold_3_auc string, "
    "fold_4_auc string, training_seconds string, inference_seconds double, best_iterations string, "
    "prediction_min double, prediction_max double, prediction_mean double, test_prediction_min double, "
    "test_prediction_max double, test_prediction_mean double, error string"
)


def _ledger_row(spark: SparkSession, values: dict) -> DataFrame:
    names = [f.split()[0] for f in LEDGER_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(values.get(n) for n in names)], LEDGER_SCHEMA)


def _check_predictions(rows: DataFrame, expected: int) -> None:
    """Raise unless there are ``expected`` predictions, all of them probabilities."""
    check = probability_checks(rows.withColumn("_all", F.lit(1)), "_all", expected).first()
    if check is None or not check["valid"]:
        raise ValueError(f"invalid predictions: {check}, expected {expected} rows")


def _text(x) -> str | None:
    return None if x is None else repr(float(x))


def run_experiment(
    spark: SparkSession,
    root: str,
    out_dir: str,
    plan_id: str,
    model: str,
    version: str,
    seed: int = 42,
    rounds: int | None = None,
    known_ledger: DataFrame | None = None,
) -> tuple[DataFrame, dict]:
    """Cross-validate one plan, write its artifacts under ``out_dir`` and append one ledger row
    (a failure is recorded too). Returns the out-of-fold rows (or None) and the ledger values.

    ``out_dir`` gets the tables of a study: ledger, out-of-fold and test predictions of all its runs,
    which the report and submission jobs read. Folds made there are used, else those under ``root``.
    Boosted trees note their finished rounds there: after a stop, the same plan goes on from them.
    """
    out = out_dir.rstrip("/")
    ledger_path = table_path(out, data.LEDGER)
    oof_path, test_path = (f"{table_path(out, name)}/experiment_id=" for name in (data.OOF, data.TEST_PREDICTIONS))
    own_folds = data.raw(spark, out, data.FOLDS) if sinks.path_exists(spark, table_path(out, data.FOLDS)) else None
    base_id = f"{plan_id}_{model}_{version}_seed{seed}"
    existing = sinks.read_ledger(spark, ledger_path)
    run_id = sinks.unique_run_id(spark, base_id, [existing, known_ledger], oof_path)
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    values = {
        "planned_experiment_id": plan_id, "timestamp": stamp, "model": model, "feature_version": version,
        "seed": seed, "fold_version": "fold_assignments",
    }
    oof = None
    try:
        if model not in training.PRESETS:
            raise ModuleNotFoundError(f"model {model} is not available")
        cv = _cv(spark, root, model, version, rounds, own_folds, True, seed, journal=f"{out}/journal")
        for side, rows in ((data.TRAIN, cv.oof), (data.TEST, cv.test)):
            _check_predictions(rows, data.raw(spark, root, side).count())
        run_dir = f"{out}/runs/{run_id}"
        oof = sinks.write_table(cv.oof, oof_path + run_id)
        test_pred = sinks.write_table(cv.test, test_path + run_id)
        saved_runs.save_run(spark, cv, list(data.roles(spark, root).features), run_dir)
        if cv.importances is not None:
            sinks.write_table(cv.importances, f"{run_dir}/feature_importance")
        aucs = cv.fold_aucs
        stats = oof.agg(F.min("prediction"), F.max("prediction"), F.avg("prediction")).first()
        tstats = test_pred.agg(F.min("prediction"), F.max("prediction"), F.avg("prediction")).first()
        best = [f.best_iteration for f in cv.folds if f.best_iteration is not None]
        values.update(
            experiment_id=run_id, status="COMPLETE",
            mean_fold_auc=_text(statistics.fmean(aucs)) if None not in aucs else None,
            std_fold_auc=_text(statistics.pstdev(aucs)) if None not in aucs else None,
            full_oof_auc=_text(cv.full_auc),
            training_seconds=_text(cv.training_seconds), inference_seconds=cv.inference_seconds,
            best_iterations="[" + ", ".join(str(b) for b in best) + "]",
            prediction_min=stats[0], prediction_max=stats[1], prediction_mean=stats[2],
            test_prediction_min=tstats[0], test_prediction_max=tstats[1], test_prediction_mean=tstats[2],
        )
        for k, a in enumerate(aucs):
            values[f"fold_{k}_auc"] = _text(a)
    except Exception as exc:  # record the failure and let the caller continue
        if isinstance(exc, FileNotFoundError) or "PATH_NOT_FOUND" in str(exc):
            status = "BLOCKED_DATA"
        elif isinstance(exc, (ImportError, ModuleNotFoundError)):
            status = "BLOCKED_DEPENDENCY"
        else:
            status = "FAILED"
        values.update(
            experiment_id=f"{base_id}__{status}_{sinks.timestamp_suffix()}",
            status=status,
            error=f"{type(exc).__name__}: {exc}\n{''.join(traceback.format_tb(exc.__traceback__))}"[:2000],
        )
    sinks.append_run(spark, ledger_path, _ledger_row(spark, values), known=known_ledger)
    return oof, values


def _known_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    """The study's ledger so far; a new study has none."""
    path = table_path(root, data.LEDGER)
    return spark.read.parquet(path) if sinks.path_exists(spark, path) else None


def cross_validate_experiment(
    spark: SparkSession, root: str, model: str = "logistic", version: str = "raw_v1", out_dir: str | None = None
) -> DataFrame:
    """One plan end to end; returns its out-of-fold rows as written."""
    out_dir = out_dir or scratch_path(spark, "experiment")
    known = _known_ledger(spark, root)
    oof, values = run_experiment(spark, root, out_dir, _plan_id(model, version), model, version, known_ledger=known)
    if oof is None:
        raise RuntimeError(f"experiment failed: {values.get('error')}")
    return oof.select("row_index", "id", "fold", "target", "prediction").orderBy("row_index")


def score_saved_run(
    spark: SparkSession, root: str, model: str = "logistic", version: str = "raw_v1", out_dir: str | None = None
) -> DataFrame:
    """Train and save a run, then score the test table from the saved files alone, as a later batch
    would. ``trained_prediction`` is what the run itself predicted."""
    out = (out_dir or scratch_path(spark, "saved-run")).rstrip("/")
    _, values = run_experiment(spark, root, out, _plan_id(model, version), model, version)
    if values["status"] != "COMPLETE":
        raise RuntimeError(f"experiment failed: {values['error']}")
    run = values["experiment_id"]
    test = data.load_test(spark, root, with_index=True)
    scored = saved_runs.score_rows(test, f"{out}/runs/{run}", data.roles(spark, root).id)
    trained = data.raw(spark, out, data.TEST_PREDICTIONS).where(F.col("experiment_id") == run)
    return scored.join(trained.select("row_index", F.col("prediction").alias("trained_prediction")), "row_index")


def _plan_id(model: str, version: str) -> str:
    return next((p for p, m, v in PLANS if (m, v) == (model, version)), f"{model}_{version}")


def train_plans(
    spark: SparkSession, root: str, out_dir: str, rounds: int | None = None, plans: list[tuple] = PLANS
) -> list[dict]:
    """Run every plan on the same folds, going on past failures; the ledger values of each."""
    known = _known_ledger(spark, root)
    return [
        run_experiment(spark, root, out_dir, plan_id, model, version, rounds=rounds, known_ledger=known)[1]
        for plan_id, model, version in plans
    ]


def run_all_baselines(
    spark: SparkSession, root: str, out_dir: str | None = None, rounds: int | None = None, plans: list[tuple] = PLANS
) -> DataFrame:
    """Every plan on the same folds, one ledger row each, continuing past failures."""
    trained = train_plans(spark, root, out_dir or scratch_path(spark, "baselines"), rounds, plans)
    names = ["planned_experiment_id", "experiment_id", "model", "feature_version", "status"]
    return spark.createDataFrame(
        [(*(v[c] for c in names), _number(v.get("full_oof_auc"))) for v in trained],
        ", ".join(f"{c} string" for c in names) + ", full_oof_auc double",
    )


def _number(text: str | None) -> float | None:
    return float(text) if text else None
