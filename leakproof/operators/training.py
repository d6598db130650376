"""Cross-validated baselines on MLlib: prior rate, L2 logistic regression and three boosted
tree presets, with AUC-based early stopping and fold-averaged test predictions.

For every fold f the preprocessing and the model are fitted on the rows of the other folds
only; fold f's rows are predicted by that model, so each train row is predicted exactly once
by a model that never saw it. Test rows are scored by all k fold models and averaged.

Boosted trees are grown by ``boosting``, which stops ``patience`` rounds after the best AUC on the held-out
fold and predicts with the rounds up to the best one. ``rounds_run`` = min(cap, best + patience).
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from statistics import median

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.functions.columns import col
from leakproof.operators.boosting import Ensemble, Growth, boost
from leakproof.operators.features import FittedPreprocessing, build_features, fit_preprocessing, fit_preprocessing_by_fold
from leakproof.operators.logistic import MOST_WEIGHTS, LogisticModel, fit_by_newton_steps
from leakproof.operators.metrics import auc_by
from leakproof.operators.target_means import target_means, with_target_means
from leakproof.session import materialize


@dataclass(frozen=True)
class Preset:
    """A model plan: how categories are encoded and how it is trained."""

    name: str
    kind: str  # "prior", "logistic" or "trees"
    categories: str  # "onehot", "restricted", "string" or "ordinal"
    growth: Growth | None = None
    round_cap: int = 0
    patience: int = 200


PRESETS = {
    "dummy": Preset("dummy", "prior", "onehot"),
    "logistic": Preset("logistic", "logistic", "onehot"),
    # Categories restricted to the fitting vocabulary, split as sets of categories.
    "lightgbm": Preset("lightgbm", "trees", "restricted", Growth(depth=6, min_rows=100, columns=0.9), 5000),
    # Text categories with a missing marker, coded by the labels of earlier rows.
    "catboost": Preset("catboost", "trees", "string", Growth(depth=8, l2=5.0), 1500),
    # Ordinal category codes read as numbers.
    "xgboost": Preset("xgboost", "trees", "ordinal", Growth(depth=7, min_curvature=10.0, rows=0.9, columns=0.9), 5000),
}


def preset(name: str) -> Preset:
    if name not in PRESETS:
        raise ValueError(f"unknown model {name!r}; expected one of {sorted(PRESETS)}")
    return PRESETS[name]


# --- feature matrices -----------------------------------------------------------------


def onehot_array(pre: FittedPreprocessing) -> Column:
    """Standardized numerics, then one indicator block per categorical feature (unseen: zeros)."""
    parts = [F.array(*[pre.standardized(c) for c in pre.numeric])] if pre.numeric else []
    for c in pre.categorical:
        # Whole stretches of zeros around the one slot: a function called for each slot takes far longer.
        width, slot = len(pre.vocab[c]), pre.slot(c)
        before, after = F.coalesce(slot, F.lit(width)), F.coalesce(F.lit(width - 1) - slot, F.lit(0))
        one = F.array_repeat(F.lit(1.0), F.when(slot.isNull(), 0).otherwise(1))
        parts.append(F.concat(F.array_repeat(F.lit(0.0), before), one, F.array_repeat(F.lit(0.0), after)))
    if not parts:
        return F.array().cast("array<double>")
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def sparse_vectors(df: DataFrame, pre: FittedPreprocessing, keep: list[str]) -> DataFrame:
    """``keep`` and the vector ``features`` of the same values as ``onehot_array``, which holds only the
    slots that are filled."""
    pre = pre.on(df)
    columns = [pre.standardized(c).alias(f"_n{i}") for i, c in enumerate(pre.numeric)]
    coded = [c for c in pre.categorical if pre.vocab[c]]
    for i, c in enumerate(coded):
        width = len(pre.vocab[c])
        # An unseen category takes the slot after the last one, which the encoder leaves out.
        known = {"ml_attr": {"type": "nominal", "num_vals": width}}
        columns.append(F.coalesce(pre.slot(c), F.lit(width)).cast("double").alias(f"_c{i}", metadata=known))
    wide = df.select(*[col(k) for k in keep], *columns)
    blocks = [f"_n{i}" for i in range(len(pre.numeric))]
    if coded:
        names = {f"_c{i}": f"_b{i}" for i in range(len(coded))}
        encoder = OneHotEncoder(inputCols=list(names), outputCols=list(names.values()), handleInvalid="keep", dropLast=True)
        wide, blocks = encoder.fit(wide).transform(wide), blocks + list(names.values())
    return VectorAssembler(inputCols=blocks, outputCol="features").transform(wide).select(*[col(k) for k in keep], "features")


@dataclass
class TreeModel:
    """Boosted trees and, if categories are coded by labels, the table of their codes."""

    ensemble: Ensemble
    means: DataFrame | None = None
    prior: float = 0.5


def tree_features(pre: FittedPreprocessing, categories: str) -> tuple[list[str], dict[str, int | None]]:
    """The source feature of each tree column ``_f0``, ``_f1``... and how many categories it tells apart
    (None: a number)."""
    arity: dict[str, int | None] = {f"_f{i}": None for i in range(len(pre.numeric + pre.categorical))}
    if categories == "restricted":
        for i, c in enumerate(pre.categorical, len(pre.numeric)):
            arity[f"_f{i}"] = len(pre.raw_vocab[c]) + 1
    return pre.numeric + pre.categorical, arity


def tree_rows(
    df: DataFrame, pre: FittedPreprocessing, categories: str, keep: list[Column], means: DataFrame | None = None,
    prior: float = 0.5, fitting: Column | None = None,
) -> DataFrame:
    """``keep`` and the tree columns: numbers (missing ones below the fitting minimum), then categories as
    indices, or as codes from ``means``. ``fitting`` marks the rows that the means learned from."""
    pre = pre.on(df)
    columns = [pre.sentinel_filled(c).alias(f"_f{i}") for i, c in enumerate(pre.numeric)]
    numbered = list(enumerate(pre.categorical, len(pre.numeric)))
    if categories == "string":
        texts = df.select(*keep, *columns, *[pre.text(c).alias(f"_t{i}") for i, c in numbered])
        return with_target_means(texts, means, {f"_t{i}": f"_f{i}" for i, _ in numbered}, prior, F.lit(False) if fitting is None else fitting)
    index = pre.restricted_index if categories == "restricted" else pre.code
    return df.select(*keep, *columns, *[index(c).cast("double").alias(f"_f{i}") for i, c in numbered])


def fit_trees(
    fit: DataFrame, held: DataFrame | None, target: str, pre: FittedPreprocessing, spec: Preset, rounds: int, seed: int,
    journal: str | None = None,
) -> TreeModel:
    """Boost trees on ``fit`` and stop by the AUC on ``held``; without held rows, train all ``rounds``."""
    rows = fit.withColumn("_held", F.lit(False))
    if held is not None:
        rows = rows.unionByName(held.withColumn("_held", F.lit(True)))
    means, prior = None, 0.5
    if spec.categories == "string" and pre.categorical:
        typed = pre.on(fit)
        prior = fit.agg(F.avg(col(target).cast("double"))).first()[0]
        texts = [typed.text(c).alias(f"_t{i}") for i, c in enumerate(pre.categorical, len(pre.numeric))]
        columns = [f"_t{i}" for i in range(len(pre.numeric), len(pre.numeric + pre.categorical))]
        means = materialize(target_means(fit.select("row_index", col(target), *texts), columns, target, prior, seed), "target-means")
    keep = [F.col("row_index"), col(target).cast("int").alias("label"), F.col("_held").alias("held")]
    encoded = materialize(tree_rows(rows, pre, spec.categories, keep, means, prior, ~F.col("held")), "tree-rows")
    ensemble = boost(encoded, tree_features(pre, spec.categories)[1], spec.growth, rounds, spec.patience, seed, journal)
    return TreeModel(ensemble, means, prior)


# --- results ---------------------------------------------------------------------------


@dataclass
class FoldFit:
    fold: int
    valid: DataFrame  # row_index, prediction
    test: DataFrame | None  # row_index, prediction
    model: object | None
    feature_names: list[str]
    best_iteration: int | None = None
    rounds_run: int | None = None
    best_auc: float | None = None
    seconds: float = 0.0
    preprocessing: FittedPreprocessing | None = None


@dataclass
class CrossValidation:
    model: str
    feature_version: str
    oof: DataFrame  # row_index, id, fold, target, prediction
    test: DataFrame | None  # row_index, id, prediction
    folds: list[FoldFit]
    fold_aucs: list[float | None]
    full_auc: float | None
    importances: DataFrame | None
    training_seconds: float
    inference_seconds: float
    all_rows: FullFit | None = None


@dataclass
class FullFit:
    """A model fitted on every row, kept beside the fold models; it predicts no test row."""

    model: object
    preprocessing: FittedPreprocessing
    rounds: int | None


def predict(df: DataFrame, pre: FittedPreprocessing, model, spec: Preset) -> DataFrame:
    """(row_index, prediction): a fitted model's probability of label 1."""
    if spec.kind == "trees":
        rows = tree_rows(df, pre, spec.categories, [F.col("row_index")], model.means, model.prior)
        return model.ensemble.predict(rows)
    typed, weights = pre.on(df), list(model.coefficients)
    margin = F.lit(model.intercept)
    for c in pre.numeric:
        margin += typed.standardized(c) * weights.pop(0)
    for c in pre.categorical:
        own, weights = weights[: len(pre.vocab[c])], weights[len(pre.vocab[c]) :]
        if own:
            # An unseen category adds nothing.
            margin += F.coalesce(F.get(F.lit(own), typed.slot(c)), F.lit(0.0))
    return df.select("row_index", (1.0 / (1.0 + F.exp(-margin))).alias("prediction"))


def _logistic(rows: DataFrame, target: str, pre: FittedPreprocessing) -> LogisticModel:
    """L2 logistic regression with a penalty of 1 on the summed loss, at most 1,000 iterations."""
    rows, widths = rows.withColumn("label", col(target).cast("double")), [len(pre.vocab[c]) for c in pre.categorical]
    if len(pre.numeric) + sum(widths) <= MOST_WEIGHTS:
        typed = pre.on(rows)
        numbers = [typed.standardized(c).alias(f"_n{i}") for i, c in enumerate(pre.numeric)]
        slots = [F.coalesce(typed.slot(c), F.lit(width)).alias(f"_c{i}") for i, (c, width) in enumerate(zip(pre.categorical, widths))]
        encoded = materialize(rows.select("label", *numbers, *slots), "logistic-rows")
        return fit_by_newton_steps(encoded, len(numbers), widths)
    found = LogisticRegression(
        regParam=1.0 / max(rows.count(), 1), elasticNetParam=0.0, standardization=False, fitIntercept=True,
        maxIter=1000, tol=1e-6,
    ).fit(sparse_vectors(rows, pre, ["label"]))
    return LogisticModel(found.coefficients.toArray().tolist(), found.intercept)


def fit_fold(
    fit: DataFrame,
    valid: DataFrame,
    test: DataFrame | None,
    features: list[str],
    target: str,
    spec: Preset,
    fold: int,
    rounds: int | None = None,
    seed: int = 42,
    threshold: int = 20,
    journal: str | None = None,
    pre: FittedPreprocessing | None = None,
) -> FoldFit:
    """Fit preprocessing (unless ``pre`` has it) and a model on ``fit`` rows; predict ``valid`` and, if given,
    ``test`` rows. All three frames carry row_index; ``fit`` and ``valid`` carry ``target``."""
    t0 = time.time()
    if spec.kind == "prior":
        rate = fit.agg(F.avg(col(target).cast("double"))).first()[0]
        v = valid.select("row_index", F.lit(rate).alias("prediction"))
        t = test.select("row_index", F.lit(rate).alias("prediction")) if test is not None else None
        return FoldFit(fold, v, t, None, [], seconds=time.time() - t0)
    pre = pre or fit_preprocessing(fit, features, threshold)
    if spec.kind == "logistic":
        model = _logistic(fit, target, pre)
        v = predict(valid, pre, model, spec)
        t = predict(test, pre, model, spec) if test is not None else None
        names = pre.numeric + [f"{c}={v_}" for c in pre.categorical for v_ in pre.vocab[c]]
        return FoldFit(fold, v, t, model, names, seconds=time.time() - t0, preprocessing=pre)
    cap = rounds if rounds is not None else spec.round_cap
    model = fit_trees(fit, valid, target, pre, spec, cap, seed, journal)
    trees = model.ensemble
    v = predict(valid, pre, model, spec)
    t = predict(test, pre, model, spec) if test is not None else None
    names, _ = tree_features(pre, spec.categories)
    return FoldFit(fold, v, t, model, names, trees.best, len(trees.trees), trees.best_auc, time.time() - t0, pre)


def cross_validate(
    train: DataFrame,
    test: DataFrame | None,
    folds: DataFrame,
    id_column: str,
    target: str,
    features: list[str],
    model: str,
    feature_version: str = "raw_v1",
    rounds: int | None = None,
    seed: int = 42,
    k: int = 5,
    parallelism: int = 5,
    with_all_rows: bool = False,
    journal: str | None = None,
) -> CrossValidation:
    """k-fold cross-validation over stored folds (matched to train by row_index).

    ``train`` and ``test`` (which may be left out) carry ``row_index``; the id and target are never
    features. ``with_all_rows`` fits one more model on every row, with the median of the folds' best
    rounds. ``journal`` is a folder where boosted trees note finished rounds, to go on from after a stop.
    """
    spec = preset(model)
    t0 = time.time()
    # Join the stored fold onto the plain rows first and derive the feature version on top:
    # a join above dozens of derived indicator columns makes constraint inference explode.
    base = train.join(folds.select("row_index", F.col("fold").cast("int").alias("_fold")), "row_index")
    base = materialize(base, "cv-rows")
    joined, names = build_features(base, features, feature_version, keep=["row_index", id_column, target, "_fold"])
    joined = materialize(joined.withColumn("target", col(target).cast("tinyint")), "cv-features")
    te = None
    if test is not None:
        te = materialize(build_features(test, features, feature_version, keep=["row_index", id_column])[0], "cv-test")

    learned = [None] * k if spec.kind == "prior" else fit_preprocessing_by_fold(joined, "_fold", names, k)

    def one(f: int) -> FoldFit:
        fit_rows = joined.where(F.col("_fold") != f)
        valid_rows = joined.where(F.col("_fold") == f)
        return fit_fold(fit_rows, valid_rows, te, names, target, spec, f, rounds, seed, journal=journal, pre=learned[f])

    # Fold fits are independent Spark jobs; submitting them from a few threads lets the
    # scheduler overlap them, as MLlib's CrossValidator does with its ``parallelism``.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, k))) as pool:
        fits: list[FoldFit] = list(pool.map(one, range(k)))
    all_rows = None
    if with_all_rows and spec.kind != "prior":
        best = [ff.best_iteration for ff in fits if ff.best_iteration is not None]
        all_rows = fit_full(joined, names, target, model, max(1, int(median(best))) if best else None, seed, journal)
    train_seconds = time.time() - t0
    t1 = time.time()
    valid_all = fits[0].valid
    for ff in fits[1:]:
        valid_all = valid_all.unionByName(ff.valid)
    oof = materialize(
        joined.select("row_index", col(id_column).alias("id"), F.col("_fold").cast("tinyint").alias("fold"), "target")
        .join(valid_all, "row_index"),
        "oof",
    )
    test_pred = None
    if te is not None:
        test_all = reduce(DataFrame.unionByName, [ff.test for ff in fits])
        ids = te.select("row_index", col(id_column).alias("id"))
        test_pred = materialize(average_fold_predictions(test_all, ids), "test-predictions")
    inference_seconds = time.time() - t1
    scores = auc_by(
        oof.select(F.col("fold").cast("int").alias("_scope"), "prediction", "target").unionByName(
            oof.select(F.lit(-1).alias("_scope"), "prediction", "target")
        ),
        ["_scope"],
    ).collect()
    by_scope = {r["_scope"]: r["auc"] for r in scores}
    importances = None
    if spec.kind == "trees":
        importances = reduce(DataFrame.unionByName, [split_gains(ff, train.sparkSession) for ff in fits])
    return CrossValidation(
        model, feature_version, oof, test_pred, fits,
        [by_scope.get(f) for f in range(k)], by_scope.get(-1), importances, train_seconds, inference_seconds,
        all_rows,
    )


def split_gains(fit: FoldFit, spark: SparkSession) -> DataFrame:
    """(feature, importance, fold): each used feature's share of the split gains of a fold's trees, up to
    the best round. Later trees take no part in the predictions."""
    names = F.array(*[F.lit(name) for name in fit.feature_names])
    gains = (
        fit.model.ensemble.nodes(spark, fit.best_iteration)
        .where("feature >= 0")
        .groupBy(F.get(names, F.col("feature")).alias("feature"))
        .agg(F.sum("gain").alias("_gain"))
    )
    total = gains.agg(F.sum("_gain").alias("_total"))
    return gains.crossJoin(total).select("feature", (F.col("_gain") / F.col("_total")).alias("importance"), F.lit(fit.fold).alias("fold"))


def average_fold_predictions(fold_preds: DataFrame, rows: DataFrame) -> DataFrame:
    """Plain mean over fold models of each row's prediction: (row_index, id, prediction).
    ``fold_preds`` holds (row_index, prediction) from every fold model; order does not matter."""
    mean = fold_preds.groupBy("row_index").agg(F.avg("prediction").alias("prediction"))
    return rows.join(mean, "row_index").select("row_index", "id", "prediction")


def prior_predictions(train: DataFrame, folds: DataFrame, target: str) -> DataFrame:
    """The dummy baseline in one pass: each fold's prediction is the positive rate of the other
    folds, from per-fold totals (all minus own fold)."""
    # Few columns of a large table look small enough to broadcast, but their rows would fill the driver.
    joined = train.select("row_index", col("id").alias("id"), col(target).cast("tinyint").alias("target")).join(
        folds.select("row_index", "fold").hint("merge"), "row_index"
    )
    per = joined.groupBy("fold").agg(F.count("*").alias("_n"), F.sum(F.col("target").cast("long")).alias("_p"))
    tot = per.agg(F.sum("_n").alias("_tn"), F.sum("_p").alias("_tp"))
    rates = per.crossJoin(tot).select("fold", ((F.col("_tp") - F.col("_p")) / (F.col("_tn") - F.col("_n"))).alias("prediction"))
    return joined.join(F.broadcast(rates), "fold").select("row_index", "id", "fold", "target", "prediction")


def fit_full(
    rows: DataFrame, features: list[str], target: str, model: str, rounds: int | None = None, seed: int = 42,
    journal: str | None = None,
) -> FullFit:
    """A logistic or tree model and its preprocessing, fitted on every row; trees take ``rounds`` rounds."""
    spec = preset(model)
    if spec.kind == "prior":
        raise ValueError("the prior baseline has no model")
    pre = fit_preprocessing(rows, features)
    if spec.kind == "logistic":
        return FullFit(_logistic(rows, target, pre), pre, None)
    return FullFit(fit_trees(rows, None, target, pre, spec, rounds, seed, journal), pre, rounds)
