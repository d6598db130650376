"""Run-ledger analytics: latest runs, leaderboard, best runs, family gap, ablation,
hardest fold, stability, failure triage and stage health.

The ledger stores scores as text; ``numeric_text`` reads a trimmed decimal number and turns
anything else (``n/a``, junk) into null. "Latest" is decided by timestamp, never file order:
rows appended late still count by when they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leakproof.functions.columns import numeric_text

COMPLETE = "COMPLETE"
TREE_MODELS = ("lightgbm", "catboost", "xgboost")
PREDICTIVE_MODELS = ("lightgbm", "catboost", "xgboost", "logistic")
ROUND_CAPS = {"catboost": 1500, "lightgbm": 5000, "xgboost": 5000}
SCORE_COLUMNS = ["full_oof_auc", "mean_fold_auc", "std_fold_auc", "training_seconds"] + [f"fold_{k}_auc" for k in range(5)]


def with_scores(ledger: DataFrame) -> DataFrame:
    """Replace the text score columns by numbers (null when not a decimal number)."""
    cols = []
    for c in ledger.columns:
        if c in SCORE_COLUMNS:
            cols.append(numeric_text(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return ledger.select(*cols)


def completed(ledger: DataFrame) -> DataFrame:
    return with_scores(ledger).where(F.col("status") == COMPLETE)


def latest_runs(ledger: DataFrame) -> DataFrame:
    """Newest COMPLETE row per (model, feature_version) by timestamp, ties by larger id."""
    w = Window.partitionBy("model", "feature_version").orderBy(F.desc("timestamp"), F.desc("experiment_id"))
    return completed(ledger).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _best_order():
    return [F.desc_nulls_last("full_oof_auc"), F.asc_nulls_last("std_fold_auc"), F.asc("experiment_id")]


def latest_runs_table(ledger: DataFrame) -> DataFrame:
    return (
        latest_runs(ledger)
        .select(
            "model", "feature_version", "experiment_id", "planned_experiment_id", "timestamp",
            "full_oof_auc", "mean_fold_auc", "std_fold_auc", "training_seconds",
        )
        .orderBy("model", "feature_version")
    )


def leaderboard(runs: DataFrame) -> DataFrame:
    """Runs ranked by full_oof_auc desc (nulls last), std asc (nulls last), id asc."""
    w = Window.orderBy(*_best_order())
    # The ledger's latest runs are one row per (model, feature_version): a handful of rows.
    return runs.select(
        F.row_number().over(w).alias("rank"),
        "experiment_id", "model", "feature_version", "full_oof_auc", "mean_fold_auc", "std_fold_auc", "training_seconds",
    ).orderBy("rank")


def best_run(ledger: DataFrame) -> DataFrame:
    """The best run over every COMPLETE row (scope 'all') and over the latest runs ('latest')."""
    cols = ["experiment_id", "full_oof_auc", "std_fold_auc"]
    every = completed(ledger).orderBy(*_best_order()).limit(1).select(F.lit("all").alias("scope"), *cols)
    latest = latest_runs(ledger).orderBy(*_best_order()).limit(1).select(F.lit("latest").alias("scope"), *cols)
    return every.unionByName(latest)


def best_run_per_model(ledger: DataFrame, models: tuple[str, ...] = PREDICTIVE_MODELS) -> DataFrame:
    return best_per_model(latest_runs(ledger).where(F.col("model").isin(*models)))


def best_per_model(runs: DataFrame) -> DataFrame:
    """The best of ``runs`` for each model."""
    w = Window.partitionBy("model").orderBy(*_best_order())
    return (
        runs.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("model", "experiment_id", "feature_version", "full_oof_auc", "std_fold_auc")
        .orderBy("model")
    )


def model_family_gap(ledger: DataFrame) -> DataFrame:
    runs = latest_runs(ledger)
    res = runs.agg(
        F.max(F.when(F.col("model").isin(*TREE_MODELS), F.col("full_oof_auc"))).alias("best_tree_auc"),
        F.max(F.when(F.col("model") == "logistic", F.col("full_oof_auc"))).alias("best_logistic_auc"),
    )
    return res.withColumn("gap", F.col("best_tree_auc") - F.col("best_logistic_auc"))


def feature_ablation(ledger: DataFrame) -> DataFrame:
    runs = latest_runs(ledger)
    res = runs.groupBy("model").agg(
        F.max(F.when(F.col("feature_version") == "raw_v1", F.col("full_oof_auc"))).alias("raw_auc"),
        F.max(F.when(F.col("feature_version") == "missing_v1", F.col("full_oof_auc"))).alias("missing_auc"),
    )
    return res.withColumn("difference", F.col("missing_auc") - F.col("raw_auc")).orderBy("model")


def hardest_fold(ledger: DataFrame, k: int = 5) -> DataFrame:
    runs = latest_runs(ledger).where(F.col("model") != "dummy")
    long = runs.select(F.posexplode(F.array(*[F.col(f"fold_{i}_auc") for i in range(k)])).alias("fold", "auc"))
    per = long.groupBy(F.col("fold").cast("int").alias("fold")).agg(F.avg("auc").alias("mean_auc")).where(
        F.col("mean_auc").isNotNull()
    )
    # At most k rows.
    w = Window.orderBy(F.asc("mean_auc"), F.asc("fold"))
    return per.withColumn("hardest", F.row_number().over(w) == 1).orderBy("fold")


def most_stable_run(ledger: DataFrame) -> DataFrame:
    return (
        latest_runs(ledger)
        .where(F.col("model") != "dummy")
        .orderBy(F.asc_nulls_last("std_fold_auc"), F.asc("experiment_id"))
        .limit(1)
        .select("experiment_id", "model", "feature_version", "std_fold_auc")
    )


def failure_triage(ledger: DataFrame, keep: int = 20) -> DataFrame:
    """Non-complete rows: 'historical' when their plan is the plan of a latest run, else
    'unresolved'; the ``keep`` newest per class with the class's full count."""
    plans = latest_runs(ledger).select("planned_experiment_id").distinct()
    failed = ledger.where(F.col("status") != COMPLETE)
    hist = failed.join(plans, "planned_experiment_id", "left_semi").withColumn("triage", F.lit("historical"))
    unres = failed.join(plans, "planned_experiment_id", "left_anti").withColumn("triage", F.lit("unresolved"))
    both = hist.unionByName(unres)
    # The rank stands alone under its filter, so that each task keeps ``keep`` rows before the shuffle.
    w = Window.partitionBy("triage").orderBy(F.desc("timestamp"), F.desc("experiment_id"))
    newest = both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= keep)
    totals = both.groupBy("triage").agg(F.count("*").alias("class_total"))
    return (
        newest.join(totals, "triage")
        .select("experiment_id", "planned_experiment_id", "status", "timestamp", "triage", "class_total")
        .orderBy("triage", F.desc("timestamp"), F.desc("experiment_id"))
    )


def failure_counts(ledger: DataFrame) -> DataFrame:
    """unresolved / historical: non-complete rows whose plan has no, or some, COMPLETE row."""
    plans = ledger.where(F.col("status") == COMPLETE).select("planned_experiment_id").distinct()
    failed = ledger.where(F.col("status") != COMPLETE)
    flagged = failed.join(plans.withColumn("_has", F.lit(True)), "planned_experiment_id", "left")
    return flagged.agg(
        F.count_if(F.col("_has").isNull()).cast("bigint").alias("unresolved"),
        F.count_if(F.col("_has").isNotNull()).cast("bigint").alias("historical"),
    )


def stage_status(count: F.Column) -> F.Column:
    return F.when(count >= 6, F.lit("COMPLETE")).when(count >= 1, F.lit("PARTIAL")).otherwise(F.lit("BLOCKED"))


def run_health(ledger: DataFrame, k: int = 5) -> DataFrame:
    """One row per latest run with the stage status and whether all k folds hit the round cap."""
    spark = ledger.sparkSession
    runs = latest_runs(ledger)
    cap = F.coalesce(*[F.when(F.col("model") == m, F.lit(c)) for m, c in ROUND_CAPS.items()], F.lit(None).cast("int"))
    items = F.from_json(F.col("best_iterations"), "array<string>")
    ints = F.transform(items, lambda x: F.when(x.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(x).cast("bigint")))
    capped = (
        cap.isNotNull()
        & items.isNotNull()
        & (F.size(items) == k)
        & F.forall(ints, lambda x: x.isNotNull() & (x == cap))
    )
    counted = runs.select("experiment_id", "model", F.coalesce(capped, F.lit(False)).alias("capped")).crossJoin(
        runs.agg(F.count("*").alias("latest_count"))
    )
    res = counted.select(
        "experiment_id", "model", stage_status(F.col("latest_count")).alias("status"),
        F.col("latest_count").cast("bigint").alias("latest_count"), "capped",
    )
    empty = spark.createDataFrame(
        [(None, None, "BLOCKED", 0, None)],
        "experiment_id string, model string, status string, latest_count bigint, capped boolean",
    ).join(runs.agg(F.count("*").alias("_n")).where("_n = 0"), how="cross").drop("_n")
    return res.unionByName(empty).orderBy("experiment_id")


def refit_rounds(ledger: DataFrame) -> DataFrame:
    """COMPLETE runs with a non-empty JSON list of integer best rounds: rounds =
    max(1, floor(median)), the median of an even count being the mean of the middle two."""
    items = F.from_json(F.col("best_iterations"), "array<string>")
    ints = F.transform(items, lambda x: F.when(x.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(x).cast("bigint")))
    runs = ledger.where(F.col("status") == COMPLETE).select("experiment_id", F.array_sort(ints).alias("_b"))
    ok = F.col("_b").isNotNull() & (F.size("_b") > 0) & F.forall("_b", lambda x: x.isNotNull())
    n = F.size("_b")
    mid_lo = F.element_at("_b", ((n - 1) / 2).cast("int") + 1)
    mid_hi = F.element_at("_b", (n / 2).cast("int") + 1)
    median = (mid_lo + mid_hi) / 2.0
    return (
        runs.where(ok)
        .select("experiment_id", F.greatest(F.lit(1), F.floor(median)).cast("int").alias("rounds"))
        .orderBy("experiment_id")
    )


def seed_spread(ledger: DataFrame, prefix: str = "SW") -> DataFrame:
    """How far the score of each (model, feature_version) moves with the seed, over the complete
    runs whose id starts with ``prefix``. A seed's runs are averaged first, so that one run twice
    weighs no more than others; runs without a score or a seed are left out."""
    runs = completed(ledger).where(
        F.col("experiment_id").startswith(prefix) & F.col("full_oof_auc").isNotNull() & F.col("seed").isNotNull()
    )
    seeds = runs.groupBy("model", "feature_version", "seed").agg(
        F.count("*").alias("runs"), F.avg("full_oof_auc").alias("auc")
    )
    return seeds.groupBy("model", "feature_version").agg(
        F.sum("runs").alias("runs"), F.count("*").alias("seeds"),
        F.min("auc").alias("min_auc"), F.max("auc").alias("max_auc"),
        F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"),
        (F.max("auc") - F.min("auc")).alias("spread"),
    )
