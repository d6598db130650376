"""Exact ROC-AUC, cross-validation scores, probability checks and prediction summaries.

AUC is the Mann-Whitney statistic: scores are first counted per distinct (group, score) as
(positives, negatives); the negatives strictly below each score come from the bucketed prefix
sums; AUC = sum(pos * (neg_below + neg_equal / 2)) / (P * N). Ties count one half, and the
work is a hash aggregate plus a bounded window, with no row-level sort in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leakproof.functions.columns import MISSING_CATEGORY, col, missing_to_null
from leakproof.operators.ordering import prefix_sums, spread
from leakproof.session import materialize

INF = float("inf")


def invalid_probability(p: Column) -> Column:
    """Null, NaN, infinite or outside [0, 1]."""
    return p.isNull() | F.isnan(p) | (F.abs(p) == F.lit(INF)) | (p < 0) | (p > 1)


def probability_checks(preds: DataFrame, group: str, expected_rows: Column | int | None = None) -> DataFrame:
    """Per group: rows, null_count, nan_count, infinite_count, out_of_range, valid."""
    p = F.col("prediction")
    res = preds.groupBy(group).agg(
        F.count("*").alias("rows"),
        F.count_if(p.isNull()).cast("bigint").alias("null_count"),
        F.count_if(F.isnan(p)).cast("bigint").alias("nan_count"),
        F.count_if(F.abs(p) == F.lit(INF)).cast("bigint").alias("infinite_count"),
        F.count_if(~F.isnan(p) & (F.abs(p) != F.lit(INF)) & ((p < 0) | (p > 1))).cast("bigint").alias("out_of_range"),
    )
    ok = (F.col("null_count") + F.col("nan_count") + F.col("infinite_count") + F.col("out_of_range")) == 0
    if expected_rows is not None:
        exp = expected_rows if isinstance(expected_rows, Column) else F.lit(expected_rows)
        ok = ok & (F.col("rows") == exp)
    return res.withColumn("valid", ok)


def score_counts(preds: DataFrame, group_cols: list[str], score: str = "prediction", label: str = "target") -> DataFrame:
    """(group..., _s, _n, _pos, _neg): rows, positives and negatives per distinct score within a group."""
    rows = preds.select(*[col(g) for g in group_cols], col(score).alias("_s"), col(label).alias("_label"))
    return spread(rows, *group_cols, "_s").groupBy(*[col(g) for g in group_cols], "_part", "_s").agg(
        F.count("*").alias("_n"), F.count_if(F.col("_label") == 1).alias("_pos"), F.count_if(F.col("_label") == 0).alias("_neg")
    ).drop("_part")


def auc_from_counts(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Exact AUC per group from score counts; null when a class is absent."""
    ranked = prefix_sums(counts, group_cols, ["_s"], {"_neg_below": "_neg"})
    return ranked.groupBy(*[col(g) for g in group_cols]).agg(
        F.try_divide(
            F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)),
            F.sum("_pos").cast("double") * F.sum("_neg").cast("double"),
        ).alias("auc")
    )


def auc_by(preds: DataFrame, group_cols: list[str], score: str = "prediction", label: str = "target") -> DataFrame:
    """Exact AUC per group; null when a class is absent. Scores must be valid numbers."""
    return auc_from_counts(score_counts(preds, group_cols, score, label), group_cols)


def roc_auc(oof: DataFrame, run_col: str = "experiment_id") -> DataFrame:
    """Per run: rows, valid (every prediction finite in [0, 1]) and exact AUC (null if invalid).

    The rows are read once, into the counts of each score.
    """
    counts = materialize(score_counts(oof, [run_col]), "score-counts")
    checks = counts.groupBy(run_col).agg(
        F.sum("_n").alias("rows"), (F.count_if(invalid_probability(F.col("_s"))) == 0).alias("valid")
    )
    aucs = auc_from_counts(counts.join(F.broadcast(checks.where("valid").select(run_col)), run_col, "left_semi"), [run_col])
    return checks.join(aucs, run_col, "left").select(run_col, "rows", "valid", "auc").orderBy(run_col)


def cv_scores(oof: DataFrame, run_col: str = "experiment_id", k: int = 5) -> DataFrame:
    """Per run: fold_0_auc..fold_{k-1}_auc, mean_fold_auc, std_fold_auc (population),
    full_oof_auc. A run with any invalid prediction gets nulls everywhere.

    The rows are read once into (run, fold, score) counts; the pooled counts are summed from
    those, and a run with an invalid score key is dropped from the counts.
    """
    per_fold = materialize(
        score_counts(oof.withColumn("_scope", F.col("fold").cast("int")), [run_col, "_scope"]), "score-counts"
    )
    bad = per_fold.where(invalid_probability(F.col("_s"))).select(run_col).distinct()
    good = per_fold.join(F.broadcast(bad), run_col, "left_anti")  # one small row for each run
    pooled = (
        spread(good, run_col, "_s").groupBy(run_col, "_part", "_s")
        .agg(*[F.sum(n).alias(n) for n in ("_n", "_pos", "_neg")])
        .drop("_part")
        .withColumn("_scope", F.lit(-1))
    )
    aucs = auc_from_counts(good.unionByName(pooled), [run_col, "_scope"])
    wide = aucs.groupBy(run_col).agg(
        *[F.max(F.when(F.col("_scope") == f, F.col("auc"))).alias(f"fold_{f}_auc") for f in range(k)],
        F.max(F.when(F.col("_scope") == -1, F.col("auc"))).alias("full_oof_auc"),
    )
    folds = F.array(*[F.col(f"fold_{f}_auc") for f in range(k)])
    mean = F.aggregate(folds, F.lit(0.0), lambda a, x: a + x) / k
    var = F.aggregate(folds, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / k
    runs = per_fold.select(run_col).distinct()
    return (
        runs.join(wide, run_col, "left")
        .select(
            run_col,
            *[F.col(f"fold_{f}_auc") for f in range(k)],
            mean.alias("mean_fold_auc"),
            F.sqrt(var).alias("std_fold_auc"),
            "full_oof_auc",
        )
        .orderBy(run_col)
    )


def prediction_summary(oof: DataFrame, test_preds: DataFrame, run_col: str = "experiment_id") -> DataFrame:
    """Per run: min, max, mean of out-of-fold and of test predictions; a side with any null or
    NaN prediction, or no rows, gets nulls."""

    def side(df: DataFrame, prefix: str) -> DataFrame:
        p = F.col("prediction")
        agg = df.groupBy(run_col).agg(
            F.count_if(p.isNull() | F.isnan(p)).alias("_bad"),
            F.min(p).alias("_mn"),
            F.max(p).alias("_mx"),
            F.avg(p).alias("_av"),
        )
        ok = F.col("_bad") == 0
        return agg.select(
            run_col,
            F.when(ok, F.col("_mn")).alias(f"{prefix}_min"),
            F.when(ok, F.col("_mx")).alias(f"{prefix}_max"),
            F.when(ok, F.col("_av")).alias(f"{prefix}_mean"),
        )

    return (
        side(oof, "prediction")
        .join(side(test_preds, "test_prediction"), run_col, "full_outer")
        .select(
            run_col,
            "prediction_min", "prediction_max", "prediction_mean",
            "test_prediction_min", "test_prediction_max", "test_prediction_mean",
        )
        .orderBy(run_col)
    )


#: Rows of a range of scores, and the share of rows that shows which single scores are frequent.
RANGE_ROWS, SHOWN = 250_000, 100
SLICE_SUMS = "_range int, experiment_id string, _column int, value string, rows long, _pos long, _neg long, _total double, _twice long"


def _sums_by_slice(columns: int):
    """For the rows of one range of scores: sums within each slice, and twice the number of its (positive,
    negative) pairs where the positive scores higher, ties half."""

    def run(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        for c in range(columns):
            own = table.filter(pc.is_valid(table[f"_c{c}"]))
            if not own.num_rows:
                continue
            runs, values = (own[name].combine_chunks().dictionary_encode() for name in ("experiment_id", f"_c{c}"))
            key = runs.indices.to_numpy().astype(np.int64) * len(values.dictionary) + values.indices.to_numpy()
            score = own["_s"].to_numpy()
            order = np.lexsort((score, key))
            key, score = key[order], score[order]
            first = np.append(True, key[1:] != key[:-1])
            ties = np.flatnonzero(first | np.append(True, score[1:] != score[:-1]))
            slices = np.searchsorted(ties, np.flatnonzero(first))
            n, positive, negative = (np.add.reduceat(own[x].to_numpy()[order], ties) for x in ("_n", "_pos", "_neg"))
            below = np.cumsum(negative) - negative
            below -= np.repeat(below[slices], np.diff(np.append(slices, len(ties))))
            sums = [np.add.reduceat(x, slices) for x in (n, positive, negative, score[ties] * n, positive * (2 * below + negative))]
            of = key[ties[slices]]
            run, value = runs.dictionary.take(pa.array(of // len(values.dictionary))), values.dictionary.take(pa.array(of % len(values.dictionary)))
            place = [pa.array(np.full(len(of), x, np.int32)) for x in (table["_range"][0].as_py(), c)]
            names = [field.split()[0] for field in SLICE_SUMS.split(", ")]
            yield pa.RecordBatch.from_arrays([place[0], run, place[1], value, *map(pa.array, sums)], names)

    return run


def error_slices(train: DataFrame, oof: DataFrame, columns: list[str], id_column: str, target: str) -> DataFrame:
    """Every run's scores within each value of each of ``columns``: rows, positive_rate,
    mean_prediction and exact AUC. Missing values are the slice '__MISSING__'.

    Rows meet by row_index; a prediction without its train row, or with another id or label, is an
    error. A run with an invalid prediction has no mean_prediction and AUC. Each row is dealt out once, by run
    and score, with all its categories. A task ranks its range of scores within every slice, and only sums by
    range and slice go on.
    """

    def cell(c: str) -> Column:
        text = missing_to_null(col(c), train.schema[c].dataType).cast("string")
        return F.coalesce(text, F.lit(MISSING_CATEGORY))

    cells = [f"_c{i}" for i in range(len(columns))]
    rows = train.select(
        "row_index", col(id_column).alias("_id"), col(target).cast("int").alias("_label"), F.lit(True).alias("_known"),
        *[cell(c).alias(name) for c, name in zip(columns, cells)],
    )
    strange = (
        F.col("_known").isNull()
        | ~F.col("id").eqNullSafe(F.col("_id"))
        | ~F.col("target").cast("int").eqNullSafe(F.col("_label"))
    )
    scored = materialize(
        oof.join(rows, "row_index", "left").select(
            "experiment_id", F.col("prediction").cast("double").alias("_s"), strange.alias("_strange"), F.lit(1).cast("long").alias("_n"),
            *[F.coalesce(F.col("target") == label, F.lit(False)).cast("long").alias(name) for name, label in (("_pos", 1), ("_neg", 0))],
            *cells,
        ),
        "slice-rows",
    )
    if not scored.where("_strange").isEmpty():
        raise ValueError("stored out-of-fold predictions do not match the train table")
    invalid = scored.where(invalid_probability(F.col("_s"))).select("experiment_id").distinct()

    # A score that very many rows of a run share would fill one range, so its rows are counted by category first.
    key, sums = ["experiment_id", "_s"], ["_n", "_pos", "_neg"]
    shown = scored.where(F.rand(7) < 1 / SHOWN).groupBy(*key).count().where(F.col("count") > RANGE_ROWS / SHOWN / 5)
    frequent = F.broadcast(materialize(shown.where("_s is not null").select(*key), "frequent-scores"))
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(name).alias("value")) for i, name in enumerate(cells)]))
    counted = scored.join(frequent, key, "left_semi").select(*key, *sums, each.alias("_cell")).groupBy(*key, "_cell")
    counted = counted.agg(*[F.sum(x).alias(x) for x in sums]).select(
        *key, *sums, *[F.when(F.col("_cell.i") == i, F.col("_cell.value")).alias(name) for i, name in enumerate(cells)]
    )
    parts = scored.join(frequent, key, "left_anti").select(*key, *sums, *cells).unionByName(counted)
    count = math.ceil(max(scored.count(), 1) / RANGE_ROWS)
    ranges = parts.repartitionByRange(count, *key).withColumn("_range", F.spark_partition_id())
    found = materialize(ranges.mapInArrow(_sums_by_slice(len(columns)), SLICE_SUMS), "slice-sums")

    slice_key = ["experiment_id", "_column", "value"]
    earlier = Window.partitionBy(*slice_key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_neg").over(earlier), F.lit(0))
    pairs = F.sum("_pos").cast("double") * F.sum("_neg").cast("double")
    slices = found.withColumn("_twice", F.col("_twice") + 2 * F.col("_pos") * below).groupBy(*slice_key).agg(
        F.sum("rows").alias("rows"), (F.sum("_pos") / F.sum("rows")).alias("positive_rate"),
        (F.sum("_total") / F.sum("rows")).alias("mean_prediction"), F.try_divide(F.sum("_twice") / 2, pairs).alias("auc"),
    )
    valid = F.col("_invalid").isNull()
    return slices.join(F.broadcast(invalid.withColumn("_invalid", F.lit(True))), "experiment_id", "left").select(
        "experiment_id", F.get(F.lit(columns), F.col("_column")).alias("column"), "value", "rows", "positive_rate",
        *[F.when(valid, F.col(x)).alias(x) for x in ("mean_prediction", "auc")],
    )
