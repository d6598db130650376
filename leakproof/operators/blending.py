"""Blends: the plain mean of several runs' predictions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.functions.columns import col
from leakproof.operators.metrics import invalid_probability
from leakproof.operators.ordering import spread
from leakproof.session import materialize


def whole_and_valid(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Those of ``runs`` (one row each, few) that predict every row_index that ``predictions``
    holds for any run, always with a probability."""
    # Bitmaps of 32,768 row_index values each, so that memory doesn't grow by every prediction.
    row = F.col("row_index").cast("long")
    stretches = materialize(
        predictions.groupBy("experiment_id", F.bitmap_bucket_number(row).alias("_stretch")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(row)).alias("_seen"),
            F.count_if(invalid_probability(F.col("prediction"))).alias("_invalid"),
        ),
        "rows-seen",
    )
    seen = F.when(F.col("_stretch").isNotNull(), F.bitmap_count("_seen")).otherwise(0)
    rows = stretches.groupBy("_stretch").agg(F.bitmap_or_agg("_seen").alias("_seen")).agg(F.sum(seen).alias("_all"))
    per_run = (
        stretches.join(F.broadcast(runs.select("experiment_id")), "experiment_id")
        .groupBy("experiment_id")
        .agg(F.sum(seen).alias("_rows"), F.sum("_invalid").alias("_invalid"))
    )
    valid = per_run.crossJoin(rows).where("_rows = _all and _invalid = 0").select("experiment_id")
    return runs.join(valid, "experiment_id", "left_semi")


def blend(predictions: DataFrame, members: list[str], keep: list[str]) -> DataFrame:
    """One row per row_index with the ``keep`` columns and the mean of the members' predictions.
    A row that a member holds twice counts once."""
    wide = (
        spread(predictions.where(F.col("experiment_id").isin(members) & F.col("row_index").isNotNull()), "row_index")
        .groupBy("_part", "row_index")
        .agg(
            *[F.max(col(c)).alias(c) for c in keep],
            *[F.avg(F.when(F.col("experiment_id") == m, F.col("prediction"))).alias(f"_{i}") for i, m in enumerate(members)],
        )
    )
    total = reduce(lambda a, b: a + b, [F.col(f"_{i}") for i in range(len(members))])
    return wide.select("row_index", *keep, (total / len(members)).alias("prediction"))
