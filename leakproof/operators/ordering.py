"""Global order without a single task: sums over everything that comes before a row.

Positions, ranks, exact quantiles, ROC-AUC and fold numbers all need "how much weight lies
before this row in a total order". A window without ``partitionBy`` would put every row in
one task. Instead:

1. Spark deals the rows into key ranges, one to a partition, and the result is written down, so that every
   later step sees the same ranges,
2. totals are added up per range and group, and accumulated over the ranges,
3. a window within (range, group) adds the running sum to the range's offset.

The key (group columns + order columns) must be unique and free of nulls and NaN; callers
aggregate to distinct keys first (value counts), which also removes any skew from hot
values. Every step deals its rows into as many partitions as they need, so that a task holds about as much
at any scale.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leakproof.functions.columns import col
from leakproof.session import materialize


#: Rows of a task. Spark's own number of shuffle partitions is the same for any table.
TASK_ROWS = 250_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows out by the hash ``_part`` of ``keys``, about ``TASK_ROWS`` to a partition. An aggregate
    by ``_part`` and the keys needs no further shuffle."""
    count = math.ceil(max(df.count(), 1) / TASK_ROWS)
    return df.withColumn("_part", F.hash(*[col(k) for k in keys])).repartition(count, "_part")


def prefix_sums(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    weights: dict[str, str | None],
    bucket_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add, for each ``out -> weight`` in ``weights``, the sum of ``weight`` over rows of the same
    group that come strictly before this row in ``order_cols`` order (a weight of None counts
    rows). Also adds ``_group_total_<out>`` = the group's total weight. ``bucket_rows`` sets the rows
    of a range.
    """
    groups, keys = [col(g) for g in group_cols], [col(c) for c in (*group_cols, *order_cols)]
    rows = materialize(df, "ordered-keys")
    count = math.ceil(max(rows.count(), 1) / bucket_rows)
    ranges = materialize(rows.repartitionByRange(count, *keys).withColumn("_range", F.spark_partition_id()), "ranges")

    amount = {out: F.lit(1) if w is None else col(w) for out, w in weights.items()}
    totals = ranges.groupBy(*groups, "_range").agg(*[F.sum(e).alias(f"_t_{out}") for out, e in amount.items()])
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_range",
        *[F.coalesce(F.sum(f"_t_{out}").over(earlier), F.lit(0)).alias(f"_o_{out}") for out in amount],
        *[F.sum(f"_t_{out}").over(whole).alias(f"_group_total_{out}") for out in amount],
    )
    within = (
        Window.partitionBy("_range", *groups)
        .orderBy(*[col(o) for o in order_cols])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Whole ranges stay together, and neighbours are dealt evenly.
    return ranges.repartitionByRange(count, "_range").join(F.broadcast(offsets), [*group_cols, "_range"]).select(
        *[col(c) for c in df.columns],
        *[(F.col(f"_o_{out}") + F.coalesce(F.sum(e).over(within), F.lit(0))).alias(out) for out, e in amount.items()],
        *[F.col(f"_group_total_{out}") for out in amount],
    )


def positions(
    df: DataFrame, order_cols: list[str], out: str = "position", group_cols: list[str] | None = None
) -> DataFrame:
    """Zero-based position of each row in ``order_cols`` order (within ``group_cols``)."""
    res = prefix_sums(df, list(group_cols or []), order_cols, {out: None})
    return res.drop(f"_group_total_{out}")
