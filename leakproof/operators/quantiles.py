"""Exact, linearly interpolated quantiles from value counts, without a single-task sort.

Input is a value-count table: one row per (group, value) with a count. Positions come from
the bucketed prefix sums in ``ordering``; each wanted rank is then matched to the one value
row whose [before, before + count) range holds it, so only a handful of rows per group
survive the match. Quantile p of n values is x[h] interpolated at h = p * (n - 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.functions.columns import col
from leakproof.operators.ordering import prefix_sums


def exact_quantiles(
    counts: DataFrame,
    group_cols: list[str],
    value_col: str,
    count_col: str,
    probs: list[float],
    names: list[str],
    tiebreak_col: str | None = None,
) -> DataFrame:
    """One row per group with one column per probability (named by ``names``).

    ``counts`` holds distinct (group, value[, tiebreak]) rows with non-null, non-NaN values
    and positive counts. ``tiebreak_col`` keeps the key unique when distinct values can share
    one double (e.g. 64-bit integers above 2**53).
    """
    order = [value_col] + ([tiebreak_col] if tiebreak_col else [])
    ranked = prefix_sums(counts, group_cols, order, {"_before": count_col})
    n = F.col("_group_total__before")
    before = F.col("_before")
    cnt = col(count_col)
    targets = []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (n - 1)
        lo = F.floor(h)
        hi = F.ceil(h)
        targets.append(F.struct(F.lit(i).alias("p"), F.lit(0).alias("side"), lo.alias("rank"), h.alias("h")))
        targets.append(F.struct(F.lit(i).alias("p"), F.lit(1).alias("side"), hi.alias("rank"), h.alias("h")))
    hits = ranked.select(
        *[col(g) for g in group_cols],
        col(value_col).cast("double").alias("_x"),
        F.inline(
            F.filter(F.array(*targets), lambda t: (t["rank"] >= before) & (t["rank"] < before + cnt))
        ),
    )
    per_p = hits.groupBy(*[col(g) for g in group_cols], "p").agg(
        F.max(F.when(F.col("side") == 0, F.col("_x"))).alias("_lo"),
        F.max(F.when(F.col("side") == 1, F.col("_x"))).alias("_hi"),
        F.max("h").alias("_h"),
    )
    q = F.col("_lo") + (F.col("_h") - F.floor(F.col("_h"))) * (F.col("_hi") - F.col("_lo"))
    # With a zero fraction keep x[lo] exactly (also when x[hi] is infinite).
    q = F.when(F.col("_h") == F.floor(F.col("_h")), F.col("_lo")).otherwise(q)
    return per_p.groupBy(*[col(g) for g in group_cols]).agg(
        *[F.max(F.when(F.col("p") == i, q)).alias(name) for i, name in enumerate(names)]
    )
