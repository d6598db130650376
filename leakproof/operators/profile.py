"""Column profiling: completeness, top values, flags, moments, quantiles, outliers.

Every per-column statistic comes from at most two passes over the table:

- one *value-count* table: the table unpivoted to (column, typed value) and counted, with a
  partial (map-side) aggregate before the shuffle. Distinct counts, top values, exact
  quantiles and outlier counts all read this table, never the raw rows again.
- one wide aggregate for moments (min, max, mean, std, skew, sign and infinity counts),
  which Spark computes as a single partial/final hash aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakproof.functions.columns import (
    col,
    finite_or_null,
    is_boolean_type,
    is_numeric_type,
)
from leakproof.operators.quantiles import exact_quantiles
from leakproof.session import materialize

QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
QUANTILE_NAMES = ["q01", "q05", "q25", "median", "q75", "q95", "q99"]



def is_stat_numeric(dt: T.DataType) -> bool:
    """Numeric and not boolean: the columns that get numeric statistics."""
    return is_numeric_type(dt) and not is_boolean_type(dt)


def typed_value(c: Column, dt: T.DataType, widen: bool = False) -> Column:
    """The value in a one-field-set struct (exact comparison per type); null when missing.

    With ``widen`` every number is stored as double, so 1 and 1.0 are the same value.
    """
    nul = F.lit(None)
    if isinstance(dt, T.IntegralType) and not widen:
        fields = [c.cast("bigint"), nul.cast("double"), nul.cast("boolean"), nul.cast("string")]
        present = c.isNotNull()
    elif is_numeric_type(dt):
        d = c.cast("double")
        d = F.when(~F.isnan(d), F.when(d == 0, F.lit(0.0)).otherwise(d))
        fields = [nul.cast("bigint"), d, nul.cast("boolean"), nul.cast("string")]
        present = d.isNotNull()
    elif is_boolean_type(dt):
        fields = [nul.cast("bigint"), nul.cast("double"), c, nul.cast("string")]
        present = c.isNotNull()
    else:
        s = c.cast("string")
        fields = [nul.cast("bigint"), nul.cast("double"), nul.cast("boolean"), s]
        present = s.isNotNull()
    st = F.struct(*[f.alias(n) for f, n in zip(fields, ["l", "d", "b", "s"])])
    return F.when(present, st)


def value_counts(df: DataFrame, columns: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """(column, v, count) for every column and distinct value; v is null for missing values.

    ``extra`` adds constant-per-row tag columns (for example the table side) to the key.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    extra = extra or {}
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), typed_value(col(c), fields[c]).alias("v")) for c in columns]
    )
    tags = [e.alias(k) for k, e in extra.items()]
    long = df.select(*tags, F.inline(pairs))
    return long.groupBy(*extra.keys(), "column", "v").count()


def value_text(v: Column) -> Column:
    """A typed value as text: integers without a decimal point, booleans as True/False."""
    return F.coalesce(
        v["l"].cast("string"),
        v["d"].cast("string"),
        F.when(v["b"], F.lit("True")).when(~v["b"], F.lit("False")),
        v["s"],
    )


def completeness(df: DataFrame, columns: list[str] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Per column: non_null_count, missing_count, missing_rate, unique_count, unique_rate,
    top_value, top_frequency (ties to the smallest value)."""
    columns = columns or df.columns
    counts = counts if counts is not None else value_counts(df, columns)
    per_col = counts.groupBy("column").agg(
        F.sum("count").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("count"))), F.lit(0)).alias("missing_count"),
        F.count("v").alias("unique_count"),
        F.min_by("v", F.when(F.col("v").isNotNull(), F.struct(-F.col("count"), F.col("v")))).alias("_top"),
        F.max(F.when(F.col("v").isNotNull(), F.col("count"))).alias("_top_count"),
    )
    nn = F.col("rows") - F.col("missing_count")
    return per_col.select(
        "column",
        nn.alias("non_null_count"),
        F.col("missing_count"),
        F.try_divide(F.col("missing_count"), F.col("rows")).alias("missing_rate"),
        F.col("unique_count"),
        F.try_divide(F.col("unique_count"), nn).alias("unique_rate"),
        value_text(F.col("_top")).alias("top_value"),
        F.coalesce(F.col("_top_count"), F.lit(0)).cast("bigint").alias("top_frequency"),
    )


def _column_order(spark_df: DataFrame, columns: list[str]) -> DataFrame:
    return spark_df.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(columns)], "column string, _pos int"
    )


def ordered(result: DataFrame, columns: list[str]) -> DataFrame:
    """Sort a per-column result into table column order (small: one row per column)."""
    pos = F.broadcast(_column_order(result, columns))
    return result.join(pos, "column").orderBy("_pos").drop("_pos")


def column_completeness(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    columns = columns or df.columns
    return ordered(
        completeness(df, columns).select(
            "column", "non_null_count", "missing_count", "missing_rate", "unique_count", "unique_rate"
        ),
        columns,
    )


def column_top_value(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    columns = columns or df.columns
    return ordered(completeness(df, columns).select("column", "top_value", "top_frequency"), columns)


def column_flags(
    df: DataFrame, columns: list[str] | None = None, categorical_max: int = 50, id_rate: float = 0.98
) -> DataFrame:
    """suspected_constant (at most one value), suspected_id (unique_rate >= 0.98),
    suspected_categorical (not numeric, boolean, or at most 50 distinct values)."""
    columns = columns or df.columns
    comp = completeness(df, columns)
    kinds = _kinds_table(df, columns)
    res = comp.join(F.broadcast(kinds), "column").select(
        "column",
        (F.col("unique_count") <= 1).alias("suspected_constant"),
        (F.coalesce(F.col("unique_rate"), F.lit(0.0)) >= id_rate).alias("suspected_id"),
        ((~F.col("_stat_numeric")) | (F.col("unique_count") <= categorical_max)).alias("suspected_categorical"),
    )
    return ordered(res, columns)


def _kinds_table(df: DataFrame, columns: list[str]) -> DataFrame:
    fields = {f.name: f.dataType for f in df.schema.fields}
    rows = [(c, fields[c].simpleString(), is_stat_numeric(fields[c])) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column string, dtype string, _stat_numeric boolean")


def moments(df: DataFrame, columns: list[str] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Per column over finite values: min, max, mean, std (sample), skew (bias-adjusted),
    negative_count, infinite_count. Booleans and text get nulls and zero counts.

    Computed from the value-count table in two exact passes (mean first, then central sums
    of count * (x - mean)^k), so no wide row-level aggregate is needed and the work is
    bounded by the number of distinct values.
    """
    columns = columns or df.columns
    counts = counts if counts is not None else value_counts(df, columns)
    fields = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in columns if is_stat_numeric(fields[c])]
    x = F.coalesce(F.col("v.l").cast("double"), F.col("v.d"))
    vals = counts.where(F.col("column").isin(*numeric) & F.col("v").isNotNull()).select(
        "column", x.alias("x"), F.col("count").cast("double").alias("c")
    )
    is_inf = F.abs(F.col("x")) == F.lit(float("inf"))
    fin = vals.where(~is_inf)
    first = vals.groupBy("column").agg(
        F.sum(F.when(~is_inf, F.col("c"))).alias("n"),
        F.min(F.when(~is_inf, F.col("x"))).alias("min"),
        F.max(F.when(~is_inf, F.col("x"))).alias("max"),
        F.try_divide(F.sum(F.when(~is_inf, F.col("x") * F.col("c"))), F.sum(F.when(~is_inf, F.col("c")))).alias("mean"),
        F.coalesce(F.sum(F.when(~is_inf & (F.col("x") < 0), F.col("c"))), F.lit(0)).alias("negative_count"),
        F.coalesce(F.sum(F.when(is_inf, F.col("c"))), F.lit(0)).alias("infinite_count"),
    )
    # The mean of equal values can be off in the last digit; then their spread would not be zero.
    first = first.withColumn("mean", F.when(F.col("min") == F.col("max"), F.col("min")).otherwise(F.col("mean")))
    d = F.col("x") - F.col("mean")
    central = fin.join(F.broadcast(first.select("column", "mean")), "column").groupBy("column").agg(
        F.sum(F.col("c") * d * d).alias("m2"), F.sum(F.col("c") * d * d * d).alias("m3")
    )
    n = F.col("n")
    g1 = F.sqrt(n) * F.col("m3") / F.pow(F.col("m2"), 1.5)
    skew = (
        F.when(F.coalesce(n, F.lit(0)) < 3, F.lit(None).cast("double"))
        .when(F.col("m2") == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )
    stats = first.join(central, "column", "left").select(
        "column",
        "min",
        "max",
        "mean",
        F.when(n >= 2, F.sqrt(F.col("m2") / (n - 1))).alias("std"),
        skew.alias("skew"),
        F.col("negative_count").cast("bigint").alias("negative_count"),
        F.col("infinite_count").cast("bigint").alias("infinite_count"),
    )
    allcols = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return F.broadcast(allcols).join(stats, "column", "left").select(
        "column", "min", "max", "mean", "std", "skew",
        F.coalesce(F.col("negative_count"), F.lit(0)).cast("bigint").alias("negative_count"),
        F.coalesce(F.col("infinite_count"), F.lit(0)).cast("bigint").alias("infinite_count"),
    )


def column_moments(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    columns = columns or df.columns
    return ordered(moments(df, columns), columns)


def _finite_counts(counts: DataFrame, df: DataFrame, columns: list[str]) -> DataFrame:
    """Value counts of finite numeric values: (column, x double, xl bigint tiebreak, count)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in columns if is_stat_numeric(fields[c])]
    x = F.coalesce(F.col("v.l").cast("double"), F.col("v.d"))
    return counts.where(F.col("column").isin(*numeric) & F.col("v").isNotNull()).select(
        "column",
        x.alias("x"),
        F.coalesce(F.col("v.l"), F.lit(0)).alias("xl"),
        "count",
    ).where(F.abs(F.col("x")) != F.lit(float("inf")))


def quantiles(df: DataFrame, columns: list[str] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of the finite values of each numeric column."""
    columns = columns or df.columns
    counts = counts if counts is not None else value_counts(df, columns)
    finite = _finite_counts(counts, df, columns)
    q = exact_quantiles(finite, ["column"], "x", "count", QUANTILE_PROBS, QUANTILE_NAMES, tiebreak_col="xl")
    allcols = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return F.broadcast(allcols).join(q, "column", "left")


def column_quantiles(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    columns = columns or df.columns
    return ordered(quantiles(df, columns), columns)


def outliers(
    df: DataFrame,
    columns: list[str] | None = None,
    counts: DataFrame | None = None,
    quants: DataFrame | None = None,
    k: float = 3.0,
) -> DataFrame:
    """Finite values strictly outside [q25 - k*iqr, q75 + k*iqr], counted from value counts."""
    columns = columns or df.columns
    counts = counts if counts is not None else value_counts(df, columns)
    quants = quants if quants is not None else quantiles(df, columns, counts)
    finite = _finite_counts(counts, df, columns)
    iqr = F.col("q75") - F.col("q25")
    fences = quants.select(
        "column", (F.col("q25") - k * iqr).alias("_lo"), (F.col("q75") + k * iqr).alias("_hi")
    )
    hits = finite.join(F.broadcast(fences), "column").groupBy("column").agg(
        F.sum(F.when((F.col("x") < F.col("_lo")) | (F.col("x") > F.col("_hi")), F.col("count")).otherwise(0)).alias(
            "iqr_outlier_count"
        )
    )
    allcols = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return F.broadcast(allcols).join(hits, "column", "left").select(
        "column", F.coalesce(F.col("iqr_outlier_count"), F.lit(0)).cast("bigint").alias("iqr_outlier_count")
    )


def column_outliers(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    columns = columns or df.columns
    return ordered(outliers(df, columns), columns)


PROFILE_COLUMNS = [
    "column", "dtype", "non_null_count", "missing_count", "missing_rate", "unique_count", "unique_rate",
    "min", "q01", "q05", "q25", "mean", "median", "q75", "q95", "q99", "max", "std", "skew",
    "top_value", "top_frequency", "infinite_count", "negative_count", "iqr_outlier_count",
    "suspected_constant", "suspected_id", "suspected_categorical",
]


def profile_columns(
    df: DataFrame,
    columns: list[str] | None = None,
    categorical_max: int = 50,
    id_rate: float = 0.98,
    counts: DataFrame | None = None,
) -> DataFrame:
    """The 27-field profile of every column. The rows are read once, into the table of value counts
    that every statistic reads; ``counts`` is that table where it exists already."""
    columns = columns or df.columns
    counts = counts if counts is not None else materialize(value_counts(df, columns), "value-counts")
    comp = completeness(df, columns, counts)
    quants = quantiles(df, columns, counts)
    outs = outliers(df, columns, counts, quants)
    moms = moments(df, columns, counts)
    kinds = _kinds_table(df, columns)
    joined = (
        comp.join(F.broadcast(kinds), "column")
        .join(quants, "column")
        .join(outs, "column")
        .join(moms, "column")
    )
    res = joined.select(
        "column",
        "dtype",
        "non_null_count",
        "missing_count",
        "missing_rate",
        "unique_count",
        "unique_rate",
        "min", "q01", "q05", "q25", "mean", "median", "q75", "q95", "q99", "max", "std", "skew",
        "top_value",
        "top_frequency",
        "infinite_count",
        "negative_count",
        "iqr_outlier_count",
        (F.col("unique_count") <= 1).alias("suspected_constant"),
        (F.coalesce(F.col("unique_rate"), F.lit(0.0)) >= id_rate).alias("suspected_id"),
        ((~F.col("_stat_numeric")) | (F.col("unique_count") <= categorical_max)).alias("suspected_categorical"),
    )
    return ordered(res, columns)


def profile_by_class(df: DataFrame, target: str) -> DataFrame:
    """The profile of every other column within the rows of each ``target`` value, from one reading
    of the rows. Rows without a label belong to no class."""
    columns = [c for c in df.columns if c != target]
    counts = materialize(value_counts(df, columns, {"_class": col(target)}), "class-value-counts")
    classes = [r[0] for r in counts.select("_class").distinct().where("_class is not null").collect()]
    if not classes:
        raise ValueError(f"no row has a value in {target}")

    def one(label) -> DataFrame:
        rows = profile_columns(df, columns, counts=counts.where(F.col("_class") == label).drop("_class"))
        return rows.select(F.lit(label).cast(df.schema[target].dataType).alias(target), "*")

    return reduce(DataFrame.unionByName, [one(label) for label in sorted(classes)])


def classify_columns(df: DataFrame, features: list[str], threshold: int = 20, counts: DataFrame | None = None) -> DataFrame:
    """Per feature: kind ('numeric' or 'categorical') and distinct non-missing values.
    Categorical if the type is not numeric, is boolean, or has at most ``threshold`` values."""
    counts = counts if counts is not None else value_counts(df, features)
    kinds = _kinds_table(df, features)
    distinct = counts.where(F.col("v").isNotNull()).groupBy("column").agg(F.count("*").alias("distinct"))
    res = (
        F.broadcast(kinds)
        .join(distinct, "column", "left")
        .select(
            "column",
            F.when(F.col("_stat_numeric") & (F.coalesce(F.col("distinct"), F.lit(0)) > threshold), F.lit("numeric"))
            .otherwise(F.lit("categorical"))
            .alias("kind"),
            F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        )
    )
    return ordered(res, features)


def approx_column_quantiles(
    df: DataFrame, columns: list[str] | None = None, accuracy: int = 10_000
) -> DataFrame:
    """Sketch quantiles of the finite values of each numeric column in one aggregate pass.

    ``percentile_approx`` returns an observed value whose rank is within n / ``accuracy`` of the
    exact rank (Greenwald-Khanna summaries merged across partitions), so memory per column is
    bounded by ``accuracy`` whatever the row count.
    """
    columns = columns or df.columns
    fields = {f.name: f.dataType for f in df.schema.fields}
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    aggs, rows = [], []
    for i, c in enumerate(columns):
        if is_stat_numeric(fields[c]):
            aggs.append(F.percentile_approx(finite_or_null(col(c), fields[c]), probs, accuracy).alias(f"q{i}"))
            qs = [F.col(f"q{i}")[j].cast("double").alias(n) for j, n in enumerate(QUANTILE_NAMES)]
        else:
            qs = [F.lit(None).cast("double").alias(n) for n in QUANTILE_NAMES]
        rows.append(F.struct(F.lit(c).alias("column"), *qs))
    base = df.agg(*aggs) if aggs else df.sparkSession.range(1)
    return base.select(F.inline(F.array(*rows)))


def approx_distinct_counts(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of non-missing values per column, with the exact
    non-missing row count as the rate's denominator.

    The table is unpivoted to (column, value) and sketched per column group: one sketch
    buffer per column, merged across partitions, so memory does not grow with the rows.
    """
    columns = columns or df.columns
    fields = {f.name: f.dataType for f in df.schema.fields}
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), typed_value(col(c), fields[c]).alias("v")) for c in columns]))
    )
    sketch = long.groupBy("column").agg(
        F.approx_count_distinct(F.when(F.col("v").isNotNull(), F.xxhash64("v")), rsd).alias("approx_unique_count"),
        F.count("v").alias("_n"),
    )
    res = sketch.select(
        "column",
        F.col("approx_unique_count").cast("bigint").alias("approx_unique_count"),
        F.try_divide(F.col("approx_unique_count").cast("double"), F.col("_n")).alias("approx_unique_rate"),
    )
    return ordered(res, columns)
