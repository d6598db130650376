"""Missing-value tests, numeric text parsing and guarded statistics as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The text values a CSV export uses for "no value". These are the default missing-value
# markers of the pandas CSV reader, which the source data was written for.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Text that reads as a plain decimal number (optionally signed, optional exponent).
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Marker category for a missing categorical value.
MISSING_CATEGORY = "__MISSING__"


def quote(name: str) -> str:
    """Back-quote a column name so dots and spaces survive ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def is_boolean_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.BooleanType)


def is_numeric_type(dt: T.DataType) -> bool:
    """Numeric for profiling: integral, floating or decimal. Boolean is not numeric."""
    return isinstance(dt, T.NumericType)


def is_missing(c: Column, dt: T.DataType) -> Column:
    """Missing means null, or NaN for floating columns."""
    if is_float_type(dt):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(c: Column, dt: T.DataType) -> Column:
    return ~is_missing(c, dt)


def finite_or_null(c: Column, dt: T.DataType) -> Column:
    """The value as double when finite, else null (null, NaN and +-inf become null)."""
    d = c.cast("double")
    if is_float_type(dt):
        return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
    return d


def missing_to_null(c: Column, dt: T.DataType) -> Column:
    """NaN becomes null; everything else is kept."""
    if is_float_type(dt):
        return F.when(~F.isnan(c), c)
    return c


def numeric_text(c: Column) -> Column:
    """A text score read as a number when its trimmed text is a decimal number, else null."""
    t = F.trim(c.cast("string"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def category_text(c: Column, dt: T.DataType) -> Column:
    """A categorical value as text: integers without a decimal point, booleans as True/False,
    missing as the marker category."""
    if is_boolean_type(dt):
        txt = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif is_float_type(dt):
        d = F.when(~F.isnan(c), c)
        txt = d.cast("string")
    else:
        txt = c.cast("string")
    return F.coalesce(txt, F.lit(MISSING_CATEGORY))


def value_text(c: Column, dt: T.DataType) -> Column:
    """A non-missing value as text (null when missing), booleans as True/False."""
    if is_boolean_type(dt):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if is_float_type(dt):
        return F.when(~F.isnan(c), c).cast("string")
    return c.cast("string")


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation that is null (never an error) when either side is constant."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def adjusted_skew(g1: Column, n: Column, sd_pop: Column) -> Column:
    """Bias-adjusted sample skewness G1 from Spark's population skewness g1: null below three
    values, zero for a constant column."""
    nd = n.cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(sd_pop == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))
    )
