"""Feature versions and fold-fitted preprocessing.

Feature versions:
- ``raw_v1``: the feature columns only (never id or target).
- ``missing_v1``: raw_v1 plus ``missing_count``, ``has_any_missing`` and one
  ``__missing__<name>`` indicator per feature.

Fold-fitted preprocessing learns only from the fitting rows (train rows outside the held-out
fold): column kinds, medians, means and standard deviations, and category vocabularies.
Each statistic is a Spark aggregate over the fitting rows; only the fitted numbers and the
vocabularies (one entry per category, as MLlib's ``StringIndexer`` keeps them) come back to
the driver. Applying the fit is a single projection of literal expressions, so the same
transform runs unchanged on validation and test rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakproof.functions.columns import (
    MISSING_CATEGORY,
    category_text,
    col,
    is_boolean_type,
    is_float_type,
    is_missing,
    is_numeric_type,
    value_text,
)
from leakproof.operators.profile import value_counts
from leakproof.operators.quantiles import exact_quantiles
from leakproof.session import materialize

FEATURE_VERSIONS = ("raw_v1", "missing_v1")
MISSING_PREFIX = "__missing__"


def align_features(train: DataFrame, test: DataFrame, features: list[str]) -> None:
    """Raise on a repeated name, a feature absent from either side, or test features in
    another order than train's."""
    for name, df in (("train", train), ("test", test)):
        if len(set(df.columns)) != len(df.columns):
            raise ValueError(f"{name} has repeated column names")
        absent = [c for c in features if c not in df.columns]
        if absent:
            raise ValueError(f"features absent from {name}: {absent}")
    order = [c for c in test.columns if c in features]
    if order != list(features):
        raise ValueError("test features are not in train order")


def raw_features(df: DataFrame, features: list[str], keep: list[str] | None = None, widen: dict[str, str] | None = None) -> DataFrame:
    """``keep`` columns (row_index, id, ...) then the features; ``widen`` casts named features."""
    widen = widen or {}
    keep = keep or []
    return df.select(*[col(c) for c in keep], *[col(c).cast(widen[c]).alias(c) if c in widen else col(c) for c in features])


def missing_features(df: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """raw_v1 plus missing_count (smallint), has_any_missing and one tinyint indicator per feature."""
    keep = keep or []
    new_names = ["missing_count", "has_any_missing"] + [MISSING_PREFIX + c for c in features]
    clash = [n for n in new_names if n in df.columns or n in keep]
    if clash:
        raise ValueError(f"missing_v1 names collide with existing columns: {clash}")
    flags = [is_missing(col(c), df.schema[c].dataType).cast("tinyint") for c in features]
    total = None
    for f in flags:
        total = f.cast("smallint") if total is None else total + f.cast("smallint")
    total = total if total is not None else F.lit(0).cast("smallint")
    return df.select(
        *[col(c) for c in keep],
        *[col(c) for c in features],
        total.cast("smallint").alias("missing_count"),
        (total > 0).cast("tinyint").alias("has_any_missing"),
        *[f.alias(MISSING_PREFIX + c) for f, c in zip(flags, features)],
    )


def build_features(df: DataFrame, features: list[str], version: str, keep: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """The feature frame of a version and its feature names."""
    if version == "raw_v1":
        return raw_features(df, features, keep), list(features)
    if version == "missing_v1":
        out = missing_features(df, features, keep)
        return out, list(features) + ["missing_count", "has_any_missing"] + [MISSING_PREFIX + c for c in features]
    raise ValueError(f"unknown feature version {version!r}; expected one of {FEATURE_VERSIONS}")


def _place(text: Column, vocab: list[str]) -> Column:
    """Zero-based position in ``vocab``, -1 if absent or null. The text is looked up once."""
    found = F.array_position(F.lit(vocab), text) if vocab else F.lit(None)
    return (F.coalesce(found, F.lit(0)) - 1).cast("int")


@dataclass
class FittedPreprocessing:
    """Statistics learned from fitting rows only."""

    numeric: list[str]
    categorical: list[str]
    dtypes: dict[str, T.DataType]
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    minimums: dict[str, float | None] = field(default_factory=dict)
    vocab: dict[str, list[str]] = field(default_factory=dict)
    raw_vocab: dict[str, list[str]] = field(default_factory=dict)

    def on(self, df: DataFrame) -> "FittedPreprocessing":
        """The same fit, with expressions typed for ``df``'s columns (test may widen a type)."""
        dtypes = {c: df.schema[c].dataType if c in df.columns else dt for c, dt in self.dtypes.items()}
        return replace(self, dtypes=dtypes)

    # --- numeric transforms ---------------------------------------------------------
    def finite(self, c: str) -> Column:
        d = col(c).cast("double")
        if is_float_type(self.dtypes[c]):
            return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
        return d

    def imputed(self, c: str) -> Column:
        med = self.medians.get(c)
        return F.coalesce(self.finite(c), F.lit(med if med is not None else 0.0).cast("double"))

    def standardized(self, c: str) -> Column:
        mean, std = self.means[c], self.stds[c]
        centred = self.imputed(c) - F.lit(mean)
        return centred / F.lit(std) if std and std > 0 else centred

    def sentinel_filled(self, c: str) -> Column:
        """Finite value, else a value below the fitting minimum (so trees can isolate missing)."""
        mn = self.minimums.get(c)
        sentinel = (mn - 1.0 - abs(mn)) if mn is not None else -1.0
        return F.coalesce(self.finite(c), F.lit(sentinel))

    # --- categorical transforms -----------------------------------------------------
    def text(self, c: str) -> Column:
        return category_text(col(c), self.dtypes[c])

    def slot(self, c: str) -> Column:
        """Zero-based position of the category text in the sorted vocabulary; null if unseen."""
        return F.nullif(self.code(c), F.lit(-1))

    def code(self, c: str) -> Column:
        """The same position, -1 if unseen."""
        return _place(self.text(c), self.vocab[c])

    def restricted(self, c: str) -> Column:
        """The value as text when it is one of the fitting rows' non-missing values, else null."""
        txt = value_text(col(c), self.dtypes[c])
        vocab = self.raw_vocab[c]
        return F.when(txt.isin(*vocab), txt) if vocab else F.lit(None).cast("string")

    def restricted_index(self, c: str) -> Column:
        """Index of the restricted value in the sorted raw vocabulary; missing and unseen share
        the extra index len(vocab), a category of its own."""
        vocab = self.raw_vocab[c]
        place = _place(value_text(col(c), self.dtypes[c]), vocab)
        return F.pmod(place, F.lit(len(vocab) + 1)).cast("double")  # -1 becomes len(vocab)

    def string_index(self, c: str) -> Column:
        """Index of the category text (missing marker included) in the vocabulary; an unseen
        value gets the extra index len(vocab)."""
        return F.coalesce(self.slot(c), F.lit(len(self.vocab[c]))).cast("double")


def fit_preprocessing(fit_rows: DataFrame, features: list[str], threshold: int = 20) -> FittedPreprocessing:
    """Learn kinds, medians, scaling and vocabularies from ``fit_rows`` only.

    One value-count table of the fitting rows (persisted) yields the distinct counts, the
    category vocabularies, the minimums and, through exact quantiles, the medians; one more
    pass over the rows gives the mean and population std of the imputed numerics.
    """
    counts = value_counts(fit_rows, features, {"_fit": F.lit(0)})
    return _fit_from_counts(counts, {0: fit_rows}, features, threshold)[0]


def fit_preprocessing_by_fold(
    rows: DataFrame, fold: str, features: list[str], k: int = 5, threshold: int = 20
) -> list[FittedPreprocessing]:
    """For each fold from 0 to k - 1, what ``fit_preprocessing`` learns from the rows of the other folds.

    Values are counted once, within each fold. A fit then adds up the other folds' counts.
    """
    own = materialize(value_counts(rows, features, {"_own": col(fold)}), "fold-value-counts")
    others = F.array_except(F.sequence(F.lit(0), F.lit(k - 1)), F.array(F.col("_own").cast("int")))
    counts = own.select(F.explode(others).alias("_fit"), "column", "v", "count")
    counts = counts.groupBy("_fit", "column", "v").agg(F.sum("count").alias("count"))
    fitted = _fit_from_counts(counts, {f: rows.where(col(fold) != f) for f in range(k)}, features, threshold)
    return [fitted[f] for f in range(k)]


def _fit_from_counts(
    counts: DataFrame, fit_rows: dict[int, DataFrame], features: list[str], threshold: int
) -> dict[int, FittedPreprocessing]:
    """Several fits at once: ``counts`` has the value counts of each one's rows, told apart by ``_fit``."""
    from leakproof.operators.profile import value_text as typed_text

    counts = counts.persist()
    distinct = {
        (r["_fit"], r["column"]): r["n"]
        for r in counts.where(F.col("v").isNotNull()).groupBy("_fit", "column").agg(F.count("*").alias("n")).collect()
    }
    fits = {}
    for k, rows in fit_rows.items():
        dtypes = {c: rows.schema[c].dataType for c in features}
        numeric = [
            c for c in features
            if is_numeric_type(dtypes[c]) and not is_boolean_type(dtypes[c]) and distinct.get((k, c), 0) > threshold
        ]
        categorical = [c for c in features if c not in numeric]
        fits[k] = FittedPreprocessing(numeric=numeric, categorical=categorical, dtypes=dtypes)
    categorical = sorted({c for fitted in fits.values() for c in fitted.categorical})
    if categorical:
        # One entry per category of each categorical feature, as MLlib's StringIndexer keeps.
        texts = counts.where(F.col("column").isin(*categorical)).select("_fit", "column", typed_text(F.col("v")).alias("r"))
        found: dict[tuple, set] = {}
        for r in texts.groupBy("column", "r").agg(F.collect_set("_fit").alias("fits")).collect():
            for k in r["fits"]:
                found.setdefault((k, r["column"]), set()).add(r["r"])
        for k, fitted in fits.items():
            for c in fitted.categorical:
                values = found.get((k, c), set())
                fitted.vocab[c] = sorted({MISSING_CATEGORY if v is None else v for v in values})
                fitted.raw_vocab[c] = sorted(v for v in values if v is not None)
    numeric = sorted({c for fitted in fits.values() for c in fitted.numeric})
    if numeric:
        x = F.coalesce(F.col("v.l").cast("double"), F.col("v.d"))
        finite = counts.where(F.col("column").isin(*numeric) & F.col("v").isNotNull()).select(
            "_fit", "column", x.alias("x"), F.coalesce(F.col("v.l"), F.lit(0)).alias("xl"), "count"
        ).where(F.abs(F.col("x")) != F.lit(float("inf")))
        med = exact_quantiles(finite, ["_fit", "column"], "x", "count", [0.5], ["median"], tiebreak_col="xl")
        mins = finite.groupBy("_fit", "column").agg(F.min("x").alias("mn"))
        for r in med.join(mins, ["_fit", "column"]).collect():
            fitted = fits[r["_fit"]]
            if r["column"] in fitted.numeric:
                fitted.medians[r["column"]], fitted.minimums[r["column"]] = r["median"], r["mn"]
    counts.unpersist()

    def scale(k: int) -> None:
        fitted, aggs = fits[k], []
        for i, c in enumerate(fitted.numeric):
            aggs += [F.avg(fitted.imputed(c)).alias(f"m{i}"), F.stddev_pop(fitted.imputed(c)).alias(f"s{i}")]
        row = fit_rows[k].agg(*aggs).first() if aggs else None
        for i, c in enumerate(fitted.numeric):
            fitted.means[c] = row[f"m{i}"] if row[f"m{i}"] is not None else 0.0
            fitted.stds[c] = row[f"s{i}"] if row[f"s{i}"] is not None else 0.0

    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        list(pool.map(scale, fits))
    return fits


def long_rows(df: DataFrame, columns: list[str], make: dict[str, callable], keep: list[str]) -> DataFrame:
    """One row per (row, column) from per-column expressions; ``make`` maps output name to a
    function of the column name."""
    structs = [
        F.struct(F.lit(c).alias("column"), *[fn(c).alias(name) for name, fn in make.items()]) for c in columns
    ]
    if not structs:
        schema = ", ".join([f"{k} string" for k in keep] + ["column string"] + [f"{n} string" for n in make])
        return df.sparkSession.createDataFrame([], schema)
    return df.select(*[col(k) for k in keep], F.inline(F.array(*structs)))


MISSING_MARKER = MISSING_CATEGORY
