"""Audit jobs over a data folder: one function per audit table, each taking (spark, root),
and the full ``audit_dataset`` job that validates the inputs, writes every audit table and
returns the one-row summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.operators import contracts, drift, duplicates, folds, labels, missing, profile
from leakproof.plans import data
from leakproof.session import materialize, scratch_path
from leakproof.sources.sinks import write_table


def _train(spark: SparkSession, root: str, with_index: bool = False):
    r = data.roles(spark, root)
    return data.load_train(spark, root, with_index), r


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The train table as read: tokens nulled, text types inferred, file order kept."""
    return data.load_train(spark, root, with_index=True).orderBy("row_index").drop("row_index")


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    tr = data.load_train(spark, root)
    return profile.column_completeness(tr)


def column_top_value(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_top_value(data.load_train(spark, root))


def column_flags(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_flags(data.load_train(spark, root))


def column_moments(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_moments(data.load_train(spark, root))


def column_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_quantiles(data.load_train(spark, root))


def column_outliers(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_outliers(data.load_train(spark, root))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """The profile of every train column, written as a table and returned as read back."""
    rows = profile.profile_columns(data.load_train(spark, root))
    return write_table(rows, f"{scratch_path(spark, 'audit')}/column_profile")


def approx_column_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_column_quantiles(data.load_train(spark, root))


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_distinct_counts(data.load_train(spark, root))


def classify_columns(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root)
    return profile.classify_columns(tr, list(r.features))


def missing_rates(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root)
    te = data.load_test(spark, root)
    return missing.missing_rates(tr, te, list(r.features)).drop("target_0_missing_rate", "target_1_missing_rate")


def missing_by_class(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root)
    return missing.missing_by_class(tr, list(r.features), r.target)


def missing_rate_alerts(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root)
    te = data.load_test(spark, root)
    return missing.missing_rate_alerts(missing.missing_rates(tr, te, list(r.features)))


def row_missing_summary(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root)
    return missing.row_missing_summary(tr, list(r.features))


def missing_target_corr(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root)
    return missing.missing_target_corr(tr, list(r.features), r.target)


def missing_patterns(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root)
    return missing.missing_patterns(tr, list(r.features))


def co_missing_pairs(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root)
    return missing.co_missing_pairs(tr, list(r.features))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    tr = data.load_train(spark, root)
    return duplicates.exact_duplicates(tr, tr.columns)


def feature_duplicates(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root)
    return duplicates.feature_duplicates(tr, list(r.features), r.target)


def conflicting_labels(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root)
    return duplicates.conflicting_labels(tr, list(r.features), r.target)


def train_test_overlap(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root)
    te = data.load_test(spark, root)
    return duplicates.train_test_overlap(tr, te, list(r.features), r.id)


def train_test_overlap_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows behind ``train_test_overlap``, with their ids."""
    tr, r = _train(spark, root)
    te = data.load_test(spark, root)
    return duplicates.train_test_overlap_rows(tr, te, list(r.features), r.id, r.target)


def profile_by_class(spark: SparkSession, root: str) -> DataFrame:
    """The column profile of each label class, to find features that give the label away."""
    tr, r = _train(spark, root)
    return profile.profile_by_class(tr, r.target)


def fold_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each stored fold against the others, to find folds that are not exchangeable."""
    tr, r = _train(spark, root, with_index=True)
    stored = data.raw(spark, root, data.FOLDS)
    folds.assert_folds_match(tr, stored, r.id, r.target)
    return drift.fold_drift(tr, stored, list(r.features))


def row_signature(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root, with_index=True)
    return duplicates.row_signature(tr, list(r.features))


def train_test_summary(spark: SparkSession, root: str) -> DataFrame:
    """Train against test for every feature, written as a table and returned as read back."""
    return write_table(_drift(spark, root), f"{scratch_path(spark, 'audit')}/train_test_summary")


def _drift(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root)
    te = data.load_test(spark, root)
    return drift.train_test_summary(tr, te, list(r.features))


def range_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.range_drift(_drift(spark, root))


def category_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.category_drift(_drift(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root)
    return labels.class_balance(tr, r.target)


def id_target_spearman(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root)
    return labels.id_target_spearman(tr, r.id, r.target)


def rolling_positive_rate(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root, with_index=True)
    return labels.rolling_positive_rate(tr, r.id, r.target)


def with_row_index(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root, with_index=True)
    return tr.select("row_index", r.id, r.target)


def check_binary_target(spark: SparkSession, root: str) -> DataFrame:
    tr, r = _train(spark, root)
    return contracts.check_binary_target(tr, r.target)


def check_id_alignment(spark: SparkSession, root: str) -> DataFrame:
    r = data.roles(spark, root)
    te = data.load_test(spark, root, with_index=True)
    tpl = data.load_template(spark, root, with_index=True)
    return contracts.check_id_alignment(te, tpl, r.id)


def load_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Load the three tables, resolve roles and enforce every input contract; one row per role
    or check (``ok`` or the violation count). Raises when a check fails."""
    from leakproof.sources.bundle import load_bundle as load

    return load(
        spark,
        data.table_path(root, data.TRAIN),
        data.table_path(root, data.TEST),
        data.table_path(root, data.TEMPLATE),
    ).report


def audit_dataset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The full audit: validate the inputs, write every audit table under ``out_dir`` (a fresh
    folder under the shared checkpoint folder by default) and return the summary row."""
    from leakproof.sources.bundle import load_bundle as load

    bundle = load(
        spark,
        data.table_path(root, data.TRAIN),
        data.table_path(root, data.TEST),
        data.table_path(root, data.TEMPLATE),
    )
    return run_audit(bundle, out_dir or scratch_path(spark, "audit"))


def run_audit(bundle, out_dir: str) -> DataFrame:
    """Compute and write the audit tables of a validated bundle; return the summary row."""
    tr, te, tpl, r = bundle.train, bundle.test, bundle.template, bundle.roles
    feats = list(r.features)
    tr_plain = tr.drop("row_index")
    te_plain = te.drop("row_index")
    out = out_dir.rstrip("/")
    write_table(profile.profile_columns(tr_plain), f"{out}/column_profile")
    rates = write_table(missing.missing_rates(tr_plain, te_plain, feats, r.target), f"{out}/missing_summary")
    pcounts = materialize(missing.pattern_counts(tr_plain, feats), "pattern-counts")
    write_table(missing.missing_patterns(tr_plain, feats, counts=pcounts), f"{out}/missing_patterns")
    write_table(missing.co_missing_pairs(tr_plain, feats, counts=pcounts), f"{out}/missing_pairs")
    row_missing = missing.row_missing_summary(tr_plain, feats).crossJoin(missing.missing_target_corr(tr_plain, feats, r.target))
    write_table(row_missing, f"{out}/row_missing_summary")
    groups = materialize(duplicates.feature_groups(tr_plain, feats, r.target), "feature-groups")
    dup = (
        duplicates.exact_duplicates(tr_plain, tr_plain.columns)
        .crossJoin(duplicates.feature_duplicates(tr_plain, feats, r.target, groups))
        .crossJoin(duplicates.conflicting_labels(tr_plain, feats, r.target, groups))
        .crossJoin(duplicates.train_test_overlap(tr_plain, te_plain, feats, r.id))
    )
    dup = write_table(dup, f"{out}/duplicate_summary")
    write_table(drift.train_test_summary(tr_plain, te_plain, feats), f"{out}/train_test_summary")
    label = (
        labels.class_balance(tr_plain, r.target)
        .crossJoin(labels.id_target_spearman(tr_plain, r.id, r.target))
        .crossJoin(labels.rolling_positive_rate(tr, r.id, r.target))
    )
    write_table(label, f"{out}/label_audit")
    kinds = profile.classify_columns(tr_plain, feats)
    counts = tr_plain.agg(
        F.count("*").alias("train_rows"), F.avg(F.col(r.target).cast("double")).alias("positive_rate")
    ).crossJoin(te_plain.agg(F.count("*").alias("test_rows"))).crossJoin(tpl.agg(F.count("*").alias("template_rows")))
    summary = (
        counts.crossJoin(
            kinds.agg(
                F.count_if(F.col("kind") == "numeric").cast("int").alias("numeric_features"),
                F.count_if(F.col("kind") == "categorical").cast("int").alias("categorical_features"),
            )
        )
        .crossJoin(rates.agg(F.count_if(F.col("train_missing_count") > 0).cast("int").alias("columns_with_missing")))
        .crossJoin(dup.select((F.col("feature_duplicate_count") > 0).alias("duplicate_risk")))
        .crossJoin(
            rates.agg(F.count_if(F.abs(F.col("missing_rate_difference")) > 0.05).cast("int").alias("drift_alerts"))
        )
        .select(
            F.col("train_rows").cast("bigint"),
            F.lit(len(tr_plain.columns)).cast("int").alias("train_columns"),
            F.col("test_rows").cast("bigint"),
            F.lit(len(te_plain.columns)).cast("int").alias("test_columns"),
            F.col("template_rows").cast("bigint"),
            F.lit(r.id).alias("id_column"),
            F.lit(r.target).alias("target_column"),
            F.lit(len(feats)).cast("int").alias("feature_count"),
            "numeric_features",
            "categorical_features",
            "positive_rate",
            "columns_with_missing",
            "duplicate_risk",
            "drift_alerts",
        )
    )
    return write_table(summary, f"{out}/audit_summary")
