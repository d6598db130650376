"""Stratified folds, fold balance, fold splits and fold-table validation.

Shuffled folds order rows by (target, md5("<seed>:<id>"), id, row_index) and take the
position modulo k. The digest makes the order a pure function of the data, so the folds are
the same on any cluster layout, and DuckDB or any SQL engine can reproduce them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.functions.columns import col
from leakproof.operators.duplicates import comparable
from leakproof.operators.ordering import positions

FOLD_SCHEMA = ["row_index", "id", "target", "fold"]


def stratified_folds(
    train: DataFrame,
    id_column: str,
    target: str,
    k: int = 5,
    seed: int = 42,
    shuffle: bool = True,
    index_col: str = "row_index",
) -> DataFrame:
    """(row_index, id, target, fold): class-balanced folds; sizes differ by at most one
    overall and within each class."""
    base = train.select(
        col(index_col).alias("row_index"), col(id_column).alias("id"), col(target).alias("target")
    )
    if shuffle:
        keyed = base.withColumn(
            "_digest", F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
        )
        pos = positions(keyed, ["target", "_digest", "id", "row_index"], out="_pos")
        fold = F.col("_pos") % k
    else:
        pos = prefix_within_class(base, k)
        fold = F.col("_fold")
    return pos.select("row_index", "id", "target", fold.cast("tinyint").alias("fold"))


def prefix_within_class(base: DataFrame, k: int) -> DataFrame:
    """Unshuffled folds: within each class, rows in row_index order cut into k contiguous
    blocks whose sizes differ by at most one, larger blocks first."""
    from leakproof.operators.ordering import prefix_sums

    ranked = prefix_sums(base, ["target"], ["row_index"], {"_p": None})
    n = F.col("_group_total__p")
    q = F.floor(n / k)
    r = n - q * k
    p = F.col("_p")
    big = r * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(r + F.floor((p - big) / F.greatest(q, F.lit(1))))
    return ranked.withColumn("_fold", fold)


def fold_balance(folds: DataFrame) -> DataFrame:
    """Per fold value: rows, positives, negatives, positive_rate."""
    return (
        folds.groupBy("fold")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("target") == 1).cast("bigint").alias("positives"),
            F.count_if(F.col("target") == 0).cast("bigint").alias("negatives"),
        )
        .select("fold", "rows", "positives", "negatives", (F.col("positives") / F.col("rows")).alias("positive_rate"))
        .orderBy("fold")
    )


def check_folds(folds: DataFrame, n_train: DataFrame, k: int = 5) -> DataFrame:
    """Per fold (present or expected 0..k-1): rows, positives, negatives, plus table-wide
    table_rows, distinct_row_index, n and passed. ``n_train`` is a one-row frame with ``n``."""
    spark = folds.sparkSession
    per = folds.groupBy(F.col("fold").cast("int").alias("fold")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("target") == 1).alias("positives"),
        F.count_if(F.col("target") == 0).alias("negatives"),
    )
    expected = spark.range(k).select(F.col("id").cast("int").alias("fold"))
    allf = expected.join(per, "fold", "full_outer").select(
        "fold",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["rows", "positives", "negatives"]],
    )
    table = folds.agg(F.count("*").alias("table_rows"), F.count_distinct("row_index").alias("distinct_row_index"))
    summary = allf.agg(
        F.count_if(F.col("fold").between(0, k - 1) & (F.col("rows") > 0)).alias("_present"),
        F.count_if(~F.col("fold").between(0, k - 1) & (F.col("rows") > 0)).alias("_extra"),
        F.count_if(F.col("fold").between(0, k - 1) & ((F.col("positives") == 0) | (F.col("negatives") == 0))).alias(
            "_one_class"
        ),
    )
    facts = table.crossJoin(n_train).crossJoin(summary)
    passed = (
        (F.col("table_rows") == F.col("distinct_row_index"))
        & (F.col("table_rows") == F.col("n"))
        & (F.col("_present") == k)
        & (F.col("_extra") == 0)
        & (F.col("_one_class") == 0)
    )
    return (
        allf.crossJoin(facts)
        .select(
            "fold", "rows", "positives", "negatives",
            F.col("table_rows").cast("bigint").alias("table_rows"),
            F.col("distinct_row_index").cast("bigint").alias("distinct_row_index"),
            F.col("n").cast("bigint").alias("n"),
            passed.alias("passed"),
        )
        .orderBy("fold")
    )


def check_folds_match(train: DataFrame, folds: DataFrame, id_column: str, target: str, index_col: str = "row_index") -> DataFrame:
    """Stored folds against the current train rows, matched by row_index: id and target
    mismatches, rows on one side only, and stale when any is non-zero."""
    t = train.select(col(index_col).alias("_ix"), col(id_column).alias("_tid"), col(target).alias("_ty"), F.lit(1).alias("_t"))
    f = folds.select(F.col("row_index").alias("_ix"), F.col("id").alias("_fid"), F.col("target").alias("_fy"), F.lit(1).alias("_f"))
    j = t.join(f, "_ix", "full_outer")
    both = F.col("_t").isNotNull() & F.col("_f").isNotNull()
    res = j.agg(
        F.count_if(F.col("_t").isNotNull()).cast("bigint").alias("train_rows"),
        F.count_if(F.col("_f").isNotNull()).cast("bigint").alias("fold_rows"),
        F.count_if(both & ~F.col("_tid").eqNullSafe(F.col("_fid"))).cast("bigint").alias("id_mismatch"),
        F.count_if(both & ~F.col("_ty").cast("int").eqNullSafe(F.col("_fy").cast("int"))).cast("bigint").alias(
            "target_mismatch"
        ),
        F.count_if(~both).cast("bigint").alias("unmatched"),
    )
    return res.withColumn(
        "stale", (F.col("id_mismatch") + F.col("target_mismatch") + F.col("unmatched")) > 0
    )


def split_fold(train: DataFrame, folds: DataFrame, fold: int, id_column: str, target: str, index_col: str = "row_index") -> DataFrame:
    """Matched train rows with role 'validation' (stored fold == ``fold``) or 'train'."""
    t = train.select(col(index_col).alias("row_index"), col(id_column).alias("id"), col(target).alias(target))
    f = folds.select("row_index", "fold")
    return t.join(f, "row_index").select(
        "row_index", "id", target, F.when(F.col("fold") == fold, "validation").otherwise("train").alias("role")
    )


def assert_folds_match(train: DataFrame, folds: DataFrame, id_column: str, target: str) -> None:
    """Raise when the stored folds no longer match the train table."""
    row = check_folds_match(train, folds, id_column, target).first()
    if row["stale"]:
        raise ValueError(
            "stored folds do not match the train table: "
            f"{row['id_mismatch']} id and {row['target_mismatch']} target mismatches, {row['unmatched']} unmatched rows"
        )


def with_feature_group(train: DataFrame, features: list[str], id_column: str, target: str) -> DataFrame:
    """(row_index, id, target, group, size): rows with equal features share a group, named by its
    first row_index. Missing equals missing; numbers match by value, text exactly."""
    cells = [comparable(col(c), train.schema[c].dataType).alias(c) for c in features]
    rows = train.select("row_index", col(id_column).alias("_id"), col(target).alias("_target"), *cells)
    groups = rows.groupBy(*[col(c).alias(f"_key_{c}") for c in features]).agg(
        F.min("row_index").alias("group"), F.count("*").alias("size")
    )
    same = [col(c).eqNullSafe(col(f"_key_{c}")) for c in features]
    return rows.join(groups, same).select(
        "row_index", F.col("_id").alias("id"), F.col("_target").alias("target"), "group", "size"
    )


def grouped_folds(groups: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Folds that never part a group: groups are dealt out in turn, the largest first, so that fold
    sizes differ by at most the largest group."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("group").cast("string")))
    deals = groups.where("row_index = group").select("group", (-F.col("size")).alias("_size"), digest.alias("_digest"))
    fold = (F.col("_deal") % k).cast("tinyint").alias("fold")
    dealt = positions(deals, ["_size", "_digest", "group"], out="_deal").select("group", fold)
    return groups.join(dealt, "group").select("row_index", "id", "fold", "target")


def id_blocks(rows: DataFrame, k: int = 5) -> DataFrame:
    """Rows in id order (then row_index) cut into ``k`` blocks; sizes differ by at most one, larger first."""
    size, longer = divmod(rows.count(), k)
    in_longer = longer * (size + 1)
    place = F.col("_place")
    fold = F.when(place < in_longer, F.floor(place / (size + 1))).otherwise(
        longer + F.floor((place - in_longer) / max(size, 1))
    )
    placed = positions(rows.select("row_index", "id", "target"), ["id", "row_index"], out="_place")
    return placed.select("row_index", "id", fold.cast("tinyint").alias("fold"), "target")


def rows_shared_between_folds(groups: DataFrame, folds: DataFrame) -> int:
    """The number of rows whose features also occur in another fold."""
    spread = groups.join(folds.select("row_index", "fold"), "row_index").groupBy("group").agg(
        F.count("*").alias("rows"), F.min("fold").alias("first"), F.max("fold").alias("last")
    )
    return spread.where("first < last").agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
