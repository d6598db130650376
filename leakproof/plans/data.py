"""Loading the study's tables from a data folder and resolving column roles.

A data folder holds one Parquet table per name below. Train, test and template are read
through ``read_table`` (missing tokens nulled, text types inferred) with their file-order
``row_index`` attached; the stored fold, ledger and prediction tables are read as stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leakproof.sources.tables import ROW_INDEX, read_table, table_path

TRAIN = "survey_train"
TEST = "survey_test"
TEMPLATE = "submission_template"
FOLDS = "fold_assignments"
LEDGER = "experiment_ledger"
OOF = "oof_predictions"
TEST_PREDICTIONS = "test_predictions"


@dataclass(frozen=True)
class Roles:
    """Column roles: the id, the binary target and the ordered feature list."""

    id: str
    target: str
    features: tuple[str, ...]


def resolve_roles(
    train_columns: list[str],
    test_columns: list[str],
    template_columns: list[str],
    target: str | None = None,
    id_column: str | None = None,
) -> Roles:
    """Target is the one train column absent from test; id is the one column shared by test
    and template other than the target. Either may be given instead."""
    if target is None:
        only_train = [c for c in train_columns if c not in test_columns]
        if len(only_train) != 1:
            raise ValueError(f"cannot infer the target: train-only columns are {only_train}")
        target = only_train[0]
    if id_column is None:
        shared = [c for c in test_columns if c in template_columns and c != target]
        if len(shared) != 1:
            raise ValueError(f"cannot infer the id: columns shared by test and template are {shared}")
        id_column = shared[0]
    features = tuple(c for c in train_columns if c not in (id_column, target, ROW_INDEX))
    return Roles(id=id_column, target=target, features=features)


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table exactly as written."""
    return spark.read.parquet(table_path(root, name))


def roles(spark: SparkSession, root: str) -> Roles:
    """Roles from the three headers (schema reads only, no data pass)."""
    return resolve_roles(
        raw(spark, root, TRAIN).columns, raw(spark, root, TEST).columns, raw(spark, root, TEMPLATE).columns
    )


def load_train(spark: SparkSession, root: str, with_index: bool = False) -> DataFrame:
    return read_table(spark, table_path(root, TRAIN), with_index=with_index)


def load_test(spark: SparkSession, root: str, with_index: bool = False) -> DataFrame:
    return read_table(spark, table_path(root, TEST), with_index=with_index)


def load_template(spark: SparkSession, root: str, with_index: bool = False) -> DataFrame:
    return read_table(spark, table_path(root, TEMPLATE), with_index=with_index)
