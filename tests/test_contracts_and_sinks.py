"""Contract failures, guarded writes, the append-only ledger and write-once folds."""

import datetime as dt
import uuid

import pytest

from leakproof.operators import folds
from leakproof.plans.data import resolve_roles
from leakproof.session import scratch_path
from leakproof.sources import sinks
from leakproof.sources.tables import clean_table, infer_text_types


def test_roles_are_inferred_and_rejected():
    r = resolve_roles(["id", "a", "y"], ["id", "a"], ["id", "y"])
    assert (r.id, r.target, r.features) == ("id", "y", ("a",))
    with pytest.raises(ValueError):
        resolve_roles(["id", "a", "y", "z"], ["id", "a"], ["id", "y"])


def test_missing_tokens_and_inference(spark):
    # Made-up raw text values for the test, including missing-value tokens.
    df = spark.createDataFrame(
        [("1", "2.5", "True", "NA"), ("n/a", "", "false", "x"), ("3", "1e3", None, "#N/A")],
        "a string, b string, c string, d string",
    )
    kinds = infer_text_types(df)
    assert kinds == {"a": "bigint", "b": "double", "c": "boolean", "d": "string"}
    rows = clean_table(df).collect()
    assert [r["a"] for r in rows] == [1, None, 3]
    assert [r["d"] for r in rows] == [None, "x", None]


def test_stale_folds_are_caught(spark):
    train = spark.createDataFrame([(0, 10, 1), (1, 11, 0), (2, 12, 1)], "row_index long, id long, y int")
    stored = spark.createDataFrame([(0, 10, 0, 1), (1, 11, 1, 1), (3, 13, 2, 0)], "row_index long, id long, fold int, target int")
    row = folds.check_folds_match(train, stored, "id", "y").first()
    assert (row["target_mismatch"], row["unmatched"], row["stale"]) == (1, 2, True)
    with pytest.raises(ValueError):
        folds.assert_folds_match(train, stored, "id", "y")


def test_folds_balanced_and_reproducible(spark):
    rows = [(i, 1000 + i, 1 if i % 3 else 0) for i in range(103)]
    df = spark.createDataFrame(rows, "row_index long, id long, y int")
    a = folds.stratified_folds(df, "id", "y", k=5).collect()
    b = folds.stratified_folds(df.repartition(7), "id", "y", k=5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for cls in (0, 1):
        sizes = [sum(1 for r in a if r["target"] == cls and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    plain = folds.stratified_folds(df, "id", "y", k=5, shuffle=False).collect()
    for cls in (0, 1):
        seq = [r["fold"] for r in sorted(plain, key=lambda r: r["row_index"]) if r["target"] == cls]
        assert seq == sorted(seq)


def test_write_table_refuses_existing_folder(spark):
    df = spark.createDataFrame([(1, float("nan"))], "a int, b double")
    path = scratch_path(spark, "test-write")
    back = sinks.write_table(df, path)
    assert back.count() == 1
    with pytest.raises(FileExistsError):
        sinks.write_table(df, path)


def test_append_run_rejects_repeated_id_and_unites_columns(spark):
    path = scratch_path(spark, "test-ledger")
    ts = dt.datetime(2026, 10, 1)
    first = spark.createDataFrame([("r1", "COMPLETE", ts)], "experiment_id string, status string, timestamp timestamp")
    sinks.append_run(spark, path, first)
    extra = spark.createDataFrame([("r2", "FAILED", ts, "boom")], "experiment_id string, status string, timestamp timestamp, error string")
    merged = sinks.append_run(spark, path, extra)
    assert merged.columns == ["experiment_id", "status", "timestamp", "error"]
    assert merged.count() == 2
    with pytest.raises(ValueError):
        sinks.append_run(spark, path, first)
    assert sinks.read_ledger(spark, path).count() == 2


def test_persist_folds_writes_once(spark):
    path = scratch_path(spark, "test-folds") + "/folds"
    df = spark.createDataFrame([(0, 1, 0, 1)], "row_index long, id long, fold int, target int")
    sinks.persist_folds(df, path)
    assert sinks.persist_folds(df, path).count() == 1
    changed = spark.createDataFrame([(0, 1, 1, 1)], "row_index long, id long, fold int, target int")
    with pytest.raises(ValueError):
        sinks.persist_folds(changed, path)


def test_submission_written_under_fresh_name(spark):
    base = scratch_path(spark, "test-sub") + f"/s_{uuid.uuid4().hex}.csv"
    df = spark.createDataFrame([(0, 5, 0.2), (1, 6, 0.7)], "row_index long, id long, addicted_label double")
    first, _ = sinks.write_submission(df, base, order_col="row_index")
    second, back = sinks.write_submission(df, base, order_col="row_index")
    assert first == base and second != base and back.count() == 2


def test_csv_tables_read_like_the_csv_reader(spark):
    from leakproof.sources.tables import read_table

    # Made-up CSV content for the test: a numeric column with missing tokens, a text column.
    folder = scratch_path(spark, "test-csv")
    rows = [(str(i), "NA" if i % 4 == 0 else f"{i}.5", "x" if i % 2 else "") for i in range(40)]
    spark.createDataFrame(rows, "id string, v string, t string").repartition(1).write.option("header", True).csv(folder)
    df = read_table(spark, folder, with_index=True, fmt="csv")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "bigint", "double", "string"]
    got = df.orderBy("row_index").collect()
    assert [r["id"] for r in got] == list(range(40)) and [r["row_index"] for r in got] == list(range(40))
    assert got[0]["v"] is None and got[1]["v"] == 1.5 and got[0]["t"] is None
