"""Bucketed prefix sums agree with a brute-force order, with many buckets and ties in groups."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leakproof.operators import ordering
from leakproof.operators.ordering import positions, prefix_sums


def test_positions_match_sorted_order_with_many_buckets(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 3), rng.random(), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v double, k long")
    out = prefix_sums(df, ["g"], ["v", "k"], {"before": None, "wsum": "k"}, bucket_rows=97).collect()
    got = {r["k"]: (r["before"], r["wsum"]) for r in out}
    for g in range(4):
        members = sorted((v, k) for gg, v, k in rows if gg == g)
        running = 0
        for pos, (_, k) in enumerate(members):
            assert got[k] == (pos, running)
            running += k


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=60, unique=True))
def test_positions_are_dense_for_any_keys(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = {r["k"]: r["p"] for r in positions(df, ["k"], out="p").collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i * 7 % 101, i) for i in range(101)], "k int, i int")
    a = {r["i"]: r["p"] for r in positions(df, ["k"], out="p").collect()}
    b = {r["i"]: r["p"] for r in positions(df.repartition(13), ["k"], out="p").collect()}
    assert a == b


def test_a_task_never_holds_more_rows_in_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 100)
    for rows, tasks in ((1_000, 10), (5_000, 50)):
        dealt = ordering.spread(spark.range(rows), "id")
        assert dealt.rdd.getNumPartitions() == tasks
        held = dealt.groupBy("_part", "id").count().groupBy(F.spark_partition_id()).count()
        assert held.agg(F.max("count")).first()[0] < 200
