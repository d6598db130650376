"""The curve's defining property, equal shards and the files they become."""

import itertools

import pytest
from pyspark.sql import functions as F

from leakproof.llm.hilbert_shards import curve_index, levels, place_in_shards, write_shards


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(spark, dimensions, bits):
    cells = list(itertools.product(range(2**bits), repeat=dimensions))
    names = [f"x{k}" for k in range(dimensions)]
    rows = spark.createDataFrame(cells, names).withColumn("at", curve_index([F.col(c) for c in names], bits)).collect()
    path = [tuple(r)[:-1] for r in sorted(rows, key=lambda r: r["at"])]
    assert sorted(r["at"] for r in rows) == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(path, path[1:]))


def table(spark, n: int):
    rows = [(i if i % 9 else None, f"s{i % 5}" if i % 7 else None, float(i % 31), "x") for i in range(n)]
    rows += rows[: n // 4]
    return spark.createDataFrame(rows, "doc_id long, source string, length double, shard string").repartition(7)


@pytest.mark.parametrize("n", [0, 3, 400])
def test_shards_are_equal_and_slots_have_no_gaps(spark, n):
    placed = place_in_shards(table(spark, n), 6, ["source", "length"], ["doc_id"]).collect()
    assert len(placed) == n + n // 4
    slots = {}
    for row in placed:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots.get(k, [])) for k in range(6)]
    assert max(counts) - min(counts) <= 1 and set(slots) <= set(range(6))


def test_written_shards_hold_all_rows_in_order(spark, tmp_path):
    placed = place_in_shards(table(spark, 400), 6, ["source", "length"], ["doc_id"])
    write_shards(placed, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 500 and back.select("shard").distinct().count() == 6
    spread = back.groupBy("shard").agg(F.countDistinct("source").alias("n"), (F.max("length") - F.min("length")).alias("range"))
    assert spread.where("n < 5 or range < 30").count() >= 4


def test_strings_are_compared_whole(spark):
    urls = [f"https://example.com/{k:03}" for k in range(200)]
    rows = [(u,) for u in urls] + [(None,)] * 3 + [(urls[150],)] * 100
    docs = spark.createDataFrame(rows, "url string").repartition(5)
    found = {r["url"]: r["level"] for r in docs.withColumn("level", levels(docs, ["url"], 3)[0]).distinct().collect()}
    assert found.pop(None) == 0
    in_order = [found[u] for u in urls]
    assert in_order == sorted(in_order)
    # Each eighth of the 300 rows ends with the first address that fills it; the frequent one fills three.
    ends, rows_so_far = [], 0
    for u in urls:
        before, rows_so_far = rows_so_far, rows_so_far + 1 + 100 * (u == urls[150])
        if before * 8 // 300 < rows_so_far * 8 // 300:
            ends.append(u)
    assert in_order == [sum(end < u for end in ends) for u in urls]
