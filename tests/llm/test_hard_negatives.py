"""Hard negatives against scores of every pair."""

import numpy as np
import pytest

from leakproof.llm import hard_negatives as hn


def brute_force(rows, anchors):
    out = []
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for aid, label, vector in anchors:
        others = sorted((-score(vector, v), i) for i, l, v in rows if l == label and i != aid)[:5]
        for p, pid in others:
            found = sorted((-score(vector, v), i) for i, l, v in rows if l != label)
            inside = [(s, i) for s, i in found if 80 * -p <= 100 * -s <= 100 * -p][:5]
            out += [(aid, pid, k, i, -p, -s) for k, (s, i) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("group, batch", [(2048, 1024), (3, 7)])
def test_equals_scores_of_every_pair(spark, monkeypatch, group, batch):
    monkeypatch.setattr(hn, "BATCH", batch)
    numbers = np.random.default_rng(2)
    centres = numbers.integers(-40, 40, (4, 6))
    rows = [(i, int(numbers.integers(3)), (centres[i % 4] + numbers.integers(-4, 5, 6)).tolist()) for i in range(300)]
    rows += [(1000 + i, i % 2, rows[0][2]) for i in range(40)]  # ties
    rows += [(2000, 0, [0] * 6), (2001, 9, [1] * 6)]  # scores of zero; a label of its own
    anchors = rows[::25] + rows[-2:]
    odd = [(3000, None, [1] * 6), (3001, 1, None), (3002, 1, [None] * 6), (3003, 1, [1])]
    schema = "id long, label int, vector array<long>"
    found = hn.mine(
        spark.createDataFrame(rows + odd, schema).repartition(4), spark.createDataFrame(anchors + odd, schema), group=group
    )
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, anchors)


def test_few_candidates_of_a_clustered_set_are_scored():
    """Near a scored parent, the range of scores alone rules most candidates out."""
    numbers = np.random.default_rng(3)
    anchors = numbers.normal(size=64) + 0.001 * numbers.normal(size=(20, 64))
    tree = hn.spanning_tree(np.arange(20), np.zeros(20), anchors)
    batch = numbers.normal(size=(1000, 64))
    scored = [len(chosen) for _, chosen, _ in hn._overlapping(tree, batch, lambda i, low, high: high >= 15)]
    assert scored[0] == 1000 and max(scored[1:]) < 150


def test_empty_tables_and_anchors_without_partners(spark):
    schema = "id long, label int, vector array<long>"
    empty = spark.createDataFrame([], schema)
    alone = spark.createDataFrame([(1, 1, [1, 2])], schema)
    assert hn.mine(empty, empty).count() == hn.mine(alone, empty).count() == hn.mine(alone, alone).count() == 0
