"""Similarity groups against all pairs of small made-up texts."""

import random

import numpy as np
import pytest

from leakproof.llm import jaccard_join
from leakproof.llm.components import components
from leakproof.llm.shingle_sets import histograms, signatures


def shingles(text, size=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def direct(rows: list[tuple], size: int = 3, percent: int = 90) -> dict:
    sets = {doc: shingles(text, size) for doc, text in rows}
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def corpus() -> list[tuple]:
    """Chains of copies that drift away from their base, so that ends of a group aren't alike."""
    rng = random.Random(4)
    rows = []
    for size in (1, 2, 3, 12, 40, 90, 300):
        words = [f"w{rng.randrange(500)}" for _ in range(size)]
        for _ in range(9):
            rows.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 1, 2, size // 60, size // 30])):
                words[rng.randrange(size)] = rng.choice(["NEW", "x", f"w{rng.randrange(500)}"])
    rows += ["", None, " \n", "Same Text here now", "same text\nhere  now", "é É é"]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int").repartition(4)
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.similarity_components(docs).collect()}
    assert got == direct(rows)


def test_groups_at_another_size_and_similarity(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.similarity_components(docs, words=5, similarity=0.8).collect()}
    assert got == direct(rows, 5, 80) != direct(rows, 5, 90)


def test_similar_sets_share_a_signature_though_their_equal_block_is_empty():
    rng = np.random.default_rng(6)
    for _ in range(3000):
        larger = rng.integers(1 << 63, size=10).astype(np.uint64)
        pair = np.concatenate([np.sort(larger), np.sort(larger[1:])])
        found, sets = signatures(pair, np.array([0, 10, 19]), 9, 10)
        assert np.intersect1d(found[sets == 0], found[sets == 1]).size


def test_missing_and_shared_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b"), (4, "A b c D")], "doc_id long, text string")
    got = {tuple(r) for r in jaccard_join.similarity_components(docs).collect()}
    assert got in ({(None, 2, 3), (3, 2, 3), (3, 1, 3), (4, 2, 3)}, {(None, 2, 4), (3, 2, 4), (3, 1, 3), (4, 2, 4)})
    assert jaccard_join.similarity_components(docs.limit(0)).count() == 0


def test_documents_without_ids_are_all_kept(spark):
    docs = spark.createDataFrame([(None, f"text number {i} here") for i in range(10)], "doc_id long, text string")
    assert jaccard_join.similarity_components(docs).count() == 10


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 200), (200, 200)], "a long, b long")
    got = {r[0]: r[1] for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 200: 100}


def test_histograms_keep_similar_sets_together_and_tell_chance_links_apart():
    rng, sets = np.random.default_rng(3), []
    passage = rng.integers(1 << 63, size=100).astype(np.uint64)
    for size in (150, 400, 1000, 3000):
        for _ in range(5):
            base = np.concatenate([passage, rng.integers(1 << 63, size=size).astype(np.uint64)])
            sets += [np.sort(base), np.sort(base[: -(size // 6)])]
    offsets = np.append(0, np.cumsum([len(s) for s in sets]))
    counts = [np.frombuffer(c, np.uint16) for c in histograms(np.concatenate(sets), offsets)]
    exact = jaccard_join.similar_groups(sets, 8, 10)
    assert (exact == np.repeat(np.arange(0, len(sets), 2), 2)).all()
    assert (jaccard_join.near_groups(counts, 8, 10) == exact).all()


def test_a_large_family_tied_by_chance_is_split(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 1000)
    rng = np.random.default_rng(5)
    base = [rng.integers(1 << 63, size=500).astype(np.uint64) for _ in range(12)]
    sets = [np.sort(b[cut:]) for b in base for cut in (0, 20)]
    counts = histograms(np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets])))
    signed = spark.createDataFrame([(i, len(s), c) for i, (s, c) in enumerate(zip(sets, counts))], "doc_id long, size long, counts binary")
    members = signed.selectExpr("doc_id", "0L as family", "size")
    split = jaccard_join._split_large(members, signed, 9, 10).collect()
    assert {r["doc_id"]: r["family"] for r in split} == {i: i // 2 * 2 for i in range(24)}
    assert {r["blocks"] for r in split} == {1}
