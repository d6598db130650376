"""Substring and passage removal against direct implementations on small made-up texts."""

import random

import pytest

from leakproof.llm import repeats
from leakproof.llm.passage_dedup import remove_repeated_passages
from leakproof.llm.substring_dedup import remove_earlier_strings


def corpus(seed: int) -> list[tuple]:
    """Random texts that share passages, with copies, near copies, repeats inside and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["ab", "c", "déf", "ghij", "K", "lmnop", "q.", "—"]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 120))) for _ in range(6)]
    rows = []
    for i in range(40):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(3)]
        parts.insert(1, rng.choice(passages))
        if i % 7 == 0:
            parts.append(parts[1])
        rows.append((i, rng.choice([" ", "\n"]).join(parts)))
    rows += [(40, rows[3][1]), (41, rows[3][1].replace("ab", "xy", 1)), (42, None), (43, ""), (44, " \n\t ")]
    rows += [(45, "a" * 300), (46, "z " * 90), (47, "a" * 99)]
    return rows


def earlier(rows: list[tuple], size: int = 100) -> dict:
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if data[i : i + size] in seen:
                gone[i : i + size] = b"\1" * size
            seen.add(data[i : i + size])
        spans = sum(1 for part in bytes(gone).split(b"\0") if part)
        out[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def elsewhere(rows: list[tuple], size: int = 35) -> dict:
    count, out = {}, {}
    split = {doc: (text or "").split() for doc, text in rows}
    for words in split.values():
        for i in range(len(words) - size + 1):
            key = tuple(words[i : i + size])
            count[key] = count.get(key, 0) + 1
    for doc, words in split.items():
        gone = set()
        for i in range(len(words) - size + 1):
            if count[tuple(words[i : i + size])] > 1:
                gone |= set(range(i, i + size))
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("hot", [10_000, 1])
def test_earlier_strings_match_a_direct_search(spark, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT_RUNS", hot)
    rows = corpus(1)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, first string").repartition(5)
    got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_earlier_strings(docs).collect()}
    assert got == earlier(rows)


def test_repeated_passages_match_a_direct_search(spark):
    rows = corpus(2)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, first string").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_passages(docs).collect()}
    assert got == elsewhere(rows)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "b " * 40), (1, "short"), (1, "shorter"), (1, "short"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r)[:3] for r in remove_repeated_passages(docs).collect()} == {(None, 40, 40), (1, 1, 0), (None, 0, 0)}
    got = sorted((str(r[0]), r[1], r[2]) for r in remove_earlier_strings(docs).collect())
    assert got == [("1", 5, 0), ("1", 7, 0), ("None", 0, 0), ("None", 80, 0)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
    assert remove_earlier_strings(docs).count() == 0
