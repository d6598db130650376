"""Planted questions, verbatim and with other numbers and names, among made-up documents."""

import random

from leakproof.llm import decontaminate
from leakproof.llm.decontaminate import find_leaks

QUESTION = "If Anna buys 12 apples and eats 3 of them every day for 2 weeks, how many of the 12 apples does Anna have left to sell?"
CHANGED = QUESTION.replace("Anna", "Boris").replace("12", "1,450.5").replace("3", "7").replace("weeks", "days")
MIXED = QUESTION.replace("Anna", "Boris", 1).replace("12", "40", 1)


def rows() -> list[tuple]:
    rng = random.Random(2)
    noise = lambda n: " ".join(rng.choices(["the", "of", "how", "many", "apples", "Day", "12", "and", "left", "sell"], k=n))
    found = [(1, QUESTION), (2, f"{noise(40)}. {QUESTION} {noise(30)}"), (3, f"{noise(9)}\n{CHANGED}")]
    clean = [(10 + i, noise(300)) for i in range(20)]
    return [*found, *clean, (4, f"{noise(20)} {MIXED}"), (5, None), (6, ""), (None, QUESTION), (1, QUESTION), (7, "DAY " * 50)]


def search(spark, items):
    docs = spark.createDataFrame([(*r, "x") for r in rows()], "doc_id long, text string, item_id string").repartition(3)
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    return sorted(((r["doc_id"] or -1, r["item_id"], r["verbatim"]) for r in found.collect()))


def test_planted_questions_are_found_and_nothing_else(spark):
    items = [(5, QUESTION), (7, QUESTION), (8, None), (9, ""), (3, "How many?"), (4, "DAY " * 20)]
    assert search(spark, items) == [(-1, 5, True), (1, 5, True), (1, 5, True), (2, 5, True), (3, 5, False)]


def test_a_large_benchmark_takes_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 60)
    other = [(20 + i, f"question {i} about something else entirely that nobody wrote down") for i in range(5)]
    assert search(spark, [(5, QUESTION), *other]) == [(-1, 5, True), (1, 5, True), (1, 5, True), (2, 5, True), (3, 5, False)]
    assert search(spark, []) == []


def test_copies_in_other_case_or_with_one_changed_word_are_found(spark):
    short = "Which river runs through the old town of the Élan capital?"
    copies = [QUESTION.lower(), QUESTION.upper(), short.lower(), short.replace("old", "new"), QUESTION.replace("left", "still")]
    docs = spark.createDataFrame([(k, f"and so on: {c} and so on") for k, c in enumerate(copies)], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(1, QUESTION), (2, short)], "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(0, 1), (1, 1), (2, 2), (3, 2), (4, 1)]


def test_a_short_question_is_found_in_any_case(spark):
    docs = spark.createDataFrame([(1, "so what colour is a clear sky today"), (2, "what colour")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "What colour is a clear sky?")], "item_id long, text string")
    assert [r["doc_id"] for r in find_leaks(docs, items).collect()] == [1]
    docs = spark.createDataFrame([(1, "so: What colour is a clear sky today")], "doc_id long, text string")
    assert find_leaks(docs, items).count() == 1
