"""Alignment and removal of shared lines on made-up documents."""

import random
import time

from leakproof.llm.line_dedup import aligned_lines, remove_shared_lines

A, B, C, D = (f"{x} is a line of seven words" for x in "ABCD")


def test_alignment_keeps_order_and_needs_a_long_line():
    assert aligned_lines([1, 2, 3, 5], [7, 1, 2, 3, 5]) == [1, 2, 3, 4]
    assert aligned_lines([1, 3, 5], [5, 9, 1, 3]) == [2, 3]
    assert aligned_lines([2, 4], [2, 4]) == []
    assert aligned_lines([1, 0, 0, 4], [9, 1, 0, 4]) == [1, 2, 3]
    assert aligned_lines([], [1]) == aligned_lines([1], []) == []


def test_later_documents_lose_shared_blocks(spark):
    rows = [
        (1, f"{A}\nok\n{B}", "x"),
        (2, f"start\n  {A}\t\nok\n\nend", "x"),  # white space at a line's ends doesn't count
        (3, f"{B}\n{C}\n{C}", "x"),
        (4, f"{C}\nok", "x"),
        (5, "ok\nok", "x"),
        (6, None, "x"),
        (7, "", "x"),
        (8, f"{A}\nok\n{B}", "x"),
        (None, D, "x"),
        (9, D, "x"),
    ]
    docs = spark.createDataFrame(rows + rows[3:4], "doc_id long, text string, n_lines string").repartition(3)
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in remove_shared_lines(docs).collect()}
    assert got == {
        1: (f"{A}\nok\n{B}", 3, 0),
        2: ("start\n\nend", 5, 2),
        3: (f"{C}\n{C}", 3, 1),
        4: ("ok", 2, 1),
        5: ("ok\nok", 2, 0),
        6: (None, 0, 0),
        7: ("", 1, 0),
        8: ("", 3, 3),
        9: (D, 1, 0),
        None: ("", 1, 1),
    }
    assert remove_shared_lines(docs.limit(0)).count() == 0


def test_a_line_in_every_document_stays_in_the_first(spark):
    docs = spark.createDataFrame([(i, f"{A}\nown words {i}") for i in range(300)], "doc_id long, text string")
    left = remove_shared_lines(docs).where("text like '%seven words%'").collect()
    assert [r["doc_id"] for r in left] == [0]


def test_a_second_earlier_document_with_the_same_lines(spark):
    docs = spark.createDataFrame([(1, f"{B}\nx\n{A}"), (2, f"{A}\n{B}"), (3, f"{A}\n{B}\nown")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in remove_shared_lines(docs).collect()} == {1: f"{B}\nx\n{A}", 2: "", 3: "own"}


def test_no_long_line_of_an_earlier_document_stays(spark):
    rng = random.Random(3)
    pool = [f"made up line {k} of seven words" for k in range(25)] + ["short", "", "two words"]
    texts = [[rng.choice(pool) if rng.random() < 0.7 else f"line {i} {j} is only found here" for j in range(rng.randrange(12))] for i in range(80)]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"] or "").split("\n") for r in remove_shared_lines(docs.repartition(5)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        long_lines = [x for x in text if len(x.split()) >= 5]
        assert [x for x in got[i] if len(x.split()) >= 5] == [x for x in long_lines if x not in seen]
        seen |= set(long_lines)


def test_alignment_time_follows_the_number_of_lines():
    rng = random.Random(4)
    a, b = ([rng.choice([3, 5, 7]) for _ in range(100_000)] for _ in range(2))
    start = time.process_time()
    assert len(aligned_lines(a, b)) > 50_000
    assert time.process_time() - start < 30  # comparing all lines anew for each match would take minutes
