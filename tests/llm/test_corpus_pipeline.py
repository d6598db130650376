"""All stages on a few made-up documents."""

import random

from corpus_pipeline import STAGES, keep_one_of_each_group, run
from pyspark.sql import functions as F


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(8)
    line = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    shared, question = line(40), line(30)
    good = f"{line(70)}\n{shared}"
    near = line(200)
    rows = [
        (1, good), (2, f"{line(80)}\n{shared}"), (3, good), (4, "short"), (5, "# | # " * 60), (6, near),
        (7, near.replace(" ", " \n", 1).replace("w1", "W1", 2)), (8, f"{line(60)} {question} {line(20)}"), (9, None),
    ]
    docs = spark.createDataFrame([(*r, "en", "s", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    ids = lambda df: {r[0] for r in df.select("doc_id").collect()}
    kept = []
    for _, stage in STAGES:
        out = stage(spark, docs, str(tmp_path))
        kept.append(ids(out))
        if len(kept) < len(STAGES):
            assert out.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            docs = out
    assert kept == [{1, 2, 3, 6, 7, 8}, {1, 2, 6, 7, 8}, {1, 2, 6, 8}, {1, 2, 6}, {1, 2, 6}]
    result = run(spark, str(tmp_path))
    assert ids(result) == {1, 2, 6} and result.where(F.col("n_tokens") < 50).count() == 0


def test_near_copies_with_a_few_changed_words_are_one_group(spark):
    words = [f"w{k}" for k in range(200)]
    changed = [f"new{k}" if k in (50, 100, 150) else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r["doc_id"] for r in keep_one_of_each_group(spark, docs, "").collect()] == [1]


def test_texts_without_ids_stay_apart(spark, tmp_path):
    """Ten different texts, made up for the test, and a copy of one, all without an id."""
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(10)]
    docs = spark.createDataFrame([(None, t) for t in texts + [texts[0] + "\n"]], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, texts[3])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert run(spark, str(tmp_path)).count() == 9
