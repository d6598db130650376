"""The rule ledger against plain Python on made-up texts."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from leakproof.llm.quality_rules import POLICIES, ablation, passes, rule_ledger


def measure(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def texts() -> list:
    rng = random.Random(5)
    made = [rng.choice([" ", "\n", "\t \r"]).join(rng.choices(["a", "bé", "c|", "\U0001f642", "\x85"], k=k)) for k in range(0, 90, 3)]
    good = " ".join(f"word{i} of\n" if i % 9 == 0 else f"word{i} is" for i in range(60))
    return [*made, None, "", " \n \x0b", "x " * 200, good, good, "\n".join(["same line here"] * 30)]


def test_measurements_match_plain_python(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    got = rule_ledger(docs).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    )
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {i: measure(t) for i, t, _ in rows}


def test_policies_and_ablation_use_the_stored_bits(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts())], "doc_id long, text string")
    ledger = rule_ledger(docs)
    kept = {r[0] for r in ledger.where(passes("web-1")).select("text").collect()}
    assert kept == {texts()[-2]}
    rows = [(measure(t)[0] < 50, 100 * measure(t)[4] > 50 * measure(t)[0]) for t in texts()]
    got = {r[0]: (r[1], r[2]) for r in ablation(ledger, "base-1").collect()}
    assert set(got) == set(POLICIES["base-1"])
    assert got["few_words"] == (sum(a for a, _ in rows), sum(a and not b for a, b in rows))
    assert ablation(ledger.limit(0), "base-1").count() == 0


def test_a_text_of_millions_of_words(spark, tmp_path):
    text = " ".join(map(str, range(3_000_000)))
    pq.write_table(pa.table({"text": [text + " 7 8 9 10"]}), tmp_path / "long.parquet")
    got = rule_ledger(spark.read.parquet(str(tmp_path))).select("quality.n_words", "quality.n_repeat_words").collect()
    assert [tuple(r) for r in got] == [(3_000_004, 8)]
