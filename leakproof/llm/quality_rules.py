"""Quality rules kept as a ledger: every rule is evaluated once, policies are applied later.

Each text gets its measurements and one bit for each rule that it fails. A policy is a named,
versioned set of rules: applying one, or asking what a rule costs, is bit arithmetic over the
ledger and never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.llm.columns import SPACES, let

_SPACE = r"[\x20\x09-\x0D]+"
_WORD_BYTE = r"[^\x20\x09-\x0D]"
_SYMBOLS = "[#*$%&|<>]"
#: Longer texts leave so few bits to a window's hash that chance repeats have to be ruled out by a second one.
_ONE_HASH_WORDS = 1 << 14

#: Rule name to the condition, on the measurements, under which a text fails it. A rule's bit is its
#: place here, so new rules go to the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda q: q["n_words"] < 50,
    "repeated_phrases": lambda q: 100 * q["n_repeat_words"] > 50 * q["n_words"],
    "many_symbols": lambda q: 5 * q["n_symbols"] > 2 * q["n_words"],
    "repeated_lines": lambda q: 3 * q["n_dup_lines"] > 2 * q["n_lines"],
    "odd_word_length": lambda q: ~q["word_chars"].between(2 * q["n_words"], 15 * q["n_words"]),
}

POLICIES = {
    "base-1": ("few_words", "repeated_phrases"),
    "web-1": ("few_words", "repeated_phrases", "many_symbols", "repeated_lines", "odd_word_length"),
}


def _repeat_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the list.

    A window is one long: its hash, rounded down to a multiple of the list's length, plus its place.
    After sorting, equal windows are neighbours. Others may meet there by chance, but not under two hashes.
    """
    n = F.size(words).cast("long")

    def sorted_windows(*salt: Column) -> Column:
        def window(i: Column) -> Column:
            hashed = F.shiftright(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2), *salt), 2)
            return hashed - F.pmod(hashed, n) + i

        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))

    def repeated(s: Column) -> Column:
        place = lambda x: F.pmod(x, n)
        # The difference alone settles nearly all neighbours; the full test follows where it doesn't.
        equal = lambda x, y: (y - x < n) & (x - place(x) == y - place(y))
        pairs = F.zip_with(s, F.slice(s, 2, F.size(s)), lambda x, y: F.when(equal(x, y), F.array(place(x), place(y))))
        return F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs))))

    def covered(places: Column) -> Column:
        until_next = F.transform(places, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - x, F.lit(3))))
        return F.aggregate(until_next, F.lit(0).cast("long"), lambda total, x: total + x)

    once = let(sorted_windows(), repeated)
    twice = F.array_intersect(once, let(sorted_windows(F.lit(1)), repeated))
    return F.coalesce(let(F.when(n > _ONE_HASH_WORDS, twice).when(n > 2, once), covered), F.lit(0))


def rule_ledger(docs: DataFrame, text: str = "text", out: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``out``: measurements of each text and ``failures``.

    Bit k of failures is set if the text fails rule k of RULES. A null text has no words and fails
    like an empty one. Every row is judged alone; a column that is called ``out`` is replaced.
    """
    text_ = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(F.btrim(text_, F.lit(SPACES)), _SPACE), "")
    lines = F.filter(F.split(text_, "\n"), lambda line: line.rlike(_WORD_BYTE))
    counts = let(
        F.struct(words.alias("words"), lines.alias("lines")),
        lambda x: F.struct(
            F.size(x["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(x["words"], "")).cast("long").alias("word_chars"),
            F.size(x["lines"]).cast("long").alias("n_lines"),
            (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
            _repeat_words(x["words"]).cast("long").alias("n_repeat_words"),
            F.regexp_count(text_, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
        ),
    )
    failures = lambda q: [F.when(rule(q), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    ledger = lambda q: q.withField("failures", sum(failures(q), F.lit(0)).cast("long"))
    return docs.withColumn(out, let(counts, ledger))


def mask(rules: tuple[str, ...]) -> int:
    """The rules' bits."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def passes(policy: str, quality: str = "quality") -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col(quality)["failures"].bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str, quality: str = "quality") -> DataFrame:
    """What each rule of a policy rejects: rule, n_failed, and n_only, the rows that would pass
    without that rule. Rows are first counted by their failure bits, so the rest is a few rows."""
    bits = F.col(quality)["failures"].bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")
    counts = ledger.groupBy(bits).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]])
    rows = counts.select("bits", "count", F.explode(rules).alias("r"))
    failed = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return rows.groupBy(F.col("r.rule").alias("rule")).agg(
        failed(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
        failed(F.col("bits") == F.col("r.bit")).alias("n_only"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements of every document and whether it passes the basic and the web policy."""
    ledger = rule_ledger(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("text")
    return ledger.select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes("base-1")).alias("base_failed"),
        passes("web-1").alias("kept"),
        "quality.failures",
    )
