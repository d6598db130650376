"""From raw documents to token ids in five stages.

Each stage takes and returns a documents table; ``run`` writes every stage's result as Parquet
and reads it again for the next, so a stage that fails can start from what is there. Documents without an
id, or with one that others have too, are documents of their own in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.llm.bpe import encode_and_decode, tokenizer_text
from leakproof.llm.decontaminate import find_leaks
from leakproof.llm.jaccard_join import similarity_components
from leakproof.llm.keys import documents_by_id, with_original_ids
from leakproof.llm.line_dedup import remove_shared_lines
from leakproof.llm.quality_rules import passes, rule_ledger
from leakproof.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every rule of the web policy."""
    return rule_ledger(docs, out="_quality").where(passes("web-1", "_quality")).drop("_quality")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line blocks of earlier ones; those with nothing left are dropped."""
    kept = remove_shared_lines(docs).where(F.btrim("text") != "")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies: four fifths of their 5-word shingles are shared."""
    keyed, ids = documents_by_id(docs, carry=True)
    first = similarity_components(keyed, words=5, similarity=0.8).where("doc_id = component_id").select("doc_id")
    return with_original_ids(keyed.join(first, "doc_id", "left_semi"), ids).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    keyed, ids = documents_by_id(docs, carry=True)
    leaks = find_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return with_original_ids(keyed.join(leaks, "doc_id", "left_anti"), ids).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids (little-endian unsigned 32-bit integers) and their count."""
    encoded = encode_and_decode(docs, tokenizer_text())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
