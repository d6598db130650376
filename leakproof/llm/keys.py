"""Document tables with one row per document and a key that is never null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.session import materialize


def documents_by_id(docs: DataFrame, carry: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """``doc_id`` and ``text`` with unique ids; ``carry`` keeps the other columns too.

    Rows equal in id and text are one document. No other row is lost: where an id is missing, or other
    texts have it as well, a document gets a key above all ids. The second result then holds the
    new keys and the ids they stand for (``_key``, ``_id``), for ``with_original_ids``; it is None in the
    ordinary case, which takes one look at the ids alone.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if carry and c not in ("doc_id", "text")]
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *others)
    odd = docs.groupBy("doc_id").count().where("doc_id is null or count > 1").select(F.col("doc_id").alias("_odd"))
    if odd.isEmpty():
        return docs, None
    is_odd = F.col("doc_id").eqNullSafe(F.col("_odd"))
    one = docs.join(odd, is_odd, "left_semi").groupBy("doc_id", "text").agg(F.max(F.struct(F.lit(0), *others)).alias("_row"))
    # Written down before it is used twice, so that a task that runs again deals out the same keys.
    one = materialize(one.withColumn("_place", F.monotonically_increasing_id()), "documents-without-own-id")
    first = one.where("doc_id is not null").groupBy("doc_id").agg(F.min("_place").alias("_place")).withColumn("_first", F.lit(True))
    top = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0)).alias("top")).first()["top"]
    if top >= 1 << 62:
        raise ValueError("no keys are left above the largest doc_id")
    keyed = one.join(first.drop("doc_id"), "_place", "left")
    keyed = keyed.withColumn("_key", F.when(F.col("_first"), F.col("doc_id")).otherwise(F.col("_place") + (max(top, 0) + 1)))
    plain = docs.join(odd, is_odd, "left_anti")
    again = keyed.select(F.col("_key").alias("doc_id"), "text", *[F.col(f"_row.`{c}`") for c in docs.columns[2:]])
    return plain.unionByName(again), keyed.where("_first is null").select("_key", F.col("doc_id").alias("_id"))


def with_original_ids(result: DataFrame, ids: DataFrame | None, *columns: str) -> DataFrame:
    """``result`` with the ids of the input for keys in ``doc_id`` and the other ``columns`` named."""
    if ids is None:
        return result
    names = result.columns
    for c in ("doc_id", *columns):
        own = F.when(F.col("_key").isNull(), F.col(c)).otherwise(F.col("_id"))
        result = result.join(ids, F.col(c) == F.col("_key"), "left").withColumn(c, own).drop("_key", "_id")
    return result.select(*[F.col(f"`{c}`") for c in names])
