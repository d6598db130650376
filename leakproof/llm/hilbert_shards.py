"""Shards of equal row counts along a Hilbert curve through the documents' metadata.

Each metadata column is one dimension, cut into levels that hold about equally many rows. Rows
that are near on the curve are near in every dimension, so a run of the curve covers a small
range of each column and readers can skip files by any of them. Only functions of Spark SQL are
used, and no step sorts the table in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leakproof.session import materialize

BITS = 5


def _below(value: Column):
    return lambda bound: bound < value


def _starts(sizes: DataFrame) -> DataFrame:
    """(_part, _start, _n): the rows before each part and in all, from a row (_part, count) for each."""
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return sizes.select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"), F.sum("count").over(everything).alias("_n")
    )


def _text_bounds(docs: DataFrame, column: str, parts: int) -> list[str]:
    """At most ``parts`` - 1 values that cut a text column into parts of about equally many rows.

    Equal values are counted before they are put in order, so a frequent one is a single row there.
    """
    counts = docs.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).count()
    ordered = counts.repartitionByRange("_value").sortWithinPartitions("_value")
    # Written down before it is used twice: the id tells the range and the place in it.
    ordered = materialize(ordered.withColumn("_place", F.monotonically_increasing_id()), "text-values")
    ordered = ordered.withColumn("_part", F.shiftright("_place", 33))
    starts = _starts(ordered.groupBy("_part").agg(F.sum("count").alias("count")))
    upto = F.col("_start") + F.sum("count").over(Window.partitionBy("_part").orderBy("_place"))
    placed = ordered.join(starts, "_part").withColumn("_upto", upto)
    bound = F.expr(f"_upto < _n and (_upto * {parts}) div _n > ((_upto - count) * {parts}) div _n")
    return [r["_value"] for r in placed.where(bound).select("_value").collect()]


def levels(docs: DataFrame, columns: list[str], bits: int = BITS) -> list[Column]:
    """Each column as a level from 0 to 2**bits - 1 of about equally many rows; null is level 0.

    One aggregation finds the bounds of all numeric columns, and one job those of each text column, whose
    values are compared whole. At most 2**bits - 1 bounds a column come back.
    """
    shares = [k / 2**bits for k in range(1, 2**bits)]
    kinds = {c: "string" if isinstance(docs.schema[c].dataType, StringType) else "double" for c in columns}
    numbers = [c for c in kinds if kinds[c] == "double"]
    found = {c: _text_bounds(docs, c, 2**bits) for c in kinds if kinds[c] == "string"}
    if numbers:
        bounds = docs.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 1000) for c in numbers]).first()
        found |= dict(zip(numbers, bounds))
    level = []
    for column in columns:
        cuts = F.array(*[F.lit(b) for b in sorted(set(found[column] or []))]).cast(f"array<{kinds[column]}>")
        above = F.size(F.filter(cuts, _below(F.col(column).cast(kinds[column]))))
        level.append(F.when(F.col(column).isNull(), 0).otherwise(above).cast("long"))
    return level


def curve_index(axes: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a cell given by one coordinate for each dimension.

    From the highest bit down, each coordinate in turn decides whether the first one is mirrored
    or the two change places; the Gray code of the result is the place.
    """
    n = len(axes)
    steps = F.sequence(F.lit(0), F.lit(max(0, (bits - 1) * n - 1)))
    shift = lambda value, by: F.call_function("shiftright", value, by.cast("int"))

    def turn(x: Column, step: Column) -> Column:
        axis = F.pmod(step, F.lit(n))
        below = F.call_function("shiftleft", F.lit(1).cast("long"), (bits - 1 - F.floor(step / n)).cast("int")) - 1
        own = F.get(x, axis)
        high = shift(own, bits - 1 - F.floor(step / n)).bitwiseAND(F.lit(1)) == 1
        swap = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(below)
        return F.transform(
            x,
            lambda v, k: F.when(high, F.when(k == 0, v.bitwiseXOR(below)).otherwise(v)).otherwise(
                F.when((k == 0) | (k == axis), v.bitwiseXOR(swap)).otherwise(v)
            ),
        )

    turned = F.aggregate(steps, F.array(*[a.cast("long") for a in axes]), turn)

    def place(x: Column) -> Column:
        gray = [reduce(lambda a, b: a.bitwiseXOR(b), [x[k] for k in range(i + 1)]) for i in range(n)]
        flip = F.lit(0).cast("long")
        for bit in range(bits - 1, 0, -1):
            set_ = F.shiftright(gray[-1], bit).bitwiseAND(F.lit(1))
            flip = flip.bitwiseXOR(set_ * ((1 << bit) - 1))
        result = F.lit(0).cast("long")
        for bit in range(bits - 1, -1, -1):
            for g in gray:
                result = result * 2 + F.shiftright(g.bitwiseXOR(flip), bit).bitwiseAND(F.lit(1))
        return result

    return F.transform(F.array(turned), place)[0]


def place_in_shards(docs: DataFrame, shards: int, dimensions: list[str], ties: list[str]) -> DataFrame:
    """``docs`` with shard (0 to shards - 1) and slot (0, 1, ... in each shard).

    Row counts of any two shards differ by one at most. Rows of one curve cell follow each other
    by ``ties``; full ties, such as repeated rows, come in any order but each gets its own slot.
    The columns shard and slot are replaced if ``docs`` has them.
    """
    docs = docs.drop("shard", "slot")
    cell = curve_index(levels(docs, dimensions)) if dimensions else F.lit(0)
    ordered = docs.withColumn("_cell", cell).repartitionByRange("_cell", *ties).sortWithinPartitions("_cell", *ties)
    # The id holds the partition and the row's place in it. It is written down before it is used
    # twice, so a task that runs again can't deal out other places.
    placed = materialize(ordered.drop("_cell").withColumn("_place", F.monotonically_increasing_id()), "shards")
    part, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    starts = _starts(placed.groupBy(part.alias("_part")).count())
    position = F.col("_start") + row
    shard = F.expr(f"(_position * {shards}) div _n")
    first = F.expr(f"(shard * _n + {shards - 1}) div {shards}")
    return (
        placed.withColumn("_part", part)
        .join(starts, "_part")
        .withColumn("_position", position)
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("_position") - first)
        .drop("_part", "_place", "_start", "_n", "_position")
    )


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed rows to a new folder, one subfolder a shard, in slot order."""
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.mode("errorifexists").partitionBy("shard").parquet(path)


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document among 24 shards by language, source and length.

    Equal texts in one cell of the curve stay together as far as equal counts allow.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        "lang",
        "source",
    )
    placed = place_in_shards(docs, 24, ["lang", "source", "size"], ["text_hash", "doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
