"""Sinks that never overwrite: guarded table writes, the append-only run ledger, fresh-name
submissions and the write-once fold table. Each write is read back and compared."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.functions.columns import col
from leakproof.session import materialize
from leakproof.sources.tables import CSV_OPTIONS


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the cluster's Hadoop file system (any URI scheme)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def _digest(df: DataFrame) -> list[Column]:
    """Aggregates that are equal for tables of the same rows in any order: count and checksum."""
    cells = [cell for c in df.columns for cell in (col(c), col(c).isNull())]
    return [F.count("*").alias("rows"), F.sum(F.xxhash64(*cells).cast("decimal(38,0)")).alias("checksum")]


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether both tables hold the same rows, repeats counted; ``b`` is read in the types of ``a``."""
    b = b.select(*[col(f.name).cast(f.dataType).alias(f.name) for f in a.schema])
    return a.agg(*_digest(a)).first() == b.agg(*_digest(b)).first()


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write to a folder that must not exist yet (mode errorifexists) and return the table as
    read back; raise if the read-back differs from what was written."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"refusing to overwrite {path}")
    options = CSV_OPTIONS if fmt == "csv" else {}
    rows = materialize(df, "rows")  # computed once, for the write and for the comparison
    rows.write.mode("errorifexists").format(fmt).options(**options).save(path)
    reader = spark.read.format(fmt).options(**options)
    back = (reader if fmt == "parquet" else reader.schema(df.schema)).load(path)
    if not same_rows(rows, back):
        raise IOError(f"read-back of {path} differs from what was written")
    return back


def timestamp_suffix(now: _dt.datetime | None = None) -> str:
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%d_%H%M%S")


def fresh_path(spark: SparkSession, path: str) -> str:
    """``path`` if free, else the path with a timestamp suffix (and a counter if needed)."""
    if not path_exists(spark, path):
        return path
    base = path.rstrip("/")
    stem, dot, ext = base.rpartition(".")
    if not dot or "/" in ext:
        stem, ext = base, ""
    stamp = timestamp_suffix()
    for i in range(1000):
        cand = f"{stem}_{stamp}" + (f"_{i}" if i else "") + (f".{ext}" if ext else "")
        if not path_exists(spark, cand):
            return cand
    raise FileExistsError(f"no free name for {path}")


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.option("mergeSchema", "true").parquet(path)


def append_run(spark: SparkSession, ledger_path: str, row: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Append ``row`` (one or more runs) to the ledger folder without rewriting earlier rows.

    Rejects an experiment_id already in the ledger (or in ``known``, another ledger table).
    Columns are united by name: old ones first in their order, then new ones. Returns the
    whole ledger as read back.
    """
    ids = row.select("experiment_id")
    if ids.count() != ids.distinct().count():
        raise ValueError("the new rows repeat an experiment_id")
    existing = read_ledger(spark, ledger_path)
    for other in (existing, known):
        if other is not None and not ids.join(other.select("experiment_id"), "experiment_id", "left_semi").isEmpty():
            raise ValueError("experiment_id already recorded in the ledger")
    row.write.mode("append").parquet(ledger_path)
    merged = spark.read.option("mergeSchema", "true").parquet(ledger_path)
    if existing is not None:
        order = existing.columns + [c for c in merged.columns if c not in existing.columns]
        merged = merged.select(*order)
    return merged


def unique_run_id(spark: SparkSession, base_id: str, taken: list[DataFrame], artifacts: str = "") -> str:
    """``base_id`` if no ledger holds it and there is no path ``artifacts + base_id`` (a run that
    stopped early leaves one), else ``base_id`` with a timestamp suffix."""
    if artifacts and path_exists(spark, artifacts + base_id):
        return fresh_path(spark, artifacts + base_id).removeprefix(artifacts)
    probe = spark.createDataFrame([(base_id,)], "experiment_id string")
    for t in taken:
        if t is not None and not probe.join(t.select("experiment_id"), "experiment_id", "left_semi").isEmpty():
            return f"{base_id}_{timestamp_suffix()}"
    return base_id


def read_in_order(spark: SparkSession, path: str, schema) -> DataFrame:
    """A CSV folder's rows in the order of its part files and of the lines in each."""
    scan = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block")]
    tagged = scan.select("*", *place, F.monotonically_increasing_id().alias("_line"))
    return tagged.orderBy("_file", "_block", "_line").drop("_file", "_block", "_line")


def write_submission(df: DataFrame, path: str, order_col: str | None = None) -> tuple[str, DataFrame]:
    """Write a submission as CSV (part files in row order) under a fresh name; read it back with the same
    schema and compare. ``order_col`` gives the row order and is not written. Returns the path
    used and the read-back table."""
    spark = df.sparkSession
    target = fresh_path(spark, path)
    rows = materialize(df, "submission-rows")
    body = rows.orderBy(order_col).drop(order_col) if order_col else rows
    body.write.mode("errorifexists").options(**CSV_OPTIONS).csv(target)
    back = read_in_order(spark, target, body.schema)
    if not same_rows(body, back):
        raise IOError(f"read-back of {target} differs from what was written")
    return target, back


def persist_folds(folds: DataFrame, path: str) -> DataFrame:
    """Write the fold table if absent; if present, it must equal ``folds`` exactly."""
    spark = folds.sparkSession
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        if not same_rows(folds, stored):
            raise ValueError(f"stored folds at {path} differ from the folds computed now; refusing to overwrite")
        return stored
    folds.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
