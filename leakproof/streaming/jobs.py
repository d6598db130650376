"""Streaming versions of the ledger leaderboard and the out-of-fold prediction checks.

Both read their table as a file stream and keep their running state in Spark's checkpointed
state store. Each micro-batch's full aggregate (complete output mode) is written to a sink
folder named by batch id, and a finished batch is never rewritten, so a restart from the
checkpoint replays at most the unfinished batch and neither loses nor double counts rows.

- Leaderboard: per (model, feature_version) the state keeps only the newest COMPLETE row by
  (timestamp, experiment_id), so rows that arrive after newer ones cannot displace them.
- Prediction checks: counts and min / max are mergeable, and so are bitmaps of the row_index values
  seen. The state has one row per run and stretch of 32,768 row_index values, not one per prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leakproof.functions.columns import numeric_text
from leakproof.operators.metrics import invalid_probability
from leakproof.session import scratch_path


#: Tasks that keep the leaderboard's state, which has one row per model and feature version at any scale.
LEADERBOARD_TASKS = 4


def _run_to_sink(stream: DataFrame, checkpoint: str, sink: str) -> str:
    """Run a complete-mode aggregate until the input is drained; keep each batch's snapshot."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:012d}")

    q = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return sink


def _latest_snapshot(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The newest complete snapshot written to ``sink`` (or an empty frame)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(sink)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    names = sorted(
        s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("batch=")
    )
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{sink}/{names[-1]}")


def file_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """A Parquet table read as a file stream. A folder streams every file in it; a single
    file streams from its parent folder restricted to that file name."""
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())


def streaming_run_leaderboard(
    spark: SparkSession, ledger_path: str, state_dir: str | None = None, files_per_batch: int = 64
) -> DataFrame:
    """Rank the latest COMPLETE run per (model, feature_version) after the stream drains.

    Every batch runs a task for each part of the state and each reports to the driver, so the stream has a
    session of its own with few parts, whatever the caller's number of shuffle partitions.
    """
    state_dir = (state_dir or scratch_path(spark, "leaderboard-stream")).rstrip("/")
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", str(LEADERBOARD_TASKS))
    rows = file_stream(own, ledger_path, files_per_batch).where(F.col("status") == "COMPLETE")
    newest = rows.groupBy("model", "feature_version").agg(
        F.max(
            F.struct(
                F.col("timestamp"),
                F.col("experiment_id"),
                numeric_text(F.col("full_oof_auc")).alias("full_oof_auc"),
                numeric_text(F.col("std_fold_auc")).alias("std_fold_auc"),
            )
        ).alias("run")
    )
    sink = _run_to_sink(newest, f"{state_dir}/checkpoint", f"{state_dir}/sink")
    snap = _latest_snapshot(
        spark, sink,
        "model string, feature_version string, run struct<timestamp:timestamp, experiment_id:string, "
        "full_oof_auc:double, std_fold_auc:double>",
    )
    runs = snap.select("model", "feature_version", "run.*")
    # One row per (model, feature_version): a handful of rows.
    w = Window.orderBy(F.desc_nulls_last("full_oof_auc"), F.asc_nulls_last("std_fold_auc"), F.asc("experiment_id"))
    return runs.select(
        F.row_number().over(w).alias("rank"), "experiment_id", "model", "feature_version", "full_oof_auc", "std_fold_auc"
    ).orderBy("rank")


def streaming_prediction_checks(
    spark: SparkSession, oof_path: str, state_dir: str | None = None, files_per_batch: int = 64
) -> DataFrame:
    """Per run: rows, distinct row_index, invalid predictions, min / max valid prediction and
    positives, maintained as the predictions stream in."""
    state_dir = (state_dir or scratch_path(spark, "prediction-stream")).rstrip("/")
    src = file_stream(spark, oof_path, files_per_batch)
    p = F.col("prediction")
    bad = invalid_probability(p)
    row = F.col("row_index").cast("long")
    stretches = src.groupBy("experiment_id", F.bitmap_bucket_number(row).alias("stretch")).agg(
        F.count("*").alias("rows"),
        F.bitmap_construct_agg(F.bitmap_bit_position(row)).alias("seen"),
        F.count_if(bad).alias("invalid"),
        F.min(F.when(~bad, p)).alias("min_prediction"),
        F.max(F.when(~bad, p)).alias("max_prediction"),
        F.count_if(F.col("target") == 1).alias("positives"),
    )
    sink = _run_to_sink(stretches, f"{state_dir}/checkpoint", f"{state_dir}/sink")
    snap = _latest_snapshot(
        spark, sink,
        "experiment_id string, stretch bigint, rows bigint, seen binary, invalid bigint, min_prediction double, "
        "max_prediction double, positives bigint",
    )
    # Rows without row_index count as one.
    distinct = F.when(F.col("stretch").isNull(), 1).otherwise(F.bitmap_count("seen"))
    return (
        snap.groupBy("experiment_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(distinct).alias("distinct_row_index"),
            F.sum("invalid").alias("invalid"),
            F.min("min_prediction").alias("min_prediction"),
            F.max("max_prediction").alias("max_prediction"),
            F.sum("positives").alias("positives"),
        )
        .orderBy("experiment_id")
    )
