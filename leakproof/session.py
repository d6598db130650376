"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "leakproof",
    driver_memory: str = "8g",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings the operators assume (UTC, adaptive execution, no UI).

    ``checkpoint_dir`` is a folder that every executor can reach; it counts only where
    ``spark.checkpoint.dir`` is not configured.
    """
    spark = (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set on the cluster)."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Use the configured checkpoint folder; only when none is configured, set ``fallback``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None):
        return checkpoint_root(spark)
    if fallback is None:
        raise RuntimeError("spark.checkpoint.dir is not set")
    sc.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder name under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/leakproof-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Cut the lineage of ``df``: write it as Parquet to a fresh folder under the shared
    checkpoint folder and read it back. Survives executor loss like a reliable checkpoint and
    runs through the ordinary SQL writer."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
