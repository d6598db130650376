"""Streaming jobs over a data folder, each taking (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leakproof.plans import data
from leakproof.sources.tables import table_path
from leakproof.streaming import jobs


def streaming_run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return jobs.streaming_run_leaderboard(spark, table_path(root, data.LEDGER))


def streaming_prediction_checks(spark: SparkSession, root: str) -> DataFrame:
    return jobs.streaming_prediction_checks(spark, table_path(root, data.OOF))
