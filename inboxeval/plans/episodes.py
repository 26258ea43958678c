"""Jobs that re-derive per-episode state from the env log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import episodes
from ..sources import tables

KEY = ("episode_id", "step", "email_id")


def streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes.streaks(tables.env_log(spark, tables_dir)).select(*KEY, "streak", "streak_bonus")


def cluster_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes.cluster_consistency(tables.env_log(spark, tables_dir)).select(*KEY, "dependency_bonus")


def episode_coherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes.episode_coherence(tables.env_log(spark, tables_dir)).select(*KEY, "coherence_bonus")


def queue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes.queue_growth(tables.env_log(spark, tables_dir)).select(*KEY, "queue_len", "growth", "injected")


def decision_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes.decision_context(tables.env_log(spark, tables_dir)).select(
        *KEY, "prev_perfect", "prev_streak", "last3")
