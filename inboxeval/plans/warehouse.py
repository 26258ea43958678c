"""Jobs over the two step logs: the joined view, the five marts and the aggregates they stack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import joins, marts
from ..sources import tables


def joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full 42-column join of the env log to the client log."""
    return joins.steps_joined(tables.env_log(spark, tables_dir), tables.client_log(spark, tables_dir))


def steps_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joined(spark, tables_dir).select(*joins.STEPS_JOINED_COLUMNS)


def join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.join_coverage(tables.env_log(spark, tables_dir), tables.client_log(spark, tables_dir))


def reward_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.reward_components(joined(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.model_leaderboard(joined(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.confusion_matrix(joined(spark, tables_dir))


def episode_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.episode_summary(joined(spark, tables_dir))


def last_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.last_step(joined(spark, tables_dir))


def violation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.violation_rate(tables.env_log(spark, tables_dir))


def flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.flag_counts(tables.env_log(spark, tables_dir))


def template_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.template_reuse(tables.env_log(spark, tables_dir))


def data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.data_quality(tables.env_log(spark, tables_dir))


def stg_env_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged env view: every row, typed by the pinned schema; seven columns shown."""
    return tables.env_log(spark, tables_dir).select(
        "episode_id", "step", "email_id", "true_category", "shaped_reward", "email_quality_flags", "dt")


def stg_client_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged client view: every row, typed by the pinned schema, all 19 columns."""
    return tables.client_log(spark, tables_dir)
