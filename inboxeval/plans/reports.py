"""Report jobs: each reads the logs or tables, builds the mart it needs and reshapes it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import comparisons, marts, reports, shifts
from ..sources import tables
from .warehouse import joined


def _leaderboard(spark, tables_dir):
    return marts.model_leaderboard(joined(spark, tables_dir))


def _confusion(spark, tables_dir):
    return marts.confusion_matrix(joined(spark, tables_dir))


def _summary(spark, tables_dir):
    return marts.episode_summary(joined(spark, tables_dir))


def _components(spark, tables_dir):
    return marts.reward_components(joined(spark, tables_dir))


def accuracy_by_field(spark: SparkSession, tables_dir: str, tasks: Sequence[str] = ()) -> DataFrame:
    return reports.accuracy_by_field(_leaderboard(spark, tables_dir), tasks)


def ranked_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ranked_leaderboard(_leaderboard(spark, tables_dir))


def top_errors(spark: SparkSession, tables_dir: str, field: str = "category") -> DataFrame:
    return reports.top_errors(_confusion(spark, tables_dir), field)


def top_templates(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return reports.top_templates(marts.template_reuse(tables.env_log(spark, tables_dir)), k)


def recent_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_episodes(_summary(spark, tables_dir))


def episode_trace(spark: SparkSession, tables_dir: str, episode_id: str | None = None) -> DataFrame:
    return reports.episode_trace(joined(spark, tables_dir), tables.env_log(spark, tables_dir), episode_id)


def confusion_pivot(spark: SparkSession, tables_dir: str, model: str | None = None, task: str | None = None,
                    field: str = "priority") -> DataFrame:
    return reports.confusion_pivot(_confusion(spark, tables_dir), model, task, field)


def confusion_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.confusion_slices(_confusion(spark, tables_dir))


def component_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.component_activity(_components(spark, tables_dir))


def component_histogram(spark: SparkSession, tables_dir: str, col: str = "shaped_reward", bins: int = 30):
    return reports.component_histogram(_components(spark, tables_dir), col, bins)


def reward_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reward_decomposition(_components(spark, tables_dir))


def episode_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.episode_lengths(_summary(spark, tables_dir))


def completion_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.completion_breakdown(_summary(spark, tables_dir))


def phishing_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.phishing_rate(tables.env_log(spark, tables_dir))


def daily_model_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_model_trend(joined(spark, tables_dir))


def fallback_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fallback_audit(tables.client_log(spark, tables_dir))


def episode_task_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.episode_task_scores(tables.client_log(spark, tables_dir))


def latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latency_quantiles(tables.client_log(spark, tables_dir))


def approx_distinct_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_emails(tables.model_responses(spark, tables_dir))


def template_reuse_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.template_reuse_range(tables.mail_corpus(spark, tables_dir))


def episode_reward_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.episode_reward_curve(joined(spark, tables_dir))


def sender_risk_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sender_risk_by_model(joined(spark, tables_dir), tables.mail_corpus(spark, tables_dir))


def flush_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flush_lag(joined(spark, tables_dir))


def costly_confusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.costly_confusions(joined(spark, tables_dir))


def answer_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.answer_attempts(tables.model_responses(spark, tables_dir))


def leaderboard_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.leaderboard_intervals(joined(spark, tables_dir))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.head_to_head(joined(spark, tables_dir))


def find_score_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shifts.find_score_shifts(joined(spark, tables_dir))
