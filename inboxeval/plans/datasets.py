"""Dataset jobs: corpora and evaluation sets from the template pool, training rows and replay prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import datasets, extract
from ..session import stage
from ..sources import tables

DEFAULT_SYSTEM_PROMPT = ("You triage a shared support inbox. For each email give its priority (low, medium, high, "
                         "urgent), category (spam, newsletter, support, sales, internal, billing, security) and "
                         "route (trash, archive, support_team, sales_team, inbox, billing_team, security_team, "
                         "human_review) as <priority>, <category> and <route> tags.")


def render_corpus(spark: SparkSession, tables_dir: str, n: int = 100_000, seed: int = 0) -> DataFrame:
    return datasets.render_corpus(tables.mail_templates(spark, tables_dir), n, seed)


def build_eval_sets(spark: SparkSession, tables_dir: str, n_sets: int = 10_000, seed: int = 0) -> DataFrame:
    return datasets.build_eval_sets(tables.mail_templates(spark, tables_dir), n_sets, seed)


def build_training_set(spark: SparkSession, tables_dir: str,
                       system_prompt: str = DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    return datasets.training_messages(tables.mail_corpus(spark, tables_dir), system_prompt)


def eval_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay prompts of every answer.  The episode context reads the extracted decisions twice more (rows and block
    totals of the blocked scan), so the extraction runs once and its eight columns are staged in the shared folder."""
    decided = extract.extract_lenient(tables.model_responses(spark, tables_dir)).select(
        "response_id", "episode_id", "step", "email_id", "task", "priority", "category", "route")
    return datasets.eval_prompts(stage(decided, "eval-prompts-decisions"), tables.mail_corpus(spark, tables_dir))
