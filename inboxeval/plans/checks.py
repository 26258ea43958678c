"""Data-quality jobs and the gate that blocks publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checks
from ..sources import tables


def quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.quality_flags(tables.mail_corpus(spark, tables_dir)).select("email_id", "flags")


def check_not_null(spark, tables_dir):
    return checks.check_not_null(tables.env_log(spark, tables_dir), tables.client_log(spark, tables_dir))


def check_accepted_values(spark, tables_dir):
    return checks.check_accepted_values(tables.env_log(spark, tables_dir))


def check_category_share(spark, tables_dir):
    return checks.check_category_share(tables.env_log(spark, tables_dir))


def check_cluster_overflow(spark, tables_dir):
    return checks.check_cluster_overflow(tables.env_log(spark, tables_dir))


def check_critical_route(spark, tables_dir):
    return checks.check_critical_route(tables.env_log(spark, tables_dir))


def check_phishing_labels(spark, tables_dir):
    return checks.check_phishing_labels(tables.env_log(spark, tables_dir))


def check_template_coverage(spark, tables_dir):
    return checks.check_template_coverage(tables.mail_templates(spark, tables_dir))


def check_placeholders(spark, tables_dir):
    return checks.check_placeholders(tables.mail_templates(spark, tables_dir))


def check_template_labels(spark, tables_dir):
    return checks.check_template_labels(tables.mail_templates(spark, tables_dir))


def check_duplicate_subjects(spark, tables_dir):
    return checks.check_duplicate_subjects(tables.mail_templates(spark, tables_dir))


def check_episode_composition(spark, tables_dir):
    return checks.check_episode_composition(tables.mail_corpus(spark, tables_dir))


def check_cluster_pairs(spark, tables_dir):
    return checks.check_cluster_pairs(tables.mail_corpus(spark, tables_dir))


def check_category_presence(spark, tables_dir):
    return checks.check_category_presence(tables.mail_corpus(spark, tables_dir))


def check_sender_signal(spark, tables_dir):
    return checks.check_sender_signal(tables.mail_corpus(spark, tables_dir))


def log_checks(env: DataFrame, client: DataFrame) -> dict[str, DataFrame]:
    """The warehouse's fourteen tests, grouped as six checks over the two logs (not-null counts as seven,
    accepted values as three)."""
    return {
        "check_not_null": checks.check_not_null(env, client),
        "check_accepted_values": checks.check_accepted_values(env),
        "check_category_share": checks.check_category_share(env),
        "check_cluster_overflow": checks.check_cluster_overflow(env),
        "check_critical_route": checks.check_critical_route(env),
        "check_phishing_labels": checks.check_phishing_labels(env),
    }


def source_checks(templates: DataFrame, corpus: DataFrame) -> dict[str, DataFrame]:
    return {
        "check_template_coverage": checks.check_template_coverage(templates),
        "check_placeholders": checks.check_placeholders(templates),
        "check_template_labels": checks.check_template_labels(templates),
        "check_duplicate_subjects": checks.check_duplicate_subjects(templates),
        "check_episode_composition": checks.check_episode_composition(corpus),
        "check_cluster_pairs": checks.check_cluster_pairs(corpus),
        "check_category_presence": checks.check_category_presence(corpus),
        "check_sender_signal": checks.check_sender_signal(corpus),
    }


def gate(results: dict[str, DataFrame]) -> DataFrame:
    """One row per check: its name, failing-row count and pass/fail status; all counts run as one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_failures")).select(F.lit(name).alias("check_name"), "n_failures")
             for name, df in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("n_failures") == 0, "pass").otherwise("fail"))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    env, client = tables.env_log(spark, tables_dir), tables.client_log(spark, tables_dir)
    results = {**log_checks(env, client),
               **source_checks(tables.mail_templates(spark, tables_dir), tables.mail_corpus(spark, tables_dir))}
    return gate(results)


def gate_passes(gate_df: DataFrame) -> bool:
    """Publishing is allowed only when no check failed (a one-row action)."""
    return gate_df.where(F.col("status") == "fail").limit(1).count() == 0
