"""Pair model answers with the labels of the emails they answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import true_or_false
from .checks import quality_flags

TRUTH_COLUMNS = ("true_priority", "true_category", "true_route", "is_business_critical", "is_phishing",
                 "is_escalation", "cluster_id", "sender")


def email_truth(corpus: DataFrame) -> DataFrame:
    """The served emails' labels, renamed ``true_*``; absent flags read as false.  Provenance and the email's
    quality flags (as JSON text) come along for re-scoring."""
    return quality_flags(corpus).select(
        "email_id",
        F.col("priority").alias("true_priority"),
        F.col("category").alias("true_category"),
        F.col("route").alias("true_route"),
        true_or_false("is_business_critical").alias("is_business_critical"),
        true_or_false("is_phishing").alias("is_phishing"),
        true_or_false("is_escalation").alias("is_escalation"),
        "cluster_id",
        "sender",
        "escalation_multiplier",
        "template_pool",
        "template_idx",
        F.to_json("flags").alias("email_quality_flags"),
    )


def attach_truth(responses: DataFrame, corpus: DataFrame) -> DataFrame:
    """Inner join on ``email_id``: one row per answer whose email is known.

    Both sides grow with the data, so no side is broadcast; ``email_id`` is unique in the corpus, so the join
    cannot multiply rows.  Extraction should run before this join so that the long answer text is not shuffled.
    """
    return responses.join(email_truth(corpus), "email_id", "inner")


ATTACH_TRUTH_SQL = """
SELECT r.response_id, r.email_id, m.priority AS true_priority, m.category AS true_category, m.route AS true_route,
       coalesce(m.is_business_critical, false) AS is_business_critical, coalesce(m.is_phishing, false) AS is_phishing,
       coalesce(m.is_escalation, false) AS is_escalation, m.cluster_id, m.sender
FROM model_responses r JOIN mail_corpus m ON r.email_id = m.email_id
"""
