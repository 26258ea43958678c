"""Re-score answers as the environment would have logged them: the shaped reward and its ten components.

Per-answer terms are column arithmetic; the episode terms (streak, cluster consistency, priority-mix coherence)
come from two blocked scans, so a long episode is spread over many tasks.  Answers are ordered within an episode
by ``step`` then ``response_id``.  The result has the env log's columns, so it can be landed, compacted and
warehoused like logged data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import norm_label
from ..rubric import DEFAULT_RUBRIC, Rubric
from ..schemas import ENV_EVENT_FIELDS, REWARD_COMPONENTS
from ..sources.lake import utc_day
from . import episodes, grading, truth
from .scan import DEFAULT_BLOCK_SIZE, ordered_scan

ORDER = ("step", "response_id")

# Decision columns the re-scoring reads.
INPUT_COLUMNS = ("response_id", "episode_id", "step", "email_id", "priority", "category", "route", "done",
                 "stateless_http_mode", "emails_remaining", "logged_at", *truth.TRUTH_COLUMNS, "escalation_multiplier",
                 "template_pool", "template_idx", "email_quality_flags")


def final_answers(decisions: DataFrame) -> DataFrame:
    """The answer that the environment has graded at each step of an episode: the last one given for its email.

    Blank first attempts and stored copies come before it.
    """
    last = decisions.groupBy("episode_id", "step", "email_id").agg(F.max("response_id").alias("response_id"))
    return decisions.join(last.select("response_id"), "response_id", "left_semi")


def rescore_episodes(decisions: DataFrame, rubric: Rubric = DEFAULT_RUBRIC,
                     block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Env-side step rows re-derived from answers (lenient labels joined to truth), one per step and email.

    Expects ``response_id, episode_id, step, email_id, priority, category, route, done, stateless_http_mode,
    emails_remaining, logged_at`` and the truth columns of :func:`inboxeval.operators.truth.email_truth`.
    """
    d = final_answers(decisions.where(F.col("episode_id").isNotNull()))
    d = grading.grade_decisions(d, rubric)
    d = grading.severity_terms(d, rubric)
    d = grading.phishing_terms(d, rubric)
    d = d.withColumns({"_pred_p": norm_label("priority"), "_pred_r": norm_label("route")})
    mix = episodes._mix_sums("_pred_p", "true_priority")
    miss = ~F.coalesce(F.col("is_perfect"), F.lit(False))
    d = ordered_scan(d, ["episode_id"], ORDER, last_pos={"_last_miss": miss}, sums=mix, block_size=block_size)
    d = d.withColumn("current_streak", (F.col("pos") - F.coalesce(F.col("_last_miss"), F.lit(0))).cast("long"))
    ends = F.coalesce(F.col("done"), F.lit(False)) & ~F.coalesce(F.col("stateless_http_mode"), F.lit(False))
    d = d.withColumn("coherence_bonus", F.when(ends, episodes.coherence_bonus_column(rubric)).otherwise(0.0))
    d = d.drop("pos", "_last_miss", *mix)
    d = episodes.cluster_consistency(d, route="_pred_r", rubric=rubric, block_size=block_size, dedupe=False,
                                     order=ORDER)

    streak_bonus = F.when(F.col("current_streak") >= rubric.streak_min, F.lit(rubric.streak_bonus)).otherwise(0.0)
    before = (F.col("base_score") * F.col("urgency_multiplier") + streak_bonus - F.col("overload_penalty")
              - F.col("response_time_penalty"))
    esc = F.coalesce(F.col("escalation_multiplier"), F.lit(1.0))
    damped = F.when((esc > 1.0) & ~F.coalesce(F.col("is_perfect"), F.lit(False)), before / esc).otherwise(before)
    d = d.withColumns({"streak_bonus": streak_bonus, "_before": before, "_after": damped})
    d = d.withColumn("escalation_multiplier_delta", F.col("_after") - F.col("_before"))
    total = (F.col("_after") + F.col("phishing_bonus") - F.col("miss_penalty") + F.col("dependency_bonus")
             + F.col("coherence_bonus"))
    d = d.withColumns({
        "shaped_reward": F.round(total, 4),
        "phishing_miss_penalty": F.col("miss_penalty"),
    })
    comps = F.to_json(F.struct(*[F.col(c).cast("double").alias(c) for c in sorted(REWARD_COMPONENTS)]))
    out = {
        "event_type": F.lit("env_step"),
        "predicted_priority": F.col("_pred_p"),
        "predicted_category": norm_label("category"),
        "predicted_route": F.col("_pred_r"),
        "reward_components": comps,
    }
    d = d.withColumns(out)
    cols = [F.col(n).cast(t).alias(n) for n, t in ENV_EVENT_FIELDS]
    return d.select("response_id", *cols, utc_day(F.col("logged_at")).alias("dt"))


def client_rows(scored: DataFrame) -> DataFrame:
    """Client-side step rows from answers with lenient labels, diagnostics and task rewards."""
    return scored.select(
        "response_id",
        F.lit("client_step").alias("event_type"), "logged_at", "model_name", "task", "step", "email_id",
        F.col("priority").alias("predicted_priority"), F.col("category").alias("predicted_category"),
        F.col("route").alias("predicted_route"), "action_plan", "threat_report", "task_reward", "done",
        "llm_latency_ms", F.col("episode_id").alias("session_id"), "error", "parse_ok",
        F.col("snippet").alias("raw_response_snippet"), utc_day(F.col("logged_at")).alias("dt"))
