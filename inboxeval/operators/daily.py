"""The five marts as partial aggregates per day, which merge into what a full rebuild gives.

A day's parts come from the env rows of that day and the client rows they join to.  They are counts, sums and maxima, so
a mart over the whole lake is a sum of small tables, and a changed day is computed again without the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import true_or_false
from . import marts

_LABELS = ("priority", "category", "route")
# Of the joined logs, the columns that the parts are made from.
JOINED = ("episode_id", "env_step", "email_id", "env_dt", "model_name", "task", "task_reward", "shaped_reward", "reward_components",
          *(f"true_{x}" for x in _LABELS), *(f"client_predicted_{x}" for x in _LABELS), *(f"{x}_ok" for x in _LABELS), "is_perfect",
          "is_phishing", "is_business_critical", "current_streak", "env_done", "emails_remaining")


def day_parts(env: DataFrame, joined: DataFrame) -> dict[str, DataFrame]:
    """Per part its rows, each with its ``dt``.  ``joined`` is the left join of ``env`` to the client log."""
    joined = joined.withColumn("dt", F.col("env_dt"))
    models = joined.where("model_name is not null")
    pairs = F.inline(F.array(*(F.struct(
        F.lit(x).alias("field"), F.col(f"true_{x}").alias("true_value"), F.col(f"client_predicted_{x}").alias("predicted_value"))
        for x in _LABELS)))
    phishing = true_or_false("is_phishing")
    last = F.struct("env_step", F.col("env_done").isNotNull().alias("a"), F.col("emails_remaining").isNotNull().alias("b"),
                    "env_done", "emails_remaining")
    return {
        "days": joined.groupBy("dt").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("task_reward").alias("reward")),
        "reward_components": marts.reward_components(joined),
        "models": models.groupBy("dt", "model_name", "task").agg(
            F.count(F.lit(1)).alias("n_rows"), *(F.count_if(f"{x}_ok").alias(x) for x in _LABELS),
            F.count_if("is_perfect").alias("perfect"), F.sum("task_reward").alias("reward"), F.count("task_reward").alias("rewards"),
            F.count_if(phishing).alias("phishing"),
            F.count_if(phishing & F.col("category_ok") & F.col("route_ok")).alias("caught")),
        "labels": models.select("dt", "model_name", "task", pairs).groupBy(
            "dt", "model_name", "task", "field", "true_value", "predicted_value").agg(F.count(F.lit(1)).alias("n")),
        "episodes": joined.where("episode_id is not null").groupBy("dt", "episode_id").agg(
            F.count(F.lit(1)).alias("n_steps"), F.sum("shaped_reward").alias("reward"), F.count("shaped_reward").alias("rewards"),
            F.max("current_streak").alias("max_streak"), F.bool_or("is_business_critical").alias("critical"),
            F.bool_or("is_phishing").alias("phishing"), F.max(last).alias("last")),
        "totals": env.groupBy("dt").agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(marts.has_flags(env)).alias("n_flagged")),
        "flags": marts.single_flags(env, "dt").groupBy("dt", "flag").agg(F.count(F.lit(1)).alias("n")),
        "templates": env.where("template_pool is not null and template_idx is not null").groupBy(
            "dt", "template_pool", "template_idx").agg(F.count(F.lit(1)).alias("n_rows")),
    }


def _ratio(part: str, whole: str) -> Column:
    return F.try_divide(F.sum(part).cast("double"), F.sum(whole))


def merge_parts(parts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five marts from the parts of all days."""
    episodes = parts["episodes"].groupBy("episode_id").agg(
        F.min("dt").alias("episode_dt"), F.sum("n_steps").alias("n_steps"), F.sum("reward").alias("total_shaped_reward"),
        _ratio("reward", "rewards").alias("avg_shaped_reward"), F.max("max_streak").alias("max_streak"),
        F.bool_or("critical").alias("had_business_critical_email"), F.bool_or("phishing").alias("had_phishing_email"),
        F.max("last").alias("last"))
    return {
        "reward_components": parts["reward_components"],
        "model_leaderboard": parts["models"].groupBy("model_name", "task").agg(
            F.sum("n_rows").alias("n_graded_emails"), *(_ratio(x, "n_rows").alias(f"{x}_accuracy") for x in _LABELS),
            _ratio("perfect", "n_rows").alias("perfect_match_rate"), _ratio("reward", "rewards").alias("avg_task_reward"),
            F.sum("phishing").alias("n_phishing_emails_seen"), _ratio("caught", "phishing").alias("phishing_catch_rate")),
        "confusion_matrix": parts["labels"].groupBy("model_name", "task", "field", "true_value", "predicted_value").agg(
            F.sum("n").alias("n")),
        "episode_summary": episodes.select("*", F.col("last.env_step").alias("final_step"), F.col("last.env_done").alias("reached_done"),
                                           F.col("last.emails_remaining").alias("emails_remaining_at_cutoff")).drop("last"),
        "data_quality": marts.stack_quality(
            parts["totals"].agg(F.coalesce(F.sum("total_rows"), F.lit(0)).alias("total_rows"),
                                F.coalesce(F.sum("n_flagged"), F.lit(0)).alias("n_flagged")),
            parts["flags"].groupBy("flag").agg(F.sum("n").alias("n")),
            parts["templates"].groupBy("template_pool", "template_idx").agg(F.sum("n_rows").alias("n_rows")).withColumn(
                "template_key", F.concat_ws(":", "template_pool", F.col("template_idx").cast("string")))),
    }
