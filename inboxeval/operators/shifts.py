"""Find the day on which a model's rewards on a task changed most.

Episodes are the unit: the steps of one episode share a model, a prompt and a parser, and rise and fall together.  The logs
are first reduced to a score per episode, then to a few sums per day.  Every split of the days is judged from those sums, so
the windows see one row per day, model and task, whatever the size of the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_EPISODES = 5
MIN_ERROR = 1e-6


def find_score_shifts(joined: DataFrame, min_episodes: int = MIN_EPISODES) -> DataFrame:
    """Per model and task the day that best splits its episode scores in two, with both means and the size of the shift in
    standard errors.  Both sides need ``min_episodes``; no row where there is no such day or the scores don't vary.

    An episode belongs to the day of its first step.
    """
    rows = joined.where("model_name is not null and episode_id is not null and task_reward is not null")
    # Struct keys compare null-safely: a NULL task is a task of its own.
    episodes = rows.groupBy(F.struct("model_name", "task").alias("key"), "episode_id").agg(
        F.avg("task_reward").alias("score"), F.min("env_dt").alias("day"))
    days = episodes.groupBy("key", "day").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean"),
                                              (F.var_pop("score") * F.count(F.lit(1))).alias("spread"))
    all_days = Window.partitionBy("key")
    earlier = all_days.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later = all_days.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    # Distances from the overall mean stay small, so their squares lose no digits to each other.
    centred = days.withColumn("centre", F.sum(F.col("n") * F.col("mean")).over(all_days) / F.sum("n").over(all_days))
    off = F.col("mean") - F.col("centre")
    sums = centred.withColumns({"total": F.col("n") * off, "squares": F.col("spread") + F.col("n") * off * off})
    splits = sums.select("key", "day", "centre", *(F.sum(c).over(side).alias(f"{c}_{name}") for c in ("n", "total", "squares")
                                                   for name, side in (("before", earlier), ("after", later))))
    splits = splits.where((F.col("n_before") >= min_episodes) & (F.col("n_after") >= min_episodes))
    within = sum(F.col(f"squares_{s}") - F.col(f"total_{s}") ** 2 / F.col(f"n_{s}") for s in ("before", "after"))
    variance = F.greatest(within, F.lit(0.0)) / (F.col("n_before") + F.col("n_after") - 2)
    splits = splits.withColumns({
        **{f"mean_{s}": F.col("centre") + F.col(f"total_{s}") / F.col(f"n_{s}") for s in ("before", "after")},
        "error": F.sqrt(variance * (1 / F.col("n_before") + 1 / F.col("n_after")))}).where(F.col("error") >= MIN_ERROR)
    found = ["shift", "n_before", "n_after", "mean_before", "mean_after"]
    shift = F.round((F.col("mean_after") - F.col("mean_before")) / F.col("error"), 6)
    best = splits.withColumn("shift", shift).groupBy("key").agg(
        F.min(F.struct((-F.abs("shift")).alias("less"), F.col("day").alias("change_dt"), *found)).alias("best"))
    return best.select("key.*", *(f"best.{c}" for c in ["change_dt", *found]))


FIND_SCORE_SHIFTS_SQL = """
WITH episodes AS (
  SELECT c.model_name, c.task, e.episode_id, avg(c.task_reward) AS score, min(e.dt) AS day
  FROM env_log e JOIN client_log c ON e.email_id = c.email_id
  WHERE c.model_name IS NOT NULL AND e.episode_id IS NOT NULL AND c.task_reward IS NOT NULL
  GROUP BY ALL),
splits AS (SELECT DISTINCT model_name, task, day AS change_dt FROM episodes),
judged AS (
  SELECT s.*, count(*) FILTER (day < change_dt) AS nb, count(*) FILTER (day >= change_dt) AS na,
         avg(score) FILTER (day < change_dt) AS mb, avg(score) FILTER (day >= change_dt) AS ma,
         (var_pop(score) FILTER (day < change_dt)) * nb + (var_pop(score) FILTER (day >= change_dt)) * na AS within
  FROM splits s JOIN episodes e ON s.model_name = e.model_name AND s.task IS NOT DISTINCT FROM e.task
  GROUP BY ALL),
sized AS (
  SELECT *, sqrt(within / (nb + na - 2) * (1 / nb + 1 / na)) AS error FROM judged WHERE nb >= 5 AND na >= 5)
SELECT model_name, task, change_dt, round((ma - mb) / error, 6) AS shift, nb AS n_before, na AS n_after, mb AS mean_before,
       ma AS mean_after
FROM sized WHERE error >= 1e-6
QUALIFY row_number() OVER (PARTITION BY model_name, task ORDER BY abs(round((ma - mb) / error, 6)) DESC, change_dt) = 1
"""
