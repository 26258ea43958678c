"""Which differences between models on the leaderboard are real: intervals that respect episodes, and paired comparisons.

The steps of one episode are graded on related emails, so they say less than as many independent ones.  And every model
was served emails of its own draw.  Both jobs first reduce the joined logs to a small table, one row per episode or
template, so a long episode or a template served a million times is summed in all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Z95 = 1.96
TIE = 1e-6


def leaderboard_intervals(joined: DataFrame) -> DataFrame:
    """Mean task reward per model and task with a 95% interval clustered by episode, and whether the interval of its
    distance to the task's best model includes zero.  A model seen in one episode has no interval.
    """
    rows = joined.where("model_name is not null and episode_id is not null and task_reward is not null")
    # Struct keys compare null-safely: a NULL task is a task of its own.
    episodes = rows.groupBy(F.struct("model_name", "task").alias("key"), "episode_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("task_reward").alias("total"))
    means = episodes.groupBy("key").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_episodes"),
                                        (F.sum("total") / F.sum("n")).alias("mean"))
    off = F.col("total") - F.col("n") * F.col("mean")
    spread = episodes.join(means, "key").groupBy("key", "n_rows", "n_episodes", "mean").agg(F.sum(off * off).alias("squares"))
    g = F.col("n_episodes")
    error = F.when(g > 1, F.sqrt(g / (g - 1) * F.col("squares")) / F.col("n_rows"))
    board = spread.select("key.*", "n_rows", "n_episodes", F.round("mean", 9).alias("avg_task_reward"),
                          F.round(error, 9).alias("std_error"))
    best = board.where("std_error is not null").groupBy(F.struct("task").alias("of")).agg(
        F.min(F.struct((-F.col("avg_task_reward")).alias("less"), "model_name", "std_error")).alias("best"))
    margin = Z95 * F.col("std_error")
    distance = -F.col("best.less") - F.col("avg_task_reward")
    level = distance <= Z95 * F.sqrt(F.col("std_error") ** 2 + F.col("best.std_error") ** 2)
    return board.withColumn("of", F.struct("task")).join(best, "of", "left").select(
        *board.columns, (F.col("avg_task_reward") - margin).alias("low"), (F.col("avg_task_reward") + margin).alias("high"),
        F.when(F.col("std_error").isNotNull(), level).alias("level_with_best"))


def head_to_head(joined: DataFrame) -> DataFrame:
    """Every two models of a task on the templates both were served, each template counting once: wins, ties, mean gap."""
    keys = ["task", "template_pool", "template_idx"]
    results = joined.dropna(subset=["model_name", "task_reward", *keys]).groupBy("model_name", *keys).agg(
        F.avg("task_reward").alias("result"))
    a, b = (results.select(*keys, F.col("model_name").alias(f"model_{s}"), F.col("result").alias(s)) for s in "ab")
    gap = F.col("a") - F.col("b")
    return a.join(b, keys).where("model_a < model_b").groupBy("task", "model_a", "model_b").agg(
        F.count(F.lit(1)).alias("n_templates"), F.count_if(gap > TIE).alias("wins_a"), F.count_if(gap < -TIE).alias("wins_b"),
        F.count_if(F.abs(gap) <= TIE).alias("ties"), F.round(F.avg(gap), 9).alias("mean_gap"))


LEADERBOARD_INTERVALS_SQL = """
WITH kept AS (
  SELECT c.model_name, c.task, e.episode_id, c.task_reward AS reward
  FROM env_log e JOIN client_log c ON e.email_id = c.email_id
  WHERE c.model_name IS NOT NULL AND e.episode_id IS NOT NULL AND c.task_reward IS NOT NULL),
centred AS (
  SELECT *, reward - avg(reward) OVER (PARTITION BY model_name, task) AS off,
         avg(reward) OVER (PARTITION BY model_name, task) AS mean FROM kept),
clusters AS (
  SELECT model_name, task, episode_id, count(*) AS n, sum(off) AS d, any_value(mean) AS mean FROM centred GROUP BY ALL),
board AS (
  SELECT model_name, task, sum(n)::BIGINT AS n_rows, count(*) AS n_episodes, round(any_value(mean), 9) AS m,
         CASE WHEN count(*) > 1 THEN round(sqrt(count(*) / (count(*) - 1) * sum(d * d)) / sum(n), 9) END AS se
  FROM clusters GROUP BY ALL),
leaders AS (
  SELECT task, m AS best_m, se AS best_se FROM board WHERE se IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY task ORDER BY m DESC, model_name) = 1)
SELECT b.model_name, b.task, n_rows, n_episodes, m AS avg_task_reward, se AS std_error, m - 1.96 * se AS low,
       m + 1.96 * se AS high,
       CASE WHEN se IS NOT NULL THEN best_m - m <= 1.96 * sqrt(se * se + best_se * best_se) END AS level_with_best
FROM board b LEFT JOIN leaders l ON b.task IS NOT DISTINCT FROM l.task
"""

HEAD_TO_HEAD_SQL = """
WITH served AS (
  SELECT c.task, c.model_name AS model, {'pool': e.template_pool, 'idx': e.template_idx} AS template,
         avg(c.task_reward) AS result
  FROM env_log e JOIN client_log c ON e.email_id = c.email_id
  WHERE c.task IS NOT NULL AND c.model_name IS NOT NULL AND c.task_reward IS NOT NULL AND e.template_pool IS NOT NULL
    AND e.template_idx IS NOT NULL
  GROUP BY ALL)
SELECT x.task, x.model AS model_a, y.model AS model_b, count(*) AS n_templates,
       count(*) FILTER (x.result - y.result > 1e-6) AS wins_a, count(*) FILTER (y.result - x.result > 1e-6) AS wins_b,
       count(*) FILTER (abs(x.result - y.result) <= 1e-6) AS ties, round(avg(x.result - y.result), 9) AS mean_gap
FROM served x JOIN served y ON x.task = y.task AND x.template = y.template AND x.model < y.model
GROUP BY ALL
"""
