"""Report queries over the marts: reshapes, rankings, slices, distributions and roll-ups.

Inputs are mart-sized (one row per model and task, per episode, per label pair); the few that read the logs
directly aggregate with partial aggregation first.  Defaults that depend on the data (the busiest episode, the
largest confusion slice, a histogram's range) are computed as scalar subqueries or one-row joins, never collected
to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import rubric as R
from ..functions.labels import in_domain, is_blank, lookup, norm_label, pair_key, sender_is_suspicious, share
from ..rubric import DEFAULT_RUBRIC, Rubric
from ..schemas import REWARD_COMPONENTS
from .marts import (_JOINED_SQL, CONFUSION_MATRIX_SQL, EPISODE_SUMMARY_SQL, MODEL_LEADERBOARD_SQL,
                    REWARD_COMPONENTS_SQL, TEMPLATE_REUSE_SQL)

FIELD_DOMAINS = {"priority": R.PRIORITIES, "category": R.CATEGORIES, "route": R.ROUTES}
FLAGGED_COMPONENTS = ("streak_bonus", "dependency_bonus", "coherence_bonus")


def accuracy_by_field(leaderboard: DataFrame, tasks: Sequence[str] | None = None) -> DataFrame:
    """Leaderboard accuracies melted to one row per model, task and field; an empty task list keeps all."""
    lb = leaderboard.where(F.col("task").isin(list(tasks))) if tasks else leaderboard
    return lb.select("model_name", "task", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}_accuracy").cast("double").alias("accuracy"))
        for f in ("priority", "category", "route")])))


def ranked_leaderboard(leaderboard: DataFrame, by: str = "task") -> DataFrame:
    """Within each task, models ranked by mean task reward (best first, NULL last, ties by name).

    Rows are listed by task and rank, or by model and task with ``by="model_name"``.
    """
    w = Window.partitionBy("task").orderBy(F.desc_nulls_last("avg_task_reward"), F.asc("model_name"))
    return (leaderboard.select("model_name", "task", "avg_task_reward", F.row_number().over(w).alias("rank"))
            .orderBy(*(("task", "rank") if by == "task" else ("model_name", "task"))))


def top_errors(confusion: DataFrame, field: str = "category") -> DataFrame:
    """Off-diagonal confusion cells of one field, largest first."""
    return (confusion.where((F.col("field") == field) & (F.col("true_value") != F.col("predicted_value")))
            .select("model_name", "task", "true_value", "predicted_value", "n")
            .orderBy(F.desc("n"), "model_name", "task", "true_value", "predicted_value"))


def costly_confusions(joined: DataFrame, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """Per model and field, the wrong (true, predicted) pairs with the reward they have lost, largest first.

    A wrong label loses its field's full weight, less the partial credit that the rubric pays for near misses.
    Joined rows are first counted per pair, so only the few distinct pairs are priced.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), norm_label(f"true_{f}").alias("true_value"),
                               norm_label(f"client_predicted_{f}").alias("predicted_value")) for f in FIELD_DOMAINS])
    cells = (joined.where(F.col("model_name").isNotNull()).select("model_name", F.inline(pairs))
             .groupBy("model_name", "field", "true_value", "predicted_value").agg(F.count(F.lit(1)).alias("n")))
    field, pair = F.col("field"), pair_key(F.col("true_value"), F.col("predicted_value"))
    known = F.lit(False)
    for name, domain in FIELD_DOMAINS.items():
        known = known | ((field == name) & in_domain(F.col("true_value"), domain))
    right = F.coalesce((F.col("true_value") == F.col("predicted_value")) & known, F.lit(False))
    loss = (F.when(field == "priority", rubric.priority_weight
                   - rubric.priority_partial * F.coalesce(lookup(rubric.priority_credit, pair, 0.0), F.lit(0.0)))
            .when(field == "category", rubric.category_weight
                  - rubric.category_partial * F.coalesce(lookup(rubric.category_credit, pair, 0.0), F.lit(0.0)))
            .otherwise(F.lit(rubric.route_weight)))
    return (cells.where(~right).withColumn("loss_each", loss).withColumn("lost_reward", F.col("n") * F.col("loss_each"))
            .orderBy("model_name", "field", F.desc("lost_reward"), "true_value", "predicted_value"))


def top_templates(reuse: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most reused templates with their rank (a top-k: only ``k`` rows leave the map side)."""
    top = reuse.orderBy(F.desc("n_rows"), "template_pool", "template_idx").limit(k)
    w = Window.orderBy(F.desc("n_rows"), "template_pool", "template_idx")
    return top.select("template_key", "n_rows", F.row_number().over(w).alias("rank"))


def recent_episodes(summary: DataFrame) -> DataFrame:
    """Episodes newest first, with the mean shaped reward to three places."""
    return (summary.select("episode_id", "episode_dt", "n_steps", F.round("avg_shaped_reward", 3).alias("avg_reward"),
                           "reached_done")
            .orderBy(F.desc_nulls_last("episode_dt"), F.asc("episode_id")))


TRACE_COLUMNS = ("env_step", "email_id", "true_priority", "true_category", "true_route", "env_predicted_priority",
                 "env_predicted_category", "env_predicted_route", "is_perfect", "shaped_reward", "env_done",
                 "model_name", "task", "task_reward", "client_error")


def busiest_episode(env: DataFrame) -> DataFrame:
    """One row: the episode with the most env rows (ties: smallest id)."""
    return (env.where(F.col("episode_id").isNotNull()).groupBy("episode_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("episode_id")).limit(1).select("episode_id"))


def episode_trace(joined: DataFrame, env: DataFrame, episode_id: str | None = None) -> DataFrame:
    """All joined rows of one episode in step order; by default the busiest episode."""
    if episode_id is not None:
        rows = joined.where(F.col("episode_id") == episode_id)
    else:
        rows = joined.join(F.broadcast(busiest_episode(env)), "episode_id", "left_semi")
    return rows.orderBy("env_step", "email_id", "client_step").select(*TRACE_COLUMNS)


def largest_slice(confusion: DataFrame) -> DataFrame:
    """One row: the (model, task) with the largest total confusion count (ties: smallest model, then task)."""
    return (confusion.groupBy("model_name", "task").agg(F.sum("n").alias("total"))
            .orderBy(F.desc("total"), F.asc("model_name"), F.asc("task")).limit(1).select("model_name", "task"))


def confusion_pivot(confusion: DataFrame, model: str | None = None, task: str | None = None,
                    field: str = "priority") -> DataFrame:
    """True-by-predicted counts of one slice, one column per domain value of ``field``, zero-filled."""
    domain = list(FIELD_DOMAINS[field])
    c = confusion.where(F.col("field") == field)
    if model is None and task is None:
        one = largest_slice(confusion).select(F.col("model_name").alias("m"), F.col("task").alias("t"))
        c = c.join(F.broadcast(one), F.col("model_name").eqNullSafe(F.col("m")) & F.col("task").eqNullSafe(F.col("t")),
                   "left_semi")
    else:
        c = c.where(F.col("model_name").eqNullSafe(model) & F.col("task").eqNullSafe(task))
    pivoted = c.groupBy("true_value").pivot("predicted_value", domain).agg(F.sum("n"))
    return pivoted.select("true_value", *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in domain])


def confusion_slices(confusion: DataFrame) -> DataFrame:
    return confusion.select("model_name", "task", "field").distinct()


def component_activity(components: DataFrame) -> DataFrame:
    """Share of rows on which each component is non-zero (NULL counts as zero), rarely firing ones flagged."""
    wide = components.agg(*[share(F.coalesce(F.col(c), F.lit(0.0)) != 0).alias(c) for c in REWARD_COMPONENTS])
    parts = ", ".join(f"'{c}', `{c}`, {str(c in FLAGGED_COMPONENTS).lower()}" for c in REWARD_COMPONENTS)
    return wide.selectExpr(f"stack({len(REWARD_COMPONENTS)}, {parts}) AS (component, active_rate, flagged)")


def component_histogram(components: DataFrame, col: str = "shaped_reward", bins: int = 30) -> DataFrame:
    """Counts over ``bins`` equal-width bins from the minimum to the maximum; the maximum lands in the last bin.

    The range is a scalar subquery (one small aggregate), so no data is brought to the driver.
    """
    spark = components.sparkSession
    vals = components.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("cnt"))
    lo, hi, cnt = (stats.select(c).scalar() for c in ("lo", "hi", "cnt"))
    width = (hi - lo) / F.lit(bins)
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins))).cast("int")
    counts = vals.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).where(
        (cnt > 0) & ((hi > lo) | (F.col("bin") == 1)))
    out = grid.join(counts, "bin", "left")
    lower = F.when(hi == lo, lo).otherwise(lo + (F.col("bin") - 1) * width)
    upper = F.when(hi == lo, lo).otherwise(lo + F.col("bin") * width)
    return out.select("bin", lower.alias("lower"), upper.alias("upper"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def reward_decomposition(components: DataFrame) -> DataFrame:
    """Mean urgency-weighted base score, streak bonus, overload penalty and coherence bonus."""
    return components.agg(
        F.avg(F.col("base_score") * F.col("urgency_multiplier")).alias("avg_weighted_base"),
        F.avg("streak_bonus").alias("avg_streak_bonus"),
        F.avg("overload_penalty").alias("avg_overload_penalty"),
        F.avg("coherence_bonus").alias("avg_coherence_bonus"))


def episode_lengths(summary: DataFrame) -> DataFrame:
    return summary.groupBy("n_steps").agg(F.count(F.lit(1)).alias("n_episodes"))


def completion_breakdown(summary: DataFrame) -> DataFrame:
    return summary.groupBy("reached_done").agg(F.count(F.lit(1)).alias("n_episodes"),
                                                F.avg("emails_remaining_at_cutoff").alias("avg_emails_remaining"))


def phishing_rate(env: DataFrame) -> DataFrame:
    return env.agg(F.round(share(F.coalesce(F.col("is_phishing"), F.lit(False))), 3).alias("phishing_share"),
                   F.count(F.lit(1)).alias("n_rows"))


def daily_model_trend(joined: DataFrame) -> DataFrame:
    """Per day, model and task: graded rows, perfect-match rate and mean task reward."""
    return (joined.where(F.col("model_name").isNotNull()).groupBy("env_dt", "model_name", "task")
            .agg(F.count(F.lit(1)).alias("n_graded"), share(F.col("is_perfect")).alias("perfect_rate"),
                 F.avg("task_reward").alias("avg_task_reward")))


def fallback_audit(client: DataFrame) -> DataFrame:
    """Per model and task: share of default label triples, of failed parses and of logged errors."""
    default = ((F.col("predicted_priority") == R.DEFAULT_PRIORITY) & (F.col("predicted_category") == R.DEFAULT_CATEGORY)
               & (F.col("predicted_route") == R.DEFAULT_ROUTE))
    return client.groupBy("model_name", "task").agg(
        F.count(F.lit(1)).alias("n_rows"), share(default).alias("default_share"),
        share(~F.col("parse_ok")).alias("parse_fail_share"),
        share(F.col("error").isNotNull()).alias("error_share"))


def episode_task_scores(client: DataFrame) -> DataFrame:
    """Per model, task and episode: steps, mean task reward (4 places) and success against the task threshold."""
    per = client.groupBy("model_name", "task", "session_id").agg(
        F.count(F.lit(1)).alias("n_steps"), F.round(F.avg("task_reward"), 4).alias("mean_reward"))
    return per.withColumn("success", F.col("mean_reward") >= lookup(R.TASK_THRESHOLDS, F.col("task")))


def latency_quantiles(client: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile latency (rank error about n / ``accuracy``)."""
    q = F.percentile_approx("llm_latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (client.where(F.col("llm_latency_ms").isNotNull()).groupBy("model_name", "task")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("model_name", "task", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_emails(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Answers per model and task, and a HyperLogLog++ estimate of the distinct emails they answered."""
    return responses.groupBy("model_name", "task").agg(
        F.count(F.lit(1)).alias("n_answers"), F.approx_count_distinct("email_id", rsd).alias("approx_emails"))


def template_reuse_range(corpus: DataFrame) -> DataFrame:
    """Per pool: templates used, and the least and most uses of any one (NULL index is one group)."""
    per = corpus.groupBy("template_pool", "template_idx").agg(F.count(F.lit(1)).alias("uses"))
    return per.groupBy("template_pool").agg(F.count(F.lit(1)).alias("n_templates"),
                                            F.min("uses").alias("min_uses"), F.max("uses").alias("max_uses"))


def episode_reward_curve(joined: DataFrame) -> DataFrame:
    """Per model, task and step index: episodes and rows seen there, mean shaped reward and perfect-match rate.

    Read along ``step`` it shows where in an episode a model starts to fail.  Rows without a model are dropped, as
    in the leaderboard.  The distinct-episode count aggregates partially on (group, episode) first, so the one very
    long episode adds one row per step and map task, never a whole group in one task.
    """
    return (joined.where(F.col("model_name").isNotNull())
            .groupBy("model_name", "task", F.col("env_step").alias("step"))
            .agg(F.count_distinct("episode_id").alias("n_episodes"), F.count(F.lit(1)).alias("n_rows"),
                 F.avg("shaped_reward").alias("avg_shaped_reward"), share(F.col("is_perfect")).alias("perfect_rate")))


def sender_risk_by_model(joined: DataFrame, corpus: DataFrame) -> DataFrame:
    """Per model, phishing rows split by whether the email's sender carries a suspicious suffix: rows, catches,
    misses and their rates.

    Phishing truth and the catch verdict (category and route right) come from the env side, as in the
    leaderboard's catch rate; the sender comes from the corpus.  Only phishing rows are shuffled into the join,
    and the corpus side is cut to ``(email_id, suspicious_sender)``.  A sender the corpus lacks counts as not
    suspicious.
    """
    phish = joined.where(F.col("model_name").isNotNull() & F.coalesce(F.col("is_phishing"), F.lit(False)))
    phish = phish.select("model_name", "email_id",
                         F.coalesce(F.col("category_ok") & F.col("route_ok"), F.lit(False)).alias("_caught"))
    senders = corpus.select("email_id", sender_is_suspicious("sender").alias("_suspicious"))
    j = phish.join(senders, "email_id", "left")
    caught = F.col("_caught")
    return (j.groupBy("model_name", F.coalesce(F.col("_suspicious"), F.lit(False)).alias("suspicious_sender"))
            .agg(F.count(F.lit(1)).alias("n_phishing"), F.count_if(caught).alias("n_caught"),
                 F.count_if(~caught).alias("n_missed"), share(caught).alias("catch_rate"),
                 share(~caught).alias("miss_rate")))



def flush_lag(joined: DataFrame) -> DataFrame:
    """Per env day and lag: joined rows whose client row was filed ``lag_days`` days after the env row's day.

    A client row flushed late lands in a later day partition than its env row, so the largest lag is how many past
    day partitions an incremental compaction or mart refresh must reopen.  Rows without a client match are left out.
    """
    matched = joined.where(F.col("client_dt").isNotNull())
    return (matched.groupBy("env_dt", F.datediff("client_dt", "env_dt").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def answer_attempts(responses: DataFrame) -> DataFrame:
    """Per model and task: steps answered, answers, steps answered more than once (a retry or a stored copy),
    blank answers, and answers that repeat an earlier answer of the same step word for word.

    A step is one (episode, step, email).  Answer texts are compared by their SHA-256, so only 32 bytes per answer
    reach the shuffle; the per-step counts are combined map-side, and steps are unique enough that no key is hot.
    """
    step = ["model_name", "task", "episode_id", "step", "email_id"]
    per_step = responses.groupBy(*step).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(is_blank("raw_text")).alias("_blank"),
        F.count_distinct(F.sha2(F.col("raw_text"), 256)).alias("_texts"))
    return per_step.groupBy("model_name", "task").agg(
        F.count(F.lit(1)).alias("n_steps"), F.sum("_n").alias("n_answers"),
        F.count_if(F.col("_n") > 1).alias("retried_steps"), F.sum("_blank").alias("blank_answers"),
        F.sum(F.col("_n") - F.col("_texts")).alias("repeated_answers"))

# --- Independent SQL statements, over tables registered under their names. --------------------------------------

_SUMMARY = f"""(SELECT episode_id, episode_dt, n_steps, avg_shaped_reward,
  -- a row at the highest step supplies these; prefer a non-NULL value
  coalesce(list_max(reached_done), NULL) reached_done, list_max(emails_remaining_at_cutoff) emails_remaining_at_cutoff
  FROM ({EPISODE_SUMMARY_SQL}))"""

ACCURACY_BY_FIELD_SQL = f"""
SELECT model_name, task, 'priority' field, priority_accuracy accuracy FROM ({MODEL_LEADERBOARD_SQL})
UNION ALL SELECT model_name, task, 'category', category_accuracy FROM ({MODEL_LEADERBOARD_SQL})
UNION ALL SELECT model_name, task, 'route', route_accuracy FROM ({MODEL_LEADERBOARD_SQL})
"""

RANKED_LEADERBOARD_SQL = f"""
SELECT model_name, task, avg_task_reward,
       CAST(row_number() OVER (PARTITION BY task ORDER BY avg_task_reward DESC NULLS LAST, model_name) AS INTEGER) rank
FROM ({MODEL_LEADERBOARD_SQL}) ORDER BY task NULLS FIRST, rank
"""

TOP_ERRORS_SQL = f"""
SELECT model_name, task, true_value, predicted_value, n FROM ({CONFUSION_MATRIX_SQL})
WHERE field = 'category' AND true_value <> predicted_value
ORDER BY n DESC, model_name NULLS FIRST, task NULLS FIRST, true_value, predicted_value
"""

TOP_TEMPLATES_SQL = f"""
SELECT template_key, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, template_pool, template_idx) AS INTEGER) rank
FROM ({TEMPLATE_REUSE_SQL}) ORDER BY n_rows DESC, template_pool, template_idx LIMIT 20
"""

RECENT_EPISODES_SQL = f"""
SELECT episode_id, episode_dt, n_steps, round(avg_shaped_reward, 3) avg_reward, reached_done
FROM {_SUMMARY} ORDER BY episode_dt DESC NULLS LAST, episode_id
"""

EPISODE_TRACE_SQL = """
WITH top AS (SELECT episode_id FROM env_log WHERE episode_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT e.step env_step, e.email_id, e.true_priority, e.true_category, e.true_route,
       e.predicted_priority env_predicted_priority, e.predicted_category env_predicted_category,
       e.predicted_route env_predicted_route, e.is_perfect, e.shaped_reward, e.done env_done, c.model_name, c.task,
       c.task_reward, c.error client_error
FROM env_log e LEFT JOIN client_log c ON e.email_id = c.email_id
WHERE e.episode_id = (SELECT episode_id FROM top)
ORDER BY e.step NULLS FIRST, e.email_id NULLS FIRST, c.step NULLS FIRST
"""

CONFUSION_PIVOT_SQL = f"""
WITH cm AS ({CONFUSION_MATRIX_SQL}),
     top AS (SELECT model_name, task FROM cm GROUP BY ALL
             ORDER BY sum(n) DESC, model_name NULLS FIRST, task NULLS FIRST LIMIT 1),
     s AS (SELECT cm.* FROM cm JOIN top ON cm.model_name IS NOT DISTINCT FROM top.model_name
                                     AND cm.task IS NOT DISTINCT FROM top.task WHERE field = 'priority')
SELECT true_value,
       CAST(coalesce(sum(n) FILTER (WHERE predicted_value = 'low'), 0) AS BIGINT) low,
       CAST(coalesce(sum(n) FILTER (WHERE predicted_value = 'medium'), 0) AS BIGINT) medium,
       CAST(coalesce(sum(n) FILTER (WHERE predicted_value = 'high'), 0) AS BIGINT) high,
       CAST(coalesce(sum(n) FILTER (WHERE predicted_value = 'urgent'), 0) AS BIGINT) urgent
FROM s GROUP BY true_value
"""

CONFUSION_SLICES_SQL = f"SELECT DISTINCT model_name, task, field FROM ({CONFUSION_MATRIX_SQL})"

COMPONENT_ACTIVITY_SQL = f"""
WITH rc AS ({REWARD_COMPONENTS_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{c}' component, avg(CASE WHEN coalesce({c}, 0) <> 0 THEN 1.0 ELSE 0.0 END)::DOUBLE active_rate, "
    f"{str(c in FLAGGED_COMPONENTS).lower()} flagged FROM rc" for c in REWARD_COMPONENTS)

COMPONENT_HISTOGRAM_SQL = f"""
WITH v AS (SELECT shaped_reward v FROM ({REWARD_COMPONENTS_SQL}) WHERE shaped_reward IS NOT NULL),
     s AS (SELECT min(v) lo, max(v) hi, count(*) cnt FROM v),
     b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((v - lo) / ((hi - lo) / 30)) + 1, 30) END bin
           FROM v, s),
     c AS (SELECT bin, count(*) n FROM b GROUP BY bin),
     g AS (SELECT CAST(range AS INTEGER) bin FROM range(1, 31), s WHERE cnt > 0 AND (hi > lo OR range = 1))
SELECT g.bin, CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * (hi - lo) / 30 END lower,
       CASE WHEN hi = lo THEN lo ELSE lo + g.bin * (hi - lo) / 30 END upper, CAST(coalesce(c.n, 0) AS BIGINT) n
FROM g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
"""

REWARD_DECOMPOSITION_SQL = f"""
SELECT avg(base_score * urgency_multiplier) avg_weighted_base, avg(streak_bonus) avg_streak_bonus,
       avg(overload_penalty) avg_overload_penalty, avg(coherence_bonus) avg_coherence_bonus
FROM ({REWARD_COMPONENTS_SQL})
"""

EPISODE_LENGTHS_SQL = f"SELECT n_steps, CAST(count(*) AS BIGINT) n_episodes FROM {_SUMMARY} GROUP BY n_steps"

COMPLETION_BREAKDOWN_SQL = f"""
SELECT reached_done, CAST(count(*) AS BIGINT) n_episodes, avg(emails_remaining_at_cutoff)::DOUBLE avg_emails_remaining
FROM {_SUMMARY} GROUP BY reached_done
"""

PHISHING_RATE_SQL = """
SELECT round(avg(CASE WHEN is_phishing THEN 1.0 ELSE 0.0 END), 3)::DOUBLE phishing_share, CAST(count(*) AS BIGINT) n_rows
FROM env_log
"""

DAILY_MODEL_TREND_SQL = """
SELECT e.dt env_dt, c.model_name, c.task, CAST(count(*) AS BIGINT) n_graded,
       avg(CASE WHEN e.is_perfect THEN 1.0 ELSE 0.0 END)::DOUBLE perfect_rate, avg(c.task_reward) avg_task_reward
FROM env_log e LEFT JOIN client_log c ON e.email_id = c.email_id WHERE c.model_name IS NOT NULL GROUP BY ALL
"""

FALLBACK_AUDIT_SQL = """
SELECT model_name, task, CAST(count(*) AS BIGINT) n_rows,
       avg(CASE WHEN predicted_priority = 'low' AND predicted_category = 'spam' AND predicted_route = 'trash'
                THEN 1.0 ELSE 0.0 END)::DOUBLE default_share,
       avg(CASE WHEN parse_ok = false THEN 1.0 ELSE 0.0 END)::DOUBLE parse_fail_share,
       avg(CASE WHEN error IS NOT NULL THEN 1.0 ELSE 0.0 END)::DOUBLE error_share
FROM client_log GROUP BY ALL
"""

EPISODE_TASK_SCORES_SQL = """
SELECT model_name, task, session_id, CAST(count(*) AS BIGINT) n_steps, round(avg(task_reward), 4) mean_reward,
       round(avg(task_reward), 4) >= CASE task WHEN 'spam-detection' THEN 0.6 WHEN 'priority-classification' THEN 0.5
         WHEN 'full-triage' THEN 0.4 WHEN 'critical-escalation' THEN 0.6 WHEN 'action-orchestrator' THEN 0.3
         WHEN 'threat-assessment' THEN 0.3 END success
FROM client_log GROUP BY model_name, task, session_id
"""

TEMPLATE_REUSE_RANGE_SQL = """
WITH per AS (SELECT template_pool, template_idx, count(*) uses FROM mail_corpus GROUP BY ALL)
SELECT template_pool, CAST(count(*) AS BIGINT) n_templates, CAST(min(uses) AS BIGINT) min_uses,
       CAST(max(uses) AS BIGINT) max_uses
FROM per GROUP BY template_pool
"""

EPISODE_REWARD_CURVE_SQL = f"""
SELECT model_name, task, step, CAST(count(DISTINCT episode_id) AS BIGINT) n_episodes, CAST(count(*) AS BIGINT) n_rows,
       avg(shaped_reward) avg_shaped_reward, avg(CASE WHEN is_perfect THEN 1.0 ELSE 0.0 END)::DOUBLE perfect_rate
FROM {_JOINED_SQL} j WHERE model_name IS NOT NULL GROUP BY model_name, task, step
"""

SENDER_RISK_BY_MODEL_SQL = f"""
WITH p AS (SELECT j.model_name, coalesce(j.category_ok AND j.route_ok, false) caught,
                  coalesce(contains(m.sender, '@') AND (suffix(string_split(m.sender, '@')[-1], '.xyz')
                           OR suffix(string_split(m.sender, '@')[-1], '.co')
                           OR suffix(string_split(m.sender, '@')[-1], '.net')), false) suspicious_sender
           FROM {_JOINED_SQL} j LEFT JOIN mail_corpus m ON j.email_id = m.email_id
           WHERE j.model_name IS NOT NULL AND j.is_phishing)
SELECT model_name, suspicious_sender, CAST(count(*) AS BIGINT) n_phishing,
       CAST(count(*) FILTER (WHERE caught) AS BIGINT) n_caught, CAST(count(*) FILTER (WHERE NOT caught) AS BIGINT) n_missed,
       avg(CASE WHEN caught THEN 1.0 ELSE 0.0 END)::DOUBLE catch_rate,
       avg(CASE WHEN caught THEN 0.0 ELSE 1.0 END)::DOUBLE miss_rate
FROM p GROUP BY model_name, suspicious_sender
"""

FLUSH_LAG_SQL = """
SELECT e.dt env_dt, CAST(c.dt - e.dt AS INTEGER) lag_days, CAST(count(*) AS BIGINT) n_rows
FROM env_log e JOIN client_log c ON e.email_id = c.email_id WHERE c.dt IS NOT NULL GROUP BY ALL
"""

ANSWER_ATTEMPTS_SQL = """
WITH s AS (SELECT model_name, task, episode_id, step, email_id, count(*) n,
                  count(*) FILTER (WHERE raw_text IS NULL OR regexp_full_match(raw_text, '[\\s\\x0b\\x1c-\\x1f\\x85\\xa0]*')) blanks,
                  count(DISTINCT raw_text) texts
           FROM model_responses GROUP BY ALL)
SELECT model_name, task, CAST(count(*) AS BIGINT) n_steps, CAST(sum(n) AS BIGINT) n_answers,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) retried_steps, CAST(sum(blanks) AS BIGINT) blank_answers,
       CAST(sum(n - texts) AS BIGINT) repeated_answers
FROM s GROUP BY ALL
"""
