"""Joins of the two step logs.

The environment log is authoritative; the client log may miss rows or repeat them.  They meet on ``email_id``.
Both logs grow with the data, so neither side is ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prefix that marks a synthetic join key; no real email id starts with it.
_NO_KEY = "\u0000no-email-id:"

ENV_JOINED = {
    "episode_id": "episode_id", "step": "env_step", "email_id": "email_id",
    "predicted_priority": "env_predicted_priority", "predicted_category": "env_predicted_category",
    "predicted_route": "env_predicted_route", "true_priority": "true_priority", "true_category": "true_category",
    "true_route": "true_route", "is_business_critical": "is_business_critical", "is_phishing": "is_phishing",
    "cluster_id": "cluster_id", "is_escalation": "is_escalation", "priority_ok": "priority_ok",
    "category_ok": "category_ok", "route_ok": "route_ok", "is_perfect": "is_perfect", "base_score": "base_score",
    "urgency_multiplier": "urgency_multiplier", "reward_components": "reward_components",
    "shaped_reward": "shaped_reward", "current_streak": "current_streak", "done": "env_done",
    "stateless_http_mode": "stateless_http_mode", "emails_remaining": "emails_remaining",
    "template_pool": "template_pool", "template_idx": "template_idx", "email_quality_flags": "email_quality_flags",
    "dt": "env_dt",
}
CLIENT_JOINED = {
    "model_name": "model_name", "task": "task", "step": "client_step",
    "predicted_priority": "client_predicted_priority", "predicted_category": "client_predicted_category",
    "predicted_route": "client_predicted_route", "action_plan": "action_plan", "threat_report": "threat_report",
    "task_reward": "task_reward", "llm_latency_ms": "llm_latency_ms", "session_id": "session_id",
    "error": "client_error", "dt": "client_dt",
}

# Columns of the published joined view, in order.
STEPS_JOINED_COLUMNS = (
    "episode_id", "env_step", "email_id", "env_predicted_priority", "env_predicted_category", "env_predicted_route",
    "true_priority", "true_category", "true_route", "is_phishing", "is_perfect", "shaped_reward", "env_done",
    "env_dt", "model_name", "task", "client_step", "task_reward", "session_id", "client_error", "client_dt",
)


def steps_joined(env: DataFrame, client: DataFrame) -> DataFrame:
    """Left join of env rows to client rows on equal, non-NULL ``email_id``; no de-duplication (42 columns).

    Env rows without an email id must not all land in one shuffle partition, so each gets a distinct synthetic key
    derived from its own content (deterministic, so a retried task routes it the same way) that can match nothing.
    """
    e = env.select(*[F.col(k).alias(v) for k, v in ENV_JOINED.items()])
    e = e.withColumn("_jk", F.coalesce(F.col("email_id"), F.concat(
        F.lit(_NO_KEY), F.xxhash64("episode_id", "env_step", "env_dt", "shaped_reward").cast("string"))))
    c = client.select(F.col("email_id").alias("_jk"), *[F.col(k).alias(v) for k, v in CLIENT_JOINED.items()])
    c = c.where(F.col("_jk").isNotNull() & ~F.col("_jk").startswith(_NO_KEY))
    return e.join(c, "_jk", "left").drop("_jk")


def join_coverage(env: DataFrame, client: DataFrame) -> DataFrame:
    """Email ids seen by both logs, by the environment only and by the client only, with row counts.

    Each side is first reduced to one row per id (partial aggregation before the shuffle), then the two are
    full-outer joined and folded into three fixed rows.
    """
    e = env.where(F.col("email_id").isNotNull()).groupBy("email_id").agg(F.count(F.lit(1)).alias("env_rows"))
    c = client.where(F.col("email_id").isNotNull()).groupBy("email_id").agg(F.count(F.lit(1)).alias("client_rows"))
    j = e.join(c, "email_id", "full_outer")
    status = (F.when(F.col("env_rows").isNotNull() & F.col("client_rows").isNotNull(), "matched")
              .when(F.col("env_rows").isNotNull(), "env_only").otherwise("client_only"))
    aggs = []
    for s in ("matched", "env_only", "client_only"):
        hit = F.col("status") == s
        aggs += [
            F.count_if(hit).alias(f"{s}__n_ids"),
            F.coalesce(F.sum(F.when(hit, F.col("env_rows"))), F.lit(0)).cast("long").alias(f"{s}__env_rows"),
            F.coalesce(F.sum(F.when(hit, F.col("client_rows"))), F.lit(0)).cast("long").alias(f"{s}__client_rows"),
        ]
    totals = j.withColumn("status", status).agg(*aggs)
    stack = ", ".join(f"'{s}', `{s}__n_ids`, `{s}__env_rows`, `{s}__client_rows`"
                      for s in ("matched", "env_only", "client_only"))
    return totals.selectExpr(f"stack(3, {stack}) AS (status, n_ids, env_rows, client_rows)")


STEPS_JOINED_SQL = """
SELECT e.episode_id, e.step AS env_step, e.email_id, e.predicted_priority AS env_predicted_priority,
       e.predicted_category AS env_predicted_category, e.predicted_route AS env_predicted_route,
       e.true_priority, e.true_category, e.true_route, e.is_phishing, e.is_perfect, e.shaped_reward,
       e.done AS env_done, e.dt AS env_dt, c.model_name, c.task, c.step AS client_step, c.task_reward,
       c.session_id, c.error AS client_error, c.dt AS client_dt
FROM env_log e LEFT JOIN client_log c ON e.email_id = c.email_id
"""

JOIN_COVERAGE_SQL = """
WITH e AS (SELECT email_id, count(*) n FROM env_log WHERE email_id IS NOT NULL GROUP BY 1),
     c AS (SELECT email_id, count(*) n FROM client_log WHERE email_id IS NOT NULL GROUP BY 1),
     j AS (SELECT CASE WHEN e.n IS NOT NULL AND c.n IS NOT NULL THEN 'matched'
                       WHEN e.n IS NOT NULL THEN 'env_only' ELSE 'client_only' END status, e.n en, c.n cn
           FROM e FULL OUTER JOIN c USING (email_id)),
     s(status) AS (VALUES ('matched'), ('env_only'), ('client_only'))
SELECT s.status, CAST(count(j.status) AS BIGINT) n_ids, CAST(coalesce(sum(j.en), 0) AS BIGINT) env_rows,
       CAST(coalesce(sum(j.cn), 0) AS BIGINT) client_rows
FROM s LEFT JOIN j USING (status) GROUP BY s.status
"""

# The staged client log: the 18 logged fields and the day, as stored.
STG_CLIENT_STEPS_SQL = """
SELECT event_type, logged_at, model_name, task, step, email_id, predicted_priority, predicted_category,
       predicted_route, action_plan, threat_report, task_reward, done, llm_latency_ms, session_id, error, parse_ok,
       raw_response_snippet, CAST(dt AS DATE) AS dt
FROM client_log
"""
