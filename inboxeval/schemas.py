"""Pinned schemas of every table the jobs read or write.

Reads always pass an explicit schema: inference is avoided because one all-NULL day would change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, DT = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.DateType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Environment-side step log: 30 event fields, then the day partition.
ENV_EVENT_FIELDS = [
    ("event_type", S), ("logged_at", S), ("episode_id", S), ("step", L), ("email_id", S),
    ("predicted_priority", S), ("predicted_category", S), ("predicted_route", S),
    ("true_priority", S), ("true_category", S), ("true_route", S),
    ("is_business_critical", B), ("is_phishing", B), ("cluster_id", S), ("is_escalation", B),
    ("priority_ok", B), ("category_ok", B), ("route_ok", B), ("is_perfect", B),
    ("base_score", D), ("urgency_multiplier", D), ("reward_components", S), ("shaped_reward", D),
    ("current_streak", L), ("done", B), ("stateless_http_mode", B), ("emails_remaining", L),
    ("template_pool", S), ("template_idx", L), ("email_quality_flags", S),
]
ENV_LOG = _struct(ENV_EVENT_FIELDS + [("dt", DT)])

# Client-side step log: 18 event fields, then the day partition.
CLIENT_EVENT_FIELDS = [
    ("event_type", S), ("logged_at", S), ("model_name", S), ("task", S), ("step", L), ("email_id", S),
    ("predicted_priority", S), ("predicted_category", S), ("predicted_route", S),
    ("action_plan", S), ("threat_report", S), ("task_reward", D), ("done", B), ("llm_latency_ms", D),
    ("session_id", S), ("error", S), ("parse_ok", B), ("raw_response_snippet", S),
]
CLIENT_LOG = _struct(CLIENT_EVENT_FIELDS + [("dt", DT)])

# Keys of the reward-components object, in logged order.
REWARD_COMPONENTS = (
    "base_score", "urgency_multiplier", "streak_bonus", "overload_penalty", "response_time_penalty",
    "escalation_multiplier_delta", "phishing_bonus", "phishing_miss_penalty", "dependency_bonus",
    "coherence_bonus",
)

MAIL_TEMPLATES = _struct([
    ("template_pool", S), ("template_idx", L), ("subject", S), ("body", S), ("priority", S), ("category", S),
    ("cluster_id", S),
])

MAIL_CORPUS = _struct([
    ("email_id", S), ("episode_id", S), ("step", L), ("subject", S), ("sender", S), ("body", S),
    ("priority", S), ("category", S), ("route", S), ("is_business_critical", B), ("is_phishing", B),
    ("cluster_id", S), ("is_escalation", B), ("escalation_multiplier", D), ("template_pool", S),
    ("template_idx", L),
])

MODEL_RESPONSES = _struct([
    ("response_id", L), ("model_name", S), ("task", S), ("episode_id", S), ("step", L), ("email_id", S),
    ("raw_text", S), ("done", B), ("stateless_http_mode", B), ("emails_remaining", L), ("llm_latency_ms", D),
    ("logged_at", S),
])

LANDING_LINES = _struct([("line_id", L), ("stream", S), ("file_path", S), ("line", S)])

TABLES = {
    "mail_templates": MAIL_TEMPLATES,
    "mail_corpus": MAIL_CORPUS,
    "model_responses": MODEL_RESPONSES,
    "env_log": ENV_LOG,
    "client_log": CLIENT_LOG,
    "landing_lines": LANDING_LINES,
}

# What compaction notes beside the logs: rejected lines, files taken in, and keys of a file that its schema does not know.
REJECTS = _struct([("stream", S), ("file_path", S), ("line_id", L), ("dt", DT), ("reason", S), ("line", S)])
LANDING_FILES = _struct([("file_path", S), ("dt", DT)])
UNKNOWN_KEYS = _struct([("file_path", S), ("stream", S), ("dt", DT), ("unknown_keys", T.ArrayType(S))])

# Stream name -> pinned event fields (without dt).
STREAM_FIELDS = {"env_steps": ENV_EVENT_FIELDS, "client_steps": CLIENT_EVENT_FIELDS}
STREAM_SCHEMA = {"env_steps": ENV_LOG, "client_steps": CLIENT_LOG}
