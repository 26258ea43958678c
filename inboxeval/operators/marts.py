"""The five warehouse marts and the aggregates they are built from.

Every mart is a grouped aggregate over the joined logs or the env log.  Spark aggregates partially before the
shuffle, so a hot group (one long episode, one busy model) costs one row per map task, not one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import share
from ..functions.payload import strict_json
from ..schemas import REWARD_COMPONENTS

LEADERBOARD_COLUMNS = ("model_name", "task", "n_graded_emails", "priority_accuracy", "category_accuracy",
                       "route_accuracy", "perfect_match_rate", "avg_task_reward", "n_phishing_emails_seen",
                       "phishing_catch_rate")


def _numeric(v: str):
    t = F.schema_of_variant(F.col(v))
    is_num = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(is_num, F.variant_get(F.col(v), "$", "double"))


def reward_components(joined: DataFrame) -> DataFrame:
    """One row per joined row, with the ten components unpacked as doubles (NULL when missing or not numeric).

    The JSON text is parsed once per row into a VARIANT; each key is then a typed lookup.
    """
    df = joined.withColumn("_rc", strict_json("reward_components"))
    comps = {}
    for k in REWARD_COMPONENTS:
        comps[f"_v_{k}"] = F.try_variant_get(F.col("_rc"), f"$.{k}", "variant")
    df = df.withColumns(comps)
    return df.select(
        "episode_id", "env_step", "email_id", "model_name", "task", "shaped_reward",
        *[_numeric(f"_v_{k}").alias(k) for k in REWARD_COMPONENTS],
        F.col("env_dt").alias("dt"),
    )


def model_leaderboard(joined: DataFrame) -> DataFrame:
    """Per model and task: graded rows, field accuracies, perfect rate, mean task reward and phishing catch rate.

    Verdicts come from the env side; NULL verdicts count as wrong; rows without a model are dropped.
    """
    phish = F.coalesce(F.col("is_phishing"), F.lit(False))
    caught = F.coalesce(F.col("category_ok") & F.col("route_ok"), F.lit(False))
    return (joined.where(F.col("model_name").isNotNull())
            .groupBy("model_name", "task")
            .agg(F.count(F.lit(1)).alias("n_graded_emails"),
                 share(F.col("priority_ok")).alias("priority_accuracy"),
                 share(F.col("category_ok")).alias("category_accuracy"),
                 share(F.col("route_ok")).alias("route_accuracy"),
                 share(F.col("is_perfect")).alias("perfect_match_rate"),
                 F.avg("task_reward").alias("avg_task_reward"),
                 F.count_if(phish).alias("n_phishing_emails_seen"),
                 F.avg(F.when(phish, F.when(caught, 1.0).otherwise(0.0))).alias("phishing_catch_rate")))


def confusion_matrix(joined: DataFrame) -> DataFrame:
    """True against client-predicted labels per model, task and field, in one pass over the joined rows."""
    fields = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"true_{f}").alias("true_value"),
                 F.col(f"client_predicted_{f}").alias("predicted_value"))
        for f in ("priority", "category", "route")
    ])
    return (joined.where(F.col("model_name").isNotNull())
            .select("model_name", "task", F.inline(fields))
            .groupBy("model_name", "task", "field", "true_value", "predicted_value")
            .agg(F.count(F.lit(1)).alias("n")))


def _last_row():
    """Done flag and emails remaining of one row at the highest env step, preferring a row that has them."""
    state = F.struct("env_done", "emails_remaining")
    return F.max_by(state, F.struct("env_step", F.col("env_done").isNotNull(), F.col("emails_remaining").isNotNull()))


def episode_summary(joined: DataFrame) -> DataFrame:
    """One row per episode: first day, rows, reward sum and mean, best streak, risky emails, last-step state."""
    return (joined.where(F.col("episode_id").isNotNull())
            .groupBy("episode_id")
            .agg(F.min("env_dt").alias("episode_dt"),
                 F.count(F.lit(1)).alias("n_steps"),
                 F.sum("shaped_reward").alias("total_shaped_reward"),
                 F.avg("shaped_reward").alias("avg_shaped_reward"),
                 F.max("current_streak").alias("max_streak"),
                 F.bool_or("is_business_critical").alias("had_business_critical_email"),
                 F.bool_or("is_phishing").alias("had_phishing_email"),
                 F.max("env_step").alias("final_step"),
                 _last_row().alias("last"))
            .withColumns({"reached_done": F.col("last.env_done"),
                          "emails_remaining_at_cutoff": F.col("last.emails_remaining")}).drop("last"))


def last_step(joined: DataFrame) -> DataFrame:
    """Each episode's done flag and emails remaining at its highest logged step (top-1 per group, no sort)."""
    return (joined.where(F.col("episode_id").isNotNull())
            .groupBy("episode_id")
            .agg(F.max("env_step").alias("final_step"), _last_row().alias("last"))
            .select("episode_id", "final_step", "last.env_done", "last.emails_remaining"))


def has_flags(env: DataFrame):
    f = F.col("email_quality_flags")
    return f.isNotNull() & (f != "[]")


def violation_rate(env: DataFrame) -> DataFrame:
    """Total rows, rows carrying any quality flag, and their ratio (NULL on an empty log)."""
    return env.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count_if(has_flags(env)).alias("n_flagged")).withColumn(
        "rate", F.try_divide(F.col("n_flagged").cast("double"), F.col("total_rows").cast("double")))


def single_flags(env: DataFrame, *keep: str) -> DataFrame:
    """One row per ``flag`` of each row; rows whose flags are not a JSON array of strings add nothing."""
    parsed = env.select(*keep, strict_json("email_quality_flags").alias("v"))
    flags = F.when(F.schema_of_variant("v") == "ARRAY<STRING>", F.try_variant_get("v", "$", "array<string>"))
    return (parsed.select(*keep, flags.alias("flags")).where(~F.exists("flags", lambda x: x.isNull()))
            .select(*keep, F.explode("flags").alias("flag")))


def flag_counts(env: DataFrame) -> DataFrame:
    """Occurrences of each whole flag string, most frequent first."""
    return (single_flags(env).groupBy("flag").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("flag")))


def template_reuse(env: DataFrame) -> DataFrame:
    """Env rows per template, keyed ``pool:index``; rows without provenance are left out."""
    return (env.where(F.col("template_pool").isNotNull() & F.col("template_idx").isNotNull())
            .groupBy("template_pool", "template_idx").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.concat_ws(":", "template_pool", F.col("template_idx").cast("string")).alias("template_key"),
                    "template_pool", "template_idx", "n_rows"))


def data_quality(env: DataFrame) -> DataFrame:
    """The flag summary, per-flag counts and per-template reuse, stacked under ``metric_type``."""
    return stack_quality(violation_rate(env), flag_counts(env), template_reuse(env))


def stack_quality(summary: DataFrame, flags: DataFrame, reuse: DataFrame) -> DataFrame:
    summary = summary.select(
        F.lit("quality_flag_summary").alias("metric_type"), F.lit(None).cast("string").alias("metric_key"),
        F.col("total_rows"), F.col("n_flagged").alias("n_rows"))
    per_flag = flags.select(
        F.lit("quality_flag_type").alias("metric_type"), F.col("flag").alias("metric_key"),
        F.lit(None).cast("long").alias("total_rows"), F.col("n").alias("n_rows"))
    reuse = reuse.select(
        F.lit("template_reuse").alias("metric_type"), F.col("template_key").alias("metric_key"),
        F.lit(None).cast("long").alias("total_rows"), "n_rows", "template_pool", "template_idx")
    return (summary.unionByName(per_flag, allowMissingColumns=True)
            .unionByName(reuse, allowMissingColumns=True)
            .select("metric_type", "metric_key", "total_rows", "n_rows",
                    F.col("template_pool").cast("string"), F.col("template_idx").cast("long")))


_JOINED_SQL = "(SELECT e.*, c.model_name, c.task, c.task_reward, c.predicted_priority AS c_pp, " \
              "c.predicted_category AS c_pc, c.predicted_route AS c_pr " \
              "FROM env_log e LEFT JOIN client_log c ON e.email_id = c.email_id)"

MODEL_LEADERBOARD_SQL = f"""
SELECT model_name, task, CAST(count(*) AS BIGINT) n_graded_emails,
       avg(CASE WHEN priority_ok THEN 1.0 ELSE 0.0 END)::DOUBLE priority_accuracy,
       avg(CASE WHEN category_ok THEN 1.0 ELSE 0.0 END)::DOUBLE category_accuracy,
       avg(CASE WHEN route_ok THEN 1.0 ELSE 0.0 END)::DOUBLE route_accuracy,
       avg(CASE WHEN is_perfect THEN 1.0 ELSE 0.0 END)::DOUBLE perfect_match_rate,
       avg(task_reward) avg_task_reward,
       CAST(count(*) FILTER (WHERE is_phishing) AS BIGINT) n_phishing_emails_seen,
       avg(CASE WHEN category_ok AND route_ok THEN 1.0 ELSE 0.0 END) FILTER (WHERE is_phishing)::DOUBLE
         phishing_catch_rate
FROM {_JOINED_SQL} j WHERE model_name IS NOT NULL GROUP BY model_name, task
"""

CONFUSION_MATRIX_SQL = f"""
WITH j AS (SELECT * FROM {_JOINED_SQL} x WHERE model_name IS NOT NULL)
SELECT model_name, task, field, true_value, predicted_value, CAST(count(*) AS BIGINT) n FROM (
  SELECT model_name, task, 'priority' field, true_priority true_value, c_pp predicted_value FROM j
  UNION ALL SELECT model_name, task, 'category', true_category, c_pc FROM j
  UNION ALL SELECT model_name, task, 'route', true_route, c_pr FROM j)
GROUP BY ALL
"""

EPISODE_SUMMARY_SQL = f"""
SELECT episode_id, min(dt) episode_dt, CAST(count(*) AS BIGINT) n_steps, sum(shaped_reward) total_shaped_reward,
       avg(shaped_reward) avg_shaped_reward, max(current_streak) max_streak,
       bool_or(is_business_critical) had_business_critical_email, bool_or(is_phishing) had_phishing_email,
       max(step) final_step,
       -- any row at the highest step may supply these two; prefer a non-NULL value
       list(DISTINCT done) FILTER (WHERE step = ms AND done IS NOT NULL) reached_done,
       list(DISTINCT emails_remaining) FILTER (WHERE step = ms AND emails_remaining IS NOT NULL)
         emails_remaining_at_cutoff
FROM (SELECT *, max(step) OVER (PARTITION BY episode_id) ms FROM {_JOINED_SQL} x) j
WHERE episode_id IS NOT NULL GROUP BY episode_id
"""

LAST_STEP_SQL = f"""
SELECT episode_id, max(step) final_step,
       -- any row at the highest step may supply these two; prefer a non-NULL value
       list(DISTINCT done) FILTER (WHERE step = ms AND done IS NOT NULL) env_done,
       list(DISTINCT emails_remaining) FILTER (WHERE step = ms AND emails_remaining IS NOT NULL) emails_remaining
FROM (SELECT *, max(step) OVER (PARTITION BY episode_id) ms FROM {_JOINED_SQL} x) j
WHERE episode_id IS NOT NULL GROUP BY episode_id
"""

REWARD_COMPONENTS_SQL = f"""
SELECT episode_id, step AS env_step, email_id, model_name, task, shaped_reward,
""" + ",\n".join(
    f"  CASE WHEN json_type(TRY_CAST(reward_components AS JSON), '$.{k}') IN ('BIGINT','UBIGINT','DOUBLE') "
    f"THEN CAST(json_extract(TRY_CAST(reward_components AS JSON), '$.{k}') AS DOUBLE) END AS {k}"
    for k in REWARD_COMPONENTS) + f""",
  dt
FROM {_JOINED_SQL} j
"""

VIOLATION_RATE_SQL = """
SELECT CAST(count(*) AS BIGINT) total_rows,
       CAST(count(*) FILTER (WHERE email_quality_flags IS NOT NULL AND email_quality_flags <> '[]') AS BIGINT) n_flagged,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         (count(*) FILTER (WHERE email_quality_flags IS NOT NULL AND email_quality_flags <> '[]'))::DOUBLE / count(*) END rate
FROM env_log
"""

FLAG_COUNTS_SQL = """
WITH p AS (SELECT TRY_CAST(email_quality_flags AS JSON) j FROM env_log),
     a AS (SELECT unnest(CAST(j AS VARCHAR[])) flag FROM p
           WHERE json_type(j) = 'ARRAY' AND json_array_length(j) > 0
             AND list_bool_and(list_transform(CAST(json_extract(j, '$[*]') AS JSON[]),
                                              lambda x: json_type(x) IN ('VARCHAR', 'NULL'))))
SELECT flag, CAST(count(*) AS BIGINT) n FROM a WHERE flag IS NOT NULL GROUP BY flag ORDER BY n DESC, flag
"""

TEMPLATE_REUSE_SQL = """
SELECT template_pool || ':' || CAST(template_idx AS VARCHAR) template_key, template_pool, template_idx,
       CAST(count(*) AS BIGINT) n_rows
FROM env_log WHERE template_pool IS NOT NULL AND template_idx IS NOT NULL GROUP BY template_pool, template_idx
"""

DATA_QUALITY_SQL = f"""
SELECT 'quality_flag_summary' metric_type, NULL::VARCHAR metric_key, total_rows, n_flagged n_rows,
       NULL::VARCHAR template_pool, NULL::BIGINT template_idx FROM ({VIOLATION_RATE_SQL})
UNION ALL SELECT 'quality_flag_type', flag, NULL, n, NULL, NULL FROM ({FLAG_COUNTS_SQL})
UNION ALL SELECT 'template_reuse', template_key, NULL, n_rows, template_pool, template_idx FROM ({TEMPLATE_REUSE_SQL})
"""
