"""Jobs over model answers: extraction, truth, grading and task scoring."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.payload import is_object, recover_json as recover_json_value
from ..operators import audit, extract, grading, marts, rescoring, rubrics, truth
from ..rubric import DEFAULT_RUBRIC, TASKS, Rubric
from ..session import run_dir, stage
from ..sources import lake, tables


def _extracted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient decisions and parse diagnostics for every answer; the long answer text is dropped here."""
    r = tables.model_responses(spark, tables_dir)
    r = extract.parse_diagnostics(extract.extract_lenient(r))
    return r.drop("raw_text")


def decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers with their lenient labels, diagnostics, payload texts and the truth of their email."""
    return truth.attach_truth(_extracted(spark, tables_dir), tables.mail_corpus(spark, tables_dir))


def extract_strict(spark: SparkSession, tables_dir: str, validate: bool = True) -> DataFrame:
    r = tables.model_responses(spark, tables_dir)
    return extract.extract_strict(r, validate=validate).select("response_id", "priority", "category", "route")


def extract_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = extract.extract_lenient(tables.model_responses(spark, tables_dir))
    return r.select("response_id", "priority", "category", "route", "priority_layer", "category_layer",
                    "route_layer")


def parse_layer_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which extraction layer answered each field, as shares per model and task."""
    return extract.layer_mix(extract.extract_lenient(tables.model_responses(spark, tables_dir)))


def parse_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _extracted(spark, tables_dir).select("response_id", "parse_ok", "empty_response", "snippet", "error",
                                                "action_plan", "threat_report")


def recover_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct payload text of the client log, with the JSON value salvaged from it."""
    c = tables.client_log(spark, tables_dir)
    pairs = c.select(F.inline(F.array(
        F.struct(F.lit("action_plan").alias("payload"), F.col("action_plan").alias("text")),
        F.struct(F.lit("threat_report").alias("payload"), F.col("threat_report").alias("text")))))
    pairs = pairs.where(F.col("text").isNotNull()).distinct()
    v = pairs.withColumn("_v", recover_json_value("text"))
    return v.select("payload", "text", F.to_json("_v").alias("value"),
                    F.when(F.col("_v").isNotNull(), is_object("_v")).alias("is_object"))


def attach_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = tables.model_responses(spark, tables_dir).select("response_id", "email_id")
    return truth.attach_truth(r, tables.mail_corpus(spark, tables_dir)).select(
        "response_id", "email_id", *[c for c in truth.TRUTH_COLUMNS])


def grade_decisions(spark: SparkSession, tables_dir: str, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    return grading.grade_decisions(decisions(spark, tables_dir), rubric).select(
        "response_id", "priority_ok", "category_ok", "route_ok", "n_correct", "is_perfect", "base_score")


def score_spam(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grading.score_spam(decisions(spark, tables_dir)).select("response_id", "score")


def score_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grading.score_priority(decisions(spark, tables_dir)).select("response_id", "score")


def score_full_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grading.score_full_triage(decisions(spark, tables_dir)).select("response_id", "score")


def score_escalation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grading.score_escalation(decisions(spark, tables_dir)).select("response_id", "score")


def score_action_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rubric score of every answer's action plan (0 when it has none)."""
    return rubrics.score_action_plan(decisions(spark, tables_dir)).select("response_id", "task", "score")


def score_threat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rubric score of every answer's threat report (0.15 or 0 when it has none)."""
    return rubrics.score_threat_report(decisions(spark, tables_dir)).select("response_id", "task", "score")


def task_scores(d: DataFrame, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """Adds ``raw_reward`` (the scorer named by the row's task) and the clamped ``task_reward``."""
    d = grading.score_spam(d).withColumnRenamed("score", "_s_spam")
    d = grading.score_priority(d).withColumnRenamed("score", "_s_priority")
    d = grading.score_full_triage(d, rubric).withColumnRenamed("score", "_s_full")
    d = d.drop("priority_ok", "category_ok", "route_ok")
    d = grading.score_escalation(d).withColumnRenamed("score", "_s_escalation")
    t = F.col("task")
    d = rubrics.score_action_plan(d, score="_s_plan", only=t == TASKS[4])
    d = rubrics.score_threat_report(d, score="_s_threat", only=t == TASKS[5])
    raw = (F.when(t == TASKS[0], F.col("_s_spam")).when(t == TASKS[1], F.col("_s_priority"))
           .when(t == TASKS[2], F.col("_s_full")).when(t == TASKS[3], F.col("_s_escalation"))
           .when(t == TASKS[4], F.col("_s_plan")).when(t == TASKS[5], F.col("_s_threat")))
    d = d.withColumn("raw_reward", raw)
    d = d.withColumn("task_reward", grading.clamp_reward(F.col("raw_reward"), rubric))
    return d.drop("_s_spam", "_s_priority", "_s_full", "_s_escalation", "_s_plan", "_s_threat")


def task_rewards(spark: SparkSession, tables_dir: str, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    return task_scores(decisions(spark, tables_dir), rubric).select("response_id", "task", "task_reward")


# The comparison rubric of ``score_tasks_under_rubric``: category and route weigh as much as priority.
EQUAL_FIELD_WEIGHTS = replace(DEFAULT_RUBRIC, category_weight=1.0, route_weight=1.0)


def compare_rubrics(d: DataFrame, base: Rubric = DEFAULT_RUBRIC, alt: Rubric = EQUAL_FIELD_WEIGHTS) -> DataFrame:
    """Per model and task: answers, mean clamped task reward under ``base`` and under ``alt``, their difference,
    the share of answers whose reward changed, and the model's rank within the task under each.

    Both scorings are column arithmetic over the same extracted decisions, so the answers are parsed and joined to
    their truth once; only the per-(model, task) aggregate is ranked, in a window over that small table.
    """
    a = task_scores(d, base).withColumnRenamed("task_reward", "_r_base").drop("raw_reward")
    b = task_scores(a, alt).withColumnRenamed("task_reward", "_r_alt")
    agg = b.groupBy("model_name", "task").agg(
        F.count(F.lit(1)).alias("n_answers"), F.avg("_r_base").alias("avg_reward"),
        F.avg("_r_alt").alias("avg_reward_alt"), F.avg(F.col("_r_alt") - F.col("_r_base")).alias("reward_delta"),
        F.avg(F.when(F.col("_r_alt") != F.col("_r_base"), 1.0).otherwise(0.0)).alias("changed_share"))

    def rank(c):
        return F.row_number().over(Window.partitionBy("task").orderBy(F.desc_nulls_last(c), F.asc("model_name")))

    return agg.withColumns({"rank": rank("avg_reward"), "rank_alt": rank("avg_reward_alt")})


def score_tasks_under_rubric(spark: SparkSession, tables_dir: str, base: Rubric = DEFAULT_RUBRIC,
                             alt: Rubric = EQUAL_FIELD_WEIGHTS) -> DataFrame:
    """How re-scoring every logged answer under ``alt`` instead of ``base`` moves each model's task reward."""
    return compare_rubrics(decisions(spark, tables_dir), base, alt)


def severity_terms(spark: SparkSession, tables_dir: str, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    return grading.severity_terms(decisions(spark, tables_dir), rubric).select(
        "response_id", "urgency_multiplier", "overload_penalty", "response_time_penalty")


def phishing_terms(spark: SparkSession, tables_dir: str, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    return grading.phishing_terms(decisions(spark, tables_dir), rubric).select(
        "response_id", "phishing_bonus", "miss_penalty")


def completion_rewards(spark: SparkSession, tables_dir: str, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """Offline training reward of each answer, scored from its tags without validation."""
    r = extract.extract_strict(tables.model_responses(spark, tables_dir), validate=False).drop("raw_text")
    d = truth.attach_truth(r, tables.mail_corpus(spark, tables_dir))
    return grading.completion_rewards(d, rubric).select("response_id", "reward")


def rescore_episodes(spark: SparkSession, tables_dir: str, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """Env-side rows (shaped reward and components) recomputed for every step whose email is known.

    The episode terms read the decisions several times, so the decisions are extracted once and staged in the
    shared folder (only the columns the re-scoring needs) rather than parsed from the answer text on every read.
    """
    d = stage(decisions(spark, tables_dir).select(*rescoring.INPUT_COLUMNS), "rescore-decisions")
    return rescoring.rescore_episodes(d, rubric)


def evaluate_responses(spark: SparkSession, tables_dir: str, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """The step-log rows of all answers as landing events: ``(response_id, stream, dt, line)``.

    The env side has a re-scored row for each step, the client side, for each answer, the extracted labels, diagnostics and clamped task reward;
    both read the answers' extraction and truth join, staged once in the shared folder.  The lines can be
    compacted like any landing file.
    """
    d = stage(decisions(spark, tables_dir), "evaluate-decisions")
    env = rescoring.rescore_episodes(d, rubric)
    client = rescoring.client_rows(task_scores(d, rubric))
    return (to_lines(env, "env_steps").unionByName(to_lines(client, "client_steps")))


def to_lines(rows: DataFrame, stream: str) -> DataFrame:
    """Rows of one stream as landing lines (JSON objects with NULLs written as null), keeping ``response_id``."""
    events = lake.to_landing_events(rows, stream, keep=("response_id",))
    body = F.to_json(F.struct(*[F.col(n) for n, _ in schemas.STREAM_FIELDS[stream]]),
                     {"ignoreNullFields": "false"})
    return events.select("response_id", F.lit(stream).alias("stream"), "dt", body.alias("line"))


def audit_step_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Logged steps against their stored evidence, counted per day and field.  The differing values are written to
    ``out``, one row each, by day; by default to a fresh ``audit-*`` folder of the shared folder."""
    root = out or run_dir(spark, "audit")
    compared = audit.compare_steps(tables.env_log(spark, tables_dir), tables.model_responses(spark, tables_dir),
                                   tables.mail_corpus(spark, tables_dir))
    compared.write.parquet(f"{root}/compared")
    compared = spark.read.parquet(f"{root}/compared")
    (compared.select("dt", "episode_id", "step", "email_id", F.inline("differences"))
     .write.partitionBy("dt").parquet(f"{root}/differences"))
    return audit.count_differences(compared)


def evaluate_and_rank(spark: SparkSession, tables_dir: str, out: str | None = None,
                      rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """From raw answers to a leaderboard: both scored step logs and the ranking are written under ``out``, by default a
    fresh ``ranking-*`` folder of the shared folder.

    Of several answers of one model to the same email at the same step of a task, the latest counts.
    """
    root = out or run_dir(spark, "ranking")
    same = Window.partitionBy("model_name", "task", "episode_id", "step", "email_id").orderBy(F.desc("response_id"))
    latest = (decisions(spark, tables_dir).where("model_name is not null")
              .withColumn("_again", F.row_number().over(same)).where("_again = 1").drop("_again"))
    d = stage(latest, "ranking-decisions")
    scored = task_scores(d, rubric)
    for stream, rows in (("env_steps", rescoring.rescore_episodes(d, rubric)), ("client_steps", rescoring.client_rows(scored))):
        lake.write_lake(rows.select(*schemas.STREAM_SCHEMA[stream].names), root, stream)
    board = marts.model_leaderboard(grading.grade_decisions(scored, rubric))
    best = Window.partitionBy("task").orderBy(F.desc_nulls_last("avg_task_reward"), "model_name")
    board.select(*(c for c in board.columns if c != "avg_task_reward"), "avg_task_reward",
                 F.row_number().over(best).alias("rank")).write.parquet(f"{root}/leaderboard")
    return spark.read.parquet(f"{root}/leaderboard")
