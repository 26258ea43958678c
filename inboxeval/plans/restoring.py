"""Find answers whose step events never reached the logs, and rebuild those events from the stored answers and emails."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import extract, grading, rescoring, truth
from ..rubric import DEFAULT_RUBRIC, Rubric
from ..session import run_dir
from ..sources import lake, landing, tables
from .evaluation import task_scores

# Marks the made-up episode of an answer that names none; no real episode id starts with it.
_ALONE = "\u0000alone:"


def landed_ids(lines: DataFrame) -> DataFrame:
    """``stream`` and ``email_id`` of every good landing line."""
    good = landing.classify(lines).where(~F.col("blank") & F.col("reason").isNull())
    return good.select("stream", F.try_variant_get("_v", "$.email_id", "string").alias("email_id"))


def lost_events(responses: DataFrame, corpus: DataFrame, events: DataFrame) -> DataFrame:
    """One row per stream and answered email of the corpus that none of ``events`` (``stream, email_id``) carries, with the
    last answer to that email.

    All ids meet in one grouped count, which combines repeated ids before they are shuffled.
    """
    ids = [responses.select("email_id", "response_id", F.lit("answer").alias("found")),
           corpus.select("email_id", F.lit(None).cast("long").alias("response_id"), F.lit("email").alias("found")),
           events.select("email_id", F.lit(None).cast("long").alias("response_id"), F.col("stream").alias("found"))]
    seen = reduce(DataFrame.unionByName, ids).where("email_id is not null").groupBy("email_id").agg(
        F.max("response_id").alias("response_id"), *(F.max(F.col("found") == s).alias(s) for s in ("email", *lake.LAKE_STREAMS)))
    streams = F.array_compact(F.array(*(F.when(~F.col(s), F.lit(s)) for s in lake.LAKE_STREAMS)))
    return seen.where(F.col("email") & F.col("response_id").isNotNull()).select(
        F.explode(streams).alias("stream"), "email_id", "response_id")


def _decisions(responses: DataFrame, corpus: DataFrame) -> DataFrame:
    answers = extract.parse_diagnostics(extract.extract_lenient(responses)).drop("raw_text")
    return truth.attach_truth(answers, corpus)


def restore_events(responses: DataFrame, corpus: DataFrame, events: DataFrame, root: str,
                   rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """Write the events that ``events`` lacks to a lake under ``root``, in each stream's schema and under the answer's UTC day,
    and return one row for each with its labels and grade.

    An environment event holds rewards that depend on the episode so far, so the episodes of lost events are scored again as a
    whole.  Only lost answers and those episodes are parsed.
    """
    spark = responses.sparkSession
    lost_events(responses, corpus, events).write.parquet(f"{root}/lost")
    lost = spark.read.parquet(f"{root}/lost")
    graded = grading.grade_decisions(_decisions(responses.join(lost, "response_id", "left_semi"), corpus), rubric)
    graded.write.parquet(f"{root}/answers")
    answers = spark.read.parquet(f"{root}/answers")

    missing = {s: lost.where(F.col("stream") == s).select("response_id") for s in lake.LAKE_STREAMS}
    client = answers.drop("priority_ok", "category_ok", "route_ok").join(missing["client_steps"], "response_id", "left_semi")
    episode = F.coalesce("episode_id", F.concat(F.lit(_ALONE), F.col("response_id")))
    of_episodes = responses.withColumn("episode_id", episode)
    broken = answers.join(missing["env_steps"], "response_id", "left_semi").select(episode.alias("episode_id")).distinct()
    whole = _decisions(of_episodes.join(broken, "episode_id", "left_semi"), corpus).select(*rescoring.INPUT_COLUMNS)
    whole.write.parquet(f"{root}/episodes")
    env = rescoring.rescore_episodes(spark.read.parquet(f"{root}/episodes"), rubric).join(
        missing["env_steps"], "response_id", "left_semi")
    env = env.withColumn("episode_id", F.when(~F.col("episode_id").startswith(_ALONE), F.col("episode_id")))
    for stream, rows in (("env_steps", env), ("client_steps", rescoring.client_rows(task_scores(client, rubric)))):
        lake.write_lake(rows.select(*schemas.STREAM_SCHEMA[stream].names), f"{root}/restored", stream)
    return lost.join(answers.drop("email_id"), "response_id").select(
        "stream", "email_id", "response_id", "model_name", "task", "episode_id", "step",
        *(F.col(f).alias(f"predicted_{f}") for f in ("priority", "category", "route")), "is_perfect", "base_score")


def restore_lost_steps(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Restore what neither the step logs nor the landing lines hold.  The events go to ``<out>/restored``, by default in a fresh
    ``restored-*`` folder of the shared folder."""
    logs = {"env_steps": tables.env_log(spark, tables_dir), "client_steps": tables.client_log(spark, tables_dir)}
    logged = [log.select(F.lit(s).alias("stream"), "email_id") for s, log in logs.items()]
    events = reduce(DataFrame.unionByName, logged, landed_ids(tables.landing_lines(spark, tables_dir)))
    return restore_events(tables.model_responses(spark, tables_dir), tables.mail_corpus(spark, tables_dir), events,
                          out or run_dir(spark, "restored"))
