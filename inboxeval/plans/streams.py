"""Streaming jobs run to completion over the tables (``availableNow``), for scheduled or one-off catch-up runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import run_dir
from ..sources.runs import RunLake
from ..sources.tables import table_path
from ..streaming import live, metrics, rescore, watch


def _as_stream_source(path: str) -> str:
    """A file stream source needs a folder or a glob; a single table file is given as a one-file glob."""
    return path[:-len(".parquet")] + "[.]parquet" if path.endswith(".parquet") else path


def stream_client_metrics(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per model and task client metrics, maintained by a checkpointed streaming aggregation over client_log."""
    root = run_dir(spark, "client_metrics")
    src = metrics.client_stream(spark, _as_stream_source(table_path(tables_dir, "client_log")), max_files_per_trigger)
    metrics.run_client_metrics(src, f"{root}/metrics", f"{root}/checkpoint")
    return metrics.current_metrics(spark, f"{root}/metrics")


def rescore_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all episodes, kept up as their answers stream in."""
    root = run_dir(spark, "rescore_stream")
    store = RunLake(spark, f"{root}/lake")
    rescore.run_rescore_stream(spark, _as_stream_source(table_path(tables_dir, "model_responses")),
                               table_path(tables_dir, "mail_corpus"), store, f"{root}/checkpoint")
    return rescore.read_scored(store)


def live_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress, score and streaks of every episode, kept up as its answers stream in."""
    root = run_dir(spark, "live_episodes")
    live.run_live_episodes(spark, _as_stream_source(table_path(tables_dir, "model_responses")),
                           table_path(tables_dir, "mail_corpus"), f"{root}/blocks", f"{root}/checkpoint")
    return live.current_episodes(spark, f"{root}/blocks")


def watch_runs(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Counts and alarms of every evaluation run, kept up as landing lines of both sides stream in."""
    root = run_dir(spark, "watch_runs")
    r = spark.readStream.schema(schemas.LANDING_LINES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    watch.watch(r.parquet(_as_stream_source(table_path(tables_dir, "landing_lines"))), f"{root}/runs", f"{root}/checkpoint")
    return watch.current_runs(spark, f"{root}/runs")
