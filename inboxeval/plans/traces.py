"""Export past evaluation runs to trace viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import traces
from ..session import run_dir
from ..sources import tables


def export_traces(spark: SparkSession, tables_dir: str, out: str | None = None, service: str = "email-triage") -> DataFrame:
    """Write both step logs as traces and return their spans.

    Under ``out``, by default a fresh ``traces-*`` folder of the shared folder: ``otlp`` has the spans as OTLP JSON lines by day,
    ``spans`` those of single steps as a table, and ``set_aside`` the rows of each log that no trace can hold.
    """
    root = out or run_dir(spark, "traces")
    env, client = tables.env_log(spark, tables_dir), tables.client_log(spark, tables_dir)
    for name, log, episode in (("env_log", env, "episode_id"), ("client_log", client, "session_id")):
        log.where(~traces.usable(episode)).write.parquet(f"{root}/set_aside/{name}")
    traces.step_spans(env, client).write.parquet(f"{root}/spans")
    steps = spark.read.parquet(f"{root}/spans")
    spans = steps.unionByName(traces.episode_spans(steps))
    traces.otlp_lines(spans, service).hint("rebalance", "dt").write.partitionBy("dt").text(f"{root}/otlp")
    return spans.select(*traces.SPAN_COLUMNS)
