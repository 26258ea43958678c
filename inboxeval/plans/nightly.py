"""One lasting lake, refreshed night after night: new landing files in, marts rebuilt, every check run, and published only
when all pass.

Each night is a run of the lake (see :mod:`inboxeval.sources.runs`).  Its row in the ledger is written last, so a night that
stops midway has changed nothing, and is done again by the next call.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import joins, reports
from ..session import run_dir, side_by_side, stage
from ..sources import lake, landing, tables
from ..sources.runs import RunLake, new_run
from ..streaming.ingest import write_lines
from . import checks, current, lakehouse


def run_night(store: RunLake, night: date, lines: DataFrame, files: DataFrame, history: dict[str, DataFrame],
              sources: DataFrame) -> None:
    """Take in the classified ``lines`` of the ``files`` that arrived on ``night``.

    ``history`` is what each log held before the lake, read where it is, and ``sources`` the outcome of the template and corpus
    checks, which join those of the logs in the gate.  Only the days that the new rows touch are computed
    again for the marts (see :mod:`inboxeval.plans.current`).  Marts go to ``marts/<run>``, and a published leaderboard to
    ``published/<run>``, so that readers of an earlier night are not disturbed.
    """
    run, earlier = new_run("night"), current.mart_runs(store, "night")
    counts = files.agg(F.count(F.lit(1)).alias("n_files"), *(F.sum(c).alias(c) for c in (*lake.LAKE_STREAMS, "n_rejected"))).first()
    store.write(files.select("file_path", F.col("arrived").alias("dt")), "files", run)
    write_lines(lines, store, run)
    env, client = (history[s].unionByName(store.read(s, schemas.STREAM_SCHEMA[s], run)) for s in lake.LAKE_STREAMS)
    days = current.reopened(store, env, [run]) if earlier else [r.dt for r in env.select("dt").distinct().collect()]
    gate = checks.gate(checks.log_checks(env, client)).unionByName(sources)
    marts = current.write_marts(store, run, env, client, days, earlier)
    lakehouse.expose(env, client, joins.steps_joined(env, client), marts)
    failed, *sizes = side_by_side(gate.where("status = 'fail'").count, env.count, client.count)
    if not failed:
        reports.ranked_leaderboard(marts["model_leaderboard"]).write.parquet(f"{store.root}/published/{run}")
    store.finish(run, "night", {**counts.asDict(), "lake_rows": sum(sizes), "failed_checks": failed,
                                "number": len(earlier)}, day=night, days=days)


def catch_up(store: RunLake, lines: DataFrame, history: dict[str, DataFrame], templates: DataFrame,
             corpus: DataFrame) -> DataFrame:
    """Run every night on which files arrived that no earlier run has taken in, in order; the ledger of all nights so far.

    Templates and corpus are the same for all nights of one call, so their checks run once, and each night's gate counts them.
    """
    taken = store.read("files", schemas.LANDING_FILES).select("file_path")
    classified = stage(landing.classify(lines.join(taken, "file_path", "left_anti")), "nightly-lines")
    files = stage(landing.arrivals(classified), "nightly-files")
    dated = stage(classified.join(files.select("file_path", "arrived"), "file_path"), "nightly-dated", by=("arrived",))
    nights = sorted(r.arrived for r in files.select("arrived").distinct().collect())
    if nights:
        sources = stage(checks.gate(checks.source_checks(templates, corpus)), "nightly-source-checks")
    for night in nights:
        new = F.col("arrived") == F.lit(night)
        run_night(store, night, dated.where(new), files.where(new), history, sources)
    facts = {n: F.col(f"facts.{f}").alias(n) for n, f in (
        ("n_files", "n_files"), ("env_rows", "env_steps"), ("client_rows", "client_steps"), ("n_rejected", "n_rejected"),
        ("lake_rows", "lake_rows"), ("failed_checks", "failed_checks"))}
    return store.ledger().where("task = 'night'").select(
        F.col("day").alias("run_date"), *facts.values(), (F.col("facts.failed_checks") == 0).alias("published")).orderBy("run_date")


def nightly_runs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All nights of the landing zone over the lake at ``root``, by default a fresh one under the shared folder."""
    history = {"env_steps": tables.env_log(spark, tables_dir), "client_steps": tables.client_log(spark, tables_dir)}
    return catch_up(RunLake(spark, root or run_dir(spark, "nightly_runs")), tables.landing_lines(spark, tables_dir), history,
                    tables.mail_templates(spark, tables_dir), tables.mail_corpus(spark, tables_dir))
