"""Marts that follow the lake: each refresh computes only the days that new rows reopen, and merges them with the rest.

A day is reopened by a new env row of that day, or by a new client row that answers an email of it.  Its parts (see
:mod:`inboxeval.operators.daily`) are written again, and the ledger names the run that holds each day's latest parts.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..operators import daily, joins
from ..session import side_by_side, stage
from ..sources import lake
from ..sources.runs import RunLake, new_run


def mart_runs(store: RunLake, task: str = "marts") -> list:
    """The finished runs of ``task`` that computed marts, in order."""
    return store.ledger().where((F.col("task") == task) & F.col("facts")["number"].isNotNull()).orderBy(
        F.col("facts")["number"]).collect()


def _latest(runs: list) -> dict[date, str]:
    return {day: r.run for r in runs for day in r.days}


def _logs(store: RunLake, history: dict[str, DataFrame]) -> list[DataFrame]:
    return [history[s].unionByName(store.read(s, schemas.STREAM_SCHEMA[s])) for s in lake.LAKE_STREAMS]


def _on(days: list[date]) -> Column:
    """Whether a row is of one of the days; one of them may be null."""
    known = F.col("dt").isin([d for d in days if d])
    return known | F.col("dt").isNull() if None in days else known


def reopened(store: RunLake, env: DataFrame, new: list[str]) -> list[date]:
    """The days that rows of ``new`` runs touch; of the other rows, only email ids are read."""
    env_days, answered = (store.read_run(s, schemas.STREAM_SCHEMA[s], new[0]) for s in lake.LAKE_STREAMS)
    for run in new[1:]:
        env_days = env_days.unionByName(store.read_run("env_steps", schemas.ENV_LOG, run))
        answered = answered.unionByName(store.read_run("client_steps", schemas.CLIENT_LOG, run))
    touched = env.join(answered.select("email_id"), "email_id", "left_semi").select("dt")
    return [r.dt for r in touched.unionByName(env_days.select("dt")).distinct().collect()]


def write_marts(store: RunLake, run: str, env: DataFrame, client: DataFrame, days: list[date],
                earlier: list) -> dict[str, DataFrame]:
    """Compute ``days`` as part of ``run``, and merge them with the other days of the ``earlier`` runs; the five marts."""
    env = env.where(_on(days))
    parts = daily.day_parts(env, stage(joins.steps_joined(env, client).select(*daily.JOINED), "marts-joined"))
    side_by_side(*(partial(store.write, part, f"parts/{name}", run) for name, part in parts.items()))
    latest = _latest(earlier) | dict.fromkeys(days, run)
    merged = daily.merge_parts({n: store.read_days(f"parts/{n}", p.schema, latest) for n, p in parts.items()})
    # The reward components have one row per step: their days' parts are the mart.
    paths = {name: f"{store.root}/marts/{run}/{name}" for name in merged if name != "reward_components"}
    side_by_side(*(partial(merged[name].write.parquet, path) for name, path in paths.items()))
    return merged | {name: store.spark.read.schema(merged[name].schema).parquet(path) for name, path in paths.items()}


def refresh_marts(store: RunLake, history: dict[str, DataFrame]) -> list[date]:
    """Bring the marts up to date with ``history`` and all runs of ``store``; the days that were computed.

    The first call computes every day.  Without new runs nothing is computed.
    """
    runs, (env, client) = mart_runs(store), _logs(store, history)
    covered = {run for r in runs for run in r.covers}
    new = [r.run for r in store.ledger().where("task != 'marts'").select("run").collect() if r.run not in covered]
    if runs and not new:
        return []
    if runs:
        days = reopened(store, env, new)
    else:
        days = [r.dt for r in env.select("dt").distinct().collect()]
    run = new_run("marts")
    write_marts(store, run, env, client, days, runs)
    store.finish(run, "marts", {"number": len(runs)}, days=days, covers=new)
    return days


def read_marts(store: RunLake, history: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five marts as the last refresh left them."""
    runs, (env, client) = mart_runs(store), _logs(store, history)
    parts = daily.day_parts(env, joins.steps_joined(env, client))
    found = {}
    for name, mart in daily.merge_parts(parts).items():  # for their columns only
        if name == "reward_components":
            found[name] = store.read_days(f"parts/{name}", parts[name].schema, _latest(runs))
        else:
            found[name] = store.spark.read.schema(mart.schema).parquet(f"{store.root}/marts/{runs[-1].run}/{name}")
    return found


def day_report(store: RunLake, history: dict[str, DataFrame]) -> DataFrame:
    """Per day whether it was reopened since the first refresh, its joined rows then and now, and its task reward now."""
    runs, (env, client) = mart_runs(store), _logs(store, history)
    schema = daily.day_parts(env, joins.steps_joined(env, client))["days"].schema
    first = store.read_run("parts/days", schema, runs[0].run).select("dt", F.col("n_rows").alias("n_before"))
    reopened = sorted({day for r in runs[1:] for day in r.days})
    now = store.read_days("parts/days", schema, _latest(runs))
    return now.join(first, "dt", "left").select(
        "dt", F.col("dt").isin(reopened).alias("reopened"), F.coalesce("n_before", F.lit(0)).alias("n_before"),
        F.col("n_rows").alias("n_after"), F.col("reward").alias("reward_after"))
