"""Jobs that move data: landing lines into the lake, log rows into the landing zone, and the lake into marts.

Every job writes under a fresh folder of the shared folder named by ``spark.checkpoint.dir`` (see
:mod:`inboxeval.session`) unless the caller passes its own roots.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import joins, marts, reports
from ..session import run_dir, stage
from ..sources import lake, landing, tables
from ..sources.runs import RunLake, new_run
from ..streaming import ingest
from . import checks as check_jobs

MARTS = ("reward_components", "model_leaderboard", "confusion_matrix", "episode_summary", "data_quality")
# Number of warehouse tests each log check stands for: one per checked column for the two column checks.
TEST_COUNT = {"check_not_null": 7, "check_accepted_values": 3}


@dataclass
class CompactResult:
    lake_root: str
    quarantine: str
    drift: str
    streams: tuple
    counts: DataFrame


def compact(lines: DataFrame, lake_root: str, quarantine: str, drift: str) -> CompactResult:
    """Classify landing lines once, append good rows to the day-partitioned lake per stream, set rejects aside
    with their reason, and record unknown keys per file.  Empty input writes nothing.

    The classification is staged in the shared folder, so that the three writes and the counts read it instead of
    parsing every line again.  The counts are those of the given lines, whatever the lake held before.
    """
    spark = lines.sparkSession
    c = stage(landing.classify(lines).where(~F.col("blank")), "landing-classified")
    written = {}
    for s in lake.LAKE_STREAMS:
        good = landing.conform(c, s)
        if not good.isEmpty():
            lake.write_lake(good, lake_root, s)
            written[s] = good
    bad = landing.rejects(c)
    has_bad = not bad.isEmpty()
    if has_bad:
        bad.write.mode("append").partitionBy("stream").parquet(quarantine)
    drift_rows = landing.unknown_keys(c).drop("dt")
    if not drift_rows.isEmpty():
        drift_rows.write.mode("append").parquet(drift)

    parts = []
    for s, good in written.items():
        parts.append(good.groupBy("dt").agg(F.count(F.lit(1)).alias("n_written"))
                     .select(F.lit(s).alias("stream"), "dt", "n_written", F.lit(0).cast("long").alias("n_rejected")))
    if has_bad:
        parts.append(bad.groupBy("stream", "dt").agg(F.count(F.lit(1)).alias("n_rejected"))
                     .select("stream", "dt", F.lit(0).cast("long").alias("n_written"), "n_rejected"))
    if parts:
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p)
        counts = u.groupBy("stream", "dt").agg(F.sum("n_written").cast("long").alias("n_written"),
                                               F.sum("n_rejected").cast("long").alias("n_rejected"))
    else:
        counts = spark.createDataFrame([], "stream string, dt date, n_written bigint, n_rejected bigint")
    return CompactResult(lake_root, quarantine, drift, tuple(written), counts)


def compact_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the landing lines table into a fresh lake; rows written and rejected per stream and day."""
    root = run_dir(spark, "compact_landing")
    res = compact(tables.landing_lines(spark, tables_dir), f"{root}/lake", f"{root}/quarantine", f"{root}/drift")
    return res.counts


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.schema_drift(tables.landing_lines(spark, tables_dir))


def land_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land both logs as JSON lines in a fresh landing folder and report what was read back per stream and day."""
    root = run_dir(spark, "land_events")
    lake.land_events(tables.env_log(spark, tables_dir), root, "env_steps")
    lake.land_events(tables.client_log(spark, tables_dir), root, "client_steps")
    back = lake.read_landed(spark, root, "env_steps").unionByName(lake.read_landed(spark, root, "client_steps"))
    return back.groupBy("stream", "day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.get_json_object("line", "$.email_id")).alias("n_email_ids"))


@dataclass
class Warehouse:
    root: str
    marts: dict
    tests: DataFrame
    tests_failed: int


def _failed_tests(results: dict) -> DataFrame:
    """Failing warehouse tests: one row per failing column for the column checks, one per other check."""
    parts = []
    for name, df in results.items():
        if name in TEST_COUNT:
            parts.append(df.select(F.lit(name).alias("check_name"), F.col("column_name").alias("test")).distinct())
        else:
            parts.append(df.limit(1).select(F.lit(name).alias("check_name"), F.lit(name).alias("test")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expose(env: DataFrame, client: DataFrame, joined: DataFrame, built: dict[str, DataFrame]) -> None:
    """Let SQL read the two logs, their join and the marts by name."""
    views = {"stg_env_steps": env, "stg_client_steps": client, "int_steps_joined": joined, **built}
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def write_marts(env: DataFrame, client: DataFrame, root: str) -> dict[str, DataFrame]:
    """Rebuild the five marts under ``root`` (replacing earlier ones), and expose all relations to SQL.

    The join of the two logs feeds four marts, so it is written once and read back rather than recomputed.
    """
    spark = env.sparkSession
    joined_path = f"{root}/steps_joined"
    joins.steps_joined(env, client).write.mode("overwrite").parquet(joined_path)
    joined = spark.read.parquet(joined_path)
    builders = {
        "reward_components": lambda: marts.reward_components(joined),
        "model_leaderboard": lambda: marts.model_leaderboard(joined),
        "confusion_matrix": lambda: marts.confusion_matrix(joined),
        "episode_summary": lambda: marts.episode_summary(joined),
        "data_quality": lambda: marts.data_quality(env),
    }
    built = {}
    for name, build in builders.items():
        path = f"{root}/marts/{name}"
        build().write.mode("overwrite").parquet(path)
        built[name] = spark.read.parquet(path)
    expose(env, client, joined, built)
    return built


def build_marts(env: DataFrame, client: DataFrame, root: str) -> Warehouse:
    """Write the marts and run the fourteen warehouse tests.  Marts are written even when tests fail."""
    built = write_marts(env, client, root)
    failed = _failed_tests(check_jobs.log_checks(env, client))
    return Warehouse(root, built, failed, failed.count())


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and persist the marts from the two logs; rows written per mart and the number of failing tests."""
    wh = build_marts(tables.env_log(spark, tables_dir), tables.client_log(spark, tables_dir),
                     run_dir(spark, "warehouse"))
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("mart"), "n_rows")
             for n, df in wh.marts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("tests_failed", F.lit(wh.tests_failed).cast("long"))


def refresh(spark: SparkSession, landing_root: str, root: str, env_history: DataFrame | None = None,
            client_history: DataFrame | None = None, gate: DataFrame | None = None) -> DataFrame:
    """Nightly refresh: compact landing files not seen before into the lasting lake under ``root``, rebuild the marts
    over the whole lake, run the warehouse tests, and publish the ranked leaderboard only when every test passes.

    Call it again with the same ``root``: a run without new landing files adds no rows.  Logs kept from before the
    lake can be given as history.  ``gate`` takes the result of a further quality gate (see
    :func:`inboxeval.plans.checks.gate`), of which any failed check blocks publishing too.  Each run writes its marts
    and its leaderboard to folders of its own, ``runs/<UTC time>-<id>/`` and ``published/<UTC time>-<id>/``, so readers
    of an earlier run are not disturbed.  Returns the leaderboard with the decision in ``published``.
    """
    store = RunLake(spark, f"{root}/lake")
    ingest.ingest_incremental(spark, landing_root, store, f"{root}/checkpoint")
    env, client = (store.read(s, schemas.STREAM_SCHEMA[s]) for s in lake.LAKE_STREAMS)
    env = env_history.unionByName(env) if env_history is not None else env
    client = client_history.unionByName(client) if client_history is not None else client
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    wh = build_marts(env, client, f"{root}/runs/{run}")
    ranked = reports.ranked_leaderboard(wh.marts["model_leaderboard"])
    published = wh.tests_failed == 0 and (gate is None or check_jobs.gate_passes(gate))
    if published:
        ranked.write.parquet(f"{root}/published/{run}")
    return ranked.withColumn("published", F.lit(published))


def rewrite_without_repeats(store: RunLake, logs: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rewrite both logs with one row for each event, and let the result take the place of all runs it was made from.

    The logs are those in ``store``, unless others are given.  Readers see the old rows until the rewritten ones are
    complete, so a rewrite that stops midway loses none.  Returns, per stream and day that held rows, how many there
    were, how many stayed and how many were removed.
    """
    run, counts, replaced = new_run("rewrite"), [], []
    for s in lake.LAKE_STREAMS:
        if logs is None:
            replaced += [f"{s}/{old}" for old in store.visible(s)]
        log = logs[s] if logs else store.read(s, schemas.STREAM_SCHEMA[s])
        store.write(lake.without_repeats(log), s, run)
        kept = store.read_run(s, schemas.STREAM_SCHEMA[s], run)
        both = log.select("dt", F.lit(0).alias("kept")).unionByName(kept.select("dt", F.lit(1).alias("kept")))
        counts.append(both.groupBy(F.lit(s).alias("stream"), "dt").agg(
            F.count_if(F.col("kept") == 0).alias("n_before"), F.count_if(F.col("kept") == 1).alias("n_kept")))
    store.finish(run, "rewrite", {}, replaces=replaced)
    return counts[0].unionByName(counts[1]).withColumn("n_removed", F.col("n_before") - F.col("n_kept"))


def repair_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the two logs without events that were delivered again, into a fresh lake; what was removed per day."""
    logs = {"env_steps": tables.env_log(spark, tables_dir), "client_steps": tables.client_log(spark, tables_dir)}
    return rewrite_without_repeats(RunLake(spark, f"{run_dir(spark, 'repair_lake')}/lake"), logs)
