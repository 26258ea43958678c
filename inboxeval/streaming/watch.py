"""Watch running evaluations: alarms on episodes that show a broken harness, parser or model connection.

The stream keeps, per email, whether the environment has logged it, which client events were counted, and which of them still
wait for the environment's side.  It puts out changes of counts, so an event that comes late, twice or before its counterpart
corrects the counts of its run once, and the counts of a run are the sums of its changes.  No event is ever too late.  Client
events without an email have nothing to wait for and are spread by their content.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import schemas
from ..rubric import DEFAULT_CATEGORY, DEFAULT_PRIORITY, DEFAULT_ROUTE
from ..sources import landing

RUN = ["session_id", "model_name", "task"]
COUNTS = ["n_answers", "n_unmatched", "n_empty", "n_silent"]
# Alarms in the order in which they are listed, and the count that raises each.
ALARMS = {"unmatched": "n_unmatched", "empty": "n_empty", "silent": "n_silent"}
_CHANGES = "session_id string, model_name string, task string, " + ", ".join(f"{c} bigint" for c in COUNTS)
_STATE = "logged boolean, counted array<bigint>, sessions array<string>, models array<string>, tasks array<string>"
# Marks the key of a client event without an email; no real email id starts with it.
_NO_EMAIL = "\u0000no-email:"


def run_events(lines: DataFrame) -> DataFrame:
    """What the counts need of every good landing line."""
    good = landing.classify(lines).where(~F.col("blank") & F.col("reason").isNull())
    # As one generated row, so that the planner doesn't follow the parsing expressions into everything derived from them.
    fields = good.select(F.inline(F.array(F.struct("stream", *(
        F.try_variant_get("_v", f"$.{name}", kind.simpleString()).alias(name) for name, kind in schemas.CLIENT_EVENT_FIELDS)))))
    # Text that two client events share only if they agree in every field.
    content = F.to_json(F.struct(*(name for name, _ in schemas.CLIENT_EVENT_FIELDS)))
    defaults = ((F.col("predicted_priority") == DEFAULT_PRIORITY) & (F.col("predicted_category") == DEFAULT_CATEGORY)
                & (F.col("predicted_route") == DEFAULT_ROUTE))
    return fields.where("stream = 'client_steps' or email_id is not null").select(
        F.coalesce("email_id", F.concat(F.lit(_NO_EMAIL), F.md5(content))).alias("email"), F.xxhash64(content).alias("content"),
        (F.col("stream") == "env_steps").alias("is_env"), *RUN,
        F.coalesce(F.col("error") == "empty_llm_response", F.lit(False)).alias("is_empty"),
        F.coalesce(defaults & F.col("error").isNull(), F.lit(False)).alias("is_silent"))


def _match(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes that an email's new events make, one row per run."""
    logged, counted, *waiting = state.get if state.exists else (False, [], [], [], [])
    counted, waiting, changes = set(counted), list(zip(*waiting)), defaultdict(lambda: dict.fromkeys(COUNTS, 0))
    for batch in batches:
        for event in batch["event"]:
            if event["is_env"]:
                logged = True
            elif event["content"] not in counted:
                counted.add(event["content"])
                run = tuple(event[c] for c in RUN)
                waiting.append(run)
                changes[run]["n_answers"] += 1
                changes[run]["n_unmatched"] += 1
                changes[run]["n_empty"] += event["is_empty"]
                changes[run]["n_silent"] += event["is_silent"]
    if logged:
        for run in waiting:
            changes[run]["n_unmatched"] -= 1
        waiting = []
    state.update((logged, sorted(counted), *([run[k] for run in waiting] for k in range(len(RUN)))))
    if changes:
        yield pd.DataFrame({"change": [{**dict(zip(RUN, run)), **counts} for run, counts in changes.items()]})


def watch(lines: DataFrame, out: str, checkpoint: str, timeout_s: int | None = None) -> None:
    """Take in every landing line not yet seen.  Each batch adds its changes of counts to ``<out>/changes`` and then the alarms of
    the runs it touched, as they stand, to ``<out>/alarms``."""
    spark = lines.sparkSession
    events = run_events(lines)
    # Most emails have two or three events, so setting up pandas columns is most of the work: one goes in and one comes out.
    events = events.select("email", F.struct(*(c for c in events.columns if c != "email")).alias("event"))
    changes = events.groupBy("email").applyInPandasWithState(
        _match, f"change struct<{_CHANGES}>", _STATE, "update", GroupStateTimeout.NoTimeout).select("change.*")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(*RUN).agg(*(F.sum(c).alias(c) for c in COUNTS))
        sums.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{out}/changes")
        touched = _changes(spark, out).where(F.col("batch_id") == batch_id).select(F.struct(*RUN).alias("run")).distinct()
        now = current_runs(spark, out).withColumn("run", F.struct(*RUN)).join(touched, "run", "left_semi").drop("run")
        (now.where(F.size("alarms") > 0).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(f"{out}/alarms"))

    q = (changes.writeStream.outputMode("update").foreachBatch(add_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination(timeout_s)


def _changes(spark: SparkSession, out: str) -> DataFrame:
    """Changes per batch and run.  A batch that was done again after a stop has written the same rows twice."""
    return spark.read.schema(f"{_CHANGES}, batch_id bigint").parquet(f"{out}/changes").distinct()


def current_runs(spark: SparkSession, out: str) -> DataFrame:
    """Every run as it stands: its counts, and an alarm for each that is more than half of its answers."""
    runs = _changes(spark, out).groupBy(*RUN).agg(*(F.sum(c).alias(c) for c in COUNTS))
    raised = F.array(*(F.when(2 * F.col(c) > F.col("n_answers"), F.lit(name)) for name, c in ALARMS.items()))
    return runs.withColumn("alarms", F.array_compact(raised))
