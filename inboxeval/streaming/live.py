"""Follow running episodes live: progress, missing steps, score and streaks, whatever the order in which answers arrive.

An episode is cut into blocks of consecutive steps.  The stream keeps, per block, the latest answer to each of its steps, and
puts out the block's summary whenever it changes: a few numbers, among them the runs of perfect answers at its end and within
it.  Summaries of neighbouring blocks merge into that of both.  So an answer that comes late or twice changes one block, a
long episode is spread over many tasks, and no state grows beyond one block's steps.  No answer is ever too late.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import schemas
from ..operators import extract, grading, truth

BLOCK_STEPS = 1024
_STATE = "steps array<bigint>, answers array<bigint>, scores array<double>, perfect array<boolean>"
_SUMMARY = "n_steps bigint, n_counted bigint, last_step bigint, score double, lead bigint, tail bigint, best bigint"
_FIELDS = [f.split()[0] for f in _SUMMARY.split(", ")]


def graded_answers(responses: DataFrame, corpus: DataFrame) -> DataFrame:
    """What the episodes' state needs of each answer whose email is known."""
    answers = extract.extract_lenient(responses).drop("raw_text")
    graded = grading.grade_decisions(truth.attach_truth(answers, corpus))
    return graded.select("episode_id", F.floor(F.col("step") / BLOCK_STEPS).alias("block"), "step", "response_id",
                         "base_score", "is_perfect")


def summarise(steps: np.ndarray, scores: np.ndarray, perfect: np.ndarray) -> tuple:
    """The summary of a block's steps, given in order."""
    breaks = np.flatnonzero(~perfect)
    runs = np.diff(np.concatenate([[-1], breaks, [len(steps)]])) - 1
    return (len(steps), int((steps > 0).sum()), int(steps[-1]), float(scores.sum()), int(runs[0]), int(runs[-1]),
            int(runs.max()))


def _update_block(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    columns = ["step", "response_id", "base_score", "is_perfect"]
    known = pd.DataFrame(dict(zip(columns, state.get))) if state.exists else None
    for batch in batches:
        both = pd.concat([known, batch[columns]]) if known is not None else batch[columns]
        known = both.sort_values(["step", "response_id"]).drop_duplicates("step", keep="last")
    state.update(tuple(known[c].tolist() for c in columns))
    summary = summarise(known.step.to_numpy(), known.base_score.to_numpy(), known.is_perfect.to_numpy(bool))
    yield pd.DataFrame([(*key, *summary)], columns=["episode_id", "block", *_FIELDS])


def run_live_episodes(spark: SparkSession, responses_path: str, corpus_path: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, timeout_s: int | None = None) -> None:
    """Take in every answer file not yet seen, and append the summaries of the blocks that changed to ``out``."""
    r = spark.readStream.schema(schemas.MODEL_RESPONSES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    answers = graded_answers(r.parquet(responses_path), spark.read.schema(schemas.MAIL_CORPUS).parquet(corpus_path))
    blocks = answers.groupBy("episode_id", "block").applyInPandasWithState(
        _update_block, f"episode_id string, block bigint, {_SUMMARY}", _STATE, "update", GroupStateTimeout.NoTimeout)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out)

    q = (blocks.writeStream.outputMode("update").foreachBatch(append_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination(timeout_s)


def current_episodes(spark: SparkSession, out: str) -> DataFrame:
    """Every episode as it stands: the latest summaries of its blocks, merged in step order."""
    blocks = spark.read.parquet(out).groupBy("episode_id", "block").agg(
        F.max(F.struct("batch_id", *_FIELDS)).alias("s"))
    merged = blocks.groupBy("episode_id").agg(F.sort_array(F.collect_list(F.struct("block", "s"))).alias("blocks"))
    runs = """aggregate(blocks, struct(0L as best, 0L as tail), (a, b) -> struct(
        greatest(a.best, b.s.best, a.tail + b.s.lead) as best,
        b.s.tail + if(b.s.tail = b.s.n_steps, a.tail, 0L) as tail))"""

    def total(field: str, zero: str) -> str:
        return f"aggregate(blocks, {zero}, (a, b) -> a + b.s.{field})"

    last = F.element_at("blocks", -1)["s"]["last_step"]
    return merged.withColumn("runs", F.expr(runs)).select(
        "episode_id", F.expr(total("n_steps", "0L")).alias("n_steps"), last.alias("last_step"),
        F.greatest(last - F.expr(total("n_counted", "0L")), F.lit(0)).alias("missing_steps"),
        F.expr(total("score", "0D")).alias("total_base_score"), F.col("runs.best").alias("best_streak"),
        F.col("runs.tail").alias("current_streak"))
