"""Re-score answers as they stream in, with results that do not depend on the order in which they come.

What an answer earns depends on the earlier steps of its episode, and answers come late, twice or without a readable
time.  So the stream extracts each answer once and keeps its decision in a lasting lake.  Each batch then scores the episodes
it has answers for, over all their decisions so far, by the blocked scans of :mod:`inboxeval.operators.rescoring`, which spread a
long episode over many tasks.  Other episodes keep the scores they have.  A batch shows as a whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .. import schemas
from ..operators import extract, rescoring, truth
from ..rubric import DEFAULT_RUBRIC, Rubric
from ..sources.landing import utc_day
from ..sources.runs import RunLake, new_run

SCORES = StructType([StructField("response_id", LongType()), *schemas.ENV_LOG, StructField("batch", LongType())])


def decided_answers(responses: DataFrame, corpus: DataFrame) -> DataFrame:
    """Decisions of a (streaming) answer table, joined to the static corpus, and the UTC day of each."""
    answers = extract.parse_diagnostics(extract.extract_lenient(responses)).drop("raw_text")
    return truth.attach_truth(answers, corpus).select(*rescoring.INPUT_COLUMNS, utc_day(F.col("logged_at")).alias("dt"))


def run_rescore_stream(spark: SparkSession, responses_path: str, corpus_path: str, store: RunLake, checkpoint: str,
                       max_files_per_trigger: int | None = None, timeout_s: int | None = None,
                       rubric: Rubric = DEFAULT_RUBRIC) -> None:
    """Take every answer file not yet seen into ``store``, score the episodes that have new answers, then stop."""
    r = spark.readStream.schema(schemas.MODEL_RESPONSES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    decided = decided_answers(r.parquet(responses_path), spark.read.schema(schemas.MAIL_CORPUS).parquet(corpus_path))

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        task = f"batch-{batch_id}"
        if store.done(task):  # the last attempt stopped just after its final step
            return
        run = new_run(task)
        store.write(batch, "decisions", run)
        touched = store.read_run("decisions", decided.schema, run).select("episode_id").distinct()
        known = store.read("decisions", decided.schema, run).join(touched, "episode_id", "left_semi")
        scores = rescoring.rescore_episodes(known, rubric).withColumn("batch", F.lit(batch_id).cast("long"))
        store.write(scores, "scores", run)
        store.finish(run, task, {})

    q = (decided.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination(timeout_s)


def read_scored(store: RunLake) -> DataFrame:
    """The scores of every episode as its latest batch has left them."""
    scores = store.read("scores", SCORES)
    latest = scores.groupBy("episode_id").agg(F.max("batch").alias("batch"))
    return scores.join(latest, ["episode_id", "batch"], "left_semi").drop("batch")
