"""Live per-model, per-task client metrics over a stream of client log rows.

The aggregation state (row count, reward sum and count, parse failures) lives in the checkpointed state store,
so a restart neither loses nor double-counts rows.  Each micro-batch appends only the groups it changed, tagged
with its batch id; the current metrics are, per group, the row of the latest batch.  Nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def client_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schemas.CLIENT_LOG)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def running_metrics(client: DataFrame) -> DataFrame:
    """Decomposable running aggregates per (model_name, task); NULL keys are groups of their own."""
    return client.groupBy("model_name", "task").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("task_reward").alias("reward_sum"),
        F.count("task_reward").alias("reward_n"),
        F.count_if(~F.col("parse_ok")).alias("parse_fails"))


def run_client_metrics(client_stream_df: DataFrame, out: str, checkpoint: str, timeout_s: int | None = None) -> None:
    """Process everything available, appending each batch's changed groups to ``out``."""
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out)

    q = (running_metrics(client_stream_df).writeStream.outputMode("update").foreachBatch(append_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination(timeout_s)


def current_metrics(spark: SparkSession, out: str) -> DataFrame:
    """The latest state of every group: count, mean reward (NULL if none) and parse-failure share."""
    snap = spark.read.parquet(out).distinct()
    latest = snap.groupBy("model_name", "task").agg(
        F.max_by("n_rows", "batch_id").alias("n_rows"), F.max_by("reward_sum", "batch_id").alias("reward_sum"),
        F.max_by("reward_n", "batch_id").alias("reward_n"), F.max_by("parse_fails", "batch_id").alias("parse_fails"))
    return latest.select(
        "model_name", "task", "n_rows",
        F.try_divide(F.col("reward_sum"), F.col("reward_n").cast("double")).alias("avg_task_reward"),
        (F.col("parse_fails") / F.col("n_rows").cast("double")).alias("parse_fail_share"))
