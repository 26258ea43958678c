"""Compaction of the landing zone into a lasting lake, in batches that each show as a whole or not at all.

The file source remembers, in its checkpoint, which files it has read, so a restart neither skips nor repeats a
file, and a rerun with no new files adds nothing.  Each micro-batch parses its lines once, writes the good rows of both streams,
the rejected lines and the unknown keys, and then enters itself in the lake's ledger (see :mod:`inboxeval.sources.runs`).  A
stop between two of these writes leaves nothing visible, and the batch is done again.  Files must be immutable once visible:
producers add new files (as :func:`inboxeval.sources.lake.land_events` does) rather than appending to old ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import side_by_side, stage
from ..sources import lake, landing
from ..sources.runs import RunLake, new_run

STREAM_IN_PATH = r"(?:^|/)(?:stream=)?(env_steps|client_steps)/"


def landing_stream(spark: SparkSession, raw_root: str, max_files_per_trigger: int | None = None,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a stream: (file_path, stream, line_id, line), the stream and day taken from the path.

    At most one of the two limits of a micro-batch may be given.  One by bytes suits many small files: each batch has fixed
    costs, so their number should grow with the data and not with the files.
    """
    r = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        r = r.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    raw = r.load(raw_root)
    path = F.col("_metadata.file_path")
    return raw.select(path.alias("file_path"), F.regexp_extract(path, STREAM_IN_PATH, 1).alias("stream"),
                      F.lit(None).cast("long").alias("line_id"), F.col("value").alias("line"))


def write_lines(classified: DataFrame, store: RunLake, run: str) -> None:
    """Write classified lines as outputs of a run: good rows per log, rejected lines and unknown keys.  Reads them four times."""
    def write(name: str, rows: Callable[[DataFrame], DataFrame]) -> None:
        store.write(rows(classified), name, run)

    outputs = {s: partial(landing.conform, stream=s) for s in lake.LAKE_STREAMS}
    outputs |= {"rejects": landing.rejects, "unknown_keys": landing.unknown_keys}
    side_by_side(*(partial(write, name, rows) for name, rows in outputs.items()))


def take_in(classified: DataFrame, store: RunLake, run: str) -> dict[str, int]:
    """Write classified lines as a run of the lake, still to be finished; returns how many lines were good and rejected.

    The counts are taken while the lines are parsed, and the parsed lines are read back for each output.
    """
    seen, good = Observation(), F.col("reason").isNull()
    c = stage(classified.where(~F.col("blank")).observe(
        seen, F.count_if(~good).alias("n_rejected"),
        *(F.count_if(good & (F.col("stream") == s)).alias(s) for s in lake.LAKE_STREAMS)), "landing-classified")
    write_lines(c, store, run)
    return dict(seen.get)


def ingest_incremental(spark: SparkSession, raw_root: str, store: RunLake, checkpoint: str,
                       max_files_per_trigger: int | None = None, timeout_s: int | None = None,
                       max_bytes_per_trigger: int | None = None) -> None:
    """Compact every file not yet seen into ``store``, in one or more micro-batches, then stop (``availableNow``).

    Late files land in the day folder they are filed under.
    """
    def add_batch(lines: DataFrame, batch_id: int) -> None:
        task = f"batch-{batch_id}"
        if not store.done(task):  # else the last attempt stopped just after its final step
            run = new_run(task)
            store.finish(run, task, take_in(landing.classify(lines), store, run))

    q = (landing_stream(spark, raw_root, max_files_per_trigger, max_bytes_per_trigger).writeStream.foreachBatch(add_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination(timeout_s)


def ingest_counts(store: RunLake) -> DataFrame:
    """Rows written and rejected per (stream, dt)."""
    written = [store.read(s, schemas.STREAM_SCHEMA[s]).select(F.lit(s).alias("stream"), "dt", F.lit(1).alias("written"))
               for s in lake.LAKE_STREAMS]
    rejected = store.read("rejects", schemas.REJECTS).select("stream", "dt", F.lit(0).alias("written"))
    return rejected.unionByName(written[0]).unionByName(written[1]).groupBy("stream", "dt").agg(
        F.sum("written").cast("long").alias("n_written"), F.sum(1 - F.col("written")).cast("long").alias("n_rejected"))
