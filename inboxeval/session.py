"""Session helpers: where jobs may write, and the runtime settings they are tuned for.

Jobs never assume the session's settings.  Folders they write go under the shared folder the cluster names in
``spark.checkpoint.dir``; each run takes a fresh, uniquely named subfolder and never removes anything else.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings the jobs are planned for.  Callers may apply them with ``apply_recommended``.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (conf or SparkContext)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:  # a Connect session has no SparkContext
            path = None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a shared folder every executor can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"


def side_by_side(*jobs: Callable[[], object]) -> list:
    """The results of independent jobs that run at the same time, as small ones leave most cores idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [job.result() for job in [pool.submit(job) for job in jobs]]


def stage(df: DataFrame, job: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh folder of the shared folder and return it read back.

    For plans that read one expensive input more than once (a blocked scan reads its input for the rows and again
    for the block totals): Spark cannot share the two reads when they need different columns, so without staging
    the input would be computed once per read.  The written files also cut the lineage, so a lost executor costs
    a re-read, not a recomputation.  Staging only saves work: in a session with no shared folder ``df`` is
    returned as it is, with the same result.  Readers that filter on the columns in ``by`` read only what they need.
    """
    try:
        path = run_dir(df.sparkSession, job)
    except RuntimeError:
        return df
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
