"""A lasting lake that grows run by run, where each run shows as a whole or not at all.

A run writes its outputs to folders of its own, ``<root>/<output>/run=<run>/``, and then adds one row to the ledger.  Readers
take the runs that the ledger names.  So a run that stops between two writes has added nothing, and can be done again.  A
run may also replace outputs of earlier ones, as a rewritten lake does: they go out of sight with the same row.  No file is
changed or removed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LEDGER = ("run string, task string, day date, replaces array<string>, facts map<string,bigint>, days array<date>, "
          "covers array<string>")


def new_run(task: str) -> str:
    """A folder name for one attempt at a task."""
    return f"{task}-{uuid4().hex}"


@dataclass
class RunLake:
    spark: SparkSession
    root: str

    def _read(self, folder: str, schema: str | StructType) -> DataFrame:
        """A folder's Parquet files; no rows where nothing was written yet."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def ledger(self) -> DataFrame:
        """One row per finished run: its task, its day, the runs it replaces and what it counted."""
        return self._read("ledger", LEDGER)

    def done(self, task: str) -> bool:
        """Whether a run has finished this task."""
        return not self.ledger().where(F.col("task") == task).isEmpty()

    def visible(self, output: str) -> list[str]:
        """The finished runs whose rows of this output none has replaced."""
        entries = self.ledger().select("run", "replaces").collect()
        gone = {folder for e in entries for folder in e.replaces}
        return [e.run for e in entries if f"{output}/{e.run}" not in gone]

    def write(self, df: DataFrame, output: str, run: str) -> None:
        """Write a run's rows, by ``dt``.  Tasks write few files per day, whatever the partitions of ``df``."""
        df.hint("rebalance", "dt").write.partitionBy("dt").parquet(f"{self.root}/{output}/run={run}")

    def read(self, output: str, schema: StructType, *unfinished: str) -> DataFrame:
        """An output's visible rows, and those of ``unfinished`` runs that the caller is in the middle of."""
        with_run = StructType([*schema, StructField("run", StringType())])
        return self._read(output, with_run).where(F.col("run").isin(*self.visible(output), *unfinished)).drop("run")

    def read_days(self, output: str, schema: StructType, run_of: dict[date, str]) -> DataFrame:
        """Each day's rows from the run that holds them."""
        days = {}
        for day, run in run_of.items():
            days.setdefault(run, []).append(day)
        chosen = [(F.col("run") == run) & (F.col("dt").isin(own) | (F.col("dt").isNull() & F.lit(None in own)))
                  for run, own in days.items()]
        with_run = StructType([*schema, StructField("run", StringType())])
        return self._read(output, with_run).where(reduce(or_, chosen, F.lit(False))).drop("run")

    def read_run(self, output: str, schema: StructType, run: str) -> DataFrame:
        """What one run wrote."""
        return self._read(f"{output}/run={run}", schema)

    def finish(self, run: str, task: str, facts: dict[str, int], day=None, replaces: list[str] = (), days: list = (),
               covers: list[str] = ()) -> None:
        """Make a run visible, and hide what it ``replaces`` (named ``<output>/<run>``), in one step: a file with one row.
        ``days`` and ``covers`` note which days a run computed, and from which other runs."""
        row = self.spark.createDataFrame([(run, task, day, list(replaces), facts, list(days), list(covers))], LEDGER)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")
