"""What models earn beyond the best answer that ignores the email."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import true_or_false
from ..rubric import CATEGORIES, DEFAULT_RUBRIC, PRIORITIES, ROUTES, TASKS, Rubric
from .evaluation import task_scores
from .warehouse import joined

TRUTH = ("true_priority", "true_category", "true_route")
FLAGS = ("is_business_critical", "is_phishing")
_ANSWERS = {"priority": PRIORITIES, "category": CATEGORIES, "route": ROUTES}


def lift_over_constant(logged: DataFrame, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """Per model and task the mean logged reward, that of the best constant answer on the same rows, and the gain over it.

    A constant answer gives every email the same labels and no payload.  Its reward depends only on the task and the truth, so
    the rows are first counted by those; every constant answer is then scored once for each such count.  Among equal answers
    the one whose labels come first in their domains is named.
    """
    rows = logged.where(F.col("model_name").isNotNull() & F.col("task_reward").isNotNull() & F.col("task").isin(*TASKS))
    truths = rows.groupBy("model_name", "task", *TRUTH, *(true_or_false(f).alias(f) for f in FLAGS)).agg(
        F.count(F.lit(1)).alias("n"), F.sum("task_reward").alias("earned"))
    means = truths.groupBy("model_name", "task").agg(F.sum("n").alias("n_rows"),
                                                     (F.sum("earned") / F.sum("n")).alias("avg_task_reward"))
    answers = truths.groupBy("model_name", "task", *TRUTH, *FLAGS).agg(F.sum("n").alias("n"))
    for name, labels in _ANSWERS.items():
        answers = answers.select("*", F.posexplode(F.array(*map(F.lit, labels))).alias(f"{name}_at", name))
    payloads = {p: F.lit(None).cast("string") for p in ("action_plan", "threat_report")}
    # Rewards have few decimals.  Added up exactly, equal answers have equal sums.
    reward = F.col("task_reward").cast("decimal(9,6)")
    totals = task_scores(answers.withColumns(payloads), rubric).groupBy(
        "model_name", "task", *(f"{a}_at" for a in _ANSWERS), *_ANSWERS).agg(F.sum(F.col("n") * reward).alias("total"))
    best = totals.groupBy("model_name", "task").agg(F.min(F.struct(
        (-F.col("total")).alias("less"), *(f"{a}_at" for a in _ANSWERS), *_ANSWERS)).alias("best"))
    constant = -F.col("best.less").cast("double") / F.col("n_rows")
    return means.join(best, ["model_name", "task"]).select(
        "model_name", "task", "n_rows", "avg_task_reward", constant.alias("constant_reward"),
        *(f"best.{a}" for a in _ANSWERS), F.round(F.col("avg_task_reward") - constant, 9).alias("gain"))


def model_lift(spark: SparkSession, tables_dir: str, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """:func:`lift_over_constant` of the two step logs."""
    return lift_over_constant(joined(spark, tables_dir), rubric)
