"""Compare the logged steps with what the stored answers and emails give today, to catch a silently changed parser or grader."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..rubric import DEFAULT_RUBRIC, Rubric
from . import extract, grading, truth

_LABELS = ("priority", "category", "route")
FIELDS = (*(f"predicted_{x}" for x in _LABELS), *(f"true_{x}" for x in _LABELS), *(f"{x}_ok" for x in _LABELS),
          "is_perfect", "base_score")
SCORE_TOLERANCE = 0.001


def latest_evidence(responses: DataFrame, corpus: DataFrame, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """What each answered email's latest answer gives for every audited field.

    Labels are extracted before the answers are reduced to one per email, so that no answer text is shuffled.
    """
    answers = extract.extract_lenient(responses).groupBy("email_id").agg(
        F.max(F.struct("response_id", *_LABELS)).alias("last")).select("email_id", *(f"last.{x}" for x in _LABELS))
    graded = grading.grade_decisions(truth.attach_truth(answers, corpus), rubric)
    return graded.withColumnsRenamed({x: f"predicted_{x}" for x in _LABELS}).select("email_id", *FIELDS)


def compare_steps(env: DataFrame, responses: DataFrame, corpus: DataFrame, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """Each distinct logged step that has evidence, with its ``differences``: field, logged and expected value as text."""
    evidence = latest_evidence(responses, corpus, rubric)
    expected = evidence.select("email_id", F.struct(*FIELDS).alias("expected"))
    steps = env.distinct().join(expected, "email_id")

    def difference(field: str):
        logged, due = F.col(field), F.col(f"expected.{field}")
        same = logged.eqNullSafe(due)
        if field == "base_score":
            same = F.coalesce(F.abs(logged - due) <= SCORE_TOLERANCE, same)
        return F.when(~same, F.struct(F.lit(field).alias("field"), logged.cast("string").alias("logged"),
                                      due.cast("string").alias("expected")))

    return steps.select("dt", "episode_id", "step", "email_id",
                        F.array_compact(F.array(*map(difference, FIELDS))).alias("differences"))


def count_differences(compared: DataFrame) -> DataFrame:
    """Per day and field: the steps compared, and those that log another value."""
    days = compared.groupBy("dt").agg(F.count(F.lit(1)).alias("n_checked"), *(
        F.count_if(F.array_contains("differences.field", f)).alias(f) for f in FIELDS))
    return days.select("dt", "n_checked", F.inline(F.array(*(
        F.struct(F.lit(f).alias("field"), F.col(f).alias("n_differ")) for f in FIELDS)))).select(
        "dt", "field", "n_checked", "n_differ")
