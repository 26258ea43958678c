"""The simple task scorers, the offline training reward and the confusion costs, on answers worked out by hand."""

import pytest

from inboxeval.operators import grading, reports
from inboxeval.plans import checks, warehouse
from inboxeval.sources import tables

COLUMNS = ("priority", "category", "route", "true_priority", "true_category", "true_route")
FLAGS = "is_business_critical boolean"
# Prediction, truth, critical; then the scores for spam, priority, full triage and escalation, and the training reward.
CASES = [
    (("high", "support", "support_team", "high", "support", "support_team", False), (1.0, 1.0, 1.0, 1.0)),
    (("low", "spam", "human_review", "high", "spam", "trash", False), (1.0, 0.0, None, 0.0)),
    (("high", "sales", "human_review", " HIGH ", "spam", "human_review", True), (0.0, 1.0, None, 1.0)),
    ((None, None, None, None, None, None, None), (1.0, 0.0, 0.0, 1.0)),
]


@pytest.mark.parametrize("row, want", CASES)
def test_task_scores(spark, row, want):
    df = spark.createDataFrame([row], ", ".join(f"{c} string" for c in COLUMNS) + ", " + FLAGS)
    got = [f(df).first()["score"] for f in (grading.score_spam, grading.score_priority, grading.score_full_triage,
                                            grading.score_escalation)]
    assert all(w is None or g == w for g, w in zip(got, want, strict=True)), got


def test_training_reward_charges_underprioritising(spark):
    df = spark.createDataFrame([("high", "support", "support_team") * 2, ("low", "support", "support_team", "high",
                                                                          "support", "support_team")],
                               ", ".join(f"{c} string" for c in COLUMNS))
    right, under = (r.reward for r in grading.completion_rewards(df).collect())
    graded = [r.base_score for r in grading.grade_decisions(df).collect()]
    rubric = grading.DEFAULT_RUBRIC
    assert right == pytest.approx(graded[0] * rubric.urgency["high"])
    assert under == pytest.approx(graded[1] * rubric.urgency["high"] - rubric.training_underprioritise_penalty)


def test_confusion_costs(spark):
    rows = [("m", "urgent", "low", "spam", "spam", "inbox", None)] * 2 + [("m", "High", " high", "x", "x", "trash", "trash"),
                                                                         (None, "low", "high", "spam", "sales", "a", "b")]
    names = ", ".join(f"true_{f} string, client_predicted_{f} string" for f in ("priority", "category", "route"))
    got = [tuple(r) for r in reports.costly_confusions(spark.createDataFrame(rows, f"model_name string, {names}")).collect()]
    assert [(r[1], r[2], r[3], r[4]) for r in got] == [
        ("category", "x", "x", 1), ("priority", "urgent", "low", 2), ("route", "inbox", None, 2)]
    assert [r[6] for r in got] == pytest.approx([0.5, 2.0, 0.6])


def test_gate_fails_on_planted_faults_only(spark, sf_small):
    gate = checks.quality_gate(spark, sf_small)
    assert all((r.status == "fail") == (r.n_failures > 0) for r in gate.collect())
    assert not checks.gate_passes(gate) and checks.gate_passes(gate.where("status = 'pass'"))


def test_staged_env_steps_keep_every_value(spark, sf_small):
    staged, log = warehouse.stg_env_steps(spark, sf_small), tables.env_log(spark, sf_small)
    assert staged.exceptAll(log.select(*staged.columns)).isEmpty() and staged.count() == log.count() > 0
