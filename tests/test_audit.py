"""The audit of the step log against a plain comparison of the collected tables."""

import datetime as dt
from collections import Counter

import pytest

from inboxeval import schemas
from inboxeval.operators import audit
from inboxeval.plans import evaluation
from inboxeval.sources import tables


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_counts_equal_a_plain_comparison(spark, request, tmp_path, which):
    tables_dir = request.getfixturevalue(which)
    answers = {r.response_id: r for r in evaluation.extract_lenient(spark, tables_dir).collect()}
    grades = {r.response_id: r for r in evaluation.grade_decisions(spark, tables_dir).collect()}
    emails = {r.email_id: r for r in tables.mail_corpus(spark, tables_dir).collect()}
    last = {}
    for r in tables.model_responses(spark, tables_dir).select("email_id", "response_id").collect():
        last[r.email_id] = max(r.response_id, last.get(r.email_id, r.response_id))
    checked, differ = Counter(), Counter()
    for step in set(tables.env_log(spark, tables_dir).collect()):
        if step.email_id in last and step.email_id in emails:
            answer, grade, email = answers[last[step.email_id]], grades[last[step.email_id]], emails[step.email_id]
            checked[step.dt] += 1
            for name in audit.FIELDS:
                kind, _, label = name.partition("_")
                due = (answer[label] if kind == "predicted" else email[label] if kind == "true" else grade[name])
                if name == "base_score" and None not in (step[name], due):
                    differ[step.dt, name] += abs(step[name] - due) > 0.001
                else:
                    differ[step.dt, name] += step[name] != due
    got = evaluation.audit_step_log(spark, tables_dir, str(tmp_path)).collect()
    assert {(r.dt, r.field): (r.n_checked, r.n_differ) for r in got} == {
        (day, name): (n, differ[day, name]) for day, n in checked.items() for name in audit.FIELDS}
    assert len(got) == 11 * len(checked)
    assert spark.read.parquet(f"{tmp_path}/differences").count() == sum(differ.values())


def test_reports_logged_and_expected_value(spark):
    day = dt.date(2026, 3, 2)
    step = {"email_id": "x", "dt": day, "predicted_priority": "low", "true_priority": None, "base_score": 0.0}
    env = spark.createDataFrame([step, step], schemas.ENV_LOG)
    text = "<priority>high</priority><category>sales</category><route>inbox</route>"  # made-up answer
    responses = spark.createDataFrame([{"response_id": 1, "email_id": "x", "raw_text": ""},
                                       {"response_id": 2, "email_id": "x", "raw_text": text}], schemas.MODEL_RESPONSES)
    corpus = spark.createDataFrame([{"email_id": "x", "priority": " High"}], schemas.MAIL_CORPUS)
    [row] = audit.compare_steps(env, responses, corpus).collect()
    found = {d.field: (d.logged, d.expected) for d in row.differences}
    assert found["predicted_priority"] == ("low", "high") and found["true_priority"] == (None, " High")
    assert found["priority_ok"] == (None, "true") and "true_category" not in found
