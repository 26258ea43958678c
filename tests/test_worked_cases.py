"""Hand-worked cases for extraction, grading and the payload rubrics."""

import pytest

from inboxeval.operators import extract, grading, rubrics


def _responses(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "response_id long, raw_text string")


def test_lenient_layers(spark):
    texts = [
        "<priority> HIGH </priority><category>sales</category><route>inbox</route>",
        "**Priority:** high\n**Category:** sales\n**Route:** inbox",
        "Priority: high because of billing, use billing_team",
        "send to security_team",
        " \n\t ",
    ]
    df = extract.parse_diagnostics(extract.extract_lenient(_responses(spark, texts)))
    rows = {r.response_id: r for r in df.collect()}
    assert (rows[0].priority, rows[0].category, rows[0].route) == ("high", "sales", "inbox")
    assert (rows[0].priority_layer, rows[0].category_layer, rows[0].route_layer) == ("xml", "xml", "xml")
    assert (rows[1].priority, rows[1].category, rows[1].route) == ("high", "sales", "inbox")
    assert rows[1].priority_layer == rows[1].category_layer == rows[1].route_layer == "kv"
    assert (rows[2].priority, rows[2].category, rows[2].route) == ("high", "billing", "billing_team")
    assert rows[2].priority_layer == rows[2].category_layer == rows[2].route_layer == "loose"
    assert (rows[3].priority, rows[3].category, rows[3].route) == ("low", "spam", "security_team")
    assert (rows[3].priority_layer, rows[3].category_layer, rows[3].route_layer) == ("default", "default", "loose")
    assert rows[3].error == "parser_fallback" and rows[3].parse_ok is False
    assert rows[4].error == "empty_llm_response" and rows[4].snippet == "" and rows[4].empty_response
    assert rows[0].error is None and rows[0].parse_ok


def test_strict_defaults(spark):
    texts = ["<priority> HIGH </priority><category>sales</category><route>inbox</route>",
             "Priority: high", "<priority>critical</priority>"]
    rows = {r.response_id: r for r in extract.extract_strict(_responses(spark, texts)).collect()}
    assert (rows[0].priority, rows[0].category, rows[0].route) == ("high", "sales", "inbox")
    assert (rows[1].priority, rows[1].category, rows[1].route) == ("low", "spam", "trash")
    assert rows[2].priority == "low"
    loose = {r.response_id: r for r in extract.extract_strict(_responses(spark, texts), validate=False).collect()}
    assert loose[2].priority == "critical"


def test_payload_tags(spark):
    text = "x <ACTION_PLAN>\n {\"a\": 1}\n</action_plan> <threat_report></threat_report>"
    r = extract.parse_diagnostics(extract.extract_lenient(_responses(spark, [text]))).first()
    assert r.action_plan == '{"a": 1}'
    assert r.threat_report == ""
    r2 = extract.parse_diagnostics(extract.extract_lenient(_responses(spark, ["none here"]))).first()
    assert r2.action_plan is None and r2.threat_report is None


GRADE_CASES = [
    (("high", "billing", "billing_team"), (" HIGH ", "Billing", "billing_team "), 2.1, 1.0),
    (("high", "billing", "billing_team"), ("high", "billing", "inbox"), 1.6, 0.7619),
    (("high", "billing", "billing_team"), ("high", "support", "billing_team"), 1.475, 0.6667),
    (("urgent", "security", "security_team"), ("high", "support", "support_team"), 0.375, 0.0),
    (("low", "spam", "trash"), ("medium", "newsletter", "archive"), 0.45, 0.0),
    (("low", "spam", "trash"), ("critical", "spam", "trash"), 0.8, 0.381),
]


def test_grade_and_full_triage(spark):
    rows = [(i, *t, *p) for i, (t, p, _, _) in enumerate(GRADE_CASES)]
    df = spark.createDataFrame(rows, "response_id long, true_priority string, true_category string, "
                                     "true_route string, priority string, category string, route string")
    g = {r.response_id: r for r in grading.grade_decisions(df).collect()}
    f = {r.response_id: r for r in grading.score_full_triage(df).collect()}
    for i, (_, _, base, full) in enumerate(GRADE_CASES):
        assert g[i].base_score == pytest.approx(base, abs=1e-9)
        assert f[i].score == pytest.approx(full, abs=1e-9)


PLAN_CASES = [
    ("urgent", "support",
     '{"actions":[{"system":"Slack"},{"system":"jira","action":"reply"}],"sla":"ASAP","notify":["Director"]}', 0.725),
    ("low", "spam", '{"actions":[{"system":null}],"sla_deadline":"none"}', 0.5),
    ("high", "billing", "{}", 0.0),
    ("high", "billing", None, 0.0),
    ("medium", "sales", "```json\n{\"actions\": [{\"system\": \"CRM\"}]}\n```", 0.2 + 0.25 * 1 / 4),
]


def test_action_plan_rubric(spark):
    rows = [(i, tp, tc, txt) for i, (tp, tc, txt, _) in enumerate(PLAN_CASES)]
    df = spark.createDataFrame(rows, "response_id long, true_priority string, true_category string, action_plan string")
    got = {r.response_id: r.score for r in rubrics.score_action_plan(df).collect()}
    for i, (*_, want) in enumerate(PLAN_CASES):
        assert got[i] == pytest.approx(want, abs=1e-9), (i, got[i], want)


THREAT_CASES = [
    (True, "security", '{"is_threat":true,"threat_type":"invoice_fraud","indicators":["CEO impersonation"],'
                       '"recommended_actions":["notify_security"],"risk_score":8}', 0.95),
    (True, "security", '{"threat_type":null,"risk_score":"9"}', 0.05),
    (False, "sales", '{"is_threat":false,"threat_type":"none","risk_score":1}', 0.4),
    (False, "sales", '{"is_threat":"false"}', 0.2),
    (False, "sales", None, 0.15),
    (True, "sales", None, 0.0),
]


def test_threat_report_rubric(spark):
    rows = [(i, ph, c, txt) for i, (ph, c, txt, _) in enumerate(THREAT_CASES)]
    df = spark.createDataFrame(rows, "response_id long, is_phishing boolean, category string, threat_report string")
    got = {r.response_id: r.score for r in rubrics.score_threat_report(df).collect()}
    for i, (*_, want) in enumerate(THREAT_CASES):
        assert got[i] == pytest.approx(want, abs=1e-9), (i, got[i], want)
