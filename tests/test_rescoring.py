"""Episode re-scoring: the worked episode by hand, and consistency with the logged-state jobs."""

import json

import pytest

from inboxeval.operators import rescoring
from inboxeval.plans import evaluation

COLS = ("response_id long, episode_id string, step long, email_id string, priority string, category string, "
        "route string, true_priority string, true_category string, true_route string, is_business_critical boolean, "
        "is_phishing boolean, is_escalation boolean, escalation_multiplier double, cluster_id string, sender string, "
        "done boolean, stateless_http_mode boolean, emails_remaining long, logged_at string, template_pool string, "
        "template_idx long, email_quality_flags string")


def _row(i, tp, tc, tr, pp, pc, pr, *, cluster=None, phishing=False, escalation=False, sender="a@b.com", done=False):
    # Made-up answers and emails for the test.
    return (i, "ep-1", i, f"e{i}", pp, pc, pr, tp, tc, tr, False, phishing, escalation, 1.5 if escalation else 1.0,
            cluster, sender, done, False, 5 - i, f"2026-03-02T10:0{i}:00+00:00", "standard", i, "[]")


def test_worked_episode(spark):
    rows = [
        _row(1, "low", "spam", "trash", "low", "spam", "trash"),
        _row(2, "urgent", "security", "security_team", "urgent", "security", "security_team", cluster="c1"),
        _row(3, "urgent", "security", "security_team", "urgent", "security", "security_team", cluster="c1"),
        _row(4, "high", "security", "security_team", "high", "security", "security_team", phishing=True,
             sender="ceo@pay-now.xyz"),
        _row(5, "urgent", "support", "support_team", "low", "spam", "trash", escalation=True, done=True),
    ]
    df = spark.createDataFrame(rows, COLS)
    for block in (1, 2, 1 << 16):
        got = {r.step: r for r in rescoring.rescore_episodes(df, block_size=block).collect()}
        want = {1: 1.68, 2: 4.2, 3: 4.9, 4: 3.675, 5: -0.2333}
        assert {k: got[k].shaped_reward for k in want} == pytest.approx(want, abs=1e-9)
        c5 = json.loads(got[5].reward_components)
        assert c5["overload_penalty"] == pytest.approx(0.75)
        assert c5["response_time_penalty"] == pytest.approx(0.05)
        assert c5["coherence_bonus"] == pytest.approx(0.3)
        assert c5["escalation_multiplier_delta"] == pytest.approx(-0.8 / 1.5 + 0.8)
        assert [got[k].current_streak for k in range(1, 6)] == [1, 2, 3, 4, 0]
        assert json.loads(got[3].reward_components)["dependency_bonus"] == pytest.approx(0.4)


def test_components_add_up(spark, sf_small):
    env = evaluation.rescore_episodes(spark, sf_small).collect()
    assert env
    for r in env:
        c = json.loads(r.reward_components)
        total = (c["base_score"] * c["urgency_multiplier"] + c["streak_bonus"] - c["overload_penalty"]
                 - c["response_time_penalty"] + c["escalation_multiplier_delta"] + c["phishing_bonus"]
                 - c["phishing_miss_penalty"] + c["dependency_bonus"] + c["coherence_bonus"])
        assert r.shaped_reward == pytest.approx(round(total, 4), abs=1.1e-4)


def test_evaluate_responses_lines(spark, sf_small):
    lines = evaluation.evaluate_responses(spark, sf_small)
    counts = {r.stream: r.n for r in lines.groupBy("stream").count().withColumnRenamed("count", "n").collect()}
    n = evaluation.attach_truth(spark, sf_small).count()
    steps = evaluation.decisions(spark, sf_small).select("episode_id", "step", "email_id").distinct().count()
    assert counts == {"env_steps": steps, "client_steps": n}
    one = json.loads(lines.where("stream = 'env_steps'").first().line)
    assert isinstance(one["reward_components"], dict) and isinstance(one["email_quality_flags"], list)
