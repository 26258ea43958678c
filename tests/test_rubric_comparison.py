"""Re-scoring under a second rubric, against a brute-force roll-up of the per-answer task rewards."""

import math

import pytest

from inboxeval.plans import evaluation
from inboxeval.rubric import TASKS

from .oracle import duck


def _expected(spark, tables_dir):
    base = evaluation.task_rewards(spark, tables_dir).toPandas().rename(columns={"task_reward": "r_base"})
    alt = evaluation.task_rewards(spark, tables_dir, rubric=evaluation.EQUAL_FIELD_WEIGHTS).toPandas()
    models = duck(tables_dir, "SELECT response_id, model_name FROM model_responses")
    m = base.merge(alt[["response_id", "task_reward"]].rename(columns={"task_reward": "r_alt"}), on="response_id")
    m = m.merge(models, on="response_id")
    assert len(m) == len(base) == len(alt)
    out = {}
    for (model, task), g in m.groupby(["model_name", "task"], dropna=False):
        key = (None if isinstance(model, float) else model, None if isinstance(task, float) else task)
        out[key] = dict(n_answers=len(g), avg_reward=g.r_base.mean(), avg_reward_alt=g.r_alt.mean(),
                        reward_delta=(g.r_alt - g.r_base).mean(), changed_share=(g.r_alt != g.r_base).mean())
    for col, rank in (("avg_reward", "rank"), ("avg_reward_alt", "rank_alt")):
        by_task = {}
        for (model, task), v in out.items():
            by_task.setdefault(task, []).append((model, v))
        for items in by_task.values():
            items.sort(key=lambda mv: (-mv[1][col], mv[0] is not None, mv[0] or ""))
            for i, (_, v) in enumerate(items, 1):
                v[rank] = i
    return out


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = evaluation.score_tasks_under_rubric(spark, tables_dir).collect()
    want = _expected(spark, tables_dir)
    assert len(got) == len(want)
    for r in got:
        w = want[(r.model_name, r.task)]
        assert r.n_answers == w["n_answers"]
        assert r["rank"] == w["rank"] and r.rank_alt == w["rank_alt"]
        for c in ("avg_reward", "avg_reward_alt", "reward_delta", "changed_share"):
            assert math.isclose(r[c], w[c], abs_tol=1e-9), (c, r[c], w[c])


def test_only_weighted_task_moves(spark, sf_small):
    """Equal field weights change the full-triage score only; the other scorers ignore the weights."""
    rows = evaluation.score_tasks_under_rubric(spark, sf_small).collect()
    assert {r.task for r in rows} <= set(TASKS)
    for r in rows:
        if r.task != "full-triage":
            assert r.reward_delta == 0 and r.changed_share == 0
    assert any(r.changed_share > 0 for r in rows if r.task == "full-triage")


def test_same_rubric_changes_nothing(spark, sf_small):
    rows = evaluation.score_tasks_under_rubric(spark, sf_small, alt=evaluation.DEFAULT_RUBRIC).collect()
    assert rows and all(r.reward_delta == 0 and r.changed_share == 0 and r["rank"] == r.rank_alt for r in rows)
