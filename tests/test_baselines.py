"""The best constant answer against one that tries every answer on every row."""

import itertools
from collections import defaultdict
from fractions import Fraction

import pytest

from inboxeval.plans import baselines
from inboxeval.rubric import CATEGORIES, PRIORITIES, ROUTES, TASKS

from .oracle import duck

LOGGED = """
SELECT model_name, task, true_priority, true_category, true_route, is_business_critical, is_phishing, task_reward
FROM env_log e JOIN client_log c ON e.email_id = c.email_id WHERE model_name IS NOT NULL AND task_reward IS NOT NULL
"""


def plain_reward(task, answer, truth, critical, phishing):
    """Reward, in ten thousandths, of an answer without a payload."""
    said = [a == (t or "").strip().lower() for a, t in zip(answer, truth)]
    priority, category, route = said
    if task == "spam-detection":
        score = 10000 * ((answer[1] == "spam") == (truth[1] == "spam"))
    elif task == "priority-classification":
        score = 10000 * priority
    elif task == "full-triage":
        tenths = 10 * priority + 5 * category + 3 * route + (priority and (category or route)) + 2 * all(said)
        score = round(Fraction(10000 * tenths, 21))
    elif task == "critical-escalation":
        score = 10000 * ((answer[2] == "human_review") == critical)
    else:
        score = 1500 * (task == "threat-assessment" and (answer[1] == "security") == phishing)
    return min(max(score, 100), 9900)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_same_as_trying_every_answer(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    truths, earned = defaultdict(lambda: defaultdict(int)), defaultdict(list)
    for r in duck(tables_dir, LOGGED).astype(object).itertuples(index=False):
        if r.task in TASKS:
            labels = tuple(x if isinstance(x, str) else None for x in r[2:5])
            truths[r.model_name, r.task][labels, r.is_business_critical is True, r.is_phishing is True] += 1
            earned[r.model_name, r.task].append(r.task_reward)
    got = {(r.model_name, r.task): r for r in baselines.model_lift(spark, tables_dir).collect()}
    assert set(got) == set(truths)
    for key, seen in truths.items():
        n, totals = len(earned[key]), {}
        for answer in itertools.product(PRIORITIES, CATEGORIES, ROUTES):
            totals[answer] = sum(k * plain_reward(key[1], answer, *truth) for truth, k in seen.items())
        best = max(totals, key=totals.get)  # the first of equal ones
        row, mean = got[key], sum(earned[key]) / n
        assert (row.n_rows, row.priority, row.category, row.route) == (n, *best)
        assert row.constant_reward == pytest.approx(totals[best] / 10000 / n)
        assert row.avg_task_reward == pytest.approx(mean)
        assert row.gain == pytest.approx(mean - totals[best] / 10000 / n, abs=2e-9)
