"""Report jobs against independent SQL, plus bounds for the approximate ones."""

import pytest

from inboxeval.operators import reports as rp
from inboxeval.plans import reports

from .oracle import assert_same, duck

EXACT = ("accuracy_by_field", "top_errors", "confusion_pivot", "confusion_slices", "component_activity",
         "component_histogram", "reward_decomposition", "episode_lengths", "completion_breakdown", "phishing_rate",
         "daily_model_trend", "fallback_audit", "episode_task_scores", "template_reuse_range",
         "episode_reward_curve", "sender_risk_by_model", "flush_lag",
         "answer_attempts")
ORDERED = ("ranked_leaderboard", "top_templates", "recent_episodes", "episode_trace")


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", EXACT + ORDERED)
def test_report_matches_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    sql = getattr(rp, name.upper() + "_SQL")
    got = getattr(reports, name)(spark, tables_dir)
    # Values rounded half up may differ by one unit in the last place when the engines' sums differ in the last bit.
    tol = 1.1e-3 if name == "recent_episodes" else 1.1e-4 if name == "episode_task_scores" else 2e-6
    assert_same(got, tables_dir, sql, ordered=name in ORDERED and name != "recent_episodes", tol=tol)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_latency_quantiles_rank_error(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = reports.latency_quantiles(spark, tables_dir).toPandas()
    vals = duck(tables_dir, "SELECT model_name, task, list(llm_latency_ms ORDER BY llm_latency_ms) v FROM client_log "
                            "WHERE llm_latency_ms IS NOT NULL GROUP BY ALL")
    assert len(got) == len(vals)
    for _, row in got.iterrows():
        m = vals[(vals.model_name.fillna("~") == (row.model_name or "~")) & (vals.task.fillna("~") == (row.task or "~"))]
        v = list(m.iloc[0].v)
        n = len(v)
        assert row.n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(v) if x == row[col]]
            assert ranks, (col, row[col])
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (col, q, n, ranks)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approx_distinct_emails_error(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = reports.approx_distinct_emails(spark, tables_dir).toPandas()
    exact = duck(tables_dir, "SELECT model_name, task, count(*) n, count(DISTINCT email_id) d FROM model_responses "
                             "GROUP BY ALL")
    assert len(got) == len(exact)
    m = got.merge(exact, on=["model_name", "task"], how="outer")
    assert (m.n_answers == m.n).all()
    for _, r in m.iterrows():
        tol = 0.05 * r.d if r.d > 1000 else 50
        assert abs(r.approx_emails - r.d) <= tol
