"""Intervals and paired comparisons of models against SQL, and on small logs worked out by hand."""

import pytest

from inboxeval.operators import comparisons
from inboxeval.plans import reports

from .oracle import assert_same

JOINED = "model_name string, task string, episode_id string, template_pool string, template_idx long, task_reward double"


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job, sql", [(reports.leaderboard_intervals, comparisons.LEADERBOARD_INTERVALS_SQL),
                                      (reports.head_to_head, comparisons.HEAD_TO_HEAD_SQL)])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_interval_of_two_episodes(spark):
    rows = [("m", None, "e1", "p", 1, 0.0)] * 2 + [("m", None, "e2", "p", 1, 1.0)] * 2 + [("n", None, "e1", "p", 1, 0.9)]
    got = {r.model_name: r for r in comparisons.leaderboard_intervals(spark.createDataFrame(rows, JOINED)).collect()}
    # Mean 0.5; both episodes are off by 1 in sum: sqrt(2 / 1 * 2) / 4.
    assert (got["m"].std_error, got["m"].low, got["m"].high) == (0.5, 0.5 - 0.98, 0.5 + 0.98)
    assert got["m"].level_with_best is True
    assert (got["n"].n_episodes, got["n"].std_error, got["n"].low, got["n"].level_with_best) == (1, None, None, None)


def test_a_template_counts_once(spark):
    rows = [("a", "t", "e", "p", 1, 1.0)] * 9 + [("a", "t", "e", "p", 2, 0.0), ("b", "t", "e", "p", 1, 0.5),
                                                  ("b", "t", "e", "p", 2, 1.0), ("b", "t", "e", "p", 3, 1.0),
                                                  ("a", "t", "e", "q", 3, 0.2), ("b", "t", "e", "q", 3, 0.2)]
    assert [tuple(r) for r in comparisons.head_to_head(spark.createDataFrame(rows, JOINED)).collect()] == [
        ("t", "a", "b", 3, 1, 1, 1, round(-0.5 / 3, 9))]
