"""Episode state from the blocked scan against plain per-episode windows, at several block sizes.

Small block sizes force the long episode (and ordinary ones) across many blocks, exercising the carries.
"""

import pytest

from inboxeval.operators import episodes
from inboxeval.sources import tables

from .oracle import assert_same

KEY = ("episode_id", "step", "email_id")
CASES = {
    "streaks": (lambda env, b: episodes.streaks(env, block_size=b).select(*KEY, "streak", "streak_bonus"),
                episodes.STREAKS_SQL),
    "cluster_consistency": (lambda env, b: episodes.cluster_consistency(env, block_size=b).select(
        *KEY, "dependency_bonus"), episodes.CLUSTER_CONSISTENCY_SQL),
    "episode_coherence": (lambda env, b: episodes.episode_coherence(env, block_size=b).select(
        *KEY, "coherence_bonus"), episodes.EPISODE_COHERENCE_SQL),
    "queue_growth": (lambda env, b: episodes.queue_growth(env, block_size=b).select(
        *KEY, "queue_len", "growth", "injected"), episodes.QUEUE_GROWTH_SQL),
    "decision_context": (lambda env, b: episodes.decision_context(env, block_size=b).select(
        *KEY, "prev_perfect", "prev_streak", "last3"), episodes.DECISION_CONTEXT_SQL),
}


@pytest.mark.parametrize("block_size", [1, 3, 1 << 16])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_episode_state_matches_windows(spark, request, which, name, block_size):
    tables_dir = request.getfixturevalue(which)
    fn, sql = CASES[name]
    assert_same(fn(tables.env_log(spark, tables_dir), block_size), tables_dir, sql)
