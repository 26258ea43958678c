"""Each query against independently written DuckDB SQL, on the small tables and on the odd-rows copy."""

import pytest

from inboxeval.operators import checks as ck
from inboxeval.operators import extract, joins, marts, truth
from inboxeval.plans import checks as checks_plan
from inboxeval.plans import evaluation, warehouse

from .oracle import assert_same

CASES = {
    "extract_strict": (evaluation.extract_strict, extract.EXTRACT_STRICT_SQL),
    "attach_truth": (evaluation.attach_truth, truth.ATTACH_TRUTH_SQL),
    "steps_joined": (warehouse.steps_joined, joins.STEPS_JOINED_SQL),
    "join_coverage": (warehouse.join_coverage, joins.JOIN_COVERAGE_SQL),
    "reward_components": (warehouse.reward_components, marts.REWARD_COMPONENTS_SQL),
    "model_leaderboard": (warehouse.model_leaderboard, marts.MODEL_LEADERBOARD_SQL),
    "confusion_matrix": (warehouse.confusion_matrix, marts.CONFUSION_MATRIX_SQL),
    "episode_summary": (warehouse.episode_summary, marts.EPISODE_SUMMARY_SQL),
    "last_step": (warehouse.last_step, marts.LAST_STEP_SQL),
    "violation_rate": (warehouse.violation_rate, marts.VIOLATION_RATE_SQL),
    "flag_counts": (warehouse.flag_counts, marts.FLAG_COUNTS_SQL),
    "template_reuse": (warehouse.template_reuse, marts.TEMPLATE_REUSE_SQL),
    "data_quality": (warehouse.data_quality, marts.DATA_QUALITY_SQL),
    "stg_client_steps": (warehouse.stg_client_steps, joins.STG_CLIENT_STEPS_SQL),
}


# Columns that may come from any row at an episode's highest step.
ANY_OF = {
    "episode_summary": ("reached_done", "emails_remaining_at_cutoff"),
    "last_step": ("env_done", "emails_remaining"),
}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    fn, sql = CASES[name]
    assert_same(fn(spark, tables_dir), tables_dir, sql, any_of=ANY_OF.get(name, ()))

CHECK_CASES = {
    name: (getattr(checks_plan, name), getattr(ck, name.upper() + "_SQL"))
    for name in ("quality_flags", "check_not_null", "check_accepted_values",
                 "check_cluster_overflow", "check_critical_route", "check_phishing_labels",
                 "check_template_coverage", "check_placeholders", "check_template_labels",
                 "check_duplicate_subjects", "check_episode_composition", "check_cluster_pairs",
                 "check_category_presence", "check_sender_signal")
}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CHECK_CASES))
def test_check_matches_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    fn, sql = CHECK_CASES[name]
    assert_same(fn(spark, tables_dir), tables_dir, sql)
