"""Score shifts against SQL that compares all episodes for each split, and on a small log worked out by hand."""

import datetime as dt
import math

import pytest

from inboxeval.operators import shifts
from inboxeval.plans import reports

from .oracle import assert_same

JOINED = "model_name string, task string, episode_id string, env_dt date, task_reward double"


def day(n):
    return dt.date(2026, 3, n)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(reports.find_score_shifts(spark, tables_dir), tables_dir, shifts.FIND_SCORE_SHIFTS_SQL)


def test_finds_the_day_rewards_fell(spark):
    rows = [("m", None, f"e{k}", day(1 + k // 3), (0.8 if k < 9 else 0.3) + 0.1 * (k % 2)) for k in range(18)]
    rows += [("m", None, "e0", day(9), 0.8), ("m", None, None, day(1), 0.0), (None, None, "x", day(1), 0.0)]
    [row] = shifts.find_score_shifts(spark.createDataFrame(rows, JOINED)).collect()
    # Nine episodes on each side, off their mean by 4/90 or 5/90.
    before, after = 0.8 + 0.4 / 9, 0.3 + 0.5 / 9
    error = math.sqrt(2 * 9 * (0.1 ** 2 * 20 / 81) / 16 * 2 / 9)
    assert (row.task, row.change_dt, row.n_before, row.n_after) == (None, day(4), 9, 9)
    assert (row.mean_before, row.mean_after) == (pytest.approx(before), pytest.approx(after))
    assert row["shift"] == pytest.approx((after - before) / error, abs=2e-6)


def test_no_row_without_a_split_that_counts(spark):
    steady = [("steady", "t", f"e{k}", day(1 + k), 0.1) for k in range(12)]
    short = [("short", "t", f"e{k}", day(1 + k), k / 9) for k in range(9)]
    one_day = [("one day", "t", f"e{k}", day(1), k / 20) for k in range(20)]
    assert shifts.find_score_shifts(spark.createDataFrame(steady + short + one_day, JOINED)).collect() == []
    assert shifts.find_score_shifts(spark.createDataFrame([], JOINED)).collect() == []
