"""Live episode state against a plain walk through each episode's latest answers."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from inboxeval.plans import evaluation, streams
from inboxeval.sources import tables
from inboxeval.streaming import live


def plain_episodes(spark, tables_dir):
    grades = {r.response_id: r for r in evaluation.grade_decisions(spark, tables_dir).collect()}
    episodes = {}
    for r in tables.model_responses(spark, tables_dir).select("response_id", "episode_id", "step").collect():
        if r.response_id in grades:
            steps = episodes.setdefault(r.episode_id, {})
            steps[r.step] = max(r.response_id, steps.get(r.step, r.response_id))
    found = {}
    for episode, steps in episodes.items():
        best = run = 0
        for _, answer in sorted(steps.items()):
            run = run + 1 if grades[answer].is_perfect else 0
            best = max(best, run)
        found[episode] = (len(steps), max(steps), max(steps) - sum(s > 0 for s in steps),
                          pytest.approx(sum(grades[a].base_score for a in steps.values())), best, run)
    return found


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_same_as_a_plain_walk(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert {r[0]: tuple(r)[1:] for r in streams.live_episodes(spark, tables_dir).collect()} == plain_episodes(spark, tables_dir)


def test_any_order_and_restarts_give_the_same(spark, odd_dir, tmp_path):
    answers = tables.model_responses(spark, odd_dir)
    src, out, ck = (str(tmp_path / x) for x in ("src", "out", "ck"))
    for part in range(3):  # answers in the order of a hash, some of them delivered twice
        chosen = F.pmod(F.xxhash64("response_id"), F.lit(4)).isin(part, 3)
        answers.where(chosen).coalesce(1).write.parquet(f"{src}/part={part}")
        live.run_live_episodes(spark, f"{src}/*", os.path.join(odd_dir, "mail_corpus.parquet"), out, ck)
    assert {r[0]: tuple(r)[1:] for r in live.current_episodes(spark, out).collect()} == plain_episodes(spark, odd_dir)


def test_summaries_of_blocks_merge(spark, tmp_path):
    draw = np.random.default_rng(3)
    perfect = draw.random(400) < 0.8
    perfect[90:230] = True
    rows = []
    for block, at in enumerate(np.split(np.arange(400), range(20, 400, 20))):
        rows.append(("e", block, *live.summarise(at + 1, np.ones(len(at)), perfect[at]), 0))
    spark.createDataFrame(rows, f"episode_id string, block long, {live._SUMMARY}, batch_id long").write.parquet(str(tmp_path / "s"))
    [whole] = live.current_episodes(spark, str(tmp_path / "s")).collect()
    *_, tail, best = live.summarise(np.arange(1, 401), np.ones(400), perfect)
    assert tuple(whole) == ("e", 400, 400, 0, 400.0, best, tail)
