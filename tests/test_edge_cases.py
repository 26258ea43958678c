"""Small hand-made cases: NULLs, repeated answers, trailing text after JSON, late and repeated files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from inboxeval.functions.payload import recover_json
from inboxeval.operators import checks, datasets, grading, marts, reports, rescoring
from inboxeval.plans import evaluation
from inboxeval.rubric import CATEGORIES
from inboxeval.sources import tables
from inboxeval.sources.runs import RunLake
from inboxeval.streaming import rescore


def test_unknown_tasks_have_no_reward(spark):
    df = spark.createDataFrame([(None,), (-3.0,), (0.5,), (7.0,)], "raw double")
    assert [r[0] for r in df.select(grading.clamp_reward(F.col("raw"))).collect()] == [None, 0.01, 0.5, 0.99]


def test_pivot_takes_the_largest_slice_even_without_a_task(spark):
    cells = spark.createDataFrame([("m", None, "priority", "low", "high", 5), ("m", "t", "priority", "low", "low", 2)],
                                  "model_name string, task string, field string, true_value string, "
                                  "predicted_value string, n long")
    assert [tuple(r) for r in reports.confusion_pivot(cells).collect()] == [("low", 0, 0, 5, 0)]


def test_last_state_comes_from_one_row(spark):
    joined = spark.createDataFrame([("e", 1, True, 9), ("e", 2, True, None), ("e", 2, None, 7), ("f", None, False, 1)],
                                   "episode_id string, env_step long, env_done boolean, emails_remaining long")
    got = {r.episode_id: tuple(r)[1:] for r in marts.last_step(joined).collect()}
    assert got == {"e": (2, True, None), "f": (None, False, 1)}


def test_text_after_json_makes_it_invalid(spark):
    texts = ['["a"]', '["a", "b"]', '["a"] junk', '["b", null]', "[]", None, "x"]
    env = spark.createDataFrame([(t,) for t in texts], "email_quality_flags string")
    assert {r.flag: r.n for r in marts.flag_counts(env).collect()} == {"a": 2, "b": 1}
    row = {n: None for n in ("episode_id", "email_id", "model_name", "task")}
    joined = spark.createDataFrame([{**row, "reward_components": t} for t in ('{"base_score": 1.5}', '{"base_score": 1.5} x')],
                                   "episode_id string, email_id string, model_name string, task string, "
                                   "reward_components string")
    joined = joined.withColumns({"env_step": F.lit(1), "shaped_reward": F.lit(0.0), "env_dt": F.lit(dt.date(2026, 3, 2))})
    assert [r.base_score for r in marts.reward_components(joined).collect()] == [1.5, None]


@pytest.mark.parametrize("text, value", [
    (None, None), (" ", None), ('{"a": 1}', '{"a":1}'), ('```json\n{"a": [1, null]}\n```', '{"a":[1,null]}'),
    ('Here it is: {"a": "b"} as asked', '{"a":"b"}'), ("{'a': 1}", None), ("[1] x", None), ("7", "7")])
def test_recovered_json(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string").select(F.to_json(recover_json("t")))
    assert df.first()[0] == value


def test_phishing_senders_carry_the_signal(spark, sf_small):
    corpus = datasets.render_corpus(tables.mail_templates(spark, sf_small), n=3000)
    assert checks.check_sender_signal(corpus).count() == 0


def test_ranked_leaderboard_by_model(spark):
    board = spark.createDataFrame([("b", "t", 1.0), ("a", "u", 2.0), ("a", "t", 0.5)],
                                  "model_name string, task string, avg_task_reward double")
    assert [(r.model_name, r.task, r["rank"]) for r in reports.ranked_leaderboard(board, by="model_name").collect()] == [
        ("a", "t", 2), ("a", "u", 1), ("b", "t", 1)]


def test_streaks_equal_the_environment_log(spark, sf_small):
    """One row per step, also where a blank first attempt or a stored copy came before the graded answer."""
    scored = evaluation.rescore_episodes(spark, sf_small)
    assert scored.count() == scored.select("episode_id", "step", "email_id").distinct().count()
    log = tables.env_log(spark, sf_small).select("episode_id", "email_id", F.col("current_streak").alias("logged"))
    logged = scored.join(log.distinct(), ["episode_id", "email_id"])
    assert logged.count() > 0
    assert logged.where("current_streak != logged").count() <= 0.01 * logged.count()


def test_stream_scores_do_not_depend_on_arrival(spark, odd_dir, tmp_path):
    """Newest file first, answers without a readable time, and a restart in between."""
    answers = tables.model_responses(spark, odd_dir).withColumn(
        "logged_at", F.when(F.col("response_id") % 10 != 0, F.col("logged_at")).otherwise("not a time"))
    cuts = answers.approxQuantile("response_id", [0.33, 0.66], 0)
    parts = [answers.where(f"response_id > {cuts[1]}"), answers.where(f"response_id <= {cuts[0]}"),
             answers.where(f"response_id > {cuts[0]} and response_id <= {cuts[1]}")]
    store, corpus = RunLake(spark, f"{tmp_path}/out"), os.path.join(odd_dir, "mail_corpus.parquet")
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{tmp_path}/in/part={k}")
        rescore.run_rescore_stream(spark, f"{tmp_path}/in/*", corpus, store, f"{tmp_path}/checkpoint")
    got = {r.response_id: r.shaped_reward for r in rescore.read_scored(store).collect()}
    whole = rescore.decided_answers(answers, tables.mail_corpus(spark, odd_dir))
    assert got == {r.response_id: r.shaped_reward for r in rescoring.rescore_episodes(whole).collect()}
    assert any(k % 10 == 0 for k in got)


def test_category_share_counts_absent_categories_once_there_are_enough_rows(spark):
    def missing(sizes, is_phishing=False):
        rows = [(c, is_phishing, False, None) for c, n in sizes.items() for _ in range(n)]
        schema = "true_category string, is_phishing boolean, is_business_critical boolean, cluster_id string"
        return sorted(r[0] for r in checks.check_category_share(spark.createDataFrame(rows, schema)).collect())
    first, second, *rest = CATEGORIES
    full = {c: 10 for c in rest}
    assert missing({**full, first: 3}) == sorted([second])
    assert missing({**full, first: 2}) == sorted([first, second])
    assert missing({first: 50}) == [] and missing({first: 51}) == sorted([second, *rest])
    assert missing({first: 99}, is_phishing=True) == []
