"""Streaming jobs: restarts, reruns, late files and batching give the batch answers."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from pyspark.sql import Window

from inboxeval.plans import evaluation, lakehouse, streams
from inboxeval.sources import tables
from inboxeval.sources.runs import RunLake
from inboxeval.streaming import ingest, metrics, rescore

from .oracle import assert_same

CLIENT_METRICS_SQL = """
SELECT model_name, task, CAST(count(*) AS BIGINT) n_rows, avg(task_reward) avg_task_reward,
       avg(CASE WHEN parse_ok = false THEN 1.0 ELSE 0.0 END)::DOUBLE parse_fail_share
FROM client_log GROUP BY ALL
"""


def _split(df, n, order_col):
    """The rows of ``df`` cut into ``n`` slices by their rank in ``order_col``."""
    ranked = df.withColumn("_slice", F.ntile(n).over(Window.orderBy(order_col)))
    return [ranked.where(F.col("_slice") == i + 1).drop("_slice") for i in range(n)]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_client_metrics_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(streams.stream_client_metrics(spark, tables_dir), tables_dir, CLIENT_METRICS_SQL)


def test_client_metrics_survive_restarts(spark, odd_dir, tmp_path):
    client = tables.client_log(spark, odd_dir)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, part in enumerate(_split(client, 4, "logged_at")):
        part.coalesce(1).write.parquet(f"{src}/part={i}")
        # a fresh query each time stands for a restart from the checkpoint
        metrics.run_client_metrics(metrics.client_stream(spark, f"{src}/*", 1), out, ck)
    assert_same(metrics.current_metrics(spark, out), odd_dir, CLIENT_METRICS_SQL)


def _landing_files(lines, root):
    p = F.col("file_path")
    pat = r"^(env_steps|client_steps)/dt=([^/]+)/(.+)$"
    files = lines.select(F.regexp_extract(p, pat, 1).alias("stream"), F.regexp_extract(p, pat, 2).alias("dt"),
                         F.regexp_extract(p, pat, 3).alias("file"), "line_id", "line")
    (files.repartition("stream", "dt", "file").sortWithinPartitions("line_id").drop("line_id")
     .write.mode("append").partitionBy("stream", "dt", "file").text(root))


def test_ingest_rerun_and_late_file(spark, sf_small, tmp_path):
    lines = tables.landing_lines(spark, sf_small)
    files = [r.file_path for r in lines.select("file_path").distinct().orderBy("file_path").collect()]
    late = files[0]
    raw, ck, store = str(tmp_path / "raw"), str(tmp_path / "ck"), RunLake(spark, str(tmp_path / "lake"))
    _landing_files(lines.where(F.col("file_path") != late), raw)
    ingest.ingest_incremental(spark, raw, store, ck, max_files_per_trigger=5)
    first = {(r.stream, r.dt): (r.n_written, r.n_rejected) for r in ingest.ingest_counts(store).collect()}
    ingest.ingest_incremental(spark, raw, store, ck)
    again = {(r.stream, r.dt): (r.n_written, r.n_rejected) for r in ingest.ingest_counts(store).collect()}
    assert again == first
    _landing_files(lines.where(F.col("file_path") == late), raw)
    ingest.ingest_incremental(spark, raw, store, ck)
    final = {(r.stream, r.dt): (r.n_written, r.n_rejected) for r in ingest.ingest_counts(store).collect()}
    batch = {(r.stream, r.dt): (r.n_written, r.n_rejected) for r in lakehouse.compact_landing(spark, sf_small).collect()}
    assert final == batch


def test_rescore_stream_in_batches_equals_batch(spark, odd_dir, tmp_path):
    responses = tables.model_responses(spark, odd_dir)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, part in enumerate(_split(responses, 3, "logged_at")):
        part.coalesce(1).write.parquet(f"{src}/part={i}")
    corpus = os.path.join(odd_dir, "mail_corpus.parquet")
    store = RunLake(spark, out)
    rescore.run_rescore_stream(spark, f"{src}/*", corpus, store, ck, max_files_per_trigger=1)
    got = {r.response_id: r.shaped_reward for r in rescore.read_scored(store).collect()}
    want = {r.response_id: r.shaped_reward for r in evaluation.rescore_episodes(spark, odd_dir).collect()}
    assert set(got) == set(want)
    bad = [k for k in want if abs(got[k] - want[k]) > 1e-9]
    assert not bad, bad[:10]


def test_rescore_stream_leaves_other_episodes_alone(spark, odd_dir, tmp_path):
    responses = tables.model_responses(spark, odd_dir)
    src, ck = (str(tmp_path / x) for x in ("src", "ck"))
    store, corpus = RunLake(spark, str(tmp_path / "out")), os.path.join(odd_dir, "mail_corpus.parquet")
    responses.where("step > 1").coalesce(1).write.parquet(f"{src}/part=0")
    rescore.run_rescore_stream(spark, f"{src}/*", corpus, store, ck)
    late = responses.where("step <= 1").orderBy("response_id").limit(3).select("episode_id", "response_id")
    responses.join(late.select("response_id"), "response_id", "left_semi").select(responses.columns).coalesce(1).write.parquet(
        f"{src}/part=1")
    rescore.run_rescore_stream(spark, f"{src}/*", corpus, store, ck)
    again = {r.episode_id for r in store.read("scores", rescore.SCORES).where("batch = 1").select("episode_id").collect()}
    assert again and again <= {r.episode_id for r in late.collect()}


def test_many_small_landing_files_make_few_batches(spark, tmp_path):
    for k in range(40):  # made-up events
        folder = tmp_path / "landing" / "env_steps" / f"dt=2026-03-0{k % 3 + 1}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"events-{k}.jsonl").write_text(f'{{"email_id": "made-up-{k}"}}\n')
    for most, batches in ((1 << 20, 1), (400, 3)):  # each file has some 27 bytes
        store = RunLake(spark, str(tmp_path / f"lake-{most}"))
        ingest.ingest_incremental(spark, str(tmp_path / "landing"), store, str(tmp_path / f"checkpoint-{most}"),
                                  max_bytes_per_trigger=most)
        assert store.ledger().count() == batches
        assert sorted(map(tuple, ingest.ingest_counts(store).collect())) == [
            ("env_steps", date(2026, 3, k + 1), n, 0) for k, n in enumerate((14, 13, 13))]
