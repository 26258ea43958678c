"""Counts and alarms of watched runs against a plain count over all lines, in several orders of arrival."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from inboxeval import schemas
from inboxeval.sources import tables
from inboxeval.streaming import watch


def as_dict(runs):
    return {tuple(r)[:3]: tuple(r)[3:] for r in runs.collect()}


def test_alarm_is_raised_early_and_taken_back(spark, tmp_path):
    # Made-up events: the environment's side comes after the client's.
    client = [{"session_id": "e", "email_id": x, "task": "t"} for x in ("a", "b", None)]
    batches = [[("client_steps", c) for c in client + client[2:]],
               [("env_steps", {"email_id": "a"}), ("env_steps", {"email_id": None})], [("env_steps", {"email_id": "b"})]]
    src, out, ck = (str(tmp_path / x) for x in ("src", "out", "ck"))
    seen = []
    for part, batch in enumerate(batches):
        rows = [(k, s, f"{s}/dt=2026-03-0{k + 1}/x.jsonl", json.dumps(e)) for k, (s, e) in enumerate(batch)]
        spark.createDataFrame(rows, schemas.LANDING_LINES).write.parquet(f"{src}/part={part}")
        watch.watch(spark.readStream.schema(schemas.LANDING_LINES).parquet(f"{src}/*"), out, ck)
        [run] = watch.current_runs(spark, out).collect()
        seen.append((run.n_answers, run.n_unmatched, run.alarms))
    assert seen == [(3, 3, ["unmatched"]), (3, 2, ["unmatched"]), (3, 1, [])]
    alarms = spark.read.parquet(f"{out}/alarms").orderBy("batch_id").collect()
    assert [(r.session_id, r.n_unmatched) for r in alarms] == [("e", 3), ("e", 2)]


class _State:
    """What the stream keeps for one email, without a stream."""
    exists, get = False, ()

    def update(self, value):
        self.exists, self.get = True, value


def test_events_of_one_email_change_each_run_once():
    # Made-up events: a client that sends one email id again and again, with an event delivered twice and a run without a name.
    def event(content, session="s", **flags):
        return {"is_env": False, "content": content, "session_id": session, "model_name": None, "task": "t",
                "is_empty": False, "is_silent": False, **flags}

    def changes(*events):
        return [tuple(change.values()) for out in watch._match(("e",), iter([pd.DataFrame({"event": events})]), state)
                for change in out["change"]]

    state = _State()
    sent = [event(k, is_empty=k == 0) for k in range(50)]
    assert changes(*sent, sent[0], event(50, None, is_silent=True)) == [("s", None, "t", 50, 50, 1, 0), (None, None, "t", 1, 1, 0, 1)]
    assert changes(sent[0]) == []
    assert changes(event(None, is_env=True), event(51)) == [("s", None, "t", 1, -50, 0, 0), (None, None, "t", 0, -1, 0, 0)]
