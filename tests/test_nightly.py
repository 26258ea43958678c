"""Nightly runs of one lasting lake, against counts over the collected landing lines."""

import datetime as dt
import json
import os

from inboxeval import schemas
from inboxeval.operators import joins, marts
from inboxeval.plans import checks, lakehouse, nightly
from inboxeval.sources import tables
from inboxeval.sources.runs import RunLake


def _logged_day(line):
    try:
        at = dt.datetime.fromisoformat(json.loads(line)["logged_at"])
        return at.astimezone(dt.timezone.utc).date()
    except (ValueError, KeyError, TypeError):
        return None


def test_every_file_is_added_once_on_its_night(spark, sf_small, tmp_path):
    got = nightly.nightly_runs(spark, sf_small, str(tmp_path)).collect()
    lines = tables.landing_lines(spark, sf_small).collect()
    bad = {r.line_id for r in RunLake(spark, str(tmp_path)).read("rejects", schemas.REJECTS).collect()}
    files = {}
    for r in lines:
        good = r.line.strip() and r.line_id not in bad
        files.setdefault(r.file_path, []).append((r.stream, good, r.line_id in bad, _logged_day(r.line) if good else None))
    nights, size = {}, tables.env_log(spark, sf_small).count() + tables.client_log(spark, sf_small).count()
    for path, rows in files.items():
        days = [day for *_, day in rows if day]
        night = nights.setdefault(max(days) if days else dt.date.fromisoformat(path.split("dt=")[1][:10]), [0, 0, 0, 0])
        night[0] += 1
        for stream, good, rejected, _ in rows:
            night[1 if stream == "env_steps" else 2] += bool(good)
            night[3] += rejected
    want = []
    for night, counts in sorted(nights.items()):
        size += counts[1] + counts[2]
        want.append((night, *counts, size))
    assert [tuple(r)[:6] for r in got] == want
    assert all(r.published == (r.failed_checks == 0) for r in got)
    compacted = lakehouse.compact_landing(spark, sf_small).collect()
    assert sum(r.env_rows + r.client_rows for r in got) == sum(r.n_written for r in compacted)
    assert sum(r.n_rejected for r in got) == sum(r.n_rejected for r in compacted) == len(bad)
    # Once more adds nothing.
    before = sorted(os.listdir(tmp_path / "env_steps"))
    assert nightly.nightly_runs(spark, sf_small, str(tmp_path)).collect() == got
    assert sorted(os.listdir(tmp_path / "env_steps")) == before


def _log(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


def test_a_night_computes_only_the_days_that_its_rows_touch(spark, tmp_path):
    days = [dt.date(2026, 3, d) for d in range(1, 6)]
    history = {
        "env_steps": _log(spark, schemas.ENV_LOG, *(
            {"email_id": e, "episode_id": "x", "step": i, "shaped_reward": 1.0, "category_ok": True, "dt": days[i]} for i, e in enumerate("abc"))),
        "client_steps": _log(spark, schemas.CLIENT_LOG, {"email_id": "a", "model_name": "m", "task": "t", "task_reward": 0.5, "dt": days[0]})}
    # Made-up lines: a new step on the fourth, and on the fifth a late answer to the email of the second.
    late = {"email_id": "b", "model_name": "m", "task": "t", "task_reward": 1.0, "logged_at": "2026-03-05T01:00:00+00:00"}
    step = {"email_id": "d", "episode_id": "x", "step": 3, "shaped_reward": 2.0, "logged_at": "2026-03-04T01:00:00+00:00"}
    lines = _log(spark, schemas.TABLES["landing_lines"],
                 {"line_id": 1, "stream": "env_steps", "file_path": "env_steps/dt=2026-03-04/f", "line": json.dumps(step)},
                 {"line_id": 2, "stream": "client_steps", "file_path": "client_steps/dt=2026-03-05/f", "line": json.dumps(late)})
    store = RunLake(spark, str(tmp_path))
    nightly.catch_up(store, lines, history, *(_log(spark, schemas.TABLES[t]) for t in ("mail_templates", "mail_corpus")))
    first, second = store.ledger().orderBy("day").collect()
    assert (sorted(first.days), second.days) == (days[:4], [days[1]])
    joined = joins.steps_joined(*(h.unionByName(store.read(s, schemas.STREAM_SCHEMA[s])) for s, h in history.items()))
    for name, build in (("model_leaderboard", marts.model_leaderboard), ("episode_summary", marts.episode_summary)):
        want = build(joined)
        assert spark.read.parquet(f"{tmp_path}/marts/{second.run}/{name}").select(want.columns).collect() == want.collect()


def test_templates_and_corpus_are_checked_once_and_count_every_night(spark, tmp_path, monkeypatch):
    calls, source_checks = [], checks.source_checks
    monkeypatch.setattr(checks, "source_checks", lambda *tables: calls.append(tables) or source_checks(*tables))
    # Made-up lines of two nights, and templates and emails that break several checks; some of their fields are null.
    lines = _log(spark, schemas.TABLES["landing_lines"], *(
        {"line_id": d, "stream": "env_steps", "file_path": f"env_steps/dt=2026-03-0{d}/f", "line": json.dumps(
            {"email_id": str(d), "logged_at": f"2026-03-0{d}T01:00:00+00:00"})} for d in (1, 2)))
    templates = _log(spark, schemas.TABLES["mail_templates"], *[{"template_pool": "standard", "subject": "s", "body": "{nobody}"}] * 2)
    corpus = _log(spark, schemas.TABLES["mail_corpus"], {"email_id": "1", "episode_id": "x", "step": 1, "template_pool": "standard"})
    logs = {"env_steps": _log(spark, schemas.ENV_LOG), "client_steps": _log(spark, schemas.CLIENT_LOG)}
    store = RunLake(spark, str(tmp_path))
    got = nightly.catch_up(store, lines, logs, templates, corpus).collect()
    assert len(calls) == 1
    env = store.read("env_steps", schemas.STREAM_SCHEMA["env_steps"])
    gate = checks.gate({**checks.log_checks(env, logs["client_steps"]), **source_checks(templates, corpus)})
    failed_sources = checks.gate(source_checks(templates, corpus)).where("status = 'fail'").count()
    assert got[1].failed_checks == gate.where("status = 'fail'").count() and not got[1].published
    assert failed_sources > 0 and all(r.failed_checks >= failed_sources for r in got)
