"""Landing, compaction and warehouse jobs: brute-force references and round trips."""

import datetime as dt
import json
import os
import re

import duckdb
import pytest

from inboxeval import schemas, session
from inboxeval.plans import lakehouse
from inboxeval.sources import  tables
from inboxeval.sources.runs import RunLake

INTEGRAL = (int,)


def _type_ok(value, dtype, name):
    if value is None:
        return True
    if name == "reward_components":
        return isinstance(value, dict)
    if name == "email_quality_flags":
        return isinstance(value, list) and all(isinstance(v, str) for v in value)
    t = dtype.simpleString()
    if t == "string":
        return isinstance(value, str)
    if t == "bigint":
        return isinstance(value, int) and not isinstance(value, bool)
    if t == "double":
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if t == "boolean":
        return isinstance(value, bool)
    raise AssertionError(t)


def _reject_constant(c):
    raise ValueError(c)


def brute_force_classify(rows):
    """Reference classification with Python's json module: (stream, folder day) -> [good, rejected]."""
    out = {}
    for stream, path, line in rows:
        if line is None or not line.strip():
            continue
        m = re.search(r"(?:^|/)dt=(\d{4}-\d{2}-\d{2})(?:/|$)", path)
        day = dt.date.fromisoformat(m.group(1)) if m else None
        ok = True
        try:
            obj = json.loads(line, parse_constant=_reject_constant)
        except ValueError:
            obj, ok = None, False
        if ok and not isinstance(obj, dict):
            ok = False
        if ok:
            for name, dtype in schemas.STREAM_FIELDS[stream]:
                if not _type_ok(obj.get(name), dtype, name):
                    ok = False
                    break
        cell = out.setdefault((stream, day), [0, 0])
        cell[0 if ok else 1] += 1
    return out


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_compact_counts_match_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = tables.landing_lines(spark, tables_dir).select("stream", "file_path", "line").collect()
    want = brute_force_classify(rows)
    got = {(r.stream, r.dt): [r.n_written, r.n_rejected] for r in lakehouse.compact_landing(spark, tables_dir).collect()}
    assert got == want


def test_compact_empty_input_writes_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], schemas.LANDING_LINES)
    res = lakehouse.compact(empty, str(tmp_path / "lake"), str(tmp_path / "q"), str(tmp_path / "d"))
    assert res.counts.count() == 0
    assert not os.path.exists(tmp_path / "lake")


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_land_events_round_trip(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {(r.stream, r.day): (r.n_lines, r.n_email_ids) for r in lakehouse.land_events(spark, tables_dir).collect()}
    con = duckdb.connect()
    want = {}
    for stream, table in (("env_steps", "env_log"), ("client_steps", "client_log")):
        q = f"""SELECT coalesce(CAST(TRY_CAST(logged_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE), dt) d,
                       count(*) n, count(DISTINCT email_id) e
                FROM read_parquet('{os.path.join(tables_dir, table + ".parquet")}') GROUP BY 1"""
        for d, n, e in con.execute(q).fetchall():
            want[(stream, d)] = (n, e)
    assert got == want


def test_build_warehouse_counts_tests(spark, sf_small):
    out = {r.mart: (r.n_rows, r.tests_failed) for r in lakehouse.build_warehouse(spark, sf_small).collect()}
    assert set(out) == set(lakehouse.MARTS)
    assert len({v[1] for v in out.values()}) == 1
    from inboxeval.plans import warehouse
    assert out["model_leaderboard"][0] == warehouse.model_leaderboard(spark, sf_small).count()
    assert out["confusion_matrix"][0] == warehouse.confusion_matrix(spark, sf_small).count()
    assert out["data_quality"][0] == warehouse.data_quality(spark, sf_small).count()


def _land(folder, name, steps, **changed):
    """A landing file per log of made-up events that pass all tests, but for what is ``changed``."""
    labels = {"priority": "low", "category": "spam", "route": "trash"}
    for stream, extra in (("env_steps", {f"true_{k}": v for k, v in labels.items()} | changed),
                          ("client_steps", {"model_name": "m1", "task": "full-triage", "task_reward": 0.5})):
        day = folder / stream / "dt=2026-03-24"
        day.mkdir(parents=True, exist_ok=True)
        fields = dict(schemas.STREAM_FIELDS[stream])
        event = {f"predicted_{k}": v for k, v in labels.items()} | extra | {
            "event_type": stream[:-1], "logged_at": "2026-03-24T10:00:00+00:00", "episode_id": "e1", "session_id": "e1",
            "is_phishing": False, "is_business_critical": False, "is_escalation": False, "done": False, "base_score": 0.5,
            "shaped_reward": 0.5, "urgency_multiplier": 1.0, "current_streak": 0, "parse_ok": True, "llm_latency_ms": 9.0}
        rows = [{k: v for k, v in event.items() if k in fields} | {"step": n, "email_id": f"m{n}"} for n in steps]
        (day / name).write_text("".join(json.dumps(r) + "\n" for r in rows))


def test_refresh_adds_only_new_files_and_publishes_only_clean_data(spark, tmp_path):
    landing_root, root = tmp_path / "landing", tmp_path / "lake-root"

    def refresh(**kwargs):
        row, = lakehouse.refresh(spark, str(landing_root), str(root), **kwargs).collect()
        published = sorted(os.listdir(root / "published"))
        return row.published, len(published), RunLake(spark, f"{root}/lake").read("env_steps", schemas.ENV_LOG).count()

    _land(landing_root, "a.jsonl", [1, 2])
    assert refresh() == (True, 1, 2)
    assert refresh() == (True, 2, 2)
    failed = spark.createDataFrame([("a further check", 1, "fail")], "check_name string, n_failures long, status string")
    assert refresh(gate=failed) == (False, 2, 2)
    _land(landing_root, "b.jsonl", [3], true_category="no such category")
    assert refresh() == (False, 2, 3)


def test_stage_writes_once_and_reads_back(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k long, v string")
    staged = session.stage(df, "stage-test")
    assert sorted(staged.collect(), key=str) == sorted(df.collect(), key=str)
    files = staged.inputFiles()
    assert files and all("/stage-test-" in f and f.endswith(".parquet") for f in files)


def test_stage_without_shared_folder_returns_plan(spark, monkeypatch):
    def no_folder(*_):
        raise RuntimeError("no shared folder")

    monkeypatch.setattr(session, "run_dir", no_folder)
    df = spark.range(3)
    assert session.stage(df, "stage-test") is df


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_repair_keeps_one_row_of_each_event(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {(r.stream, r.dt): tuple(r)[2:] for r in lakehouse.repair_lake(spark, tables_dir).collect()}
    want = {}
    for stream, table in (("env_steps", "env_log"), ("client_steps", "client_log")):
        events = {}
        for r in tables.read_table(spark, tables_dir, table).collect():
            *event, day = r
            want.setdefault((stream, day), [0, 0])[0] += 1
            events[tuple(event)] = min(day, events.get(tuple(event), day))
        for day in events.values():
            want[stream, day][1] += 1
    assert got == {k: (before, kept, before - kept) for k, (before, kept) in want.items()}


def test_rewritten_lake_takes_the_place_of_the_old_one_at_once(spark, tmp_path, monkeypatch):
    store, days = RunLake(spark, str(tmp_path)), [dt.date(2026, 3, 3), dt.date(2026, 3, 2), dt.date(2026, 3, 2)]
    for i, day in enumerate(days):
        for s, schema in schemas.STREAM_SCHEMA.items():
            store.write(spark.createDataFrame([{"email_id": "x", "dt": day}], schema), s, f"r{i}")
        store.finish(f"r{i}", "test", {})

    def rows():
        return [sorted(r.dt for r in store.read(s, schema).collect()) for s, schema in schemas.STREAM_SCHEMA.items()]

    with monkeypatch.context() as broken:
        broken.setattr(RunLake, "finish", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            lakehouse.rewrite_without_repeats(store)
    assert rows() == [sorted(days)] * 2
    assert sum(r.n_removed for r in lakehouse.rewrite_without_repeats(store).collect()) == 4
    assert rows() == [days[1:2]] * 2
    assert sum(r.n_removed for r in lakehouse.rewrite_without_repeats(store).collect()) == 0
