"""Exported traces against a plain walk over the rows of both logs."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from inboxeval import schemas
from inboxeval.operators import traces
from inboxeval.plans import traces as jobs
from inboxeval.sources import tables


def when(text):
    try:
        return datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)
    except (TypeError, ValueError):
        return None


def plain_spans(env, client):
    spans, aside = [], 0
    for rows, episode, kind in ((env, "episode_id", "grading"), (client, "session_id", "decision")):
        for r in rows.collect():
            aside += r[episode] is None or when(r.logged_at) is None
        for r in set(rows.drop("dt").collect()):
            end = when(r.logged_at)
            if r[episode] is not None and end:
                took = timedelta(microseconds=int((r.llm_latency_ms or 0) * 1000 + 0.5)) if kind == "decision" else timedelta()
                failed = kind == "decision" and r.error is not None
                spans.append((r[episode], kind, r.email_id, end - took, end, "ERROR" if failed else "UNSET"))
    for episode in {s[0] for s in spans}:
        own = [s for s in spans if s[0] == episode]
        spans.append((episode, "episode", None, min(s[3] for s in own), max(s[4] for s in own), min(s[5] for s in own)))
    return Counter(spans), aside


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_spans_equal_a_plain_walk(spark, request, tmp_path, which):
    tables_dir = request.getfixturevalue(which)
    due, aside = plain_spans(tables.env_log(spark, tables_dir), tables.client_log(spark, tables_dir))
    got = jobs.export_traces(spark, tables_dir, str(tmp_path)).toPandas()
    rows = got.astype(object).where(got.notna(), None).itertuples(index=False)
    found = Counter((r.episode_id, r.kind, r.email_id, r.start_time.to_pydatetime(), r.end_time.to_pydatetime(), r.status)
                    for r in rows)
    assert found == due
    assert sum(spark.read.parquet(f"{tmp_path}/set_aside/{log}").count() for log in ("env_log", "client_log")) == aside

    assert got.span_id.is_unique and got.span_id.str.fullmatch("[0-9a-f]{16}").all()
    assert got.trace_id.str.fullmatch("[0-9a-f]{32}").all()
    assert got.groupby("trace_id").episode_id.nunique().max() == got.groupby("episode_id").trace_id.nunique().max() == 1
    trace_of = dict(zip(got.span_id, got.trace_id))
    for r in got.itertuples():
        assert (r.parent_span_id is None) == (r.kind == "episode") and trace_of.get(r.parent_span_id, r.trace_id) == r.trace_id
    assert set(got.parent_span_id.dropna()) <= set(got.span_id)
    again = jobs.export_traces(spark, tables_dir).toPandas()
    assert set(again.span_id) == set(got.span_id)

    lines = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/otlp").select("value").collect()]
    spans = [span for x in lines for r in x["resourceSpans"] for scope in r["scopeSpans"] for span in scope["spans"]]
    assert {s["spanId"]: s.get("parentSpanId") for s in spans} == dict(zip(got.span_id, got.parent_span_id))
    assert sum(s.get("status", {}).get("code") == 2 for s in spans) == (got.status == "ERROR").sum()


def test_protocol_line(spark):
    client = spark.createDataFrame([{
        "session_id": "e", "logged_at": "2026-03-02T00:00:01+00:00", "llm_latency_ms": 1500.0, "model_name": "m", "step": 3,
        "error": "parser_fallback"}], schemas.CLIENT_LOG)
    spans = traces.step_spans(spark.createDataFrame([], schemas.ENV_LOG), client)
    [row] = traces.otlp_lines(spans, "runs").collect()
    resource = json.loads(row.value)["resourceSpans"][0]
    span = resource["scopeSpans"][0]["spans"][0]
    assert str(row.dt) == "2026-03-01"
    assert resource["resource"]["attributes"] == [{"key": "service.name", "value": {"stringValue": "runs"}}]
    assert int(span["endTimeUnixNano"]) - int(span["startTimeUnixNano"]) == 1_500_000_000
    assert {a["key"]: a["value"] for a in span["attributes"]} == {
        "gen_ai.operation.name": {"stringValue": "chat"}, "gen_ai.request.model": {"stringValue": "m"},
        "gen_ai.conversation.id": {"stringValue": "e"}, "error.type": {"stringValue": "parser_fallback"},
        "triage.step": {"intValue": "3"}}
    assert (span["kind"], span["status"]) == (3, {"code": 2})


def test_rows_that_share_a_hash_have_different_ids(spark, monkeypatch):
    monkeypatch.setattr(traces.F, "xxhash64", lambda *_: traces.F.lit(-5).cast("long"))
    rows = [{"session_id": "e", "logged_at": "2026-03-02T00:00:01Z", "step": k % 9} for k in range(20)]
    spans = traces.step_spans(spark.createDataFrame([], schemas.ENV_LOG), spark.createDataFrame(rows, schemas.CLIENT_LOG))
    assert len({r.span_id for r in spans.collect()}) == spans.count() == 9
