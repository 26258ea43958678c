"""Strict and lenient reading of JSON text, against values worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from inboxeval import schemas
from inboxeval.functions import payload
from inboxeval.plans import lakehouse

# Made-up payload texts for the test, each with its strict and its salvaged value.
CASES = [
    ('{"a":1,"a":2}', {"a": 2}, {"a": 2}),
    ('{"a":1,"b":[null,"x"],"a":null}', {"a": None, "b": [None, "x"]}, {"a": None, "b": [None, "x"]}),
    ('{"a":1,"a":2} junk', None, {"a": 2}),
    ('[{"b":1,"b":2}]', [{"b": 2}], [{"b": 2}]), ('{"a":{"b":1,"b":2}}', {"a": {"b": 2}}, {"a": {"b": 2}}),
    ('{"a":1},"value":{"a":2}', None, None),
    ('{"a":1}, "end":{}', None, None),
    ("{'a':1}", None, None),
    ('{"a":NaN,"a":1}', None, None),
    ('  {"a":"{}"}  ', {"a": "{}"}, {"a": "{}"}),
    ('so: {"a":{"b":true}}.', None, {"a": {"b": True}}),
    ('```json\n{"a":1.5}\n```', None, {"a": 1.5}),
    ("[1,2]", [1, 2], [1, 2]), ("{}", {}, {}), ("7", 7, 7), ("", None, None), (None, None, None),
]


@pytest.mark.parametrize("read, want", [(payload.strict_json, 1), (payload.recover_json, 2)])
def test_json_values(spark, read, want):
    rows = spark.createDataFrame([(k, c[0]) for k, c in enumerate(CASES)], "k long, t string")
    got = {r.k: r.v and json.loads(r.v) for r in rows.select("k", F.to_json(read("t")).alias("v")).collect()}
    assert [got[k] for k in range(len(CASES))] == [None if c[want] is None else c[want] for c in CASES]


def test_flags_must_be_strings(spark, tmp_path):
    lines = ['{"email_quality_flags": ["a", null]}', '{"email_quality_flags": [null]}', '{"email_quality_flags": ["a"]}',
             '{"email_quality_flags": []}', '{"email_quality_flags": null}', '{"email_quality_flags": "a"}']
    rows = [(k, "env_steps", "env_steps/dt=2026-03-24/a.jsonl", line) for k, line in enumerate(lines)]
    res = lakehouse.compact(spark.createDataFrame(rows, schemas.LANDING_LINES), *(str(tmp_path / d) for d in "lqd"))
    bad = spark.read.parquet(res.quarantine).collect()
    assert sorted((r.line_id, r.reason) for r in bad) == [(k, "bad_type:email_quality_flags") for k in (0, 1, 5)]
