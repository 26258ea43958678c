"""Extraction-layer shares per model and task, against a brute-force roll-up of the per-answer layers."""

import math

import pytest

from inboxeval.operators.extract import FIELDS, LAYERS
from inboxeval.plans import evaluation

from .oracle import duck


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    per = evaluation.extract_lenient(spark, tables_dir).toPandas()
    per = per.merge(duck(tables_dir, "SELECT response_id, model_name, task FROM model_responses"), on="response_id")
    got = evaluation.parse_layer_mix(spark, tables_dir).collect()
    groups = per.groupby(["model_name", "task"], dropna=False)
    assert len(got) == len(groups) * len(FIELDS)
    want = {}
    for (model, task), g in groups:
        key = (None if isinstance(model, float) else model, None if isinstance(task, float) else task)
        for f in FIELDS:
            want[key + (f,)] = (len(g), {layer: (g[f"{f}_layer"] == layer).mean() for layer in LAYERS})
    for r in got:
        n, shares = want[(r.model_name, r.task, r.field)]
        assert r.n_answers == n
        for layer in LAYERS:
            assert math.isclose(r[f"{layer}_share"], shares[layer], abs_tol=1e-12)
        assert math.isclose(sum(r[f"{layer}_share"] for layer in LAYERS), 1.0, abs_tol=1e-9)
