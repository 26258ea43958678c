"""Dataset builders: composition rules, reproducibility across partitionings, and a brute-force prompt context."""

import re

from pyspark.sql import functions as F

from inboxeval import rubric as R
from inboxeval.operators import datasets, extract
from inboxeval.plans import datasets as jobs
from inboxeval.sources import tables


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r[:len(key)]))


def test_render_corpus_rules_and_reproducible(spark, odd_dir):
    t = tables.mail_templates(spark, odd_dir)
    a = datasets.render_corpus(t, n=3000, seed=7, num_partitions=1)
    b = datasets.render_corpus(t, n=3000, seed=7, num_partitions=9)
    c = datasets.render_corpus(t, n=3000, seed=8, num_partitions=3)
    ra, rb = _rows(a, ["email_id"]), _rows(b, ["email_id"])
    assert ra == rb
    assert ra != _rows(c, ["email_id"])
    rows = a.collect()
    assert len({r.email_id for r in rows}) == 3000
    for r in rows:
        assert r.priority in R.PRIORITIES and r.category in R.CATEGORIES
        dom = r.sender.rsplit("@", 1)[1]
        assert dom.endswith(R.SUSPICIOUS_SUFFIXES) == r.is_phishing
        if r.is_business_critical:
            assert r.route == "human_review"
        elif r.is_phishing:
            assert r.category == "security" and r.route == "security_team"
        else:
            assert r.route == R.STANDARD_ROUTE[r.category]
        assert r.escalation_multiplier == (1.5 if r.template_pool == "escalation" else 1.0)
        for k in R.KNOWN_PLACEHOLDERS:
            assert "{" + k + "}" not in r.subject + r.body
        for m in re.findall(r"\$(\d+)", r.subject + r.body):
            assert 50 <= int(m) <= 9999


def test_eval_sets_composition_and_reproducible(spark, odd_dir):
    t = tables.mail_templates(spark, odd_dir)
    a = datasets.build_eval_sets(t, n_sets=400, seed=3, num_partitions=1)
    b = datasets.build_eval_sets(t, n_sets=400, seed=3, num_partitions=6)
    assert _rows(a, ["set_id", "step"]) == _rows(b, ["set_id", "step"])
    assert _rows(a, ["set_id", "step"]) != _rows(datasets.build_eval_sets(t, n_sets=400, seed=4), ["set_id", "step"])
    sets = {}
    for r in a.collect():
        sets.setdefault(r.set_id, []).append(r)
    assert len(sets) == 400
    dropped = set()
    for rows in sets.values():
        assert sorted(r.step for r in rows) == list(range(1, 11))
        pools = [r.template_pool for r in rows]
        assert pools.count("critical") == 1 and pools.count("phishing") == 1 and pools.count("cluster") == 2
        assert len({r.cluster_id for r in rows if r.template_pool == "cluster"}) == 1
        cats = [r.category for r in rows if r.template_pool == "standard"]
        assert len(cats) == 6 == len(set(cats))
        dropped |= set(R.CATEGORIES) - set(cats)
    assert dropped == set(R.CATEGORIES)


def test_training_set_carries_email_and_labels(spark, odd_dir):
    got = {r.email_id: r for r in jobs.build_training_set(spark, odd_dir, "system words").collect()}
    corpus = tables.mail_corpus(spark, odd_dir).collect()
    assert len(got) == len(corpus)
    for e in corpus:
        r = got[e.email_id]
        assert [m.role for m in r.messages] == ["system", "user"] and r.messages[0].content == "system words"
        for part in (e.subject, e.sender, e.body):
            assert part is None or part in r.messages[1].content
        assert (r.true_priority, r.true_category, r.true_route) == (e.priority, e.category, e.route)


def test_eval_prompt_context_brute_force(spark, odd_dir):
    decided = extract.extract_lenient(tables.model_responses(spark, odd_dir)).select(
        "response_id", "episode_id", "step", "email_id", "task", "priority", "category", "route")
    got = {r.response_id: r for r in jobs.eval_prompts(spark, odd_dir).collect()}
    corpus_ids = {r.email_id for r in tables.mail_corpus(spark, odd_dir).select("email_id").collect()}
    rows = decided.collect()
    by_ep = {}
    for r in rows:
        by_ep.setdefault(r.episode_id, []).append(r)
    n_checked = 0
    for r in rows:
        if r.email_id not in corpus_ids:
            assert r.response_id not in got
            continue
        earlier = sorted((x for x in by_ep[r.episode_id] if x.step is not None and r.step is not None
                          and x.step < r.step), key=lambda x: (x.step, x.response_id))[-3:]
        g = got[r.response_id]
        assert g.n_context == len(earlier)
        pos = 0
        for x in earlier:
            line = f"- step {x.step}: priority={x.priority}, category={x.category}, route={x.route}"
            at = g.prompt.find(line, pos)
            assert at >= 0, (line, g.prompt)
            pos = at + len(line)
        assert r.task in g.prompt
        n_checked += 1
    assert n_checked == len(got)
