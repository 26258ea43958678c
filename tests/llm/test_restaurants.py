"""Counts and base scores against plain Python; the model must beat them on held-out text and be a distribution."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from inboxeval.llm import restaurants


def _texts(n=400):
    rng, out = random.Random(9), [None, "", " ", "Ünseen WORDS only", "the"]
    for k in range(n):  # two made-up languages with words of their own
        common, stems = (("the", "of", "and"), "bcdf") if k % 2 else (("der", "und", "zu"), "mnpq")
        out.append("\n".join(rng.choice(common) if rng.random() < 0.4 else "".join(
            rng.choice(stems) + rng.choice("aeiou") for _ in range(rng.randrange(1, 4))) for _ in range(60)).title())
    return out


def test_counts_and_scores(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, slice int")
    rows = {r.doc_id: r for r in restaurants.score(docs, F.col("doc_id") % 5 == 3).collect()}
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x7f" else c for c in t or "")), None]
              for k, t in enumerate(texts)}
    counts = Counter(w for k, ws in tokens.items() if k % 5 != 3 for w in ws)
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for k, ws in tokens.items():
        r = rows[k]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (k % 5 == 3, len(ws), n)
        assert r.n_known == sum(counts[w] > 0 for w in ws)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-5)
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)


def test_probabilities_add_up_to_one(spark):
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.9)) % 500}" for _ in range(20000)]
    docs = spark.createDataFrame([(" ".join(words[k:k + 50]),) for k in range(0, len(words), 50)], "text string")
    model, _ = restaurants.train(docs)
    frequent = (10 ** model.log_prob[:, 1:]).sum(axis=1)  # all but the rarest words
    assert np.all(frequent < 1.001) and np.median(frequent) > 0.8


def test_rare_words_are_contexts(spark):
    """What follows a rare word is learned, though neither word is frequent."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(3000)]
    follows = dict(zip(words, rng.sample(words, len(words)), strict=True))
    texts = [" ".join(w for a in rng.sample(words, 20) for w in (a, follows[a])) for _ in range(600)]
    pairs = [rng.choice(words) for _ in range(100)]
    texts += [" ".join((a, follows[a])) for a in pairs] + [" ".join((a, follows[follows[a]])) for a in pairs]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.score for r in restaurants.score(docs, F.col("doc_id") >= 600).collect()}
    learned, other = (sum(rows[k] for k in range(a, a + 100)) / 100 for a in (600, 700))
    assert learned > other + 1.5


def test_parts_make_one_model(spark, monkeypatch):
    """Dealt out to many parts, the model gives nearly the same scores as in one part."""
    docs = spark.createDataFrame(list(enumerate(_texts())), "doc_id long, text string")
    scores = []
    for tokens in (10**9, 1000):
        monkeypatch.setattr(restaurants, "PART_TOKENS", tokens)
        rows = restaurants.score(docs, F.col("doc_id") % 5 == 3).collect()
        scores.append([r.score / r.n_tokens for r in sorted(rows, key=lambda r: r.doc_id)])
    assert np.abs(np.subtract(*scores)).mean() < 0.02


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = restaurants.score(docs, F.lit(True)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 3, 0, 0), (2, 1, 0, 0)]
    assert restaurants.score(docs.limit(0), F.lit(False)).count() == 0
