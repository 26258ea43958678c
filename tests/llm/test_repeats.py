"""Removal of repeated passages against a brute-force count of all passages."""

import hashlib
import random
from collections import Counter

import pytest

from inboxeval.llm import repeats


def _expected(texts, least):
    raw = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + least] for t in raw for i in range(len(t) - least + 1))
    out = []
    for t in raw:
        gone = set()
        for i in range(len(t) - least + 1):
            if counts[t[i:i + least]] > 1:
                gone.update(range(i, i + least))
        left = bytes(c for i, c in enumerate(t) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        out.append((len(t), len(gone), spans, hashlib.sha256(left).hexdigest()))
    return out


def _texts():
    rng = random.Random(6)
    word = lambda n, letters="abcdé ": "".join(rng.choice(letters) for _ in range(n))
    shared = [word(n) for n in (30, 39, 40, 41, 60, 150)]
    texts = [None, "", None, "short", "short", "x" * 200, "ab" * 90, "x" * 39, shared[5], shared[5]]
    for _ in range(150):
        texts.append("".join(rng.choice([word(rng.randrange(50)), rng.choice(shared)[rng.randrange(12):]])
                             for _ in range(rng.randrange(6))))
    return texts


@pytest.mark.parametrize("partitions", [1, 7])
def test_removed_bytes_equal_brute_force(spark, partitions):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, lead string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = repeats.remove_repeats(docs, least=40).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got = {r.doc_id: tuple(r)[1:5] for r in rows}
    assert got == dict(enumerate(_expected(texts, 40))) and len(rows) == len(texts)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in rows)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
