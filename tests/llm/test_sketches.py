"""Sketches against exact shares of shingles, over texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from inboxeval.llm import sketches


def text(seed, words):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10**6)}" for _ in range(words))


def shingles(value):
    words = (value or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def likeness(spark, pairs):
    table = spark.createDataFrame(pairs, "a string, b string")
    a, b = sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))
    return [r[0] for r in table.select(sketches.containment(a, b)).collect()]


def test_estimates_the_share_of_the_smaller_text(spark):
    pairs = []
    for i, (size, share) in enumerate([(300, .5), (1000, .25), (4000, .5), (4000, 1.0), (20_000, .1), (2000, 0.0)]):
        small = text(i, size)
        kept = " ".join(small.split()[:int(size * share)])
        pairs.append((small, f"{kept} {text(100 + i, size * (8 if i % 2 else 1))}"))
    for (a, b), found in zip(pairs, likeness(spark, pairs)):
        exact = len(shingles(a) & shingles(b)) / min(len(shingles(a)), len(shingles(b)))
        assert found == pytest.approx(exact, abs=0.15)


def test_odd_texts(spark):
    pairs = [(None, ""), ("", "a"), ("a b", "A\tB "), ("a b", "a c"), (text(1, 50), text(1, 50)), ("x " * 9000, "x " * 7)]
    assert likeness(spark, pairs) == [1.0, 0.0, 1.0, 0.0, 1.0, 1.0]


def test_sketches_of_parts_merge(spark):
    # The second part starts four words before the first one ends, so that no shingle is lost at the cut.
    for size in (40, 200, 9000):
        words = text(size, size).split()
        row = spark.createDataFrame([(" ".join(words), " ".join(words[:size // 2 + 4]), " ".join(words[size // 2:]))],
                                    "whole string, a string, b string")
        merged = sketches.merge(sketches.sketch(F.col("a")), sketches.sketch(F.col("b")))
        assert row.select(merged == sketches.sketch(F.col("whole"))).first()[0]


def test_size_follows_the_text_and_fingerprints_are_its_hashes(spark):
    rows = spark.createDataFrame([(text(1, 64_000),), (text(2, 60),), ("",)], "t string")
    own = sketches.sketch(F.col("t"))
    found = rows.select(own, sketches.fingerprint(own)).collect()
    assert [len(s) // 1000 for s, _ in found] in ([7, 0, 0], [8, 0, 0]) and [len(s) for s, _ in found[1:]] == [56, 0]
    assert all(printed == " ".join(map(str, s)) and s == sorted(s) for s, printed in found)
