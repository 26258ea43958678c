"""Held-out accuracy on made-up texts in which a few stems mark the toxic ones."""

import random

from pyspark.sql import functions as F

from inboxeval.llm import toxicity


def _texts(spark, n=1500):
    rng, rows = random.Random(4), []
    for k in range(n):
        words = ["".join(rng.choice("aeioustrn") for _ in range(rng.randrange(3, 10))) for _ in range(60)]
        if k % 5 == 0:  # made up for the test
            words[7::20] = [rng.choice(("zorgling", "zorglator", "blegh", "kwimpish")) for _ in words[7::20]]
        rows.append((k, " ".join(words), int(k % 5 == 0), "mine"))
    return spark.createDataFrame(rows + [(n, None, None, ""), (n + 1, "", None, "")],
                                 "doc_id long, text string, toxic int, score string")


def test_held_out_texts_are_told_apart(spark):
    docs = _texts(spark)
    model = toxicity.train(docs.drop("toxic"), docs.where("doc_id % 3 > 0"))
    found = docs.withColumn("found", toxicity.score(F.col("text"), model, spark)).where("doc_id % 3 = 0 or toxic is null")
    rows = found.collect()
    assert sum((r.found >= 0.5) == bool(r.toxic) for r in rows) >= 0.98 * len(rows)
    assert all(r.found < 0.5 for r in rows if r.toxic is None)


def test_nothing_to_learn_from(spark):
    docs = _texts(spark, 20)
    for labels in (docs.limit(0), docs.where("toxic = 0")):
        model = toxicity.train(docs, labels)
        assert all(r[0] < 0.01 for r in docs.select(toxicity.score(F.col("text"), model, spark)).collect())
