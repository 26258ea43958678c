"""Held-out accuracy on made-up languages, and texts that no language can be told for."""

import random

from pyspark.sql import functions as F

from inboxeval.llm import language


def test_held_out_languages(spark):
    rng, rows = random.Random(1), []
    for k in range(300):
        letters = ("abcdeß", "klmnoé", "стувхи")[k % 3]
        rows.append((k, " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(20)), "xyz"[k % 3]))
    rows += [(300, None, None), (301, "", None), (302, "12 !", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(F.col("text"), language.train(docs.where("doc_id % 4 != 2")), spark)
    got = docs.select("doc_id", "lang", found.alias("f")).select("doc_id", "lang", "f.*").collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in got if r.doc_id < 300)
    assert all((r.lang_pred, r.score) == ("und", 0) for r in got if r.doc_id >= 300)
