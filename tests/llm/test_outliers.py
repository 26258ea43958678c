"""Text statistics against plain Python, and the outlier test on groups with planted outliers."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from inboxeval.llm import outliers

TEXTS = [None, "", " \n\t", "one", "a b c", "a b c a b c", "a b c x a b c y b c x", "x x x x x",
         "same line\nsame line\n\n\nsame line\r\nother", "# $5 <b> | & *\v%\fé ß 漢字", "of the day " * 400,
         "  is no space   either"]


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if counts[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_statistics_equal_plain_python(spark):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("ab \n#") for _ in range(rng.randrange(90))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in outliers.text_statistics(docs).collect()}
    assert got == {k: _expected(t) for k, t in enumerate(texts)}


def _docs(spark, rng):
    rows = []
    for k in range(600):  # made up for the test: ordinary prose of two sources, and every 60th row full of symbols
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(120)]
        if k % 60 == 0:
            words = ["#$%|" if rng.random() < 0.5 else w for w in words]
        rows.append((k, " ".join(words), "en", "a" if k % 3 else None, "mine"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance string")


def test_outliers_are_rejected_and_ordinary_rows_kept(spark):
    judged = outliers.judge(_docs(spark, random.Random(2)))
    assert {r.doc_id for r in judged.where("not kept").collect()} == set(range(0, 600, 60))
    assert judged.where("base_failed").count() == 0


def test_junk_that_makes_up_a_third_of_a_source_is_rejected(spark):
    rng, rows = random.Random(4), []
    for k in range(600):  # made up for the test: 35 % are full of symbols, and some rows are too short to count
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(120)]
        if k % 20 < 7:
            words = ["#$%|" if rng.random() < 0.5 else w for w in words]
        rows.append((k, " ".join(words), "en", "a"))
    rows += [(1000 + k, "#$%| " * 9, "en", "a" if k % 9 else "short") for k in range(500)]
    judged = outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert judged.count() == 1100
    assert {r.doc_id for r in judged.where("kept").collect()} == {k for k in range(600) if k % 20 >= 7}


def test_short_repeated_and_empty_texts_fail(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, "a b"), (3, "on and on " * 40)], "doc_id long, text string")
    judged = outliers.judge(docs.withColumn("lang", F.lit(None).cast("string")), by=("lang",))
    assert judged.where("base_failed and not kept").count() == judged.count() == 4
    assert outliers.judge(docs.limit(0), by=("doc_id",)).count() == 0
