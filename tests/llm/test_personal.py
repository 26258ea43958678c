"""Patterns against plain regular expressions, and spans that only consistency within a document can give."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from inboxeval.llm import personal

PLAIN = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _plain(text):
    def holds(kind, found):
        digits = re.sub(r"\D", "", found)
        return (kind == 0 or kind == 1 and all(int(p) <= 255 for p in found.split("."))
                or kind == 2 and 16 <= len(digits) <= 19 and _luhn(digits) or kind == 3 and 8 <= len(digits) <= 15)
    return [(k, *m.span()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if holds(k, m[0])]


def test_patterns_equal_plain_expressions():
    rng = random.Random(5)
    cases = ["a@b.c@d.e", "@@a.b@c..d", "x@y-.z. 1.2.3.4.5.6.7.8.9 0255.1.1.1", "é@é.de jö.b+c@d-e.f.g"]
    cases += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60)))
              for alphabet in ("a@.b- ", "12.0 5.", "0 -123456789", "+12 ()-.5", "a@.1+ -(é") for _ in range(400)]
    for text in cases:
        assert personal.patterns(text) == _plain(text), text


def _docs(spark):
    rng, rows = random.Random(3), []
    for k in range(300):  # made-up phone numbers, cards and addresses
        phone = f"555-{rng.randrange(10**4, 10**5)}"
        rows.append((k, f"call +49 {phone} now or in {rng.randrange(1900, 2100)} write to u{k}@mail.example, v{k % 7}.0"))
    rows += [(300, "reach me at +49 555-12345 today. Later on, call 49 555-12345 again"), (301, None), (302, ""),
             (303, "in 2024 we had 17 of 20 items"), (304, "x" * 50000 + "1" * 50000)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_repeated_numbers_are_found_in_both_notations(spark):
    docs = _docs(spark)
    found = docs.select("doc_id", "text", personal.find(F.col("text"), personal.train(docs), spark).alias("s"))
    spans = {r.doc_id: r.s for r in found.where("doc_id >= 300").collect()}
    text = "reach me at +49 555-12345 today. Later on, call 49 555-12345 again"
    assert [text[s.start:s.end] for s in spans[300] if s.exact] == ["+49 555-12345"]
    assert any("555-12345" in text[s.start:s.end] for s in spans[300] if not s.exact)
    assert [spans[k] for k in (301, 302, 303, 304)] == [[], [], [], []]
    clean = found.select("doc_id", personal.redact(F.col("text"), F.col("s")).alias("t"))
    texts = {r.doc_id: r.t for r in clean.collect()}
    assert texts[301] is None and texts[303] == "in 2024 we had 17 of 20 items"
    assert "555" not in texts[300] and "[email]" in texts[5]


def test_one_exact_match_reaches_every_repetition():
    labels = len(personal.KINDS) + 1
    model = personal.Field(np.zeros((personal.SLOTS, labels)), np.zeros((2, labels, labels)))
    model.unary[:, 0] = 0.3  # by themselves, tokens are rather no personal data
    model.pairs[1] = 5 * np.eye(labels)
    copy = "Later on, call 49 555-12345 again. "  # a made-up number
    for before, after in ((0, 1), (0, 100), (100, 0), (60, 60)):
        text = copy * before + "reach me at +49 555-12345 today. " + copy * after
        spans = personal._spans(model, pa.array([text, copy * 100]))
        assert sum("555-12345" in text[s["start"]:s["end"]] for s in spans[0]) == before + after + 1
        assert spans[1] == []


def test_nothing_to_learn_from(spark):
    model = personal.train(spark.createDataFrame([(None,), ("",)], "text string"))
    assert personal._spans(model, pa.array(["a@b.example 12", None])) == [
        [{"kind": "email", "start": 0, "end": 11, "exact": True}], []]
