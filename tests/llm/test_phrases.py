"""Phrase counts and the choice among them, against a plain count over small texts made up for the tests."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from inboxeval.llm import phrases
from inboxeval.llm.textbatch import SLOTS

SCHEMA = "doc_id long, text string, lang string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, least, best):
    counts, total = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[i:i + size])] += 1
    frequent = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    within = Counter()
    for (lang, w), a in frequent.items():
        for size in range(2, len(w)):
            for i in range(len(w) - size + 1):
                part = lang, w[i:i + size]
                within[part] = max(within[part], a)
    found = []
    for (lang, w), a in frequent.items():
        score, k = min((2_000_000 * a // (counts[lang, w[:k]] + counts[lang, w[k:]]), k) for k in range(1, len(w)))
        if 100 * within[lang, w] < 80 * a:
            found.append((lang, -score, -a, " ".join(w).encode(), counts[lang, w[:k]], counts[lang, w[k:]]))
    result = []
    for name in total:
        for rank, (lang, score, a, phrase, left, right) in enumerate(sorted(f for f in found if f[0] == name)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


def made_up_rows(seed):
    draw = random.Random(seed)
    words = ["a", "b", "c", "d", "É", "zoo", "Of", "the", "\xa0x"]
    def text():
        return "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "\x0b", ". "])
                       for _ in range(draw.randrange(60)))
    rows = [(i, text(), draw.choice(["en", "fr", None])) for i in range(60)]
    rows += [(100 + i, "New York City hall", "en") for i in range(9)] + [(200, None, "en"), (201, "", None), (202, " .", "de")]
    return rows + rows[:5]


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_plain_counts(spark, seed):
    rows = made_up_rows(seed)
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).coalesce(2), least=4, best=25)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 4, 25)


def test_pairs_across_slices(monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 37)
    rows = made_up_rows(3)
    batch = pa.record_batch({"lang": [r[2] for r in rows], "text": [r[1] for r in rows]})
    found = Counter()
    for shard in phrases._shards(iter([batch, batch])):
        words = [(lang, w) for lang, w in zip(shard.lang.to_pylist(), shard.word.to_pylist())]
        for i in shard.runs(2)[0].nonzero()[0]:
            found[words[shard.number[i]], words[shard.number[i + 1]][1]] += 1
    expected = Counter()
    for _, text, lang in rows * 2:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            expected.update(((lang or "und", a), b) for a, b in zip(words, words[1:]))
    assert found == expected


def test_slices_join_again_in_long_texts():
    text = "ab cd, ef " * 200_000
    shards = list(phrases._shards(iter([pa.record_batch({"lang": ["en"], "text": [text]})])))
    assert sum(len(s.number) * s.times for s in shards) == 600_000
    assert sum(int(s.runs(2)[0].sum()) * s.times for s in shards) == 600_000 - 200_001


@pytest.mark.parametrize("size", [1, 2, 7, 50])
def test_phrases_across_shards(monkeypatch, size):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 11)
    monkeypatch.setattr(phrases, "SHARD_WORDS", size)
    rows = made_up_rows(4)
    batch = pa.record_batch({"lang": [r[2] for r in rows], "text": [r[1] for r in rows]})
    every = SimpleNamespace(value=np.full(SLOTS // 8, 255, np.uint8))
    found, expected = Counter(), Counter()
    for counted in (phrases._count_words, phrases._count_phrases([every] * 3)):
        for part in counted(iter([batch])):
            for row in part.to_pylist():
                found[row["lang"], row["phrase"]] += row["a"]
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            expected.update((lang or "und", " ".join(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    assert found == expected


def test_words_that_are_also_names_of_languages(spark):
    rows = [(i, "es de la", lang) for i, lang in enumerate(["es", "de", "la"] * 4)]
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).coalesce(1), least=4)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 4, 25)


def test_nothing_to_count(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert phrases.collocations(empty).count() == 0
    nulls = spark.createDataFrame([(1, None, None), (2, "", "en")], SCHEMA)
    assert phrases.collocations(nulls).count() == 0


def test_columns_with_clashing_names(spark):
    rows = [(i, "one two", "en", 5, "x") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, a long, phrase string")
    assert [tuple(r) for r in phrases.collocations(docs, least=3).collect()] == [
        ("en", 1, "one two", 3, 3, 3, 6, 1_000_000)]
