"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text inside Spark tasks and sums them per language and hash bucket, so
what reaches the driver is one bounded matrix (languages x ``BUCKETS``), however large the corpus.  Prediction
broadcasts the matrix of log probabilities and scores whole texts in numpy.

Defined results: a text that is null, empty or without any letter gets language ``und`` and score 0.  When nothing
labelled was given to learn from, every other text gets ``und`` and score 1, as there is no other choice.  Equal scores
go to the language that sorts first.  Repeated rows count as often as they occur.  Other columns pass through untouched,
whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxeval.llm.textbatch import row_slices, utf8

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
PREDICTION = "lang_pred string, score double"
_FACTORS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


@dataclass(frozen=True)
class LanguageModel:
    """Languages in name order and, per hash bucket, the log probability under each; the priors come last."""

    languages: tuple[str, ...]
    log_prob: np.ndarray
    log_prior: np.ndarray


@cache
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _grams(data: np.ndarray, offsets: np.ndarray):
    """Per n-gram order the rows and hash buckets of the n-grams; every run of non-letters counts as one gap."""
    chars = _folded()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(first))
    keep = chars > 0
    keep[1:] |= (chars[:-1] > 0) & (rows[1:] == rows[:-1])
    chars, rows = chars[keep], rows[keep]
    for n in ORDERS:
        if len(chars) < n:
            return
        end = len(chars) - n + 1
        code = np.full(end, n, np.uint32)
        for k in range(n):
            code = (code ^ chars[k:k + end]) * _FACTORS[k]
            code ^= code >> np.uint32(15)
        whole = rows[:end] == rows[n - 1:]
        if n == 1:
            whole &= chars > 0
        yield rows[:end][whole], (code[whole] >> np.uint32(16)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch.column(0).dictionary_encode()
        names, codes = labels.dictionary.to_pylist(), labels.indices.to_numpy(zero_copy_only=False)
        data, offsets = utf8(batch.column(1))
        for a, b in row_slices(offsets):
            own = codes[a:b]
            for rows, buckets in _grams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]):
                total = np.bincount(own[rows] * BUCKETS + buckets, minlength=len(names) * BUCKETS)
                for name, part in zip(names, total.reshape(-1, BUCKETS), strict=True):
                    counts[name] = counts.get(name, 0) + part
        for name, n in zip(names, np.bincount(codes, minlength=len(names)), strict=True):
            yield pa.record_batch({"lang": [name], "bucket": pa.array([-1], pa.int32()), "n": [int(n)]})
    for name, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.record_batch({"lang": pa.array([name] * len(seen), pa.string()), "bucket": seen.astype(np.int32),
                               "n": total[seen].astype(np.int64)})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.1) -> LanguageModel:
    """Learn from every row with a label; the number of languages must be small enough for one matrix."""
    found = (labelled.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
             .mapInArrow(_count, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(found["lang"].unique()))
    counts = np.zeros((BUCKETS, len(languages)))
    prior = np.zeros(len(languages))
    column = found["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy(dtype=np.int64)
    bucket, n = found["bucket"].to_numpy(), found["n"].to_numpy()
    counts[bucket[bucket >= 0], column[bucket >= 0]] = n[bucket >= 0]
    prior[column[bucket < 0]] = n[bucket < 0]
    log_prob = np.log(counts + smoothing) - np.log((counts + smoothing).sum(axis=0))
    if not languages:
        return LanguageModel((UNDETERMINED,), np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    return LanguageModel(languages, log_prob.astype(np.float32), np.log((prior + 1) / max(1, (prior + 1).sum())))


def _predict(data: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language per row, -1 where undetermined, and its posterior probability."""
    rows_in = len(offsets) - 1
    total = np.tile(model.log_prior, (rows_in, 1))
    letters = np.zeros(rows_in, bool)
    for order, (rows, buckets) in enumerate(_grams(data, offsets)):
        if not len(rows):
            continue
        starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        total[rows[starts]] += np.add.reduceat(model.log_prob[buckets], starts, axis=0, dtype=np.float64)
        if order == 0:
            letters[rows[starts]] = True
    best = total.argmax(axis=1)
    score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    return np.where(letters, best, -1), np.where(letters, score, 0.0)


def identify(text: Column, model: LanguageModel, session) -> Column:
    """Struct column of the predicted language of ``text`` and the probability (0 to 1) that the model gives it."""
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for column in batches:
            best, score = np.full(len(column), -1), np.zeros(len(column))
            data, offsets = utf8(column)
            for a, b in row_slices(offsets):
                best[a:b], score[a:b] = _predict(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], model)
            names = pa.array([*model.languages, UNDETERMINED], pa.string())
            yield pa.StructArray.from_arrays([names.take(pa.array(best % len(names))), pa.array(score)],
                                             names=["lang_pred", "score"])

    return predict.asNondeterministic()(text)  # so that a filter on the result does not run it a second time
