"""Toxicity scores by weak supervision: many lexicon and pattern voters, a label model, and a linear classifier.

Terms are words and beginnings of words, so stems count in inflected languages.  Those that toxic documents hold far
more often than others are shared out to lexicon voters; pattern voters look at how densely such terms stand, at
capitals and at exclamation marks.  A generative model, fitted by expectation maximisation, estimates how often each
voter fires on toxic and on other documents, and how far voters repeat each other within either class; a vote counts
the less, the more it only repeats others.  The model's posterior labels train a linear classifier over the terms.

Everything is learned from at most ``SAMPLE_ROWS`` labelled rows, drawn by a hash of their id; every document is scored.

Defined results: rows without a label teach nothing.  A null or empty text gets the score of a text without any term.
With no toxic or no other row to learn from, every score is the share of toxic rows (0 without any row).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxeval.llm.textbatch import LOWER, Rolling, row_slices, utf8, word_bounds

SAMPLE_ROWS = 50_000
SLOTS = 1 << 18
STEMS = (5, 6, 7, 8)     # bytes; the whole word is the last kind of term
PARTS = 4                # lexicon voters per kind of term
LEAST_Z = 6.0            # how surely a term must be more frequent in toxic documents
MOST_TERMS = 4096
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _terms(column: pa.Array) -> Iterator[tuple]:
    """Slices of rows: first row, bytes, row offsets, words per row, and (row, kind, slot) of all terms."""
    data, offsets = utf8(column)
    for a, b in row_slices(offsets):
        own, part = offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]]
        lowered = LOWER[part]
        starts, ends, rows = word_bounds(lowered, own, _BETWEEN)
        hashes, found = Rolling(lowered), []
        for kind, size in enumerate((*STEMS, 0)):
            long = ends - starts > size if size else ends - starts > 2
            stop = starts[long] + size if size else ends[long]
            slots = (hashes.hashes(starts[long], stop) + np.uint64(kind)) % np.uint64(SLOTS)
            found.append((rows[long], np.full(long.sum(), kind), slots.astype(np.int64)))
        yield a, part, own, np.bincount(rows, minlength=b - a), *(np.concatenate(x) for x in zip(*found, strict=True))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each slot occurs; slot -1 counts the documents."""
    counts = np.zeros((2, SLOTS), np.int64)
    kinds, total = np.zeros(SLOTS, np.int64), np.zeros(2, np.int64)
    for batch in batches:
        label = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        total += np.bincount(label, minlength=2)
        for a, _, _, _, row, kind, slot in _terms(batch.column(0)):
            seen = np.unique(row * SLOTS + slot)
            counts += np.bincount(label[a + seen // SLOTS] * SLOTS + seen % SLOTS, minlength=2 * SLOTS).reshape(2, -1)
            kinds[slot] = np.maximum(kinds[slot], kind)
    some = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch({"slot": np.append(some, -1), "kind": np.append(kinds[some], 0),
                           "other": np.append(counts[0, some], total[0]), "toxic": np.append(counts[1, some], total[1])})


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each term's slot (0 for all other slots) and the score of a text without terms."""

    weights: np.ndarray
    bias: float


def _lexicon(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Per slot its lexicon voter, or -1; and the share of toxic rows."""
    found = (labelled.mapInArrow(_tally, "slot long, kind long, other long, toxic long").groupBy("slot")
             .agg(F.max("kind").alias("kind"), F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toPandas())
    voter, total = np.full(SLOTS, -1), found[found["slot"] < 0]
    other, toxic = (int(total[c].sum()) for c in ("other", "toxic"))
    if not other or not toxic:
        return voter, toxic / max(1, toxic + other)
    found = found[found["slot"] >= 0]
    even = (found["toxic"] + found["other"]) / (toxic + other)
    spread = np.sqrt(even * (1 - even) * (1 / toxic + 1 / other)) + 1e-9
    found = found.assign(z=(found["toxic"] / toxic - found["other"] / other) / spread)
    found = found[found["z"] > LEAST_Z].sort_values(["z", "slot"], ascending=False)[:MOST_TERMS]
    voter[found["slot"]] = found["kind"] * PARTS + np.arange(len(found)) % PARTS
    return voter, toxic / (toxic + other)


def _votes(column: pa.Array, voter: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Per slice: one row of votes per text, and the slots of its terms."""
    for _, part, own, words, row, _, slot in _terms(column):
        hit = voter[slot] >= 0
        pairs = np.unique(row[hit] * SLOTS + slot[hit])
        rows, slots = pairs // SLOTS, pairs % SLOTS
        votes = np.zeros((len(words), (len(STEMS) + 1) * PARTS + 4), np.int8)
        votes[rows, voter[slots]] = 1
        dense = np.bincount(row[hit], minlength=len(words)) / np.maximum(words, 1)
        sums = [np.concatenate([[0], np.cumsum(x)])[own] for x in (
            (part >= 65) & (part <= 90), (part >= 97) & (part <= 122), part == 33)]
        capitals, small, marks = (np.diff(x) for x in sums)
        votes[:, -4:] = np.stack([dense > 0.01, dense > 0.05, capitals > small, marks * 20 > words], axis=1)
        yield votes, np.split(slots, np.searchsorted(rows, np.arange(1, len(words))))


def posterior_labels(votes: np.ndarray, given: np.ndarray, steps: int = 20) -> np.ndarray:
    """Chance of each row to be toxic.  The ``given`` labels are where the estimates start, and one more voter."""
    votes, chance = np.column_stack([votes, given]), np.where(given > 0, 0.95, 0.02)
    for _ in range(steps):
        inside = np.stack([1 - chance, chance])
        rate = (inside @ votes + 0.5) / (inside.sum(axis=1, keepdims=True) + 1)
        rest = votes - inside.T @ rate
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-3
        repeats = np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread)).clip(0, 1)
        np.fill_diagonal(repeats, 1)
        on, off = np.log(rate[1] / rate[0]), np.log((1 - rate[1]) / (1 - rate[0]))
        prior = inside[1].mean().clip(0.001, 0.999)
        score = np.log(prior / (1 - prior)) + (votes * (on - off) + off) @ (1 / repeats.sum(axis=0))
        chance = 1 / (1 + np.exp(-score.clip(-30, 30)))
    return chance


def _classifier(slots: list[np.ndarray], target: np.ndarray, steps: int = 1500) -> ToxicityModel:
    """Logistic regression of the posterior labels on the terms a text holds."""
    row, flat = np.repeat(np.arange(len(slots)), [len(s) for s in slots]), np.concatenate([*slots, []]).astype(np.int64)
    names, column = np.unique(flat, return_inverse=True)
    weights, bias = np.zeros(len(names)), -2.0
    speed = 4 / (1 + np.bincount(column, minlength=len(names)) / len(slots) * 20)
    for _ in range(steps):
        error = target - 1 / (1 + np.exp(-(bias + np.bincount(row, weights[column], len(slots))).clip(-30, 30)))
        weights += speed * (np.bincount(column, error[row], len(names)) / len(slots) - 1e-4 * weights)
        bias += error.mean()
    out = np.zeros(SLOTS)
    out[names] = weights
    return ToxicityModel(out, float(bias))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", toxic: str = "toxic",
          rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``rows`` labelled documents at most."""
    drawn = (labels.where(F.col(toxic).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(toxic).alias("toxic"))
             .orderBy(F.xxhash64("id"), "id", "toxic").limit(rows))
    labelled = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(drawn), "id").select("text", "toxic")  # at most ``rows`` rows
    voter, share = _lexicon(labelled)
    if not (voter >= 0).any():
        return ToxicityModel(np.zeros(SLOTS), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    shared = docs.sparkSession.sparkContext.broadcast(voter)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for votes, slots in _votes(batch.column(0), shared.value):
                yield pa.record_batch({"votes": pa.array(votes.tolist(), pa.list_(pa.int8())),
                                       "slots": pa.array([s.tolist() for s in slots], pa.list_(pa.int64())),
                                       "toxic": batch.column(1).slice(done, len(votes)).cast(pa.int64())})
                done += len(votes)

    found = labelled.mapInArrow(vote, "votes array<tinyint>, slots array<long>, toxic long").toPandas()
    target = posterior_labels(np.stack(found["votes"].to_numpy()), found["toxic"].to_numpy())
    return _classifier(found["slots"].tolist(), target)


def score(text: Column, model: ToxicityModel, session: SparkSession) -> Column:
    """How likely a text is toxic, from 0 to 1."""
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxic(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for column in batches:
            total = np.full(len(column), model.bias)
            for a, _, _, words, row, _, slot in _terms(column):
                hit = model.weights[slot] != 0
                pairs = np.unique(row[hit] * SLOTS + slot[hit])
                total[a:a + len(words)] += np.bincount(pairs // SLOTS, model.weights[pairs % SLOTS], len(words))
            yield pa.array(1 / (1 + np.exp(-total.clip(-30, 30))))

    return toxic(text)
