"""Personal data in whole texts: exact patterns, and a skip-chain conditional random field over the tokens near them.

``patterns`` finds e-mail addresses, IP addresses, payment cards and international phone numbers.  The random field
then labels every token that holds a digit or an at sign.  Neighbouring tokens share one table of potentials; tokens
of one document that repeat, or have the same digits in another notation, share another, however far apart they are.
Loopy message passing makes their labels agree, so a number that is written once with its country code and later
without it is found both times.  All weights are learned from the patterns' own matches in a bounded sample of tokens.

Only tokens with a digit or an at sign are nodes.  A repeated token is linked to an exact match of the same token where
its document has one, however far away, and else to its next occurrence.  So an exact match counts the same for every
repetition, and the work grows with the text and not with the square of its repetitions.

Defined results: a null text has no spans.  Positions are code points, ends exclusive.  What the patterns find always
stays; spans of the random field that overlap it are dropped.  Each row is judged by itself, so repeated rows agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxeval.llm.textbatch import row_slices, utf8, word_bounds

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: long, end: long, exact: boolean>>"
SAMPLE_TOKENS = 20_000
SURE = 0.9
EVIDENCE = 12.0
PRIOR = 5.0
SETTLED = 1e-3
SLOTS = 1 << 12

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
_DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_EDGE = ".,;:!?\"'()[]{}<>*#$%&|="
_MARKED = np.zeros(256, bool)
_MARKED[[*range(0x30, 0x3A), 0x40]] = True


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(x), 10)) for x in even)) % 10 == 0


def patterns(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every exact match, by kind and start; time is linear in the text."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append((0, start, done))
        at = text.find("@", done)
    for m in _DOTTED.finditer(text):
        parts, start = m[0].split("."), m.start()
        for k in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[k:k + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[k:k + 4]):
                found.append((1, start, end))
            start = end + 1
    for m in _GROUPED.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, m.start(), m.end()))
    if "+" in text:
        found += [(3, m.start(), m.end()) for m in _DIALLED.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _shape(token: str) -> str:
    """Digits read as 9 and letters as a; longer runs of either count in steps."""
    return re.sub(r"9+|a+", lambda m: m[0][0] + str(min(len(m[0]), 20)), re.sub(
        r"[^\W\d_]", "a", re.sub(r"\d", "9", token[:60])))


def _slot(name: str) -> int:
    code = 0
    for c in name:
        code = (code * 1000003 ^ ord(c)) & 0xFFFFFFFF
    return code % SLOTS


@dataclass
class Tokens:
    """Nodes of the random field, of many documents; ``row`` says whose they are."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    place: np.ndarray       # index of the word among all words
    features: np.ndarray    # slots, a few per token
    key: np.ndarray         # equal for repeated and similar tokens
    label: np.ndarray       # 0: none; else the kind of the exact match that covers it, plus one


def _read(column: pa.Array) -> Iterator[tuple[int, int, list[list[tuple[int, int, int]]], Tokens]]:
    """Per slice of rows: first row, number of rows, their exact matches, and their tokens."""
    data, offsets = utf8(column)
    for a, b in row_slices(offsets):
        part, own = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        starts, ends, rows = word_bounds(part, own)
        marks = np.concatenate([[0], np.cumsum(_MARKED[part])])
        nodes = np.flatnonzero(marks[ends] > marks[starts])
        found, out = [[] for _ in range(b - a)], []
        cuts = np.searchsorted(rows[nodes], np.arange(b - a + 1))
        for row in np.flatnonzero(np.diff(cuts)):
            raw = part[own[row]:own[row + 1]]
            text = raw.tobytes().decode("utf-8", "replace")
            found[row] = spans = patterns(text)
            before = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
            kinds = np.zeros(len(text) + 1, np.int8)
            for kind, start, end in spans:
                kinds[start:end] = kind + 1
            for k in nodes[cuts[row]:cuts[row + 1]]:
                start, end = before[starts[k] - own[row]], before[ends[k] - own[row]]
                word = text[start:end]
                start += len(word) - len(word.lstrip(_EDGE))
                word = word.strip(_EDGE)
                digits = re.sub(r"\D", "", word)
                last = text[max(0, start - 24):start].split()
                shape = _shape(word)
                out.append((row, start, start + len(word), k, [_slot(x) for x in (
                    shape, f"n{min(len(digits), 20)}", f"p{_shape(last[-1]) if last else ''}",
                    f"s{shape[:3]}{'@' in word}{_luhn(digits) if len(digits) > 11 else ''}")],
                    hash_key(digits[-10:] if len(digits) >= 7 else word.lower()), kinds[start]))
        yield a, b - a, found, Tokens(*(np.array(x, np.int64) for x in (zip(*out) if out else [[]] * 7)))


def hash_key(text: str) -> int:
    """The same number for the same text in every process."""
    return int(pd.util.hash_array(np.array([text], object), categorize=False)[0] >> np.uint64(1))


def _links(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges between neighbouring words (0), and from each token to its next repetition in the document (1)."""
    near = np.flatnonzero((np.diff(tokens.place) == 1) & (np.diff(tokens.row) == 0)) if len(tokens.row) else []
    order = np.lexsort((tokens.place, tokens.key, tokens.row))
    same = np.flatnonzero((np.diff(tokens.key[order]) == 0) & (np.diff(tokens.row[order]) == 0)) if len(order) else []
    near, same = np.asarray(near, int), np.asarray(same, int)
    return (np.concatenate([near, order[same]]), np.concatenate([near + 1, order[same + 1]]),
            np.repeat([0, 1], [len(near), len(same)]))


def _anchored(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``_links``, but a repeated token outside exact matches has its link to the last one of its key before it, or
    else to the next one after it, if its document has any."""
    i, j, kind = _links(tokens)
    order = np.lexsort((tokens.place, tokens.key, tokens.row))
    key, row, at = tokens.key[order], tokens.row[order], np.arange(len(order))
    known = tokens.label[order] > 0
    anchor = np.full(len(order), -1)
    after = np.minimum.accumulate(np.where(known, at, len(order))[::-1])[::-1]
    for near in (after, np.maximum.accumulate(np.where(known, at, -1))):
        inside = np.clip(near, 0, max(0, len(order) - 1))
        own = (near == inside) & (key[inside] == key) & (row[inside] == row)
        anchor[order[own]] = order[inside[own]]
    free = (kind == 0) | (anchor[i] < 0)
    tied = np.flatnonzero((anchor >= 0) & (tokens.label == 0))
    return (np.concatenate([i[free], anchor[tied]]), np.concatenate([j[free], tied]),
            np.concatenate([kind[free], np.ones(len(tied), int)]))


@dataclass(frozen=True)
class Field:
    """Weights of the random field: per feature slot and label, and per kind of edge and pair of labels."""

    unary: np.ndarray
    pairs: np.ndarray


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, _, t in _read(batch.column(0)):
            i, j, kind = _links(t)
            after = np.full((len(t.row), 2), -1)
            after[i, kind] = t.label[j]
            if len(t.row):
                yield pa.record_batch({
                    "draw": pd.util.hash_array(t.key * 31 + t.start).view(np.int64), "label": t.label,
                    "near": after[:, 0], "same": after[:, 1], "features": pa.array(t.features.tolist())})


def train(docs: DataFrame, text: str = "text", tokens: int = SAMPLE_TOKENS) -> Field:
    """Learn from the exact matches among ``tokens`` tokens of all documents, drawn by a hash."""
    drawn = (docs.select(text).mapInArrow(_sample, "draw long, label long, near long, same long, features array<long>")
             .orderBy("draw", "label", "near", "same").limit(tokens).toPandas())
    labels, count = len(KINDS) + 1, len(drawn)
    if not count:
        return Field(np.zeros((SLOTS, labels)), np.zeros((2, labels, labels)))
    x, y = np.stack(drawn["features"].to_numpy()), drawn["label"].to_numpy()
    truth, weights = np.eye(labels)[y], np.zeros((SLOTS, labels))
    for _ in range(200):
        score = weights[x].sum(axis=1)
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        step = np.zeros_like(weights)
        np.add.at(step, x, np.repeat((truth - chance)[:, None], x.shape[1], axis=1))
        weights += 4 * (step / count - 1e-5 * weights)
    pairs = np.zeros((2, labels, labels))
    for k, name in enumerate(("near", "same")):
        after = drawn[name].to_numpy()
        seen = np.zeros((labels, labels))
        np.add.at(seen, (y[after >= 0], after[after >= 0]), 1)
        chance = np.outer(seen.sum(axis=1), seen.sum(axis=0)) / max(1, len(after[after >= 0]))
        # Before any evidence, neighbours have nothing to do with each other and repeated tokens share a label.
        prior = 0.2 + 2 * np.eye(labels) if k else 1
        pairs[k] = np.log((seen + PRIOR * prior) / (chance + PRIOR))
    return Field(weights, pairs)


def _total(x: np.ndarray) -> np.ndarray:
    top = x.max(axis=-2, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=-2)) + top[..., 0, :]


def marginals(model: Field, tokens: Tokens) -> np.ndarray:
    """Chance of each label for each token, after loopy message passing over all documents at once.

    Tokens inside exact matches have their label as evidence, which no message changes; that of all others is open.
    Messages pass until they settle.  Each round moves them a little less than the one before, so they always do.
    """
    unary = model.unary[tokens.features].sum(axis=1)
    unary[tokens.label > 0] = EVIDENCE * np.eye(unary.shape[1])[tokens.label[tokens.label > 0]]
    i, j, kind = _anchored(tokens)
    source, target = np.concatenate([i, j]), np.concatenate([j, i])
    table = np.concatenate([model.pairs[kind], model.pairs[kind].transpose(0, 2, 1)])
    back = np.roll(np.arange(2 * len(i)), len(i))
    sent = np.zeros((2 * len(i), unary.shape[1]))
    belief, pace, moved = unary, 0.5, np.inf if len(i) else 0
    fixed = tokens.label[source, None] > 0
    while moved > SETTLED:
        new = _total(np.where(fixed, unary[source], belief[source] - sent[back])[:, :, None] + table)
        step = pace * (new - new.max(axis=1, keepdims=True) - sent)
        sent, pace, moved = sent + step, pace * 0.99, np.abs(step).max()
        belief = unary.copy()
        np.add.at(belief, target, sent)
    chance = np.exp(belief - belief.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def _spans(model: Field, column: pa.Array) -> list[list[dict]]:
    out = []
    for _, count, exact, tokens in _read(column):
        more = [[] for _ in range(count)]
        if len(tokens.row):
            chance = marginals(model, tokens)
            label = np.where(chance.max(axis=1) >= SURE, chance.argmax(axis=1), 0)
            last = -2
            for k in np.flatnonzero((label > 0) & (tokens.label == 0)):
                own = more[tokens.row[k]]
                joined = own and last == k - 1 and tokens.place[k] == tokens.place[last] + 1 and own[-1][0] == label[k] - 1
                start = own.pop()[1] if joined else int(tokens.start[k])
                own.append((int(label[k]) - 1, start, int(tokens.end[k])))
                last = k
        for known, new in zip(exact, more, strict=True):
            new = [s for s in new if s[1] < s[2] and not any(s[1] < e and b < s[2] for _, b, e in known)]
            out.append([{"kind": KINDS[k], "start": a, "end": b, "exact": x}
                        for k, a, b, x in sorted([(*s, True) for s in known] + [(*s, False) for s in new])])
    return out


def find(text: Column, model: Field, session: SparkSession) -> Column:
    """Spans of personal data in a text, by kind and start; ``exact`` marks those that a pattern has found."""
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf(SPANS)
    def spans(column: pa.Array) -> pa.Array:
        return pa.array(_spans(shared.value, column), pa.list_(pa.struct([
            ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())])))

    return spans(text)


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in square brackets; overlapping spans are replaced together."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for value, own in zip(texts, spans, strict=True):
            if not len(own.values if own.is_valid else ()):
                out.append(value.as_py())
                continue
            text, done, parts = value.as_py(), 0, []
            for s in sorted(own.as_py(), key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= done:
                    parts += text[done:s["start"]], f"[{s['kind']}]"
                done = max(done, s["end"])
            out.append("".join([*parts, text[done:]]))
        return pa.array(out, pa.string())

    return replace(text, spans)
