"""SentencePiece encoding and decoding of whole texts, vectorised in numpy.

Texts are cut into words where no piece can reach across, and each distinct word of a slice is encoded once.  Words of
equal length advance together, as rows of one matrix; a substring's rolling hash is looked up among the sorted hashes
of all pieces.  Unigram models take the best path by Viterbi, with back pointers from vectorised maxima.  For BPE
models the same pieces have merge ranks for scores, which a best path would misread, so there the best adjacent pair
of every word is merged until none is left.  Both give the ids that the model's own library gives.

Defined results: a null or empty text has no pieces.  Characters without a piece become byte pieces where the model has
them, else the unknown piece.  Decoding gives the text back exactly, except where it held the model's own space mark
(U+2581), which reads as a space, or characters that became the unknown piece.  Only models that leave text as it is
(identity normalisation, no white space removed) are accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from inboxeval.llm.textbatch import Rolling, mix, row_slices, utf8

SPACE_MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNKNOWN_PENALTY = 10.0
LONG_WORD = 64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base & (2**64 - 1), np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _sums(chars: np.ndarray) -> np.ndarray:
    """Prefix sums along the last axis, from which any substring's hash follows."""
    out = np.zeros((*chars.shape[:-1], chars.shape[-1] + 1), np.uint64)
    terms = mix(chars.astype(np.uint64) + np.uint64(77)) * _powers(_BASE, chars.shape[-1])[:-1]
    np.cumsum(terms, axis=-1, out=out[..., 1:])
    return out


def _codes(text: str | bytes) -> np.ndarray:
    text = text.decode("utf-8", "replace") if isinstance(text, bytes) else text
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@dataclass(frozen=True)
class PieceModel:
    """Pieces of a model file, with their text sorted by hash."""

    kind: int
    prefix: bool
    keys: np.ndarray          # sorted hashes of the pieces that text can match
    ids: np.ndarray           # their ids
    scores: np.ndarray        # their scores
    longest: int
    pairs: np.ndarray         # sorted pairs of characters that occur side by side inside a piece
    alone: np.ndarray         # bytes (ASCII) that only ever form a piece by themselves
    unknown: int
    byte_ids: np.ndarray      # id of each byte's piece, or none
    surface: np.ndarray       # bytes that the pieces stand for, one after another
    bounds: np.ndarray        # where each piece's bytes begin

    @staticmethod
    def load(path: str) -> PieceModel:
        from sentencepiece import sentencepiece_model_pb2
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        return PieceModel.from_proto(proto)

    @staticmethod
    def from_proto(proto) -> PieceModel:
        rules, kind = proto.normalizer_spec, proto.trainer_spec.model_type
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models without text normalisation are supported")
        usable = [(k, p.piece, p.score) for k, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)]
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for _, piece, _ in usable):
            raise ValueError("pieces that reach across words are not supported")
        hashes = np.array([mix(_sums(_codes(piece))[-1:])[0] for _, piece, _ in usable], np.uint64)
        order = np.argsort(hashes)
        pairs = {(ord(a) << 21) | ord(b) for _, piece, _ in usable for a, b in zip(piece, piece[1:])}
        alone = np.zeros(256, bool)
        alone[:128] = True
        alone[[0x20, *(ord(c) for _, piece, _ in usable if len(piece) > 1 for c in piece if ord(c) < 128)]] = False
        byte_ids = np.full(256, -1)
        surface = []
        for k, p in enumerate(proto.pieces):
            if p.type == BYTE:
                byte_ids[int(p.piece[1:-1], 16)] = k
                surface.append(bytes([int(p.piece[1:-1], 16)]))
            else:
                shown = {NORMAL: p.piece, USER_DEFINED: p.piece, UNKNOWN: "⁇"}.get(p.type, "")
                surface.append(shown.replace(SPACE_MARK, " ").encode())
        return PieceModel(
            kind, rules.add_dummy_prefix, hashes[order], np.array([k for k, _, _ in usable])[order],
            np.array([s for _, _, s in usable])[order], max(len(piece) for _, piece, _ in usable),
            np.array(sorted(pairs), np.int64), alone,
            next(k for k, p in enumerate(proto.pieces) if p.type == UNKNOWN), byte_ids,
            np.frombuffer(b"".join(surface), np.uint8), np.cumsum([0, *map(len, surface)]))

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and score of the piece with each hash; -1 and minus infinity where there is none."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        hit = self.keys[at] == hashes
        return np.where(hit, self.ids[at], -1), np.where(hit, self.scores[at], -np.inf)


def _merge(model: PieceModel, sums: np.ndarray, inverse: np.ndarray):
    """Pieces of equally long words by merges; yields (word, start, end) arrays of the words that are done."""

    def score(word, a, b):
        return model.look_up(mix((sums[word, b] - sums[word, a]) * inverse[a]))[1]

    words, length = np.arange(sums.shape[0]), sums.shape[1] - 1
    bounds = np.tile(np.arange(length + 1), (len(words), 1))
    gain = score(words[:, None], bounds[:, :-2], bounds[:, 2:])
    while True:
        n = bounds.shape[1] - 1
        best = gain.argmax(axis=1) if n > 1 else np.zeros(len(words), int)
        go = gain[np.arange(len(words)), best] > -np.inf if n > 1 else np.zeros(len(words), bool)
        done = ~go
        yield np.repeat(words[done], n), bounds[done, :-1].ravel(), bounds[done, 1:].ravel()
        if not go.any():
            return
        words, bounds, gain, best = words[go], bounds[go], gain[go], best[go]
        row = np.arange(len(words))
        left = np.ones(bounds.shape, bool)
        left[row, best + 1] = False
        bounds = bounds[left].reshape(len(words), n)
        left = np.ones(gain.shape, bool)
        left[row, best] = False
        gain = gain[left].reshape(len(words), n - 2)
        for k, near in ((best - 1, best > 0), (best, best < n - 2)):  # the new piece with either neighbour
            r, k = row[near], k[near]
            gain[r, k] = score(words[r], bounds[r, k], bounds[r, k + 2])


def _viterbi(model: PieceModel, sums: np.ndarray, inverse: np.ndarray):
    """Pieces of equally long words on the path of the highest score, as (word, start, end) arrays."""
    count, length = sums.shape[0], sums.shape[1] - 1
    total, back = np.full((count, length + 1), -np.inf), np.zeros((count, length + 1), int)
    total[:, 0] = 0
    unknown = model.scores.min() - UNKNOWN_PENALTY
    for end in range(1, length + 1):
        starts = np.arange(max(0, end - model.longest), end)
        step = model.look_up(mix((sums[:, end, None] - sums[:, starts]) * inverse[starts]))[1]
        step[:, -1] = np.where(step[:, -1] == -np.inf, unknown, step[:, -1])
        paths = total[:, starts] + step
        pick = paths.argmax(axis=1)
        total[:, end], back[:, end] = paths[np.arange(count), pick], starts[pick]
    words, end = np.arange(count), np.full(count, length)
    while len(words):
        start = back[words, end]
        yield words, start, end
        words, end = words[start > 0], start[start > 0]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def _encode_words(model: PieceModel, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """Piece ids of distinct words, one after another, and how many each has."""
    owner = np.arange(len(starts))
    if (lengths > LONG_WORD).any():  # cut long words between characters that no piece holds side by side
        longer = np.flatnonzero(lengths > LONG_WORD)
        at = np.concatenate([np.arange(starts[k] + 1, starts[k] + lengths[k]) for k in longer])
        of = np.repeat(longer, lengths[longer] - 1)
        cut = ~np.isin((chars[at - 1].astype(np.int64) << 21) | chars[at], model.pairs)
        ends = np.concatenate([starts + lengths, at[cut]])
        starts, owner = np.concatenate([starts, at[cut]]), np.concatenate([owner, of[cut]])
        starts, ends, owner = np.sort(starts), np.sort(ends), owner[np.argsort(starts, kind="stable")]
        lengths = ends - starts
    found = []
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        for k in range(0, len(own), max(1, (1 << 20) // int(length))):
            part = own[k:k + max(1, (1 << 20) // int(length))]
            sums, inverse = _sums(chars[starts[part, None] + np.arange(length)]), _powers(_BASE_INVERSE, int(length))
            for word, a, b in (_merge if model.kind == BPE else _viterbi)(model, sums, inverse):
                if len(word):
                    ids, _ = model.look_up(mix((sums[word, b] - sums[word, a]) * inverse[a]))
                    found.append((starts[part][word] + a, owner[part][word], ids))
    at, word, ids = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(at)
    at, word, ids = at[order], word[order], ids[order]
    if (ids < 0).any():  # a character without a piece: its bytes
        width = np.ones(len(ids), int)
        missing = np.flatnonzero(ids < 0)
        spelled = [[int(model.byte_ids[x]) for x in chr(c).encode("utf-8", "replace")] for c in chars[at[missing]]]
        spelled = [x if min(x) >= 0 else [model.unknown] for x in spelled]
        width[missing] = [len(x) for x in spelled]
        ids, word = np.repeat(ids, width), np.repeat(word, width)
        ids[ids < 0] = [b for x in spelled for b in x]
    return ids, np.bincount(word, minlength=owner.max() + 1)


def encode_rows(model: PieceModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all rows, one after another, and the number of pieces of each row."""
    rows = len(offsets) - 1
    filled = np.diff(offsets) > 0
    if not filled.any():
        return np.zeros(0, np.int64), np.zeros(rows, np.int64)
    if model.prefix:
        data = np.insert(data, offsets[:-1][filled], 0x20)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    begins = np.zeros(len(data), bool)
    begins[offsets[:-1][filled]] = True
    space, alone = data == 0x20, model.alone[data]
    begins |= alone
    begins[1:] |= (space[1:] & ~space[:-1]) | alone[:-1]
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))
    _, first, which = np.unique(Rolling(data).hashes(starts, ends), return_index=True, return_inverse=True)
    words = data[_ranges(starts[first], (ends - starts)[first])]
    chars = _codes(words.tobytes())
    chars = np.where(chars == 0x20, np.uint32(ord(SPACE_MARK)), chars)
    firsts = np.concatenate([[0], np.cumsum((words & 0xC0) != 0x80)])
    cuts = firsts[np.concatenate([[0], np.cumsum((ends - starts)[first])])]
    ids, counts = _encode_words(model, chars, cuts[:-1], np.diff(cuts))
    per_word = counts[which]
    per_row = np.bincount(np.searchsorted(offsets, starts, side="right") - 1, per_word, rows).astype(np.int64)
    return ids[_ranges((np.cumsum(counts) - counts)[which], per_word)], per_row


def decode_rows(model: PieceModel, ids: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
    """UTF-8 text of each row of piece ids, given how many ids each row has."""
    widths = np.diff(model.bounds)[ids]
    data = model.surface[_ranges(model.bounds[ids], widths)].tobytes()
    cuts = np.concatenate([[0], np.cumsum(widths)])[np.concatenate([[0], np.cumsum(counts)])]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield data[a + (model.prefix and data[a:a + 1] == b" " and a < b):b]


def _encoded(model: PieceModel, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of a text column its bytes and row offsets, the piece ids and how many each row has."""
    data, offsets = utf8(column)
    for a, b in row_slices(offsets):
        own, cuts = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        ids, counts = encode_rows(model, own, cuts)
        yield own, cuts, ids.astype(np.int32), counts


def _lists(ids: list[np.ndarray], counts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum(np.concatenate([np.zeros(1, np.int64), *counts]))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def encode(text: Column, model: PieceModel, session: SparkSession) -> Column:
    """Piece ids of a text column."""
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [part[2:] for part in _encoded(shared.value, column)]
            yield _lists([ids for ids, _ in parts], [counts for _, counts in parts])

    return to_ids(text)


def encode_checked(text: Column, model: PieceModel, session: SparkSession) -> Column:
    """Piece ids of a text column (``pieces``), and whether decoding them gives the text back (``exact``).

    The ids are decoded where they were made, so no second Python worker has to take them in.
    """
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf("pieces array<int>, exact boolean")
    def to_checked_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            all_ids, all_counts, exact = [], [], []
            for data, cuts, ids, counts in _encoded(shared.value, column):
                own = data.tobytes()
                exact += [back == own[a:b] for back, a, b in
                          zip(decode_rows(shared.value, ids, counts), cuts[:-1], cuts[1:], strict=True)]
                all_ids.append(ids)
                all_counts.append(counts)
            yield pa.StructArray.from_arrays([_lists(all_ids, all_counts), pa.array(exact, pa.bool_())],
                                             ["pieces", "exact"])

    return to_checked_ids(text)


def decode(ids: Column, model: PieceModel, session: SparkSession) -> Column:
    """Text that piece ids stand for; null ids give an empty text."""
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def to_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat, ends = column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(counts)])
            yield pa.array([back.decode("utf-8", "replace") for a, b in row_slices(ends, 1 << 20)
                            for back in decode_rows(shared.value, flat[ends[a]:ends[b]], counts[a:b])], pa.string())

    return to_text(ids)
