"""Removal of passages that occur more than once anywhere in a corpus, by a distributed sparse suffix array.

Two equal passages of ``least`` bytes hold the same bytes, so a rule that looks at these alone picks the same place in
both: the least hash among the byte groups in its first half.  Only suffixes that start at such places are sorted.  They
are range-partitioned by their leading bytes with sampled splitters, sorted within partitions key by key, and compared
with their neighbours; what stands at the ends of a partition is compared across boundaries.  A suffix whose key no
other one has cannot lie in a repeated passage.

For the others it is known which passages they stand for.  Where the whole stretch of text around a suffix is repeated,
all of it is.  Where only a part may be, one copy of each stretch is read again, all suffixes of it are sorted and
compared in the same way, and so every repeated passage is found to the byte.

Ties in the range keys are broken by document, so a passage that a third of all documents share is spread over
partitions.  Defined results: a null text is empty; matches never cross documents; repeated rows are copies; rows are
told apart by id and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxeval.llm.textbatch import Rolling, row_slices, slot, slot_bitmap, utf8
from inboxeval.session import stage

LEAST_BYTES = 400
_GROUP = 16
_PLACE = np.uint64(0xFFFFFFFF)
_KEY = ("lead", "rest")


def _lead(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The four bytes from each place on, as one number in their order."""
    return sum(data[at + k].astype(np.int64) << (24 - 8 * k) for k in range(4))


def _window_minima(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    count = len(x) - width + 1
    blocks = np.append(x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _chosen(least: int):
    """Per batch of (a, b, text): the chosen suffixes, and the passages [first, last] that each stands for."""
    half = least // 2
    width = least - half + 1

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            for a, b in row_slices(offsets):
                own, part = offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]]
                if len(part) < least:
                    continue
                hashes, group = Rolling(part), min(_GROUP, half)
                at = np.arange(len(part) - group + 1)
                ranked = (hashes.hashes(at, at + group) & ~_PLACE) | at.astype(np.uint64)
                least_at = (_window_minima(ranked, width) & _PLACE).astype(np.int64)
                room = np.maximum(np.diff(own) - least + 1, 0)      # passages that start in each row
                row = np.repeat(np.arange(b - a), room)
                start = np.arange(len(row)) + np.repeat(own[:-1] - (np.cumsum(room) - room), room)
                if not len(start):
                    continue
                suffix = least_at[start]
                new = np.flatnonzero(np.append(True, (np.diff(suffix) != 0) | (np.diff(row) != 0)))
                first, last = start[new], start[np.append(new[1:], len(start)) - 1]
                suffix, row = suffix[new], row[new]
                rest, whole = hashes.hashes(suffix, suffix + half), hashes.hashes(first, last + least)
                yield pa.record_batch({
                    "a": batch.column(0).take(pa.array(row + a)), "b": batch.column(1).take(pa.array(row + a)),
                    "lead": _lead(part, suffix), "rest": rest.view(np.int64), "whole": whole.view(np.int64),
                    "first": (first - own[row]).astype(np.int32), "last": (last - own[row]).astype(np.int32)})

    return choose


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted partition whose key another row has (``state`` 0).  The first and the last key may go on in the
    next partition: a row of each comes with state 1, or 2 if it has not met its like here."""
    held, same, first = None, False, True
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        lead, rest = (batch.column(batch.schema.get_field_index(k)).to_numpy() for k in _KEY)
        equal = (np.diff(lead) == 0) & (np.diff(rest) == 0)
        met = np.append(same, equal) | np.append(equal, False)
        ready = met[:-1]
        if first and len(ready):
            yield _with_state(batch.slice(0, 1), 1 if ready[0] else 2)
            first = False
        if ready.any():
            yield _with_state(batch.slice(0, len(ready)).filter(pa.array(ready)), 0)
        held, same = batch.slice(len(ready)), bool(met[-1])
    if held is not None:
        if same:
            yield _with_state(held, 0)
        yield _with_state(held, 1 if same else 2)


def _with_state(batch: pa.RecordBatch, state: int) -> pa.RecordBatch:
    return batch.append_column("state", pa.array(np.full(batch.num_rows, state, np.int8)))


def _repeated(suffixes: DataFrame) -> DataFrame:
    """The rows whose key (``lead``, ``rest``) occurs more than once, by sorting and comparing neighbours."""
    ties = [c for c in suffixes.columns if c not in _KEY]
    # Range-partitioned with splitters sampled from the rows.
    dealt = suffixes.repartitionByRange(*_KEY, *ties).sortWithinPartitions(*_KEY)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in suffixes.schema)
    found = stage(dealt.mapInArrow(_neighbours, f"{schema}, state tinyint"), "repeats-neighbours")
    ends = found.where("state > 0")                                 # two rows per partition at most
    across = ends.groupBy(*_KEY).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return found.where("state = 0").drop("state").unionByName(
        ends.where("state = 2").join(across, list(_KEY), "left_semi").select(*suffixes.columns))


def _spelled(least: int):
    """All suffixes that start in the given stretches of each text."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, _ = utf8(batch.column(2).slice(row, 1))
                spans = batch.column(3)[row].values
                start = np.unique(np.concatenate([np.arange(f, e + 1) for f, e in zip(
                    spans.field("first").to_pylist(), spans.field("last").to_pylist(), strict=True)]))
                rest = Rolling(part).hashes(start, start + least)
                yield pa.record_batch({"a": pa.repeat(batch.column(0)[row], len(start)),
                                       "b": pa.repeat(batch.column(1)[row], len(start)), "lead": _lead(part, start),
                                       "rest": rest.view(np.int64), "first": start.astype(np.int32)})

    return spell


def _texts_of(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """The texts that have marks, with them as an array; a bitmap keeps most other texts out of the shuffle."""
    shared = texts.sparkSession.sparkContext.broadcast(slot_bitmap(marks.select("b")))

    @F.arrow_udf("boolean")
    def perhaps(b: pa.Array) -> pa.Array:
        return pa.array(np.unpackbits(shared.value).view(bool)[slot(b.to_numpy(zero_copy_only=False).view(np.uint64))])

    own = marks.groupBy("a", "b").agg(F.collect_list(F.struct("first", "last")).alias("marks"))
    return texts.where(perhaps("b")).join(own, ["a", "b"]).select("a", "b", "text", "marks")


def repeated_stretches(texts: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """For rows (a, b, text): where repeated passages of ``least`` bytes start, as ranges (a, b, first, last)."""
    suffixes = stage(texts.mapInArrow(_chosen(least), "a long, b long, lead long, rest long, whole long, first int, last int"),
                     "repeats-suffixes")
    alike = stage(_repeated(suffixes), "repeats-alike")
    stretches = stage(alike.groupBy(*_KEY, "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("a", "b", "first", "last")).alias("one")), "repeats-stretches")
    whole = alike.join(stretches.where("n > 1").select(*_KEY, "whole"), [*_KEY, "whole"], "left_semi")
    differ = stretches.groupBy(*_KEY).agg(F.count("*").alias("kinds")).where("kinds > 1")
    partly = stretches.join(differ, list(_KEY), "left_semi").select("one.*")
    spelled = _texts_of(texts, stage(partly, "repeats-partly")).mapInArrow(
        _spelled(least), "a long, b long, lead long, rest long, first int")
    exact = _repeated(stage(spelled, "repeats-spelled"))
    return (whole.select("a", "b", "first", "last")
            .unionByName(exact.select("a", "b", "first", F.col("first").alias("last"))))


def _covered(size: int, first: np.ndarray, last: np.ndarray, least: int) -> np.ndarray:
    """Which bytes lie in passages of ``least`` bytes that start in the ranges."""
    step = np.zeros(size + 1, np.int64)
    np.add.at(step, first, 1)
    np.add.at(step, last + least, -1)
    return np.cumsum(step[:-1]) > 0


def _cut(least: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, _ = utf8(batch.column(2).slice(row, 1))
                spans = batch.column(3)[row].values
                gone = _covered(len(part), *(spans.field(k).to_numpy() for k in ("first", "last")), least)
                left = part[~gone].tobytes()
                yield pa.record_batch({
                    "a": batch.column(0).slice(row, 1), "b": batch.column(1).slice(row, 1), "n_removed": [int(gone.sum())],
                    "n_spans": [int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())], "kept": pa.array([left]),
                    "kept_sha256": [hashlib.sha256(left).hexdigest()]})

    return cut


def _keyed(docs: DataFrame, text: Column, doc_id: Column) -> DataFrame:
    text = F.coalesce(text.cast("string"), F.lit(""))
    return docs.select(doc_id.alias("doc_id"), F.xxhash64(doc_id).alias("a"), F.xxhash64(text).alias("b"), text.alias("text"))


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least: int = LEAST_BYTES,
                   with_text: bool = True) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256``
    and, if asked for, the remaining bytes ``kept``."""
    rows = _keyed(docs, F.col(text), F.col(doc_id))
    texts = rows.select("a", "b", "text")
    cut = _texts_of(texts, stage(repeated_stretches(texts, least), "repeats-found")).mapInArrow(
        _cut(least), "a long, b long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    cut = stage((cut if with_text else cut.drop("kept")).dropDuplicates(["a", "b"]), "repeats-cut")
    whole = rows.select("doc_id", "a", "b", F.octet_length("text").cast("long").alias("n_bytes"),
                        F.sha2("text", 256).alias("own"), *([F.col("text").cast("binary").alias("all")] if with_text else []))
    return whole.join(cut, ["a", "b"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "own").alias("kept_sha256"),
        *([F.coalesce("kept", "all").alias("kept")] if with_text else []))
