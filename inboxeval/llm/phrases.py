"""Collocations: phrases of two to four words that occur more often than their parts would suggest, per language.

Texts are lower-cased (A-Z), cut at punctuation and line ends, and split into words at spaces and tabs.  Tasks index their
texts in shards of half a million words.  A shard starts with the last three words of the one before, so that no phrase is
lost between them, and what these three words hold is taken off again.  An index is a bidirectional Burrows-Wheeler transform over word numbers: the
places of a phrase are an interval of the sorted suffixes, and of the sorted reversed prefixes.  The words that stand
before or after it split that interval into those of all phrases one word longer.  Three such extensions list every phrase of
up to four words with its count, and Spark adds up the counts of all shards.

A phrase can only be frequent if all shorter ones in it are.  So words are counted first, then pairs of frequent words, then
triples of frequent pairs, and the index follows these alone.  The filters are bitmaps of one fixed size.  They let some
more phrases through, never fewer, and what comes through is counted as text, exactly.

A phrase that nearly always occurs within one that extends it to the left or right is dropped in favour of that one.

Defined results: a null text has no words, a null language is ``und``, repeated rows count as often as they occur.  Very
long texts are read in slices, so they need no more memory than short ones.  A table without words gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxeval.llm.textbatch import LOWER, SLICE_BYTES, Rolling, mix, slot, slot_bitmap, utf8, word_bounds
from inboxeval.session import stage

LEAST = 30                   # occurrences of a phrase
LONGEST = 4                  # words
SCALE = 2_000_000            # of scores
BEST = 2000                  # phrases reported per language
SHARD_WORDS = 1 << 19
UNKNOWN = "und"

_BREAK = np.zeros(256, np.int64)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = 1
_SEPARATOR = _BREAK.astype(bool)
_SEPARATOR[[0x20, 0x09]] = True


def _slices(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``SLICE_BYTES`` that no word crosses, even where one text is longer than that."""
    start = 0
    while start < len(data):
        end = start + SLICE_BYTES
        while end < len(data):
            separators = np.flatnonzero(_SEPARATOR[data[end - SLICE_BYTES:end]])
            text = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
            if len(separators) or text > start:
                end = end - SLICE_BYTES + int(separators[-1]) + 1 if len(separators) else text
                break
            end += SLICE_BYTES
        yield start, min(end, len(data))
        start = end


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given byte ranges as an array of strings."""
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


def _joint(words: list[np.ndarray]) -> np.ndarray:
    """Keys of phrases from those of their words."""
    key = words[0]
    for word in words[1:]:
        key = mix(key * np.uint64(3) + word)
    return key


class _Words:
    """A shard's words in order: for each its number, and the number of the stretch of text it stands in.

    ``times`` is how often its phrases count: -1 for words that stand in two shards.
    """

    def __init__(self, parts: list[tuple], times: int = 1):
        self.times = times
        stretches, numbers, keys, langs, words = zip(*parts)
        self.stretch = np.concatenate(stretches)
        first = np.cumsum([0, *map(len, keys[:-1])])
        self.keys, at, merged = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        self.number = merged[np.concatenate([n + f for n, f in zip(numbers, first)])]
        self.lang = pa.concat_arrays(langs).take(pa.array(at))
        self.word = pa.concat_arrays(words).take(pa.array(at))

    def tail(self) -> tuple:
        """The last words, as a part of the next shard: one less than the longest phrase has."""
        seen, number = np.unique(self.number[1 - LONGEST:], return_inverse=True)
        at = pa.array(seen)
        return self.stretch[1 - LONGEST:], number, self.keys[seen], self.lang.take(at), self.word.take(at)

    def keep(self, chosen: np.ndarray) -> None:
        """Drop all other words; those on both sides of a gap are in different stretches."""
        self.stretch = (self.stretch + np.cumsum(~chosen))[chosen]
        self.number = self.number[chosen]

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For each window of ``size`` words: whether it lies in one stretch, and its key."""
        own, count = self.keys[self.number], max(len(self.number) - size + 1, 0)
        within = self.stretch[size - 1:] == self.stretch[:count]
        return within, _joint([own[i:i + count] for i in range(size)])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    """The words of (language, text) batches, by shards; a word's key stands for its language too."""
    parts, size, passed = [], 0, 0
    for batch in batches:
        langs = batch.column(0).fill_null(UNKNOWN).dictionary_encode()
        names, code = langs.dictionary, langs.indices.to_numpy()
        name_bytes, bounds = utf8(names)
        seeds = Rolling(name_bytes).hashes(bounds[:-1], bounds[1:])
        data, offsets = utf8(batch.column(1))
        for a, b in _slices(data, offsets):
            part = LOWER[data[a:b]]
            inner = offsets[(offsets > a) & (offsets < b)] - a
            starts, ends, _ = word_bounds(part, np.concatenate([[0], inner, [b - a]]), _SEPARATOR)
            row = np.searchsorted(offsets, starts + a, side="right") - 1
            breaks = np.cumsum(_BREAK[part])
            if len(starts):
                keys = _joint([seeds[code[row]], Rolling(part).hashes(starts, ends)])
                keys, at, number = np.unique(keys, return_index=True, return_inverse=True)
                parts.append((breaks[starts] + row + passed, number, keys, names.take(pa.array(code[row[at]])),
                              _strings(part, starts[at], ends[at])))
                size += len(starts)
            passed += int(breaks[-1])
            if size >= SHARD_WORDS:
                shard = _Words(parts)
                parts, size = [shard.tail()], 0
                yield shard
                yield _Words(parts, times=-1)
        passed += batch.num_rows
    if parts:
        yield _Words(parts)


class _Index:
    """Sorted suffixes (side 0) and reversed prefixes (side 1) of a sequence of words, with the word before each.

    ``intervals`` are those of all phrases of one length: where each begins on both sides, and its count.  Number 0
    separates stretches.
    """

    def __init__(self, sequence: np.ndarray):
        self.order, self.before, self.back = [], [], []
        for text in (sequence, sequence[::-1]):
            order = np.arange(len(text))
            for _ in range(LONGEST):  # by the last of the leading words first
                order = (order - 1) % len(text)
                order = order[np.argsort(text[order], kind="stable")]
            place = np.empty_like(order)
            place[order] = np.arange(len(text))
            self.order.append(order)
            self.before.append(text[order - 1])
            self.back.append(place[order - 1])
        counts = np.bincount(sequence)
        begin = np.cumsum(counts) - counts
        real = np.flatnonzero(counts[1:]) + 1
        self.begin, self.count = [begin[real], begin[real]], counts[real]

    def extend(self, side: int) -> None:
        """Add a word before all phrases (side 0), or after them (side 1), in every way that occurs."""
        phrase = np.repeat(np.arange(len(self.count)), self.count)
        inside = np.arange(len(phrase)) - np.repeat(np.cumsum(self.count) - self.count, self.count)
        at = self.begin[side][phrase] + inside
        word = self.before[side][at]
        sort = np.lexsort((word, phrase))
        phrase, word, at = phrase[sort], word[sort], at[sort]
        new = np.flatnonzero(np.append(True, (np.diff(phrase) != 0) | (np.diff(word) != 0))) if len(at) else at
        real = word[new] > 0
        near = np.minimum.reduceat(self.back[side][at], new) if len(at) else at
        far = self.begin[1 - side][phrase[new]] + inside[new]
        begin = [near[real], far[real]]
        self.begin = begin if side == 0 else begin[::-1]
        self.count = np.diff(np.append(new, len(at)))[real]

    def keep(self, chosen: np.ndarray) -> None:
        self.begin, self.count = [b[chosen] for b in self.begin], self.count[chosen]


def _index_phrases(shard: _Words, triples: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per length from two on: the word numbers of all phrases (a row each), and their counts."""
    gap = np.append(1, np.diff(shard.stretch) != 0)
    sequence = np.zeros(len(gap) + int(gap.sum()) + LONGEST, np.int64)
    sequence[np.arange(len(gap)) + np.cumsum(gap)] = shard.number + 1
    index = _Index(sequence)
    for length in range(2, LONGEST + 1):
        index.extend(length % 2)
        words = sequence[index.order[0][index.begin[0]][:, None] + np.arange(length)] - 1
        frequent = np.ones(len(words), bool)
        for i in range(length - 2):
            frequent &= triples[slot(_joint(list(shard.keys[words[:, i:i + 3]].T)))]
        index.keep(frequent)
        yield words[frequent], index.count


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches):
        yield pa.record_batch({"lang": shard.lang, "phrase": shard.word, "key": pa.array(shard.keys.view(np.int64)),
                               "a": pa.array(np.bincount(shard.number) * shard.times)})


def _frequent_words(batches: Iterator[pa.RecordBatch], filters: list[Broadcast]) -> Iterator[_Words]:
    """Shards without the words, and cut between the pairs, that the filters rule out."""
    words, *pairs = (np.unpackbits(f.value).view(bool) for f in filters[:2])
    for shard in _shards(batches):
        shard.keep(words[slot(shard.keys)][shard.number])
        if pairs:
            follows, keys = shard.runs(2)
            follows &= pairs[0][slot(keys)]
            if not follows.any():
                continue
            shard.stretch = np.append(0, np.cumsum(~follows))
            shard.keep(np.append(follows, False) | np.append(False, follows))
        yield shard


def _count_runs(filters: list[Broadcast]):
    """Counts of pairs of frequent words; given two filters, of triples of frequent pairs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _frequent_words(batches, filters):
            within, keys = shard.runs(len(filters) + 1)
            keys, counts = np.unique(keys[within], return_counts=True)
            yield pa.record_batch({"key": pa.array(keys.view(np.int64)), "a": pa.array(counts * shard.times)})
    return count


def _count_phrases(filters: list[Broadcast]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triples = np.unpackbits(filters[2].value).view(bool)
        for shard in _frequent_words(batches, filters):
            for numbers, counts in _index_phrases(shard, triples):
                columns = (shard.word.take(pa.array(column)) for column in numbers.T)
                yield pa.record_batch({"lang": shard.lang.take(pa.array(numbers[:, 0])), "a": pa.array(counts * shard.times),
                                       "phrase": pc.binary_join_element_wise(*columns, " ")})
    return count


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang",
                  least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Counts ``a`` of all words, and of the phrases that occur at least ``least`` times, by ``lang`` and ``phrase``."""
    texts = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    context, total, frequent = docs.sparkSession.sparkContext, F.sum("a").alias("a"), F.col("a") >= least
    words = stage(texts.mapInArrow(_count_words, "lang string, phrase string, key long, a long")
                  .groupBy("lang", "phrase").agg(F.max("key").alias("key"), total), "phrase-words")
    filters = [context.broadcast(slot_bitmap(words.where(frequent).select("key")))]
    for _ in range(2):
        runs = texts.mapInArrow(_count_runs(list(filters)), "key long, a long").groupBy("key").agg(total)
        filters.append(context.broadcast(slot_bitmap(runs.where(frequent))))
    phrases = (texts.mapInArrow(_count_phrases(filters), "lang string, a long, phrase string")
               .groupBy("lang", "phrase").agg(total).where(frequent))
    return words.drop("key"), stage(phrases, "phrase-counts")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST,
                 best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language, with the counts they are judged by.

    Each phrase is cut in two where that scores lowest: ``a`` is its count, ``l`` and ``r`` are those of the two parts,
    ``n`` is that of all words of the language, and ``score`` is ``a`` relative to ``l`` + ``r``.
    """
    words, phrases = phrase_counts(docs, text, lang, least)
    parts = phrases.unionByName(words.where(F.col("a") >= least))
    cut = phrases.withColumn("w", F.split("phrase", " ")).select(
        "lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(w, k + 1, size(w)), ' ')").alias("rest"), (F.size("w") - 1).alias("last"))
    scored = (cut.join(parts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div (l + r)"))
              .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("low")))
    longer = (cut.where("last > 1 and k = last").select("lang", F.col("first").alias("phrase"), "a")
              .unionByName(cut.where("last > 1 and k = 1").select("lang", F.col("rest").alias("phrase"), "a"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    order = Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase")
    ranked = (scored.join(longer, ["lang", "phrase"], "left").where("within is null or 5 * within < 4 * a")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best))
    return ranked.join(words.groupBy("lang").agg(F.sum("a").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "low.l", "low.r", "n", "low.score")
