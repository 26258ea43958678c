"""Benchmark decontamination: a prefix-filtered set join of benchmark windows against whole documents.

A document is contaminated where it holds a window of a benchmark item: ``window`` consecutive words of it, or the
whole item if that is shorter.  A window can only occur where its rarest word does, so that one word is the prefix
that has to be joined.  The words' rarity is their count over all documents.  The steps are:

1. count, in all documents, the words that benchmark items use; order each window's words by these counts;
2. in each document, list the positions of words that are some window's rarest, with the words around them;
3. join those positions to the windows of that word, keep windows that fit by length and position, and compare words.

What tasks are told beforehand about the benchmark is a bitmap of fixed size, which can only let
through positions that the join then rejects.  So neither side's size is bounded.

Defined results: A-Z is lowered, and words are runs of digits, letters a-z and non-ASCII characters.  A null text has
no words.  Items without words have no windows; an item without an id marks documents but is not listed.  Rows with
one ``doc_id`` give one row, as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxeval.llm.textbatch import LOWER, Rolling, row_slices, slot, slot_bitmap, utf8, word_bounds
from inboxeval.session import stage

WINDOW_WORDS = 10
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_FOUND = "n_words long, found array<struct<word: long, at: long, first: long, around: array<string>>>"


def _words(column: pa.Array) -> Iterator[tuple]:
    """Slices of rows: first row, row count, lowered bytes, word bounds, the words' rows and their hashes."""
    data, offsets = utf8(column)
    for a, b in row_slices(offsets):
        part = LOWER[data[offsets[a]:offsets[b]]]
        starts, ends, rows = word_bounds(part, offsets[a:b + 1] - offsets[a], _BETWEEN)
        yield a, b - a, part, starts, ends, rows, Rolling(part).hashes(starts, ends)


def _item_words(text: Column) -> Column:
    """The words of a text with their hashes."""

    @F.arrow_udf("array<struct<word: long, text: string>>")
    def split(column: pa.Array) -> pa.Array:
        out = []
        for _, count, data, starts, ends, rows, hashes in _words(column):
            raw, signed = data.tobytes(), hashes.view(np.int64)
            words = [[] for _ in range(count)]
            for row, a, b, h in zip(rows, starts, ends, signed, strict=True):
                words[row].append({"word": int(h), "text": raw[a:b].decode("utf-8", "replace")})
            out += words
        return pa.array(out, pa.list_(pa.struct([("word", pa.int64()), ("text", pa.string())])))

    return split(text)


def _frequencies(docs: DataFrame, text: str, words: DataFrame) -> DataFrame:
    """How often each word of ``words`` occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(slot_bitmap(words.select("word")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            for *_, hashes in _words(batch.column(0)):
                seen, n = np.unique(hashes[wanted[slot(hashes)]], return_counts=True)
                yield pa.record_batch({"word": seen.view(np.int64), "n": n.astype(np.int64)})

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def benchmark_windows(benchmark: DataFrame, docs: DataFrame, text: str = "text", item_id: str = "item_id",
                      docs_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows grouped by their rarest word: ``word`` and ``windows`` of (before, words, items)."""
    items = stage(benchmark.select(F.col(item_id).cast("string").alias("item"), _item_words(F.col(text)).alias("w"))
                  .where(F.size("w") > 0), "benchmark-words")
    used = items.select(F.explode("w.word").alias("word")).distinct()
    counts = stage(_frequencies(docs, docs_text, used).join(used, "word", "left_semi"), "benchmark-word-counts")
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1))))
    windows = (items.select("item", "w", start.alias("start"))
               .groupBy(F.slice("w", F.col("start"), window).alias("w")).agg(F.collect_set("item").alias("items")))
    placed = (windows.select(F.col("w.text").alias("words"), "items", F.posexplode("w.word").alias("before", "word"))
              .join(counts, "word", "left").fillna(0, "n")
              .groupBy("words").agg(F.min(F.struct("n", "word", "before")).alias("rarest"),
                                    F.first("items").alias("items")))
    return (placed.select("rarest.word", F.struct("rarest.before", "words", "items").alias("window"))
            .groupBy("word").agg(F.collect_list("window").alias("windows")))


def _positions(text: Column, prefixes: DataFrame, window: int) -> Column:
    """Word count of a text and the places of its prefix words, each with up to ``window`` - 1 words either side."""
    shared = prefixes.sparkSession.sparkContext.broadcast(slot_bitmap(prefixes.select("word")))

    @F.arrow_udf(_FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        wanted = np.unpackbits(shared.value).view(bool)
        place = pa.struct([("word", pa.int64()), ("at", pa.int64()), ("first", pa.int64()),
                           ("around", pa.list_(pa.string()))])
        for column in batches:
            n_words, found = np.zeros(len(column), np.int64), [None] * len(column)
            for a, count, data, starts, ends, rows, hashes in _words(column):
                n = np.bincount(rows, minlength=count)
                n_words[a:a + count] = n
                row_end = np.cumsum(n)
                for k in np.flatnonzero(wanted[slot(hashes)]):
                    row = rows[k]
                    zero, end = row_end[row] - n[row], row_end[row]
                    low, high = max(zero, k - window + 1), min(end, k + window)
                    if found[a + row] is None:
                        found[a + row] = []
                    found[a + row].append({
                        "word": hashes[k].astype(np.int64), "at": k - zero, "first": low - zero,
                        "around": [data[starts[i]:ends[i]].tobytes().decode("utf-8", "replace")
                                   for i in range(low, high)]})
            yield pa.StructArray.from_arrays([pa.array(n_words), pa.array(found, pa.list_(place))],
                                             names=["n_words", "found"])

    return find(text)


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a benchmark window) and the sorted ``items``."""
    windows = stage(benchmark_windows(benchmark, docs, docs_text=text, window=window), "benchmark-windows")
    marked = stage(docs.select(F.col(doc_id).alias("doc_id"), _positions(F.col(text), windows, window).alias("p"))
                   .select("doc_id", "p.*"), "benchmark-positions")
    fits = F.expr("""filter(windows, w -> w.before <= at - first
        and slice(around, int(at - first - w.before + 1), size(w.words)) = w.words)""")
    hits = (marked.where("found is not null").select("doc_id", F.inline("found")).join(windows, "word")
            .select("doc_id", "at", fits.alias("held")).where("size(held) > 0")
            # All of them hold the word at this position, so together they are one run of words.
            .select("doc_id", F.expr("at - array_max(held.before)").alias("start"),
                    F.expr("at + array_max(transform(held, w -> size(w.words) - w.before))").alias("end"),
                    F.array_distinct(F.flatten("held.items")).alias("items"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs"),
                                   F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select("doc_id", "items", F.expr("""aggregate(runs, struct(0L as n, 0L as upto), (s, r) -> struct(
                s.n + greatest(r.end - greatest(r.start, s.upto), 0L) as n, greatest(r.end, s.upto) as upto)).n""")
                    .alias("n_hit")))
    whole = marked.groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
    return whole.join(hits, whole.doc_id.eqNullSafe(hits.doc_id), "left").select(
        whole.doc_id, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
