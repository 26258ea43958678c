"""Near-duplicate documents by SimHash: 64-bit fingerprints of word shingles, linked within a radius of bits.

Equal fingerprints are collapsed first, so a group of exact copies costs one row whatever its size.  The distinct
fingerprints are cut into tiles by the bit counts of their two halves.  Two fingerprints within the radius have half
counts that differ by no more than the radius in all, so only such pairs of tiles meet; they are compared exactly with
numpy's exclusive-or and bit counts.  A tile pair reports a spanning forest of its links, never all its pairs, and the
forests are joined into components by Spark.

Defined results: letters A-Z are lowered and words are runs of characters other than ASCII white space.  A text of
fewer words than a shingle is one shingle; a null, empty or blank text has fingerprint zero, linked like any other.
Repeated rows are copies.  Rows with one ``doc_id`` are one document, so their fingerprints are linked.  A null
``doc_id`` takes part with its fingerprint but names no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxeval.llm.components import connected_components
from inboxeval.session import stage

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
TILE_ROWS = 4096
# Tiles of one bit-count cell that one join key covers; larger cells are spread over several keys.
GROUP_TILES = 64
_HASHES_AT_ONCE = 1 << 18


def fingerprint_of(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: a bit is 1 if more than half of the shingles' hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    n = max(1, len(words) - width + 1)
    ends = [line.__len__()] if len(words) <= width else [e - 1 for e in starts[width:]]
    ones = np.zeros(64, np.int64)
    for k in range(0, n, _HASHES_AT_ONCE):
        part = [digest(line[a:b], SEED) for a, b in zip(starts[k:k + _HASHES_AT_ONCE], ends[k:k + _HASHES_AT_ONCE])]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text column, as a (signed) long."""

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        texts = (x.as_buffer() if x.is_valid else b"" for x in column)
        found = np.fromiter((fingerprint_of(bytes(x), width) for x in texts), np.uint64, len(column))
        return pa.array(found.view(np.int64))

    return simhash(text)


def least_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the components of nodes ``i`` and ``j``; a component's label is its least node."""
    while True:
        a, b = label[i], label[j]
        open_ = a != b
        if not open_.any():
            return label
        i, j, a, b = i[open_], j[open_], a[open_], b[open_]
        low = np.minimum(a, b)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        while not np.array_equal(label[label], label):
            label = label[label]


def _forest(a: np.ndarray, b: np.ndarray, radius: int, rows: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the links between two tiles; nodes of ``b`` are numbered after those of ``a``."""
    label = np.arange(len(a) + len(b))
    for k in range(0, len(a), rows):
        i, j = np.nonzero(np.bitwise_count(a[k:k + rows, None] ^ b[None, :]) <= radius)
        if len(i):
            label = least_labels(label, i + k, j + len(a))
    linked = np.flatnonzero(label != np.arange(len(label)))
    return linked, label[linked]


def _compare(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                prints, ids = [], []
                for side in (0, 1):
                    tile = batch.column(side)[row].values
                    prints.append(tile.field("print").to_numpy(zero_copy_only=False).view(np.uint64))
                    ids.append(tile.field("id").to_numpy(zero_copy_only=False))
                u, v = _forest(*prints, radius)
                if len(u):
                    ids = np.concatenate(ids)
                    yield pa.record_batch({"a": ids[u], "b": ids[v]})

    return compare


def links(prints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS, group_tiles: int = GROUP_TILES) -> DataFrame:
    """Links (a, b) that connect all ids whose distinct fingerprints (``print``, ``id``) differ in few enough bits.

    A tile is sent once to each group of tiles that it has to be compared with, so no task gets all pairs of a frequent cell.
    """
    halves = prints.select("print", "id", F.bit_count(F.shiftrightunsigned("print", 32)).alias("hi"),
                           F.bit_count(F.col("print").bitwiseAND(F.lit(0xFFFFFFFF))).alias("lo"))
    sizes = halves.groupBy("hi", "lo").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))  # 33 x 33 rows at most
    tiles = (halves.join(F.broadcast(sizes), ["hi", "lo"])
             .groupBy("hi", "lo", F.pmod(F.xxhash64("print"), F.col("parts")).alias("part"))
             .agg(F.collect_list(F.struct("print", "id")).alias("tile")))
    steps = [(h, l) for h in range(radius + 1) for l in range(-radius, radius + 1)
             if h + abs(l) <= radius and (h, l) >= (0, 0)]
    left = (tiles.select("hi", "lo", "part", F.col("tile").alias("left"),
                         F.explode(F.array(*(F.struct(F.lit(h).alias("h"), F.lit(l).alias("l")) for h, l in steps)))
                         .alias("step"))
            .select((F.col("hi") + F.col("step.h")).alias("hi"), (F.col("lo") + F.col("step.l")).alias("lo"),
                    ((F.col("step.h") == 0) & (F.col("step.l") == 0)).alias("same"), F.col("part").alias("of"), "left"))
    group = F.floor(F.col("part") / group_tiles).alias("group")
    groups = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("parts") - 1) / group_tiles))).alias("group")
    left = left.join(F.broadcast(sizes), ["hi", "lo"]).select(*left.columns, groups)
    right = tiles.select("hi", "lo", "part", "tile", group)
    pairs = left.join(right, ["hi", "lo", "group"]).where("not same or of <= part").select("left", F.col("tile").alias("right"))
    return pairs.mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the least ``doc_id`` that can be reached over links, the row's own included.
    """
    marked = stage(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), width).alias("print")),
                   "simhash-fingerprints")
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("id"))
    shared = marked.groupBy("doc_id").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a != b")
    same_id = (marked.join(shared.select("doc_id"), "doc_id").join(prints, "print")
               .select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    found = connected_components(links(prints.where("id is not null"), radius).unionByName(same_id))
    known = (prints.join(found, prints.id == found.node, "left")
             .select("print", F.coalesce("component", "id").alias("component_id")))
    return marked.join(known, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
