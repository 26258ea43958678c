"""Numpy views of Arrow text batches: bounded slices of UTF-8 bytes, word bounds and 64-bit string hashes.

Operators that look at every byte of the corpus run inside ``mapInArrow``.  They read the UTF-8 buffer of the text
column directly, without building Python strings, and work on slices of half a megabyte, so a batch of very long
texts needs no more memory than a batch of short ones.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19
SLOTS = 1 << 22  # a power of two

# Separators of words: space, tab, newline, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; null rows are empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds.astype(np.int64) - int(bounds[0])


def row_slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding at most ``most`` bytes each; a longer single row is a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, min(end, rows)
        row = min(end, rows)


def word_bounds(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SPACE):
    """Start and end byte of every word, and the index of its row; words never cross rows."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separator[data]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)] if len(cuts) else cuts
    if len(cuts):  # two rows that touch without a separator between them
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


class Rolling:
    """Hashes of any substrings of one byte buffer in constant time each, equal for equal substrings everywhere."""

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    @classmethod
    def _grow(cls, size: int) -> None:
        if len(cls._powers) < size:
            size = 1 << (size - 1).bit_length()
            inverse = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))
            for name, base in (("_powers", _MULTIPLIER), ("_inverse", inverse)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))

    def __init__(self, data: np.ndarray):
        self._grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._powers[:len(data)], out=self.sums[1:])

    def hashes(self, starts, ends) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._inverse[starts])


def slot(hashes: np.ndarray) -> np.ndarray:
    """Which of ``SLOTS`` slots each 64-bit hash falls into."""
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def slot_bitmap(hashes: DataFrame) -> np.ndarray:
    """Packed bits of the slots that the hashes in the first column fall into: of one size, however many there are.

    A filter by it lets all of these hashes through, and a few others.
    """
    taken = hashes.select(F.col(hashes.columns[0]).bitwiseAND(F.lit(SLOTS - 1)).cast("int").alias("slot"))
    taken = taken.distinct().toPandas()["slot"]
    bits = np.zeros(SLOTS, bool)
    bits[taken.to_numpy(dtype=np.int64)] = True
    return np.packbits(bits)
