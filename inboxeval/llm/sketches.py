"""Document fingerprints: sketches that estimate how much of one text stands in another, with DataFrame functions only.

A sketch holds the hashes of all five-word shingles that fall below a fixed fraction of the hash range.  So the sketch of a
long text is in proportion to its length, two sketches of very unequal texts can be compared, and the sketches of a text's
parts merge into that of the whole.  A text too short to have ``LEAST`` hashes there keeps its ``LEAST`` smallest ones.  It
then knows all hashes up to the largest of these, and is compared with others up to that bound.

Defined results: words are runs of characters other than ASCII white space; capitals count as small letters.  A text of fewer than five
words has one shingle, a text without words (or null) an empty sketch.  Two empty sketches are fully alike, an empty one and
another not at all.  A very long text is one row's work.  Repeated rows get equal sketches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 1 / 8
LEAST = 64
# Hashes are signed: the fraction counts from the least 64-bit number.
_BOUND = int(FRACTION * 2**64) - 2**63
_BLANK = r"[\x20\x09-\x0D]+"


def _least(hashes: Column) -> Column:
    """Of hashes, those below the fraction, and the ``LEAST`` smallest in any case; in order."""
    return F.filter(F.sort_array(hashes), lambda h, i: (i < LEAST) | (h < _BOUND))


def sketch(text: Column) -> Column:
    """The sketch of a text: its retained shingle hashes in order."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BLANK), "")

    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)))
        hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))))
        return F.when(F.size(w) > 0, hashes).otherwise(F.array().cast("array<long>"))

    word_hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _least(F.array_distinct(F.transform(F.array(word_hashes), shingles)[0]))


def merge(a: Column, b: Column) -> Column:
    """The sketch of two texts together."""
    return _least(F.array_union(a, b))


def _known(s: Column) -> Column:
    """The bound up to which a sketch holds all hashes of its text."""
    return (F.when(F.size(s) < LEAST, F.lit(2**63 - 1))
            .when(F.size(s) == LEAST, F.greatest(F.get(s, F.size(s) - 1), F.lit(_BOUND - 1))).otherwise(F.lit(_BOUND - 1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that stand in the other one too, from 0 to 1."""
    bound = F.least(_known(a), _known(b))
    fewer = F.least(*(F.when(F.get(s, F.size(s) - 1) <= bound, F.size(s)).otherwise(
        F.size(F.filter(s, lambda h: h <= bound))) for s in (a, b)))
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when(fewer == 0, 0.0)
            .otherwise(F.size(F.array_intersect(a, b)) / fewer))


def fingerprint(s: Column) -> Column:
    """A sketch as text: its hashes in order."""
    return F.array_join(s.cast("array<string>"), " ")
