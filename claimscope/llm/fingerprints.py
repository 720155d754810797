"""Document fingerprints that stay comparable between texts of very different length.

A fingerprint holds every hash of a five-word shingle that lies below a fixed fraction of
all hashes, so its size follows the text's. Fingerprints of the same fraction merge by
union and show how much of one text another contains, whatever their lengths. All
functions are column expressions.

A short text keeps more than that fraction, so that it has a fingerprint at all. Two texts
are therefore compared by the hashes up to the bound below which both fingerprints are whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.tables import unused_name
from claimscope.llm.words import BLANK_PATTERN

SHINGLE_WORDS = 5
#: One hash in so many is kept.
ONE_IN = 8
#: A text with fewer kept hashes keeps its smallest ones up to this number.
LEAST_HASHES = 16
_BELOW = -(2**63) + 2**64 // ONE_IN


def with_fingerprint(texts: DataFrame, text_column: str, name: str) -> DataFrame:
    """Adds the sorted fingerprint of ``text_column``, an array of longs, as ``name``.

    A text of fewer than five words is one shingle; null or without words it has an empty
    fingerprint. Equal texts have equal fingerprints.
    """
    words_, shingles_ = unused_name(texts, "words"), unused_name(texts, "shingles")
    words = F.filter(F.split(F.coalesce(text_column, F.lit("")), BLANK_PATTERN), lambda w: w != "")
    last = F.greatest(F.size(words_) - SHINGLE_WORDS + 1, F.least(F.size(words_), F.lit(1)))
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    shingles = F.transform(starts, lambda i: F.xxhash64(F.slice(words_, i, SHINGLE_WORDS)))
    kept = F.filter(shingles_, lambda h: h < _BELOW)
    smallest = F.slice(F.array_sort(F.array_distinct(shingles_)), 1, LEAST_HASHES)
    # Each step uses the one before twice, which keeps the optimizer from repeating it.
    return (texts.withColumn(words_, words).withColumn(shingles_, shingles)
            .withColumn(name, F.when(F.size(F.array_distinct(kept)) < LEAST_HASHES, F.array_sort(F.array_distinct(
                F.concat(kept, smallest)))).otherwise(F.array_sort(F.array_distinct(kept))))
            .drop(words_, shingles_))


def merged(a: Column, b: Column) -> Column:
    """Fingerprint of two texts together."""
    both = F.array_sort(F.array_union(a, b))
    return F.array_union(F.slice(both, 1, LEAST_HASHES), F.filter(both, lambda h: h < _BELOW))


def _whole_up_to(fingerprint: Column) -> Column:
    """The largest hash up to which a fingerprint holds all hashes of its text."""
    return F.when(F.size(fingerprint) < LEAST_HASHES, F.lit(2**63 - 1)).otherwise(
        F.greatest(F.element_at(fingerprint, -1), F.lit(_BELOW - 1)))


def _comparable(a: Column, b: Column) -> tuple[Column, Column]:
    """How many hashes of each fingerprint the other one would hold if its text had them."""
    size = lambda own, other: F.size(F.filter(own, lambda h: h <= _whole_up_to(other)))
    return size(a, b), size(b, a)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 0 for an empty one.

    Null if the first text is so short that none of its hashes can be compared.
    """
    compared, _ = _comparable(part, whole)
    share = F.when(compared > 0, F.size(F.array_intersect(part, whole)) / compared)
    return F.when(F.size(part) > 0, share).otherwise(0.0)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of both texts' shingles that they have in common; 1 for equal fingerprints."""
    shared = F.size(F.array_intersect(a, b))
    of_a, of_b = _comparable(a, b)
    together = of_a + of_b - shared
    return F.when(together > 0, shared / together).otherwise(1.0)


def printed(fingerprint: Column) -> Column:
    """The fingerprint as text: its hashes, separated by commas."""
    return F.array_join(fingerprint.cast("array<string>"), ",")
