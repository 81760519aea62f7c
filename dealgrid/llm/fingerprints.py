"""Document fingerprints: every hash of a word shingle below a fixed fraction of all hashes.

The threshold is the same for all texts, so a fingerprint grows with its text, the fingerprint of joined texts is
the union of theirs, and the share of one fingerprint that another holds estimates how much of a text the
other contains, however different their lengths. All work is done by Spark expressions within the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealgrid.llm.common import let, words

SHINGLE_WORDS = 5
KEPT_ONE_IN = 4
HASH_BITS = 48


def _hashes(found: Column, size: int) -> Column:
    """Hashes of all runs of `size` words, or of the whole text if it has fewer."""
    codes = F.transform(found, lambda word: F.xxhash64(word))
    starts = F.sequence(F.lit(0), F.greatest(F.size(found) - size, F.lit(0)))
    shingle = lambda c, i: F.shiftrightunsigned(F.xxhash64(*[F.get(c, i + k) for k in range(size)]), 64 - HASH_BITS)
    return let(codes, lambda c: F.transform(starts, lambda i: shingle(c, i)))


def fingerprint(text: Column, size: int = SHINGLE_WORDS, one_in: int = KEPT_ONE_IN) -> Column:
    """The sorted distinct hashes of a text's shingles that are below a fixed threshold.

    About one shingle in `one_in` is kept. Should none be below the threshold, as happens with short texts,
    the smallest hash stands for the text. A text without words, or none at all, has an empty fingerprint.
    """
    kept = lambda all_: F.sort_array(F.array_distinct(F.filter(all_, lambda h: h < 2**HASH_BITS // one_in)))
    some = lambda all_: let(kept(all_), lambda k: F.when(F.size(k) > 0, k).otherwise(F.array(F.array_min(all_))))
    none = F.array().cast("array<bigint>")
    return let(words(F.coalesce(text, F.lit(""))), lambda found: F.when(F.size(found) == 0, none).otherwise(let(_hashes(found, size), some)))


def likeness(one: Column, other: Column) -> Column:
    """How much of the text with the smaller fingerprint the other text holds, from 0 to 1.

    Two empty fingerprints are alike; an empty one is unlike any other.
    """
    smaller = F.least(F.size(one), F.size(other))
    return F.when(smaller > 0, F.size(F.array_intersect(one, other)) / smaller).otherwise((F.size(one) == F.size(other)).cast("double"))


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits, the same number for each hash."""
    digits = HASH_BITS // 4
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), digits, "0")), "")
