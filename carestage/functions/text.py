"""Text expressions: word tokens and MinHash signatures, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def words(c: Column | str) -> Column:
    """Lower-cased word tokens of a text, in order (NULL text gives NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.transform(F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0), lambda t: F.lower(t))


def word_set(c: Column | str) -> Column:
    """Sorted distinct word tokens of a text."""
    return F.array_sort(F.array_distinct(words(c)))


def minhash(tokens: Column, seed: int) -> Column:
    """One MinHash value of a token set: the least seeded 64-bit hash."""
    return F.array_min(F.transform(tokens, lambda t: F.xxhash64(F.lit(seed), t)))


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard similarity of two token sets (arrays of distinct tokens)."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter / union)
