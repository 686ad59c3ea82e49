"""Document fingerprints that estimate how much of one text another contains.

A fingerprint keeps every hash of a text's word shingles that lies below a
fixed fraction of the hash range. Unlike sketches of a fixed size it grows with
the text, so a short text is found inside a very long one, and the fingerprint
of several texts together is the union of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE, FRACTION = 5, 1 / 8


def word_hashes(text: Column) -> Column:
    """The hash of every word of a text, in order (null and blank texts: none)."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _low(hashes: Column, fraction: float) -> Column:
    """Those of the hashes that lie below ``fraction`` of their range."""
    return F.filter(hashes, lambda h: h < F.lit(int(-(2**63) + fraction * 2**64)))


def fingerprint(words: Column, shingle: int = SHINGLE, fraction: float = FRACTION) -> Column:
    """The distinct shingle hashes below ``fraction`` of their range, ascending.

    ``words`` is a stored column of ``word_hashes``. A text of fewer words than
    a shingle is one shingle. A text of which no hash is low enough keeps its
    lowest, so only texts without words have an empty fingerprint.
    """
    count = F.greatest(F.size(words) - shingle + 1, F.lit(1))
    hashes = F.transform(
        F.slice(words, F.lit(1), count),
        lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, shingle))),
    )
    low = _low(hashes, fraction)
    return F.array_sort(F.array_distinct(F.when(F.size(low) > 0, low).when(F.size(words) > 0, F.array(F.array_min(hashes))).otherwise(low)))


def merge(fingerprints: Column, fraction: float = FRACTION) -> Column:
    """Aggregate: the fingerprint of all texts of a group together.

    A hash that a short text only kept for want of a lower one counts as long as no text has a lower one.
    """
    every = F.array_sort(F.array_distinct(F.flatten(F.collect_set(fingerprints))))
    low = _low(every, fraction)
    return F.when(F.size(low) > 0, low).otherwise(F.slice(every, 1, 1))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common shingles among those of both texts: 0 to 1, and 1 for two texts without words."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def containment(part: Column, whole: Column, fraction: float = FRACTION) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has too; 1 for a text without words.

    Only hashes below the fraction tell, as a longer text keeps no others. For a
    short text without any it is null, unless ``whole`` has kept the same hash.
    """
    low = _low(part, fraction)
    share = F.when(F.size(low) > 0, F.size(F.array_intersect(low, whole)) / F.size(low))
    return F.when(F.size(F.array_except(part, whole)) == 0, 1.0).otherwise(share)
