"""Document fingerprints that compare very unequal texts.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range.  Whether a hash is kept does not depend on the text's length, so a
long text's fingerprint holds those of its parts, and fingerprints of parts
can be merged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 3
FRACTION = 0.25


def once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, words: int = SHINGLE_WORDS, fraction: float = FRACTION) -> Column:
    """Sorted distinct 32-bit hashes of ``text`` that lie below ``fraction``.

    Shingles are ``words`` consecutive words between white space; a text
    with fewer words is one shingle.  A text with words none of whose hashes
    is low enough keeps its lowest, so that only null, empty and blank texts
    have an empty fingerprint.
    """
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(\S+)"), F.lit(1))

    def hashes(parts: Column) -> Column:
        last = F.greatest(F.size(parts) - words, F.lit(0))
        following = lambda i: [F.get(parts, i + k) for k in range(1, words)]
        return F.transform(parts, lambda w, i: F.when(
            i <= last, F.shiftrightunsigned(F.xxhash64(w, *following(i)), 32)))

    return F.sort_array(F.array_distinct(once(once(parts, hashes), lambda found: low(found, fraction))))


def low(hashes: Column, fraction: float) -> Column:
    """Those of the hashes that a fingerprint keeps."""
    limit = int(fraction * 2 ** 32)
    under = F.filter(hashes, lambda h: h < limit)
    lowest = F.filter(F.array(F.array_min(hashes)), F.isnotnull)
    return F.when(F.exists(hashes, lambda h: F.coalesce(h < limit, F.lit(False))), under).otherwise(lowest)


def merge(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Fingerprint of two texts' shingles together.  A hash that one text kept
    only for want of a low one is dropped if the other has any, so that the
    result does not depend on how the shingles were divided."""
    return F.sort_array(once(F.array_union(a, b), lambda found: low(found, fraction)))


def as_text(sketch: Column) -> Column:
    """A fingerprint as eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other text
    has too, 0 to 1; 1 for two empty fingerprints, 0 for one."""
    common = F.size(F.array_intersect(a, b))
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, common / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))
