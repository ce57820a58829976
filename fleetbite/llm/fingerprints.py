"""Document fingerprints whose size follows the document, for texts of very unequal length.

A fingerprint keeps every hash of a five-word shingle that lies below a fixed fraction of the
hash range, and always the lowest one. The same hashes are kept wherever a passage occurs, so
fingerprints can be merged, and show how much of a short text lies within a long one.
Hashes have 40 bits, the highest of 64, so that a fingerprint takes less room than its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
HASH_BITS = 40
FRACTION = 1 / 2


def shingle_hash(*words) -> Column:
    """The highest HASH_BITS bits of a 64-bit hash; the others are zero."""
    return F.xxhash64(*words).bitwiseAND(F.lit(-(1 << (64 - HASH_BITS))))


def add_fingerprint(docs: DataFrame, text: str, out: str, shingle: int = SHINGLE,
                    fraction: float = FRACTION) -> DataFrame:
    """Add column `out`: the sorted distinct hashes kept of column `text`, as array<bigint>.

    Words are lower-cased and parted by ASCII white space. A text with fewer words than a
    shingle has one hash, of all its words; a null text or one without words has none.
    Columns that start with _fp_ are replaced.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"),
                     lambda w: w != "")
    highest = -(2**63) + int(2**64 * fraction)
    n = F.size("_fp_words")
    later = [F.get("_fp_words", F.lit(i)) for i in range(shingle)]
    whole = shingle_hash(*later)
    each = F.transform(
        F.slice("_fp_words", F.lit(1), F.greatest(n - F.lit(shingle - 1), F.lit(0))),
        lambda word, i: shingle_hash(word, *[F.get("_fp_words", i + j) for j in range(1, shingle)]))
    hashes = F.when(n >= shingle, each).when(n > 0, F.array(whole)).otherwise(
        F.array().cast("array<bigint>"))
    kept = F.filter("_fp_hashes", lambda h: h < F.lit(highest))
    lowest = F.filter(F.array(F.array_min("_fp_hashes")), lambda h: h.isNotNull())
    return (docs.withColumn("_fp_words", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn("_fp_hashes", hashes)
            .withColumn(out, F.sort_array(F.array_distinct(F.concat(lowest, kept))))
            .drop("_fp_words", "_fp_hashes"))


def likeness(a: str, b: str) -> Column:
    """Share of common shingles among all shingles of two texts (0 to 1), from fingerprints.
    Two empty fingerprints are alike; an empty one is unlike any other."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(part: str, whole: str, fraction: float = FRACTION) -> Column:
    """Share of the shingles of `part` that occur in `whole` (0 to 1); 1 for an empty part. Only
    hashes that every fingerprint keeps are compared: null if `part` has none of them."""
    highest = -(2**63) + int(2**64 * fraction)
    kept = F.filter(part, lambda h: h < F.lit(highest))
    return F.when(F.size(part) == 0, F.lit(1.0)).when(
        F.size(kept) > 0, F.size(F.array_intersect(kept, whole)) / F.size(kept))


def merge(a: str, b: str, fraction: float = FRACTION) -> Column:
    """Fingerprint of two texts taken together."""
    both = F.sort_array(F.array_union(a, b))
    highest = -(2**63) + int(2**64 * fraction)
    return F.concat(F.slice(both, 1, 1),
                    F.filter(F.slice(both, F.lit(2), F.greatest(F.size(both), F.lit(1))),
                             lambda h: h < F.lit(highest)))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as a string: the Base64 form of its hashes, five bytes each."""
    digits = F.transform(fingerprint, lambda h: F.lpad(
        F.hex(F.shiftrightunsigned(h, 64 - HASH_BITS)), HASH_BITS // 4, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))


def from_text(text: str) -> Column:
    """The fingerprint that `as_text` made a string of."""
    digits = F.regexp_extract_all(F.hex(F.unbase64(text)), F.lit(f"(.{{{HASH_BITS // 4}}})"), F.lit(1))
    return F.transform(digits, lambda d: F.shiftleft(F.conv(d, 16, 10).cast("bigint"), 64 - HASH_BITS))
