"""Bottom-k sketches of documents: small fingerprints that can be merged and compared.

A fingerprint is the sorted array of the ``k`` smallest distinct hashes of a document's
word shingles. All functions are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.llm.expressions import WORD_BREAK, let

_HASHES = float(1 << 64)


def bottom_k(text: Column, k: int = 128, width: int = 5) -> Column:
    """Fingerprint of the whole text: the ``k`` smallest hashes of its shingles.

    A shingle is ``width`` successive words, in lower case, split at ASCII white space;
    a text of fewer words is one shingle, and an empty or null text has none. Equal
    texts have equal fingerprints.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - width)
        return (F.when(F.size(h) == 0, F.array().cast("array<bigint>"))
                .when(F.size(h) < width, F.array(F.xxhash64(F.concat_ws(" ", h.cast("array<string>")))))
                .otherwise(F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(width)]))))

    return F.slice(F.sort_array(F.array_distinct(let(hashes, shingles))), 1, k)


def merged(a: Column, b: Column, k: int = 128) -> Column:
    """Fingerprint of the union of two parts from the fingerprints of the parts."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def distinct_shingles(sketch: Column, k: int = 128) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    largest = (F.element_at(sketch, -1).cast("double") + _HASHES / 2 + 1) / _HASHES
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / largest)


def resemblance(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated Jaccard similarity of two documents' shingle sets, from 0 to 1.

    Exact if both together have at most ``k`` shingles. Two documents without
    shingles are alike (1), and one without is unlike any other (0).
    """
    def shared(union: Column) -> Column:
        return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union))

    return let(merged(a, b, k), shared)


def containment(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated share of the first document's shingles that the second also has."""
    both = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(both / distinct_shingles(a, k), F.lit(1.0)))


def as_text(sketch: Column) -> Column:
    """The fingerprint as a string: base64 of its hashes, eight bytes each."""
    digits = F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0"))
    return F.regexp_replace(F.base64(F.unhex(F.array_join(digits, ""))), r"\s", "")
