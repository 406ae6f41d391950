"""Document fingerprints: the least hashes of a text's word shingles (bottom-k sketches).

A fingerprint is the sorted array of the ``SIZE`` least different 64-bit hashes. Fingerprints of parts
merge into the fingerprint of the whole, and two fingerprints estimate how alike their texts are, how
much of one is in the other, and how many different shingles a text has. Everything is a column
expression, so it runs inside the query that uses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIZE = 128
_SPACE = r"[ \t-\r]+"


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """A hash for each run of ``words`` words (of a shorter text: of all its words); none for null or no words."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")
    each = F.transform(parts, lambda w: F.xxhash64(w))

    def joined(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (words - 1), F.lit(1)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + n) for n in range(1, words)]))

    # A one-element array holds the word hashes, so that each text is split once.
    return F.flatten(F.transform(F.array(each), lambda hashes: F.when(F.size(hashes) > 0, joined(hashes)).otherwise(
        F.array().cast("array<bigint>"))))


def fingerprint(text: Column, words: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """The fingerprint of a text; equal texts have equal ones, texts without words an empty one."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, words))), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_all(parts: DataFrame, keys: list[str], fingerprint_col: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint for each group of rows, ``keys`` being null like any other value.

    The least hashes are kept by a ranked limit, which Spark applies before it moves rows; a group of
    any size sends at most ``size`` hashes from each task.
    """
    hashes = parts.select(*keys, F.explode(fingerprint_col).alias("_hash"))
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy("_hash"))
    least = hashes.distinct().withColumn("_rank", rank).where(F.col("_rank") <= size)
    return least.groupBy(*keys).agg(F.sort_array(F.collect_set("_hash")).alias(fingerprint_col))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of both texts' shingles that they have in common: 0 to 1, and 1 for two empty ones."""
    least = merged(a, b, size)
    common = F.size(F.array_intersect(least, F.array_intersect(a, b)))
    return F.when(F.size(least) == 0, F.lit(1.0)).otherwise(common / F.size(least))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of different shingles: exact below ``size``, else from the largest hash kept."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has: 0 to 1, and 1 for an empty first text."""
    both = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(both / distinct_shingles(a, size), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A fingerprint as a string: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
