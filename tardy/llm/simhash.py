"""SimHash near-duplicates through an inverted index on the bytes of the fingerprints.

Two 64-bit fingerprints that differ in at most ``d`` bits agree in at least ``8 - d`` of their
eight positional bytes. The index posts every different fingerprint under sets of positional
bytes; the sets are chosen so that any ``8 - d`` agreeing bytes contain one of them whole. For
each pair that meets in a posting the shared positional bytes are counted, pairs below the
guaranteed minimum are discarded, and the rest are verified by their differing bits.

Copies share a fingerprint and are indexed once. A posting that many different fingerprints
share is not expanded into pairs: its members are linked through their one-bit neighbourhoods,
which meet exactly if two fingerprints differ in at most two bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.llm.components import connected
from tardy.llm.staging import staged, unused
from tardy.llm.words import slices

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Different fingerprints in one posting beyond which neighbourhoods replace pairs.
CROWDED = 256
_BLOCK = 1 << 15


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of lower-cased (A-Z) word shingles, repeats included; 0 without words."""
    plain = b" ".join(text.lower().split())
    if not plain:
        return 0
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    begin = [0, *(gaps + 1).tolist()]
    end = [*gaps.tolist(), len(plain)]
    if len(end) > words:
        begin, end = begin[:1 - words or None], end[words - 1:]
    else:
        begin, end = begin[:1], end[-1:]
    digest = xxhash.xxh64_intdigest
    n, ones = len(begin), np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        h = np.fromiter((digest(plain[a:b], SEED) for a, b in zip(begin[at:at + _BLOCK], end[at:at + _BLOCK])),
                        "<u8", min(_BLOCK, n - at))
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id_col, fingerprint long)`` for every row; a null text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, texts in slices(batch, text_col):
                found += [fingerprint(t.as_buffer().to_pybytes(), words) if len(t.as_py()) else 0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(np.array(found, np.uint64).view(np.int64))], [id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {kind}, fingerprint long")


def posting_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that, whichever ``max_bits`` bytes differ, one set is untouched.

    Greedy covering: up to two differing bytes leave whole one of a few sets of four bytes.
    """
    size = {0: 8, 1: 4, 2: 4}.get(max_bits, 8 - max_bits)
    missing, chosen = set(combinations(range(8), max_bits)), []
    while missing:
        best = max(combinations(range(8), size), key=lambda s: sum(not set(s) & set(m) for m in missing))
        chosen.append(best)
        missing = {m for m in missing if set(best) & set(m)}
    return chosen


def _bytes(fp: Column, positions: tuple[int, ...]) -> Column:
    mask = sum(0xFF << (8 * p) for p in positions)
    return fp.bitwiseAND(F.lit(mask - (1 << 64) if mask >= 1 << 63 else mask))


def shared_bytes(a: Column, b: Column) -> Column:
    """How many of the eight positional bytes two fingerprints share."""
    return sum((_bytes(a.bitwiseXOR(b), (p,)) == 0).cast("int") for p in range(8))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` between different fingerprints whose closure holds every pair within ``max_bits``.

    ``fingerprints`` has one row per different value, in column ``fingerprint``.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    fp = F.col("fingerprint")
    posted = fingerprints.select("fingerprint", F.posexplode(F.array(
        *[_bytes(fp, s) for s in posting_sets(max_bits)])).alias("positions", "value"))
    sizes = posted.groupBy("positions", "value").agg(F.count("*").alias("size")).where("size > 1")
    met = staged(posted.join(sizes, ["positions", "value"]))
    few = met.where(F.col("size") <= crowded)
    a, b = few.alias("a"), few.alias("b")
    pairs = (
        a.join(b, (F.col("a.positions") == F.col("b.positions")) & (F.col("a.value") == F.col("b.value"))
               & (F.col("a.fingerprint") < F.col("b.fingerprint")))
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
        .where(shared_bytes(F.col("a"), F.col("b")) >= 8 - max_bits)
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    )
    # The neighbourhood of a fingerprint: itself and, for two bits, each value one bit away. For one
    # bit, clearing each bit in turn lets exactly the pairs that differ in it meet.
    many = met.where(F.col("size") > crowded).select("fingerprint").distinct()
    bits = [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]
    if max_bits == 2:
        near = F.array(fp, *[fp.bitwiseXOR(bit) for bit in bits])
    else:
        near = F.array(*[fp.bitwiseAND(F.bitwise_not(bit)) for bit in bits])
    hubs = many.select("fingerprint", F.posexplode(near).alias("bit", "hub"))
    key = ["hub"] if max_bits == 2 else ["bit", "hub"]
    least = hubs.groupBy(*key).agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = hubs.join(least, key).where("a < fingerprint").select("a", F.col("fingerprint").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id_col, fingerprint, component_id)``: the smallest id reachable over near fingerprints.

    Every row stays, repeated rows included. Texts without words have fingerprint 0 and link like
    any other. An empty table gives an empty result; a null id never becomes a component's id
    unless no other member has one.
    """
    marked = staged(with_fingerprints(docs, id_col, text_col, words))
    distinct = staged(marked.groupBy("fingerprint").agg(F.min(id_col).alias("least")))
    groups = connected(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    roots = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = rooted.join(roots, "root").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint", "left").select(id_col, "fingerprint", "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that lead their group of near-duplicates: the smallest id of each.

    Rows that repeat the leading id are all kept only if they differ; exact repeats become one.
    """
    groups = near_duplicates(docs, id_col, text_col, words, max_bits)
    name = unused(docs, "lead")
    lead = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias(name)).distinct()
    return docs.join(lead, docs[id_col].eqNullSafe(lead[name]), "left_semi").dropDuplicates()
