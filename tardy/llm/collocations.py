"""Phrases whose words belong together, for each language.

Texts are cut into pieces at punctuation and line ends; phrases of two to four words are counted inside pieces. All
phrases of a corpus are far too many to write down, so only fingerprints travel until a phrase is known to be frequent:

1. Words are counted.
2. Prefix polynomials over the word hashes of a text give the Rabin-Karp fingerprint of each of its phrases in one step.
   Fingerprints are counted over all texts, first those of two words, then those of three and four. A phrase is left out
   as soon as one of its words or word pairs is not frequent, as it cannot be frequent itself.
3. Phrases with a frequent fingerprint are read from the text at their first place in each slice of texts, compared
   word by word with their other places, and counted once more as text. Two phrases with one fingerprint thus stay two.

What is known to be frequent reaches the tasks as a bitmap of a fixed size. Phrases that fall on a foreign bit are
counted in vain and dropped by their true counts, so the bitmap changes the work and never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.llm.bitmaps import bitmap_of, listed
from tardy.llm.hot_keys import join_counted
from tardy.llm.staging import staged
from tardy.llm.words import Words, mix, powers, slices, words_of

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one holds it and occurs at least so often, in per cent of its own count.
COVERED_PERCENT = 80
TOP = 2000
NO_LANGUAGE = "und"
_SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
#: Bits of a fingerprint that are counted. Those that differ only further on count as one, which costs work and no result.
_COUNTED_BITS = np.uint64(0xFFFFFFFFFF000000)
_SEPARATORS = _BREAKS | np.isin(np.arange(256), list(b" \t"))


class _Slice:
    """The words of some texts, numbered exactly, with fingerprints for runs of them."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        words = words_of(pc.ascii_lower(texts), _SEPARATORS)
        inside = ~_SEPARATORS[words.data]
        offsets = np.concatenate([[0], np.cumsum(words.end - words.begin)])
        plain = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(words.data[inside].tobytes()))
        coded = plain.dictionary_encode()
        self.ids, self.known = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        ends = np.cumsum(np.concatenate([[0], pc.binary_length(self.known).to_numpy().astype(np.int64)]))
        raw = np.frombuffer(b"".join(w.as_buffer() for w in self.known), np.uint8)
        hashes = Words(raw, ends[:-1], ends[1:], np.array([0, len(self.known)])).hashes()[self.ids]

        self.text = words.text_of_word()
        tongue = pc.fill_null(languages, NO_LANGUAGE).dictionary_encode()
        self.languages = tongue.dictionary
        self.language = tongue.indices.to_numpy().astype(np.int64)[self.text]
        ends = np.cumsum(np.concatenate([[0], pc.binary_length(self.languages).to_numpy().astype(np.int64)]))
        raw = np.frombuffer(b"".join(w.as_buffer() for w in self.languages), np.uint8)
        self.seed = Words(raw, ends[:-1], ends[1:], np.array([0, len(self.languages)])).hashes()[self.language]

        breaks = np.concatenate([[0], np.cumsum(_BREAKS[words.data], dtype=np.int64)])[words.begin]
        fresh = np.diff(breaks, prepend=-1) + np.diff(self.text, prepend=-1) > 0
        self.piece = np.cumsum(fresh)
        self.inverse = powers(pow(_BASE, -1, 1 << 64), len(words))
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(_BASE, len(words)), dtype=np.uint64)])

    def starts(self, size: int) -> np.ndarray:
        """Whether ``size`` words of one piece start at each word, without the last ``size - 1`` words."""
        count = max(len(self.ids) - size + 1, 0)
        return self.piece[:count] == self.piece[size - 1:size - 1 + count]

    def fingerprints(self, size: int) -> np.ndarray:
        """The fingerprint of the ``size`` words from each word on, its language included."""
        count = max(len(self.ids) - size + 1, 0)
        run = (self.prefix[size:size + count] - self.prefix[:count]) * self.inverse[:count]
        return mix((run ^ self.seed[:count]) + np.uint64(size))

    def exact(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first place of each different phrase among those at ``at``, and how often it stands there."""
        group = self.language[at]
        for i in range(size):
            _, first, group, n = np.unique(group << 32 | self.ids[at + i], return_index=True, return_inverse=True, return_counts=True)
        return at[first], n


def _inner(known: np.ndarray, starts: np.ndarray, size: int, part: int) -> np.ndarray:
    """Which runs of ``size`` words hold only listed runs of ``part`` words."""
    return reduce(np.logical_and, [known[i:i + len(starts)] for i in range(size - part + 1)], starts)


def _counted(fingerprints: np.ndarray) -> pa.RecordBatch:
    """How often each leading part of a fingerprint occurs. Bits left out compress to nothing on their way to the sums."""
    values, n = np.unique(fingerprints & _COUNTED_BITS, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n.astype(np.int64))], ["fingerprint", "n"])


def _scan(docs: DataFrame, work: Callable[[_Slice, pa.Array], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch, "text", _SLICE_BYTES):
                yield from work(_Slice(texts, batch.column("lang").slice(row, len(texts))), batch.column("id").slice(row, len(texts)))

    return docs.mapInArrow(scan, schema)


def _frequent(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, size, f, seen_in)`` for all phrases of up to ``LONGEST`` words that occur ``least`` times, and the
    number of words of each language."""
    kind = docs.schema["id"].dataType.simpleString()

    def as_text(part: _Slice, ids: pa.Array, at: np.ndarray, n: np.ndarray, size: int) -> pa.RecordBatch:
        words = [part.known.take(pa.array(part.ids[at + i])) for i in range(size)]
        return pa.RecordBatch.from_arrays([
            part.languages.take(pa.array(part.language[at])), pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())).cast(pa.string()),
            pa.array(np.full(len(at), size, np.int32)), pa.array(n.astype(np.int64)), ids.take(pa.array(part.text[at])),
        ], ["lang", "phrase", "size", "f", "seen_in"])

    schema = f"lang string, phrase string, size int, f long, seen_in {kind}"

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"), F.min("seen_in").alias("seen_in"))

    def words(part: _Slice, ids: pa.Array) -> Iterator[pa.RecordBatch]:
        yield as_text(part, ids, *part.exact(np.arange(len(part.ids)), 1), 1)

    singles = staged(summed(_scan(docs, words, schema)))
    totals = singles.groupBy("lang").agg(F.sum("f").alias("n"))
    singles = singles.where(F.col("f") >= least)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fingerprints of single words, as the scans compute them."""
        for batch in batches:
            part = _Slice(batch.column("phrase"), batch.column("lang"))
            yield pa.RecordBatch.from_arrays([pa.array(part.fingerprints(1).view(np.int64))], ["fingerprint"])

    common = bitmap_of(singles.select("phrase", "lang").mapInArrow(own, "fingerprint long"))

    def often(rows: DataFrame) -> DataFrame:
        return rows.groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= least)

    def pairs(part: _Slice, ids: pa.Array) -> Iterator[pa.RecordBatch]:
        ok = _inner(listed(common, part.fingerprints(1)), part.starts(2), 2, 1)
        yield _counted(part.fingerprints(2)[ok])

    paired = bitmap_of(often(_scan(docs, pairs, "fingerprint long, n long")))

    def longer(part: _Slice, ids: pa.Array) -> Iterator[pa.RecordBatch]:
        known = listed(paired, part.fingerprints(2))
        for size in range(3, LONGEST + 1):
            yield _counted(part.fingerprints(size)[_inner(known, part.starts(size), size, 2)])

    long = bitmap_of(often(_scan(docs, longer, "fingerprint long, n long")))

    def phrases(part: _Slice, ids: pa.Array) -> Iterator[pa.RecordBatch]:
        for size in range(2, LONGEST + 1):
            ok = part.starts(size) & listed(paired if size == 2 else long, part.fingerprints(size))
            yield as_text(part, ids, *part.exact(np.flatnonzero(ok), size), size)

    several = summed(_scan(docs, phrases, schema)).where(F.col("f") >= least)
    return staged(singles.union(several)), totals


def _words(phrase: Column, first: Column, count: Column) -> Column:
    """``count`` words of a phrase from word ``first`` on, counted from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def collocations(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 least: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The strongest phrases of each language: ``(lang, rank, phrase, a, l, r, n, score, seen_in)``.

    A phrase occurs ``a`` times (at least ``least``); cut after some word its parts occur ``l`` and ``r`` times. ``score`` is
    the millionth part of 2a / (l + r), rounded down, at the cut where it is lowest, ties to the first cut. A phrase that
    stands inside a longer one at least ``covered_percent`` % of the time is left out. ``rank`` orders by score, then ``a``,
    then phrase; ``n`` is the language's number of words and ``seen_in`` the id of a document that has the phrase. Null texts count as empty, a null language as ``und``; repeated rows count again.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known, totals = _frequent(docs, least)
    found = known.where("size > 1").withColumnRenamed("f", "a")
    size = F.col("size")

    cuts = found.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"), "size")
    for name, part in (("l", _words(F.col("phrase"), F.lit(1), F.col("k"))),
                       ("r", _words(F.col("phrase"), F.col("k") + 1, size - F.col("k")))):
        cuts = staged(cuts.withColumn("part", part))
        uses = cuts.groupBy("lang", "part").agg(F.count("*").alias("uses"))
        counts = uses.join(known.select("lang", F.col("phrase").alias("part"), F.col("f").alias(name)), ["lang", "part"])
        cuts = join_counted(cuts, staged(counts), ["lang", "part"], "uses").drop("part", "uses")
    wide = lambda c: F.col(c).cast("decimal(20,0)")  # products may pass 64 bits
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    worst = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: _words(F.col("phrase"), i, n)))))
    around = found.where("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = found.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * covered_percent))
    scored = kept.join(worst, ["lang", "phrase"]).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "seen_in")

    # Each of many parts of a language gives its best phrases, so no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "seen_in")
