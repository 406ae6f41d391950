"""Spelling variants: common words one edit apart, found by walking a trie that is a distributed table.

The trie's edge table has a row for each node, with the letters that lead on. The walk is a table of states
``(word, position, node, edits)`` that is joined with the edges of one level after the other:

- A state without an edit may leave its word: it skips a letter, or takes another letter's edge than the word's own.
- A state with its one edit can only follow the rest of its word. Most soon meet a node that has no such edge.
- A state at a word's end whose node ends another word has found a neighbour.

One edit leaves the first or the last half of a word whole. Words therefore stand in the trie twice, forwards and
backwards, and are edited only from their middle on, where nodes have few branches. An inserted letter is found as the
longer word's skipped one.

The walk has a level for each letter, so words beyond ``LONGEST_WALK`` letters, which are rarely words, are compared by
the hashes of what remains of them without each letter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.staging import staged
from tardy.llm.words import mix, powers, slices, words_of

LEAST_LETTERS = 5
LONGEST_WALK = 32
_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 4 << 20


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


def _checksums(data: np.ndarray, begin: np.ndarray, size: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The CRC-32 of each word, carried on from the checksum ``start`` of what stands before it."""
    table, crc = _crc_table(), start ^ np.uint32(0xFFFFFFFF)
    some, at = np.flatnonzero(size > 0), 0
    while len(some):
        crc[some] = table[(crc[some] ^ data[begin[some] + at]) & 255] ^ (crc[some] >> 8)
        at += 1
        some = some[size[some] > at]
    return crc ^ np.uint32(0xFFFFFFFF)


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_letters: int = LEAST_LETTERS,
                slip_every: int | None = None) -> DataFrame:
    """``(word, n)``: how often each word of at least ``least_letters`` letters occurs; null texts have none.

    Words are longest runs of the letters A to Z, a to z and U+00C0 to U+00FF; A to Z count as small letters. With
    ``slip_every``, a word whose checksum with its document's id it divides loses one letter, everywhere in that document.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch, "text", _SLICE_BYTES):
                ids = batch.column("id").slice(row, len(texts)).to_pylist()
                yield _counted(pc.ascii_lower(texts), ids)

    def _counted(texts: pa.Array, ids: list[str]) -> pa.RecordBatch:
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].copy()
        # In UTF-8 the accented letters are the pairs of 0xC3 with any byte after it.
        lead = data == 0xC3
        letter = lead | ((data >= 0x61) & (data <= 0x7A))
        letter[1:] |= lead[:-1]
        data[~letter] = 0x20
        plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))
        words = words_of(plain)
        size = words.end - words.begin
        leads = np.concatenate([[0], np.cumsum(lead)])
        letters = size - (leads[words.end] - leads[words.begin])
        some = letters >= least_letters
        changed: list[str] = []
        if slip_every:
            start = np.array([zlib.crc32(f"{i}:".encode()) for i in ids], np.uint32)[words.text_of_word()]
            some_at = np.flatnonzero(some)
            crc = _checksums(words.data, words.begin[some_at], size[some_at], start[some_at])
            hit = crc % slip_every == 0
            for at, c in zip(some_at[hit].tolist(), crc[hit].tolist()):
                word = words.data[words.begin[at]:words.end[at]].tobytes().decode()
                if len(word) > least_letters:
                    c %= len(word)
                    changed.append(word[:c] + word[c + 1:])
            some[some_at[hit]] = False
        kept = words.data[words.data != 0x20][np.repeat(some, size)]
        ends = np.concatenate([[0], np.cumsum(size[some])])
        found = pa.LargeStringArray.from_buffers(int(some.sum()), pa.py_buffer(ends), pa.py_buffer(kept.tobytes()))
        counts = pa.concat_arrays([found, pa.array(changed, pa.large_string())]).value_counts()
        return pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])

    texts = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _walked(words: DataFrame) -> DataFrame:
    """``(a, b)``: words of up to ``LONGEST_WALK`` letters, and for each some words that an edit makes of it."""
    size = F.length("text")
    both = staged(words.where(F.length("word") <= LONGEST_WALK).select(
        F.explode(F.array(F.struct(F.col("word").alias("text"), F.lit(False).alias("back")),
                          F.struct(F.reverse("word").alias("text"), F.lit(True).alias("back")))).alias("way")).select("way.*"))
    # Letters are counted from 0; beyond the end they are empty.
    letter = lambda at: F.substring("text", at + 1, F.lit(1))
    node = lambda depth: F.xxhash64("back", F.substring("text", F.lit(1), depth))
    depth = F.col("depth")
    steps = both.select("text", "back", F.explode(F.sequence(F.lit(2), size)).alias("depth"))
    edges = steps.groupBy("depth", node(depth).alias("node"), letter(depth).alias("letter")).agg(
        F.min(F.when(depth == size, F.col("text"))).alias("ends"),
        F.array_join(F.collect_set(F.when(depth + 1 == size, F.lit("$")).otherwise(letter(depth + 1))), "").alias("after"),
        F.min(node(depth + 1)).alias("child"))
    edges = staged(edges.repartition("depth", "node").sortWithinPartitions("depth"))
    longest = both.agg(F.max(size)).first()[0] or 0

    found, moving = [], None
    for level in range(2, longest + 1):
        here = F.lit(level)
        fresh = both.where((size > level) & (F.floor(size / 2) <= level))
        skips = fresh.select("text", "back", (here + 1).alias("position"), node(here).alias("node"), F.lit(1).alias("edits"))
        states = fresh.select("text", "back", here.alias("position"), node(here).alias("node"), F.lit(0).alias("edits")).union(skips)
        states = states if moving is None else states.union(moving)
        own, after = letter(F.col("position")), F.when(F.col("position") + 1 == size, F.lit("$")).otherwise(letter(F.col("position") + 1))
        met = states.join(edges.where(depth == level), "node").where(
            F.when(F.col("edits") == 1, F.col("letter") == own)
            .otherwise((F.col("letter") != own) & (F.col("letter") != "") & F.col("after").contains(after)))
        met = staged(met.select("text", "back", (F.col("position") + 1).alias("position"), F.col("child").alias("node"),
                                F.lit(1).alias("edits"), "ends"))
        found.append(met.where("ends IS NOT NULL"))
        moving = met.where("ends IS NULL").drop("ends")
    pairs = words.sparkSession.createDataFrame([], "text string, back boolean, ends string")
    for part in found:
        pairs = pairs.union(part.select("text", "back", "ends"))
    plain = lambda c: F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c))
    return pairs.select(plain("text").alias("a"), plain("ends").alias("b")).where("a <> b")


def _long_pairs(words: DataFrame) -> DataFrame:
    """``(a, b)``: neighbours of which one is longer than ``LONGEST_WALK`` letters."""

    def without_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, word in zip(batch.column("key").to_pylist(), batch.column("word").to_pylist()):
                codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
                upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes) * powers(_BASE, len(codes)), dtype=np.uint64)])
                rest = upto[:-1] + (upto[-1] - upto[1:]) * np.uint64(pow(_BASE, -1, 1 << 64))
                hashes = np.append(rest, upto[-1]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), key)), pa.array(hashes), pa.array(
                    np.append(np.arange(len(codes)), -1))], ["key", "rest", "without"])

    long = staged(words.where(F.length("word") >= LONGEST_WALK).select("word", F.monotonically_increasing_id().alias("key")))
    rests = staged(long.select("key", "word").mapInArrow(without_each, "key long, rest long, without long"))
    a, b = rests.where("without >= 0").alias("a"), rests.alias("b")
    pairs = a.join(b, (F.col("a.rest") == F.col("b.rest")) & (F.col("a.key") != F.col("b.key"))
                   & F.col("b.without").isin(F.lit(-1), F.col("a.without")))
    pairs = pairs.select(F.col("a.key").alias("x"), F.col("b.key").alias("y")).distinct()
    named = lambda key, name: long.select(F.col("key").alias(key), F.col("word").alias(name))
    return pairs.join(named("x", "a"), "x").join(named("y", "b"), "y").select("a", "b").where(
        F.greatest(F.length("a"), F.length("b")) > LONGEST_WALK)


def near_words(words: DataFrame) -> DataFrame:
    """``(a, b)``, both ways round and once each: the words of column ``word`` that differ by exactly one inserted, deleted or
    replaced letter. Words must be different and have at least four letters."""
    pairs = staged(_walked(words).union(_long_pairs(words)))
    return pairs.union(pairs.select("b", "a")).distinct()


def variants(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words``, a table ``(word, n)`` of different words.

    ``form`` is the word's most frequent neighbour (ties: the first in code-point order) if that is at least twice as
    frequent, else null; ``root`` follows forms from the word to the last one. An empty table gives an empty result.
    """
    words = staged(words)
    near = near_words(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b")
    best = near.groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "b")).alias("best"))
    led = F.col("best.less") * -1 >= F.col("n") * 2
    known = staged(words.join(best, words.word == best.a, "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(led, F.col("best.b")).alias("form"),
        F.when(led, -F.col("best.less")).alias("form_n")))

    # Each round doubles the steps taken; a form is at least twice as frequent, so chains are short.
    up = staged(known.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        above = up.select(F.col("word").alias("root"), F.col("root").alias("higher"))
        up = staged(up.join(above, "root", "left").select("word", F.coalesce("higher", "root").alias("root"), "higher"))
        if up.where("higher IS NOT NULL").isEmpty():
            break
        up = up.drop("higher")
    return known.join(up.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
