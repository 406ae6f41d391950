"""Removal of passages that recur, across documents or inside one.

A passage recurs if some window of ``window`` consecutive words starts at two places or more.

1. Every window is represented by one short phrase in it (the one with the least hash), so equal
   windows have equal phrases. Phrases seen at one place only rule their windows out.
2. Documents are dealt into shards of bounded size. Each shard gets the recurring phrases that its
   own documents hold, compiles them into an Aho-Corasick automaton, and streams its documents
   through it. Every window around an occurrence is a candidate.
3. Candidates are counted by hash over all shards. Those that occur once are sent back to their
   shard; the words under all other candidates go.

A shard's automaton is never larger than its documents, and windows are counted with partial sums,
so neither a passage in a third of all documents nor a large group of copies meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.llm.staging import staged, unused
from tardy.llm.words import Words, slices, window_hashes, words_of

WINDOW_WORDS = 35
PHRASE_WORDS = 8
SHARD_BYTES = 8 << 20


def _least_phrases(words: Words, phrases: np.ndarray, window: int, size: int) -> np.ndarray:
    """Positions of the phrases that represent some window: the leftmost least hash in it."""
    count = window - size + 1
    if len(words) < window:
        return np.zeros(0, np.int64)
    bits = np.uint64(len(phrases).bit_length())
    ranked = (phrases >> bits << bits) | np.arange(len(phrases), dtype=np.uint64)
    run = 1
    while run * 2 <= count:
        ranked = np.minimum(ranked[:-run], ranked[run:])
        run *= 2
    if run < count:
        ranked = np.minimum(ranked[:run - count], ranked[count - run:])
    here = ranked[_window_starts(words, window)[:len(ranked)]]
    return np.unique((here & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))


def _window_starts(words: Words, window: int) -> np.ndarray:
    """Whether a whole window of one text starts at each word."""
    ends = np.repeat(words.first[1:], np.diff(words.first))
    return np.arange(len(words)) + window <= ends


def _spread(at: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Marks ``before`` places ahead of each of ``at`` up to ``after`` places beyond it (exclusive)."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, np.maximum(at - before, 0), 1)
    np.add.at(steps, np.minimum(at + after, size), -1)
    return np.cumsum(steps[:-1]) > 0


class _Phrases:
    """The recurring phrases of a shard's documents as an automaton."""

    def __init__(self, size: int):
        self.size, self.automaton = size, ahocorasick.Automaton(ahocorasick.STORE_INTS)

    def learn(self, words: Words, at: np.ndarray) -> None:
        for i in at:
            self.automaton.add_word(self._plain(words, i, i + self.size), 1)

    def compile(self) -> None:
        if len(self.automaton):
            self.automaton.make_automaton()

    @staticmethod
    def _plain(words: Words, i: int, j: int) -> str:
        """Words ``i`` to ``j``, a space around each; one character stands for one byte."""
        raw = words.data[words.begin[i]:words.end[j - 1]].tobytes() if j > i else b""
        return f" {b' '.join(raw.split()).decode('latin-1')} "

    def places(self, words: Words) -> np.ndarray:
        """The first word of every occurrence in these texts."""
        found = []
        if len(self.automaton):
            for i, j in zip(words.first[:-1], words.first[1:]):
                if j - i >= self.size:
                    last = np.fromiter((end for end, _ in self.automaton.iter(self._plain(words, i, j))), np.int64)
                    if len(last):
                        gaps = np.cumsum(words.end[i:j] - words.begin[i:j] + 1)
                        found.append(i + np.searchsorted(gaps, last) - self.size + 1)
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def _candidates(docs: pa.Table, text_col: str, known: np.ndarray, window: int,
                size: int) -> Iterator[tuple[int, pa.Array, Words, np.ndarray, np.ndarray]]:
    """For each slice of a shard: its first row, texts, words, window hashes, and candidate windows."""
    phrases = _Phrases(size)
    for _, texts in slices(docs, text_col):
        words = words_of(texts)
        hashes = window_hashes(words.hashes(), size)
        at = _least_phrases(words, hashes, window, size)
        at = at[np.isin(hashes[at], known)]
        phrases.learn(words, at[np.unique(hashes[at], return_index=True)[1]])
    phrases.compile()
    for row, texts in slices(docs, text_col):
        words = words_of(texts)
        near = _spread(phrases.places(words), window - size, 1, len(words)) & _window_starts(words, window)
        yield row, texts, words, window_hashes(words.hashes(), window), np.flatnonzero(near)


def remove_repeats(docs: DataFrame, text_col: str = "text", key_cols: tuple[str, ...] = ("doc_id",),
                   window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS,
                   shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with recurring passages cut from ``text_col``, and ``n_words`` and ``n_removed`` (long) added.

    Words are runs without ASCII white space. The white space after a cut word goes with it;
    everything else stays as it was. Every row stays, repeated rows included (they repeat each other's
    passages); a null text stays null with zero words. Existing columns named ``n_words`` or
    ``n_removed`` are replaced. ``key_cols`` only spread the rows over shards.
    """
    if not 1 <= phrase <= window:
        raise ValueError("a phrase must fit into the window")
    docs = docs.drop("n_words", "n_removed")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = max(1, -(-total // shard_bytes))
    own = unused(docs, "shard")
    dealt = docs.withColumn(own, F.pmod(F.xxhash64(*key_cols), F.lit(shards)).cast("int"))

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch, text_col):
                words = words_of(texts)
                hashes = window_hashes(words.hashes(), phrase)
                at = _least_phrases(words, hashes, window, phrase)
                shard = batch.column(own).to_numpy()[row + words.text_of_word()[at]]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array(shard)], ["phrase", "shard"])

    # A phrase has one row for each shard that holds it, however often it stands there.
    seen = dealt.select(text_col, own).mapInArrow(represent, "phrase long, shard int")
    seen = staged(seen.groupBy("phrase", "shard").agg(F.count("*").alias("n")))
    recurring = seen.groupBy("phrase").agg(F.sum("n").alias("n")).where("n > 1").select("phrase")
    known = staged(seen.join(recurring, "phrase").select("shard", F.col("phrase").alias("hash")))

    def find(key: tuple, docs: pa.Table, known: pa.Table) -> pa.Table:
        found = [h[at] for *_, h, at in _candidates(docs, text_col, _unsigned(known.column("hash")), window, phrase)]
        hashes, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
        return pa.table({"hash": hashes.view(np.int64), "n": n.astype(np.int64),
                         "shard": np.full(len(n), key[0].as_py(), np.int32)})

    slim = dealt.groupBy(own)
    windows = slim.cogroup(known.groupBy("shard")).applyInArrow(find, "hash long, n long, shard int")
    single = windows.groupBy("hash").agg(F.sum("n").alias("n"), F.min("shard").alias("shard")).where("n = 1")
    notes = known.select("shard", "hash", F.lit(False).alias("single")).union(
        single.select("shard", "hash", F.lit(True)))

    names = docs.columns

    def cut(key: tuple, docs: pa.Table, notes: pa.Table) -> pa.Table:
        single = notes.column("single").to_numpy()
        hashes = _unsigned(notes.column("hash"))
        kept, n_words, n_removed = [], [], []
        for _, texts, words, h, at in _candidates(docs, text_col, hashes[~single], window, phrase):
            at = at[~np.isin(h[at], hashes[single])]
            gone = _spread(at, 0, window, len(words))
            kept += _without(texts, words, gone)
            n_words.append(np.diff(words.first))
            n_removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first]))
        column = docs.column(text_col)
        texts = pa.array(kept, column.type, mask=column.is_null().to_numpy())
        out = [texts if name == text_col else docs.column(name) for name in names]
        whole = lambda parts: pa.array(np.concatenate(parts or [np.zeros(0, np.int64)]).astype(np.int64))
        return pa.table([*out, whole(n_words), whole(n_removed)], names=[*names, "n_words", "n_removed"])

    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return dealt.groupBy(own).cogroup(notes.groupBy("shard")).applyInArrow(cut, schema)


def _unsigned(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().astype(np.int64, copy=False).view(np.uint64)


def _without(texts: pa.Array, words: Words, gone: np.ndarray) -> list[str]:
    """The texts without the marked words and the white space after each."""
    out = texts.to_pylist()
    touched = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first]))
    for t in touched:
        raw, i, j = out[t].encode(), words.first[t], words.first[t + 1]
        start = words.begin[i:j] - words.begin[i] + len(raw) - len(raw.lstrip(b" \t\n\v\f\r"))
        stop = np.append(start[1:], len(raw))
        keep = np.ones(len(raw) + 1, np.int64)
        steps = np.zeros(len(raw) + 1, np.int64)
        steps[start[gone[i:j]]] += 1
        np.add.at(steps, stop[gone[i:j]], -1)
        keep = np.cumsum(steps[:-1]) == 0
        out[t] = np.frombuffer(raw, np.uint8)[keep].tobytes().decode()
    return out
