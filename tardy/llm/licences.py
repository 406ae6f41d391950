"""Licence notices in texts, by a positional index of rare words.

Every licence has a template notice. Its words are weighted by how rare they are among all texts (IDF), and
the rarest ones are indexed with their positions in the template. Where a text has such words, each proposes
where the notice would start; places that enough of them agree on are checked for the licence's mandatory key
phrases and scored by the weight of the template's words found there. Plainly stated licences (a known phrase,
word by word) are labelled as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.llm.words import Words, slices, words_of

#: Phrases that state a licence by themselves.
STATED = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, usual notice, and the phrases that it must contain.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction",
     ("permission is hereby granted free of charge", "without restriction")),
    ("mit", "Released under the MIT License", ("mit license",)),
    ("apache-2", "Licensed under the Apache License, Version 2.0", ("apache license", "version 2")),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3", ("gnu general public license", "version 3")),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2", ("gnu general public license", "version 2")),
    ("lgpl", "licensed under the terms of the GNU Lesser General Public License", ("gnu lesser general public license",)),
    ("agpl-3", "licensed under the GNU Affero General Public License, version 3", ("gnu affero general public license", "version 3")),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license", "2 0")),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met", ("redistribution and use in source and binary forms", "are permitted provided that")),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
     ("for any purpose with or without fee",)),
    ("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    ("cc-by", "Licensed under CC BY 4.0", ("cc by 4",)),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution 4",)),
    ("cc0", "dedicated to the public domain under CC0 1.0 Universal", ("cc0 1",)),
    ("all-rights-reserved", "All rights reserved", ("all rights reserved",)),
]
#: Rarest words indexed for each template, and how many of them must agree on a place.
RARE_WORDS = 6
AGREEING = 2
LEAST_SCORE = 0.5
#: Words that a notice may be longer than its template.
SLACK = 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEPARATORS = np.array([not (chr(b).isalnum() or b >= 0x80) for b in range(256)])


def licence_words(texts: pa.Array) -> Words:
    """Words of lower-cased (A-Z) texts: runs of a-z, 0-9 and anything beyond ASCII."""
    words = words_of(texts, _SEPARATORS)
    words.data = _LOWER[words.data]
    return words


def _hashes(text: str) -> np.ndarray:
    return licence_words(pa.array([text])).hashes()


def _places(h: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand one after another."""
    at = np.flatnonzero(h[:len(h) - len(phrase) + 1] == phrase[0]) if len(h) >= len(phrase) else np.zeros(0, np.int64)
    for n, word in enumerate(phrase[1:], 1):
        at = at[h[at + n] == word]
    return at


@dataclass
class Notice:
    label: str
    words: np.ndarray
    weights: np.ndarray
    keys: list[np.ndarray]
    rare: np.ndarray

    def score(self, near: np.ndarray) -> float:
        """Share of the template's weight among the words of a place; 0 without all key phrases."""
        if any(not len(_places(near, key)) for key in self.keys):
            return 0.0
        return float(self.weights[np.isin(self.words, near)].sum() / self.weights.sum())


def notices(frequency: dict[int, int], texts: int) -> list[Notice]:
    """The templates, weighted by in how many of ``texts`` each word (by hash) stands."""
    found = []
    for label, text, keys in TEMPLATES:
        words = _hashes(text)
        n = np.array([frequency.get(int(w), 0) for w in words])
        # Words that no text has tell no texts apart.
        weights = np.where(n > 0, np.maximum(np.log((texts + 1) / (n + 0.5)), 1e-3), 0.0)
        rare = np.argsort(-weights, kind="stable")[:min(RARE_WORDS, (n > 0).sum())]
        if len(rare) < min(AGREEING, len(words)):
            continue
        found.append(Notice(label, words, weights, [_hashes(k) for k in keys], rare))
    return found


def _proposed(words: Words, h: np.ndarray, notice: Notice) -> Iterator[tuple[int, int]]:
    """Texts and places where enough rare words agree that the notice starts."""
    owner, starts = [], []
    for position in notice.rare:
        at = np.flatnonzero(h == notice.words[position])
        owner.append(np.searchsorted(words.first, at, side="right") - 1)
        starts.append(at - position)
    pairs, votes = np.unique(np.stack([np.concatenate(owner), np.concatenate(starts)]), axis=1, return_counts=True)
    for text, start in pairs.T[votes >= min(AGREEING, len(notice.rare))]:
        yield int(text), int(start)


def _scan(words: Words, known: list[Notice]) -> Iterator[tuple]:
    """Per text: words, stated places, first, last, stated labels, all labels, score."""
    h, n = words.hashes(), len(words.first) - 1
    places: list[list[int]] = [[] for _ in range(n)]
    stated: list[set[str]] = [set() for _ in range(n)]
    scores: list[dict[str, float]] = [{} for _ in range(n)]
    for phrase, label in STATED.items():
        phrase = _hashes(phrase)
        at = _places(h, phrase)
        owner = np.searchsorted(words.first, at, side="right") - 1
        inside = at + len(phrase) <= words.first[owner + 1]
        for t, i in zip(owner[inside], at[inside]):
            places[t].append(int(i - words.first[t]))
            stated[t].add(label)
            scores[t][label] = 1.0
    present = np.unique(h)
    for notice in known:
        if np.isin(notice.words[notice.rare], present).sum() >= min(AGREEING, len(notice.rare)):
            for t, start in _proposed(words, h, notice):
                low, high = max(start - SLACK, words.first[t]), min(start + len(notice.words) + SLACK, words.first[t + 1])
                if (score := notice.score(h[low:high])) >= LEAST_SCORE:
                    scores[t][notice.label] = max(score, scores[t].get(notice.label, 0.0))
    for t in range(n):
        yield (int(words.first[t + 1] - words.first[t]), len(places[t]), min(places[t], default=None), max(places[t], default=None),
               ",".join(sorted(stated[t])), ",".join(sorted(scores[t])), max(scores[t].values(), default=0.0))


def word_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[dict[int, int], int]:
    """In how many texts each word of the templates stands, and the number of texts."""
    vocabulary = np.unique(np.concatenate([_hashes(text) for _, text, _ in TEMPLATES]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            for _, part in slices(batch, text_col):
                words = licence_words(part)
                h = words.hashes()
                at = np.minimum(np.searchsorted(vocabulary, h), len(vocabulary) - 1)
                hit = vocabulary[at] == h
                pairs = np.unique(words.text_of_word()[hit] * len(vocabulary) + at[hit])
                total += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
                texts += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(len(vocabulary)), -1)), pa.array(np.append(total, texts))], ["word", "n"])

    rows = docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r.word: r.n for r in rows}
    return {int(w): counts.get(i, 0) for i, w in enumerate(vocabulary)}, counts.get(-1, 0)


_FOUND = [("n_words", T.LongType()), ("n_stated", T.LongType()), ("first_word", T.LongType()), ("last_word", T.LongType()),
          ("stated_labels", T.StringType()), ("labels", T.StringType()), ("licence_score", T.DoubleType())]


def with_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the licences each whole text names.

    Adds ``n_words``; ``n_stated``, ``first_word`` and ``last_word`` for plainly stated licences (places, smallest and
    largest start, null without any); ``stated_labels`` and all ``labels`` (sorted, joined by commas); and
    ``licence_score`` from 0 (none found) to 1. Every row stays; a null text counts as empty. Existing columns
    of these names are replaced.
    """
    docs = docs.drop(*[name for name, _ in _FOUND])
    known = notices(*word_frequencies(docs, text_col))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            rows = [row for _, texts in slices(batch, text_col) for row in _scan(licence_words(texts), known)]
            found = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *(n for n, _ in _FOUND)])

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, *(T.StructField(n, t) for n, t in _FOUND)]))
