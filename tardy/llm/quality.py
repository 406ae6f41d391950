"""Text quality by compression: which of two dictionaries shortens a text more?

One Zstandard dictionary is built from text labelled good, one from text labelled bad. A text is
compressed piece by piece with each; the difference of the two sizes, divided by the text's size, is
turned into a probability by a logistic curve fitted on other labelled rows. Short texts give little
evidence, so the curve also knows how short a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.llm.staging import staged, unused

PIECE_BYTES = 1024
DICTIONARY_BYTES = 110 << 10
#: Most labelled rows of each class that build a dictionary, and most that fit the curve.
SAMPLE_ROWS = 6000
LEVEL = 3
REJECT_BELOW = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the logistic curve (see :func:`_features`)."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def differences(self, texts: pa.Array) -> np.ndarray:
        """Per text, how many bytes shorter the good dictionary makes each of its bytes (0 if empty)."""
        by_bad, by_good = (_compressor(d) for d in (self.bad, self.good))
        out = np.zeros(len(texts))
        for t, text in enumerate(texts):
            raw = text.as_buffer()
            if raw is not None and raw.size:
                pieces = [raw.slice(i, min(PIECE_BYTES, raw.size - i)) for i in range(0, raw.size, PIECE_BYTES)]
                out[t] = sum(len(by_bad.compress(p)) - len(by_good.compress(p)) for p in pieces) / raw.size
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _curve(_features(self.differences(texts), _shortness(texts)) @ np.array(self.weights))


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _shortness(texts: pa.Array) -> np.ndarray:
    """1 for an empty text, half for 200 bytes, near 0 for long ones; in hundredths."""
    return np.round(100 / (1 + pc.binary_length(texts).to_numpy(zero_copy_only=False) / 200)) / 100


def _features(difference: np.ndarray, shortness: np.ndarray) -> np.ndarray:
    return np.stack([difference * 50, np.ones_like(difference), shortness], 1)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; of too few samples to train on, their own text."""
    samples = [s for s in samples if len(s) > 7]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def _own_lines(pieces: dict[int, list[str]]) -> dict[int, list[bytes]]:
    """The pieces of each class without lines that the other class has too: those tell nothing."""
    lines = {q: {line for p in ps for line in p.split("\n")} for q, ps in pieces.items()}
    shared = lines[0] & lines[1]
    return {q: ["\n".join(x for x in p.split("\n") if x not in shared).encode() for p in ps] for q, ps in pieces.items()}


def _logistic(x: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method on counted rows, with a slight pull towards zero."""
    w, pull = np.zeros(x.shape[1]), 1e-2
    for _ in range(200):
        p = _curve(x @ w)
        slope = (x * (n * p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w))
        step = np.linalg.solve(slope, x.T @ (good - n * p) - pull * w)
        w = w + np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-9:
            break
    return tuple(map(float, w))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learns from ``labels`` (1 good, 0 bad) on a bounded sample: ``sample_rows`` rows of each class
    build the dictionaries, as many others fit the curve, which keeps to the class shares of all labelled rows.

    The sample goes by a hash of the id, so it is the same on every run. Other labels, nulls and
    unlabelled texts are ignored; without any good or bad row every text scores 0.5.
    """
    order = F.xxhash64(id_col, F.lit("sample"))
    chosen = None
    for q in (0, 1):
        of = labels.where(F.col(label_col) == q).select(F.col(id_col).alias("id"), F.lit(q).alias("label"), order.alias("o"))
        of = of.dropDuplicates(["id"]).orderBy("o", "id").limit(2 * sample_rows)
        chosen = of if chosen is None else chosen.union(of)
    known = staged(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
                   .join(F.broadcast(chosen), "id"))
    # Every second row, by another bit of the hash, builds a dictionary; the others stay unseen by it.
    teaches = F.pmod(F.shiftright("o", 8), F.lit(2)) == 0
    last = F.greatest(F.length("text") - PIECE_BYTES, F.lit(0)) + 1
    pieces = known.where(teaches).select("label", F.col("text").substr(
        (F.pmod("o", last) + 1).cast("int"), F.lit(PIECE_BYTES)).alias("piece")).collect()
    by_class = {q: [r.piece for r in pieces if r.label == q] for q in (0, 1)}
    if not by_class[0] or not by_class[1]:
        return QualityModel(b"", b"")
    own = _own_lines(by_class)
    raw = QualityModel(_dictionary(own[1]), _dictionary(own[0]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(np.round(np.clip(raw.differences(texts), -1, 1), 4)), pa.array(_shortness(texts))],
                ["label", "difference", "shortness"])

    # At most 20,000 x 100 counted values, however many rows are sampled.
    counts = (known.where(~teaches).select("label", "text").mapInArrow(measure, "label int, difference double, shortness double")
              .groupBy("difference", "shortness").agg(F.sum("label").alias("good"), F.count("*").alias("n"))
              .orderBy("difference", "shortness").collect())
    if not counts:
        return raw
    d, short, good, n = (np.array([r[c] for r in counts], float) for c in ("difference", "shortness", "good", "n"))
    # The sample's rows weigh as much as makes its class shares those of all labelled rows.
    usable = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good")).distinct()
    rows = {r.good: r["count"] for r in docs.select(F.col(id_col).alias("id")).join(usable, "id").groupBy("good").count().collect()}
    bad, share = n - good, rows[True] / (rows[True] + rows[False])
    if good.any() and bad.any():
        good, bad = good * share * n.sum() / good.sum(), bad * (1 - share) * n.sum() / bad.sum()
    return QualityModel(raw.good, raw.bad, _logistic(_features(d, short), good, good + bad))


def scored(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with a score from 0 to 1, higher for better text; it depends on the text alone.

    Every row stays. Null and empty texts get the curve's value at no difference. An existing column
    named ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(pc.fill_null(batch.column(text_col), "")))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))


def without_bad(docs: DataFrame, model: QualityModel, text_col: str = "text", below: float = REJECT_BELOW) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``below``, columns unchanged."""
    name = unused(docs, "quality_score")
    return scored(docs, model, text_col, name).where(F.col(name) >= below).drop(name)
