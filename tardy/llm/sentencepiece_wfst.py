"""SentencePiece models as weighted finite-state transducers.

A model becomes one transducer: an arc for each piece, and arcs from any character without a piece to
its bytes. Texts are normalised beforehand, by the SentencePiece library. The transducer is composed with an input by following the pieces from every
position, and the encoding is the shortest path in the tropical semiring (least sum of weights).

* Unigram models weigh an arc by its negative log-probability.
* BPE models weigh all pieces alike, but a state also remembers the piece that led to it: two pieces
  may follow each other only if merging their joined characters gives these two again. That leaves
  the one path that merging the whole input would give.

Spaces only ever start a piece, so an input falls apart at them; each different part is composed
once per worker process and remembered.
"""

from __future__ import annotations

import hashlib
import re
import sys
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from tardy.llm.words import slices

MARK = "▁"
#: Parts that a process remembers (about 200 bytes each); beyond them its memory starts afresh.
REMEMBERED = 1 << 18
_BPE, _NORMAL, _USER, _BYTE = 2, 1, 4, 6


class Transducer(dict):
    """Maps each part of a normalised text to its piece ids (as ``int32`` bytes)."""

    def __init__(self, model: bytes):
        super().__init__()
        spec = model_format.ModelProto.FromString(model)
        self.normalise = SentencePieceProcessor(model_proto=model).normalize
        self.bpe = spec.trainer_spec.model_type == _BPE
        if spec.trainer_spec.treat_whitespace_as_suffix or spec.trainer_spec.model_type > _BPE:
            raise ValueError("only unigram and BPE models with leading spaces are supported")
        self.prefix = spec.normalizer_spec.add_dummy_prefix
        self.unknown = next((i for i, p in enumerate(spec.pieces) if p.type == 2), 0)
        self.byte = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == _BYTE}
        self.arcs = {p.piece: (i, p.score) for i, p in enumerate(spec.pieces) if p.type in (_NORMAL, _USER)}
        self.worst = min((s for _, s in self.arcs.values()), default=0.0) - 10
        self.surface = [
            bytes([int(p.piece[1:-1], 16)]) if p.type == _BYTE
            else p.piece.replace(MARK, " ").encode() if p.type in (_NORMAL, _USER)
            else " ⁇ ".encode() if p.type == 2 else b""
            for p in spec.pieces]
        inner = any(MARK in p.lstrip(MARK) for p in self.arcs)
        joined = {c for p in self.arcs if len(p) > 1 for c in p}
        alone = "".join(c for c in map(chr, range(32)) if c not in joined)
        self.part = re.compile("(?s).+" if inner else f"[{re.escape(alone)}]|{MARK}*[^{MARK}{re.escape(alone)}]+|{MARK}+")
        self.score = {p: s for p, (_, s) in self.arcs.items()}
        self.pieces = ahocorasick.Automaton()
        for piece in self.arcs:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.follows: dict[tuple[str, str], bool] = {}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
            self.follows.clear()
        path = self._least_pieces(part) if self.bpe else self._least_weight(part)
        found = array("i", [i for p in path for i in self._ids(p)]).tobytes()
        if len(part) <= 64:
            self[part] = found
        return found

    def _ids(self, piece: str) -> list[int]:
        if piece in self.arcs:
            return [self.arcs[piece][0]]
        return [self.byte[b] for b in piece.encode()] if self.byte else [self.unknown]

    def _ending(self, part: str) -> Iterator[tuple[int, list[str]]]:
        """For each position, the pieces of the composed transducer that end there."""
        found: list[list[str]] = [[] for _ in part]
        for end, piece in self.pieces.iter(part):
            found[end].append(piece)
        return enumerate(found, 1)

    def _least_weight(self, part: str) -> list[str]:
        """Shortest path where a piece weighs its negative score, and a character without a piece most."""
        best, last = [0.0], [""]
        for j, pieces in self._ending(part):
            arcs = [(best[j - len(p)] - self.score[p], -len(p), p) for p in pieces]
            if not any(length == -1 for _, length, _ in arcs):
                arcs.append((best[j - 1] - self.worst, -1, part[j - 1]))
            weight, _, piece = min(arcs)
            best.append(weight)
            last.append(piece)
        return self._walk(last)

    def _least_pieces(self, part: str) -> list[str]:
        """The path on which every piece may follow the one before."""
        follows, last = self.follows, [""]
        for j, pieces in self._ending(part):
            for piece in pieces:
                pair = last[j - len(piece)], piece
                allowed = follows.get(pair)
                if allowed is None:
                    allowed = follows[pair] = self._stay_apart(*pair)
                if allowed:
                    last.append(piece)
                    break
            else:
                last.append(part[j - 1])
        return self._walk(last)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging all characters ends with exactly these two pieces.

        Each step merges the neighbours with the best-scoring joint piece, leftmost first.
        """
        parts, border, score = [*left, *right], len(left), self.score
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = score.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if best is None:
                return len(parts) == bool(left) + bool(right)
            if at == border - 1:
                return False
            border -= at < border
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    @staticmethod
    def _walk(last: list[str]) -> list[str]:
        path, j = [], len(last) - 1
        while j:
            path.append(last[j])
            j -= len(last[j])
        return path[::-1]

    def encode(self, text: str) -> bytes:
        """Piece ids of a whole text, four bytes each."""
        return b"".join(map(self.__getitem__, self.part.findall(self.normalise(text))))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids; bytes that are not UTF-8 become U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def transducer(model: bytes) -> Transducer:
    """The process's transducer of a model: worker processes outlive tasks, and so does their memory."""
    kept = sys.__dict__.setdefault("_tardy_transducers", {})
    key = hashlib.sha1(model).digest()
    if key not in kept:
        kept[key] = Transducer(model)
    return kept[key]


def read_model(path: str) -> bytes:
    """A model file, read where the job starts; tasks get its content."""
    with open(path, "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids",
            restored_col: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of each whole text (``array<int>``) in place of the text.

    With ``restored_col``, each text's ids are decoded again, and that column says whether this gives
    the text back. Every row stays. A null text gets null, an empty one no ids. Existing columns of these
    names are replaced.
    """
    names = [c for c in docs.columns if c not in (text_col, ids_col, restored_col)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = transducer(model)
        for batch in batches:
            for row, texts in slices(batch, text_col):
                rows = batch.slice(row, len(texts))
                missing = rows.column(text_col).is_null().to_numpy(False)
                texts = texts.to_pylist()
                found = [known.encode(t) for t in texts]
                ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
                out = [rows.column(c) for c in names]
                out.append(pa.ListArray.from_arrays(pa.array(ends, mask=np.append(missing, False)), pa.array(np.frombuffer(b"".join(found), "<i4"))))
                if restored_col:
                    out.append(pa.array([known.decode(array("i", f)) == t for f, t in zip(found, texts)], mask=missing))
                yield pa.RecordBatch.from_arrays(out, [*names, ids_col, *filter(None, [restored_col])])

    fields = [docs.schema[c] for c in names] + [T.StructField(ids_col, T.ArrayType(T.IntegerType()))]
    fields += [T.StructField(restored_col, T.BooleanType())] if restored_col else []
    return docs.mapInArrow(encode, T.StructType(fields))


def decoded(tokens: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``tokens`` with the text of each row's piece ids; null ids give null, no ids an empty text.

    With a model that has byte pieces and no rewriting of characters this is the encoded text itself.
    """
    tokens = tokens.drop(text_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = transducer(model)
        for batch in batches:
            texts = [None if ids.values is None else known.decode(ids.values.to_pylist()) for ids in batch.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_col])

    return tokens.mapInArrow(decode, T.StructType([*tokens.schema.fields, T.StructField(text_col, T.StringType())]))
