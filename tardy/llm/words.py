"""Words of whole text columns as flat NumPy arrays.

A word is a longest run of bytes outside a set of separators. Texts are read straight from the
Arrow buffers, in slices of bounded size, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_ODD_1 = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xBF58476D1CE4E5B9)
_ODD_3 = np.uint64(0x94D049BB133111EB)
_LONG_WORD = 256


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * _ODD_2
    h = (h ^ (h >> np.uint64(27))) * _ODD_3
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts: text ``t`` owns words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.begin)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, from its bytes alone."""
        size = self.end - self.begin
        h = mix(size.astype(np.uint64) + _ODD_1)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        some = np.flatnonzero(size <= _LONG_WORD)
        at = 0
        while len(some):
            left = size[some] - at
            part = eights[self.begin[some] + at]
            unused = (np.maximum(8 - left, 0) * 8).astype(np.uint64)
            part = (part << unused) >> unused
            h[some] = mix((h[some] ^ part) * _ODD_1 + _ODD_3)
            some, at = some[left > 8], at + 8
        for i in np.flatnonzero(size > _LONG_WORD):
            h[i] = xxhash.xxh64_intdigest(self.data[self.begin[i]:self.end[i]].tobytes())
        return h


def words_of(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """The words of an Arrow string array without nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    base = bounds[0]
    raw = np.frombuffer(data, np.uint8)[base:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - base
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~separators[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(raw, begin, end, np.searchsorted(begin, bounds))


def slices(table: pa.Table | pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of a text column, nulls as empty texts, of about ``most`` bytes (a longer text stands alone).

    Yields the first row of each run with its texts.
    """
    texts = table.column(column)
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    texts = pc.fill_null(texts, "")
    upto = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = upto[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(upto, before + most, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def window_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, by doubling; entry ``i`` covers ``h[i:i + size]``."""
    if len(h) < size:
        return np.zeros(0, np.uint64)
    total, covered = None, 0
    power, run, odd = h, 1, int(_ODD_1)
    while True:
        factor = np.uint64(odd)
        if size & run:
            if total is None:
                total, covered = power, run
            else:
                n = len(power) - covered
                total, covered = total[:n] * factor + power[covered:], covered + run
        if run * 2 > size:
            break
        power = mix(power[:-run] * factor + power[run:])
        run, odd = run * 2, odd * int(_ODD_3) % (1 << 64)
    return mix(total[:len(h) - size + 1])


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2 to the 64th."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)
