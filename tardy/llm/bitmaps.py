"""Sets of hashes as bitmaps of a fixed size, for tasks that need to know whether a value may be in a set.

A listed value is always found. Others are found at times, the more often the fuller the bitmap, so a bitmap saves work and
an exact step must follow. Its size does not grow with the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 27


def bitmap_of(fingerprints: DataFrame) -> np.ndarray:
    """The leading bits of the 64-bit hashes in column ``fingerprint``, as ``2 ** BITMAP_BITS`` bits."""
    slot = F.shiftrightunsigned("fingerprint", 64 - BITMAP_BITS) + 1
    parts = fingerprints.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    out = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for row in parts:
        at = (row.part - 1) * len(row.bits)
        out[at:at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return out


def listed(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Which of these unsigned hashes may be in the set."""
    slot = (fingerprints >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
