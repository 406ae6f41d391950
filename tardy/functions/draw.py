"""Seeded, partition-independent pseudo-random draws.

A draw is a pure function of a row key and a salt, so a generated or split table is the same
whatever the partitioning, the row order or the number of executors. ``rand(seed)`` does not
have that property: its stream depends on the partition a row lands in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tardy.functions.util import as_col


def draw(key: Column | str, salt: str) -> Column:
    """A uniform integer in 0 .. 2**32 - 1: the first 8 hex digits of md5(salt || ':' || key)."""
    text = F.concat(F.lit(f"{salt}:"), as_col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def uniform_int(key: Column | str, salt: str, low: int, high: int) -> Column:
    """A uniform integer in ``low .. high`` inclusive."""
    return F.lit(low) + draw(key, salt) % (high - low + 1)


def uniform_hundredths(key: Column | str, salt: str, low: float, high: float) -> Column:
    """A uniform value in ``low .. high`` at 2 decimals, drawn as whole hundredths."""
    lo, hi = round(low * 100), round(high * 100)
    return uniform_int(key, salt, lo, hi).cast("double") / 100.0


def weighted_choice(key: Column | str, salt: str, choices: list, weights: list[int]) -> Column:
    """One of ``choices`` with integer ``weights`` (cumulative thresholds over their total)."""
    total = sum(weights)
    z = draw(key, salt) % total
    out = None
    upper = 0
    for choice, weight in zip(choices[:-1], weights[:-1]):
        upper += weight
        out = F.when(z < upper, F.lit(choice)) if out is None else out.when(z < upper, F.lit(choice))
    last = F.lit(choices[-1])
    return out.otherwise(last) if out is not None else last


def bucket(key: Column | str, salt: str, buckets: int = 100) -> Column:
    """A bucket number in 0 .. buckets - 1, for repeatable keyed splits."""
    return draw(key, salt) % buckets
