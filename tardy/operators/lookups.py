"""Lookup preparation: tidy keys, drop exact repeats, check keys, and join safely.

Lookups are small dimension tables joined to the shipment fact. Each is tidied with the same
text rule as the feed, reduced to distinct rows, and checked so that a key never maps to two
different rows (which would silently multiply shipments in a join). Joins broadcast a lookup
only after its row count has been measured against a limit; above it Spark's shuffle join and
adaptive execution decide.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy import schemas
from tardy.functions import tidy


class LookupKeyError(ValueError):
    """A lookup key maps to two different rows, or is missing."""


def tidy_lookup(df: DataFrame, name: str) -> DataFrame:
    """Tidy the text columns of a lookup and keep one copy of exactly repeated rows."""
    text = set(schemas.LOOKUP_TEXT_COLUMNS[name])
    cols = [tidy(c).alias(c) if c in text else F.col(c) for c in df.columns]
    return df.select(*cols).distinct()


def key_profile(df: DataFrame, name: str) -> DataFrame:
    """One row describing a lookup's keys after tidying (see ``lookup_key_check``).

    rows counts every landed row; distinct_rows drops exact repeats; distinct_keys and
    conflicting_keys count non-NULL keys (a key is conflicting when it has two or more
    different rows); null_keys counts landed rows with a NULL key part.
    """
    keys = schemas.LOOKUP_KEYS[name]
    text = set(schemas.LOOKUP_TEXT_COLUMNS[name])
    tidied = df.select(*[tidy(c).alias(c) if c in text else F.col(c) for c in df.columns])
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    per_row = tidied.groupBy(*tidied.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("key_rows")
    )
    total = per_key.agg(
        F.coalesce(F.sum("key_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.when(~null_key, 1)).alias("distinct_keys"),
        F.count(F.when(~null_key & (F.col("versions") > 1), 1)).alias("conflicting_keys"),
        F.coalesce(F.sum(F.when(null_key, F.col("key_rows"))), F.lit(0)).cast("long").alias("null_keys"),
    )
    return total.select(
        F.lit(name).alias("lookup"),
        "rows",
        "distinct_rows",
        "distinct_keys",
        "conflicting_keys",
        "null_keys",
        ((F.col("conflicting_keys") == 0) & (F.col("null_keys") == 0)).alias("ok"),
    )


@dataclass(frozen=True)
class PreparedLookup:
    """A tidied, de-duplicated lookup, with its row count when it has been measured."""

    name: str
    frame: DataFrame
    rows: int | None = None

    def for_join(self) -> DataFrame:
        """The frame for a join against the shipment fact.

        Spark broadcasts it while its size (from file statistics, and at run time from the shuffle
        that de-duplicates it) stays under ``autoBroadcastJoinThreshold``, and shuffles it beyond.
        """
        return self.frame


def guarded_lookup(df: DataFrame, name: str) -> PreparedLookup:
    """A tidied, de-duplicated lookup whose key check runs inside the job that joins it.

    One aggregate per tidy key keeps the smallest and the largest of its value rows: they are
    equal exactly when every row of the key is a copy, and the key column raises an error
    otherwise. The check costs no separate job and cannot be pruned away, because every join
    reads the key.
    """
    if name == "city_master":
        keys, tidied = ["city_key"], df.select(
            tidy("city").alias("city_key"), F.col("city").alias("city_name"), F.col("state")
        )
    else:
        keys = schemas.LOOKUP_KEYS[name]
        text = set(schemas.LOOKUP_TEXT_COLUMNS[name])
        tidied = df.select(*[tidy(c).alias(c) if c in text else F.col(c) for c in df.columns])
    values = [c for c in tidied.columns if c not in keys]
    grouped = tidied.groupBy(*keys).agg(
        F.min(F.struct(*values)).alias("_lo"), F.max(F.struct(*values)).alias("_hi")
    )
    guard = keys[0]
    failed = F.raise_error(
        F.concat(F.lit(f"{name}: key has two or more different rows: "), F.col(guard).cast("string"))
    )
    checked = grouped.select(
        *[
            F.when(~F.col("_lo").eqNullSafe(F.col("_hi")), failed.cast("string")).otherwise(F.col(k)).alias(k)
            if k == guard
            else F.col(k)
            for k in keys
        ],
        *[F.col(f"_lo.{v}").alias(v) for v in values],
    )
    return PreparedLookup(name, checked.select(*tidied.columns), None)


def _stats(tidied: DataFrame, name: str, keys: list[str]) -> DataFrame:
    return tidied.agg(
        F.lit(name).alias("name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*[F.coalesce(F.col(k), F.lit("\u0000")) for k in keys]).alias("keys"),
    )


def prepare_lookups(frames: dict[str, DataFrame], check_keys: bool = True) -> dict[str, PreparedLookup]:
    """Tidy, de-duplicate and measure several lookups in one job; reject conflicting keys.

    The row count of each tidied lookup is compared with its number of distinct keys: they
    differ exactly when a key has two different rows, and the job stops before any join.
    ``city_master`` is keyed by its tidy city name and keeps the stored spelling and state.
    """
    prepared: dict[str, DataFrame] = {}
    keys: dict[str, list[str]] = {}
    for name, df in frames.items():
        if name == "city_master":
            prepared[name] = df.select(
                tidy("city").alias("city_key"), F.col("city").alias("city_name"), F.col("state")
            ).distinct()
            keys[name] = ["city_key"]
        else:
            prepared[name] = tidy_lookup(df, name)
            keys[name] = schemas.LOOKUP_KEYS[name]
    stats = None
    for name, frame in prepared.items():
        one = _stats(frame, name, keys[name])
        stats = one if stats is None else stats.unionByName(one)
    measured = {r["name"]: (r["rows"], r["keys"]) for r in stats.collect()}
    out = {}
    for name, frame in prepared.items():
        rows, distinct_keys = measured[name]
        if check_keys and rows != distinct_keys:
            raise LookupKeyError(f"{name}: {rows - distinct_keys} key(s) have two or more different rows")
        out[name] = PreparedLookup(name, frame, int(rows))
    return out


def prepare_lookup(df: DataFrame, name: str, check_keys: bool = True) -> PreparedLookup:
    """Tidy, de-duplicate, measure and (by default) key-check one lookup."""
    return prepare_lookups({name: df}, check_keys)[name]


def city_index(city_master: DataFrame) -> PreparedLookup:
    """City master keyed by the tidy city name, keeping the stored spelling and state.

    Two stored cities that tidy to the same key would make every match ambiguous, so that
    stops the job like any other conflicting lookup key.
    """
    return prepare_lookups({"city_master": city_master})["city_master"]
