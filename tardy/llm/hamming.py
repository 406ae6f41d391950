"""Exact nearest binary codes by multi-index hashing.

A code is cut into segments, each with its own hash table. If two codes differ in at most
``segments * (r + 1) - 1`` bits, some segment differs in at most ``r``. So the tables are searched at radius 0, 1, 2,
...; every code met is verified over all its bits, and a query ends when its k-th best distance is within what the
radii searched so far are bound to have found.

Codes are dealt by hash into index shards, queries into blocks, and each pair of a shard and a block is one task's
work. Copies of a code are indexed once, with the ``k`` smallest ids among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardy.llm.staging import staged

SEGMENTS, SEGMENT_BITS = 4, 16
SHARD_CODES = 1 << 14
BLOCK_QUERIES = 1 << 11
_MASK = np.uint64((1 << SEGMENT_BITS) - 1)


def _flips(radius: int) -> np.ndarray:
    """All segment values with exactly ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)


class SegmentTables:
    """The codes of a shard, found by the value of any segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order, self.start = [], []
        for s in range(SEGMENTS):
            value = self._segment(codes, s)
            self.order.append(np.argsort(value, kind="stable"))
            self.start.append(np.searchsorted(value[self.order[-1]], np.arange((1 << SEGMENT_BITS) + 1)))

    @staticmethod
    def _segment(codes: np.ndarray, s: int) -> np.ndarray:
        return ((codes >> np.uint64(s * SEGMENT_BITS)) & _MASK).astype(np.int64)

    def _met(self, s: int, values: np.ndarray) -> np.ndarray:
        """Positions of the codes whose segment ``s`` has one of ``values``."""
        first, n = self.start[s][values], self.start[s][values + 1] - self.start[s][values]
        first, n = first[n > 0], n[n > 0]
        steps = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return self.order[s][np.repeat(first, n) + steps]

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of every code within the k-th smallest distance (ties included)."""
        met, at = np.zeros(len(self.codes), bool), np.zeros(0, np.int64)
        distance = np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            for s in range(SEGMENTS):
                found = self._met(s, _flips_of[radius] ^ int(self._segment(query, s)))
                found = found[~met[found]]
                met[found] = True
                at = np.append(at, found)
            distance = np.append(distance, np.bitwise_count(self.codes[at[len(distance):]] ^ query).astype(np.int64))
            if len(at) >= k and (kth := np.partition(distance, k - 1)[k - 1]) < SEGMENTS * (radius + 1):
                return at[distance <= kth], distance[distance <= kth]
        return at, distance


_flips_of = [_flips(r) for r in range(SEGMENT_BITS + 1)]


def sign_codes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, code long)``: a bit for each of up to 64 dimensions, set where the value is above 0.

    Null vectors have no code and are left out; missing and null values count as 0.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(vector_col)
            values = column.flatten().to_numpy(zero_copy_only=False) > 0
            sizes = np.array([0 if v.values is None else len(v.values) for v in column])
            row = np.repeat(np.arange(len(sizes)), sizes)
            bit = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            bits = np.zeros((len(sizes), 64), np.uint8)
            bits[row[bit < 64], bit[bit < 64]] = values[bit < 64]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())], ["id", "code"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(id_col, vector_col).where(F.col(vector_col).isNotNull()).mapInArrow(code, f"id {kind}, code long")


def top_k(codes: DataFrame, queries: DataFrame, k: int = 10, shard_codes: int = SHARD_CODES,
          block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``(query_id, rank, id, distance)``: for each query its ``k`` nearest codes other than its own row.

    Both inputs have ``id`` and ``code``. Ties go to the smaller id, so the result is exact and the same on every
    run; fewer than ``k`` other codes are all returned.
    """
    # A query may meet its own row, so one more is looked for.
    want = k + 1
    codes = staged(codes)
    rank = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    distinct = staged(codes.withColumn("rank", rank).where(F.col("rank") <= want).groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = max(1, -(-distinct.count() // shard_codes))
    blocks = max(1, -(-queries.count() // block_queries))
    part = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = distinct.select("code", part("code", shards).alias("shard"), every(blocks).alias("block"))
    asked = queries.select("id", "code", every(shards).alias("shard"), part("id", blocks).alias("block"))
    kind = queries.schema["id"].dataType.simpleString()

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        tables = SegmentTables(index.column("code").to_numpy().view(np.uint64))
        found = [tables.nearest(q, want) for q in asked.column("code").to_numpy().view(np.uint64)] if len(index) else []
        n = [len(at) for at, _ in found] or [0] * len(asked)
        at, distance = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]).astype(np.int64) for i in (0, 1))
        return pa.table({"query_id": asked.column("id").take(pa.array(np.repeat(np.arange(len(asked)), n))),
                         "code": index.column("code").take(pa.array(at)), "distance": distance.astype(np.int32)})

    near = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        search, f"query_id {kind}, code long, distance int")
    # Codes beyond the k-th distance over all shards go before the copies' ids are joined.
    place = F.rank().over(Window.partitionBy("query_id").orderBy("distance"))
    near = near.withColumn("place", place).where(F.col("place") <= want).drop("place")
    rows = near.join(distinct, "code").select("query_id", F.explode("ids").alias("id"), "distance").where("id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
