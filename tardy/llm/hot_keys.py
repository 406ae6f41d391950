"""Joins on keys of which a few may own a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than one in so many rows count as hot, so there are fewer hot keys than this.
SHARE = 1000


def join_counted(rows: DataFrame, facts: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Inner join of ``rows`` to ``facts``, which has one small row per key and the key's number of rows in ``count_col``.

    Hot keys are joined where their rows are, by a broadcast of fewer than ``SHARE`` facts. Only the others
    are shuffled. ``count_col`` stays in the result.
    """
    total = facts.agg(F.sum(count_col)).first()[0] or 0
    hot = F.col(count_col) > total / SHARE
    few = facts.where(hot)
    there = rows.join(F.broadcast(few), keys)
    others = rows.join(F.broadcast(few.select(*keys)), keys, "left_anti").join(facts.where(~hot), keys)
    return there.unionByName(others)
