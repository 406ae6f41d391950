"""Global running totals and row positions without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row into one task. Here the rows
are range-partitioned on the ordering, each range computes its local running totals, and the
per-range totals (one row per range) give each range its offset.

Two tables staged in the shared folder keep this exact under retries: the narrow
input is staged first, so the upstream plan runs once for both the range sampling and
the shuffle; the range assignment is staged next, because Spark's range partitioner
seeds its sample with the plan's internal id, and a recomputed branch could otherwise draw
other range bounds than the branch it is combined with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.sources.store import staged


def prefix_sums(
    df: DataFrame,
    order: list[Column],
    values: dict[str, Column],
    partitions: int | None = None,
    with_totals: bool = False,
) -> DataFrame:
    """Adds, for each ``name -> value``, the inclusive running sum of ``value`` in ``order``.

    With ``with_totals`` each row also gets ``<name>_total``, the sum over all rows.
    ``order`` must be a total order (ties would be summed in an arbitrary order).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = staged(df.withColumns({f"_v_{k}": v for k, v in values.items()}))
    ranged = staged(rows.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    local_w = Window.partitionBy("_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumns({f"_l_{k}": F.sum(f"_v_{k}").over(local_w) for k in values})
    totals = ranged.groupBy("_range").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    # One row per range: a tiny window, then broadcast back to the rows.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "_range",
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in values],
        *([F.sum(f"_t_{k}").over(everything).alias(f"{k}_total") for k in values] if with_totals else []),
    )
    joined = local.join(F.broadcast(offsets), "_range")
    out = joined.withColumns({k: F.col(f"_o_{k}") + F.col(f"_l_{k}") for k in values})
    drop = ["_range", *[f"_{p}_{k}" for p in "vlo" for k in values]]
    return out.drop(*drop)


def with_positions(df: DataFrame, order: list[Column], partitions: int | None = None,
                   with_total: bool = False) -> DataFrame:
    """Adds ``position``: the 1-based place of each row in a total ``order``.

    With ``with_total`` each row also carries ``position_total``, the number of rows.
    """
    return prefix_sums(df, order, {"position": F.lit(1).cast("long")}, partitions, with_total)
