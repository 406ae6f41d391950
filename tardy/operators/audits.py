"""Audits of the landed feed and the lookups: quality, repeats, arrival lag, key health."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardy import schemas
from tardy.functions import is_untidy
from tardy.operators.lookups import key_profile
from tardy.sources.inputs import Inputs

# Text columns of the feed that the bronze job tidies (ids and landing paths are kept as landed).
FEED_TIDY_COLUMNS = [
    "origin_city",
    "destination_city",
    "origin_state",
    "destination_state",
    "carrier",
    "shipping_mode",
    "delivery_status",
]


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per landed record: rows with equal ``record_id`` are copies of one record."""
    return feed.dropDuplicates(["record_id"])


def approx_distinct_shipments_by_day(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per landing day: exact row count and a HyperLogLog++ estimate of distinct shipments."""
    return feed.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("shipment_id", rsd).alias("approx_shipments"),
    )


def late_arrival_audit(feed: DataFrame) -> DataFrame:
    """Days from the event (delivery, else order) to landing, with the cumulative share."""
    event_day = F.coalesce("actual_delivery_date", "order_date")
    lag = F.datediff(F.to_date("ingested_at"), event_day).alias("lag_days")
    per = (
        distinct_records(feed)
        .where(event_day.isNotNull())
        .groupBy(lag)
        .agg(F.count(F.lit(1)).alias("records"))
    )
    # One row per lag value: the running share is a small global window.
    w = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.sum("records").over(w) / F.sum("records").over(Window.partitionBy())
    return per.withColumn("cumulative_share", share.cast("double"))


def feed_quality_profile(feed: DataFrame) -> DataFrame:
    """Per feed column: distinct records, missing values, untidy text and distinct values.

    Counts are over distinct records (copies share a ``record_id``): each record's missing and
    untidy flags are reduced to one row per id, so only the id and narrow flags are shuffled.
    Distinct values need no de-duplication (copies hold the same values); each column's values
    are unpivoted and de-duplicated with a partial aggregate, so frequent values collapse
    before they are shuffled. All counts are exact.
    """

    def missing(c: str):
        col = F.col(c)
        return (col.isNull() | F.isnan(col)) if c == "shipment_weight_kg" else col.isNull()

    # Flags are projected first: tidying calls a JVM method that Spark treats as
    # non-deterministic, which an aggregate may not evaluate itself.
    flags = feed.select(
        "record_id",
        *[missing(c).alias(f"n_{c}") for c in schemas.FEED_SCHEMA.names],
        *[is_untidy(c).alias(f"u_{c}") for c in FEED_TIDY_COLUMNS],
    )
    flag_cols = [c for c in flags.columns if c != "record_id"]
    per_record = flags.groupBy("record_id").agg(*[F.max(c).alias(c) for c in flag_cols])
    counts = per_record.agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(F.when(F.col(c), 1)).alias(c) for c in flag_cols],
    )
    long = counts.select(
        "records",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n_{c}").alias("nulls"),
                        (F.col(f"u_{c}") if c in FEED_TIDY_COLUMNS else F.lit(0).cast("long")).alias("untidy"),
                    )
                    for c in schemas.FEED_SCHEMA.names
                ]
            )
        ),
    )
    values = feed.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.when(~missing(c), F.col(c).cast("string")).alias("value"),
                    )
                    for c in schemas.FEED_SCHEMA.names
                ]
            )
        )
    ).where(F.col("value").isNotNull())
    distinct_values = values.distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values")
    )
    out = long.join(distinct_values, "column_name", "left")
    return out.select(
        "column_name",
        "records",
        "nulls",
        "untidy",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
    )


def duplicate_record_report(feed: DataFrame) -> DataFrame:
    """Repeated landed rows, and shipments that have several distinct records."""
    per_record = feed.groupBy("record_id", "shipment_id").agg(F.count(F.lit(1)).alias("copies"))
    per_shipment = per_record.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("copies").alias("rows")
    )
    return per_shipment.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("distinct_records"),
        (F.coalesce(F.sum("rows"), F.lit(0)) - F.coalesce(F.sum("records"), F.lit(0))).cast("long").alias("repeated_rows"),
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(F.col("records") >= 2, 1)).alias("multi_record_shipments"),
        F.max("records").cast("long").alias("max_records_per_shipment"),
    )


def status_update_lag(checked: DataFrame) -> DataFrame:
    """Hours from a shipment's first valid In Transit record to its current Delivered record.

    One aggregate per shipment yields both its current record and its earliest In Transit
    landing time, so valid records are shuffled once.
    """
    valid = checked.where(F.col("reason").isNull())
    per = valid.groupBy("shipment_id").agg(
        F.max(F.struct("ingested_at", "record_id", "delivery_status", "carrier")).alias("_cur"),
        F.min(F.when(F.col("delivery_status") == "In Transit", F.col("ingested_at"))).alias("_first_transit"),
    )
    lag_hours = F.timestamp_diff("MICROSECOND", F.col("_first_transit"), F.col("_cur.ingested_at")) / 3.6e9
    done = per.where(
        (F.col("_cur.delivery_status") == "Delivered") & F.col("_first_transit").isNotNull()
    ).select(F.col("_cur.carrier").alias("carrier"), lag_hours.alias("lag_hours"))
    return done.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("lag_hours").alias("avg_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
    )


def lookup_key_check(inputs: Inputs) -> DataFrame:
    """Key health of the city master and the three lookups, one row each."""
    frames = [key_profile(inputs.lookup(name), name) for name in schemas.LOOKUP_KEYS]
    return reduce(DataFrame.unionByName, frames)
