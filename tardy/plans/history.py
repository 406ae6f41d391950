"""Jobs about past states: the history of every shipment, and tables that outlive a failed refresh."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy import schemas
from tardy.operators.features import ml_dataset
from tardy.plans.context import ShipmentData
from tardy.plans.layers import TABLES
from tardy.sources.store import LayerStore, lake_root, staged

CUTOFF = "2023-10-01 00:00:00"
HISTORY = ("bronze", "shipment_history")


def shipment_versions(checked: DataFrame) -> DataFrame:
    """One row per state of each shipment, with the time from and to which it held.

    Of records that landed at the same moment the highest ``record_id`` counts; a record that changes nothing
    adds no version. One shuffle brings a shipment's records together. They are only ever compared with their
    neighbours, so a long history streams through.
    """
    state = [c for c in schemas.BRONZE_COLUMNS if c not in ("shipment_id", "ingested_at")]
    moments = (
        checked.where(F.col("reason").isNull())
        .repartition("shipment_id")
        .groupBy("shipment_id", "ingested_at")
        .agg(F.max(F.struct("record_id", F.struct(*state).alias("state"))).alias("last"))
        .select("shipment_id", F.col("ingested_at").alias("valid_from"), "last.state")
    )
    w = Window.partitionBy("shipment_id").orderBy("valid_from")
    changed = moments.withColumn("before", F.lag("state").over(w)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(
        "shipment_id",
        *[f"state.{c}" for c in state],
        F.row_number().over(w).alias("version"),
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def build_shipment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table."""
    store = LayerStore(spark, lake_root(spark, data_dir))
    store.create_layers()
    store.replace(shipment_versions(ShipmentData(spark, data_dir).checked), *HISTORY)
    return store.read(*HISTORY)


def failing_late(df: DataFrame, key: str = "shipment_id") -> DataFrame:
    """The same rows, but the write stops at the last key, when its task has written all others it holds."""
    last = df.agg(F.max(key)).first()[0]
    stop = F.raise_error(F.lit("the write was stopped on purpose")).cast("string")
    return df.sortWithinPartitions(key).withColumn(key, F.when(F.col(key) == last, stop).otherwise(F.col(key)))


def fingerprints(df: DataFrame, key: str = "shipment_id") -> DataFrame:
    """Each row's key with a 64-bit hash of the whole row: enough to tell changed rows, and quick to shuffle."""
    # Hashing skips nulls, so which columns are null is hashed as well.
    return df.select(key, F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns]).alias("hash"))


def failed_overwrite_keeps_tables(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Refresh each layer table with a write that fails half-way, then again, and report what readers saw."""
    store = LayerStore(spark, lake_root(spark, data_dir, "failed-overwrite"), register=False)
    old, new = ShipmentData(spark, data_dir, landed_before=cutoff), ShipmentData(spark, data_dir)
    for data in (old, new):
        data.bronze = staged(data.bronze)  # all three layers and every attempt start from it
        data.gold = ml_dataset(data.silver)
    out = []
    for layer in ("bronze", "silver", "gold"):
        table = TABLES[layer]
        store.replace(getattr(old, layer), *table)
        before = store.read(*table)
        rows_before = before.count()
        try:
            store.replace(failing_late(getattr(new, layer)), *table)
        except (PySparkException, Py4JJavaError) as error:
            if "stopped on purpose" not in str(error):
                raise
        after = store.read(*table)
        seen = (layer, rows_before, after.count(), len(after.columns), fingerprints(before).exceptAll(fingerprints(after)).count())
        store.replace(getattr(new, layer), *table)
        out.append((*seen, store.read(*table).count()))
    return spark.createDataFrame(
        out, "layer string, rows_before long, rows_after_failure long, columns_after_failure int, "
        "rows_lost long, rows_after_retry long"
    )
