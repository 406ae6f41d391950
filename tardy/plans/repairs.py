"""Winning back rejected records: repairs, what stays in quarantine, and the shipments with the repaired records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy import schemas
from tardy.operators import bronze as B
from tardy.operators.repairs import repaired_records
from tardy.plans.context import ShipmentData
from tardy.sources.store import LayerStore, lake_root, staged


def repair_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired records. Stores them, the records still in quarantine, and current shipments that include the repaired
    ones, in tables of their own; the bronze table stays as it is."""
    data = ShipmentData(spark, data_dir)
    checked = staged(data.checked)
    store = LayerStore(spark, lake_root(spark, data_dir, "repairs"), register=False)
    store.replace(repaired_records(data.inputs.feed, checked, data.cities), "bronze", "repaired_records")
    repaired = store.read("bronze", "repaired_records")
    store.replace(B.quarantine_from_checked(checked).join(repaired.select("record_id"), "record_id", "left_anti"), "bronze", "quarantine")
    columns = ["record_id", *schemas.BRONZE_COLUMNS]
    valid = checked.where(F.col("reason").isNull()).select(*columns).union(repaired.select(*columns))
    store.replace(B.current_from_checked(valid.withColumn("reason", F.lit(None).cast("string"))), "bronze", "shipments")
    return repaired
