"""The frames every job derives from one data folder, built one way and shared.

``ShipmentData`` reads the feed and the lookups of a folder and exposes bronze, quarantine,
silver, gold and the stand-in decisions as lazy DataFrames. Nothing is computed until a job
acts on a frame; lookups are measured (and key-checked) once, when first needed.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy import schemas
from tardy.operators import bronze as B
from tardy.operators import features as FT
from tardy.operators.decisions import fixed_score_decisions
from tardy.operators.lookups import guarded_lookup
from tardy.sources.inputs import Inputs, load_inputs


class ShipmentData:
    """Lazy layer frames of one data folder, or of the records that landed there before a time."""

    def __init__(self, spark: SparkSession, data_dir: str, landed_before: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.inputs: Inputs = load_inputs(spark, data_dir)
        if landed_before:
            early = self.inputs.feed.where(F.col("ingested_at") < F.lit(landed_before).cast("timestamp_ntz"))
            self.inputs = replace(self.inputs, feed=early)

    @cached_property
    def _prepared(self):
        """All four lookups tidied and de-duplicated; a conflicting key fails the job using it."""
        return {
            name: guarded_lookup(self.inputs.lookup(name), name)
            for name in ("city_master", "weather_risk", "traffic_risk", "carrier_reliability")
        }

    @cached_property
    def cities(self):
        return self._prepared["city_master"]

    @cached_property
    def checked(self) -> DataFrame:
        """Every landed record, tidied, with its rejection reason (NULL when valid)."""
        return B.tidy_records(self.inputs.feed, self.cities).withColumn("reason", B.reject_reason())

    @cached_property
    def bronze(self) -> DataFrame:
        return B.current_from_checked(self.checked)

    @cached_property
    def quarantine(self) -> DataFrame:
        return B.quarantine_from_checked(self.checked)

    @cached_property
    def lookups(self) -> FT.Lookups:
        return FT.Lookups(None, None, None, prepared=self._prepared)

    @cached_property
    def carriers(self):
        return self._prepared["carrier_reliability"]

    @cached_property
    def silver(self) -> DataFrame:
        return FT.shipment_features(self.bronze, self.lookups)

    @cached_property
    def gold(self) -> DataFrame:
        return self.gold_with()

    def gold_with(self, *keep: str) -> DataFrame:
        """Gold rows carrying bronze attributes (dates, carrier, landing time) alongside.

        The other columns of the records stay out of the shuffle that finds the current ones.
        """
        current = B.current_from_checked(self.checked, [*schemas.GOLD_SOURCES, *keep])
        return FT.ml_dataset(FT.enrich(current, self.lookups), keep=list(keep))

    @cached_property
    def decisions(self) -> DataFrame:
        """Stand-in decisions: one per gold row."""
        return fixed_score_decisions(self.gold)

    def decisions_with(self, *keep: str) -> DataFrame:
        """Stand-in decisions carrying bronze attributes (carrier, origin, dates) alongside.

        Decisions are a projection of the same rows, so the attributes ride along in one plan
        instead of joining decisions back to bronze by shipment id.
        """
        return fixed_score_decisions(self.gold_with(*keep), keep=list(keep))
