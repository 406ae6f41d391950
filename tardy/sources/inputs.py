"""Readers for the landed feed and the lookup tables, always with a declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tardy import schemas


# Landed feed files of a folder: one ``shipment_feed.parquet`` or many ``shipment_feed_<n>.parquet``.
FEED_FILES = "shipment_feed*.parquet"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed_path(data_dir: str) -> str:
    """Glob of every landed feed file in a data folder."""
    return f"{data_dir.rstrip('/')}/{FEED_FILES}"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The landed shipment feed with its declared schema (no inference)."""
    return spark.read.schema(schemas.FEED_SCHEMA).parquet(path)


def conform(df: DataFrame, schema) -> DataFrame:
    """Give raw records the declared column names and types (casting, e.g., date strings).

    Missing columns fail; extra columns are dropped. Use it for sources without a schema of
    their own (CSV, JSON, hand-made frames) before they enter the bronze job.
    """
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_lookup(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A lookup table (city_master, weather_risk, traffic_risk or carrier_reliability)."""
    return spark.read.schema(schemas.LOOKUP_SCHEMAS[name]).parquet(path)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather and traffic readings taken along the way of each shipment."""
    return spark.read.schema(schemas.READINGS_SCHEMA).parquet(table_path(data_dir, "transit_readings"))


@dataclass(frozen=True)
class Inputs:
    """The five source tables of the delivery-risk jobs, as lazy DataFrames."""

    feed: DataFrame
    city_master: DataFrame
    weather_risk: DataFrame
    traffic_risk: DataFrame
    carrier_reliability: DataFrame

    def lookup(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the feed and the four lookups from a folder holding ``<name>.parquet`` tables."""
    return Inputs(
        feed=read_feed(spark, feed_path(data_dir)),
        **{
            name: read_lookup(spark, table_path(data_dir, name), name)
            for name in ("city_master", "weather_risk", "traffic_risk", "carrier_reliability")
        },
    )
