"""Generator jobs over the stored member lists (cities from the city master, carriers from the
reliability lookup), for load and model tests at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tardy.sources import synth
from tardy.sources.inputs import load_inputs


def synth_shipments(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    inputs = load_inputs(spark, data_dir)
    return synth.synth_shipments(spark, inputs.city_master, inputs.carrier_reliability, n, seed)


def synth_weather_risk(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return synth.synth_weather_risk(load_inputs(spark, data_dir).city_master, seed)


def synth_traffic_risk(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return synth.synth_traffic_risk(load_inputs(spark, data_dir).city_master, seed)


def synth_carrier_reliability(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return synth.synth_carrier_reliability(load_inputs(spark, data_dir).carrier_reliability, seed)
