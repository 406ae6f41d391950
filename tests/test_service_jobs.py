"""Histories, readings, dashboards, drift and carrier suggestions on hand-written rows and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tardy import schemas
from tardy.functions import nfc
from tardy.operators import features
from tardy.operators.lookups import PreparedLookup
from tardy.plans import history
from tardy.plans.context import ShipmentData


def day(n, hour=0):
    return dt.datetime(2023, 5, n, hour)


def test_history_keeps_changes_only(spark):
    # (record, landed, status, weight): a copy, a record without news, and two that landed together.
    landed = [(1, day(1), "In Transit", 2.0), (1, day(1), "In Transit", 2.0), (2, day(2), "In Transit", 2.0),
              (3, day(3), "Delivered", 2.0), (4, day(3), "Delivered", 3.0), (5, day(4), "In Transit", 2.0)]
    state = [c for c in schemas.BRONZE_COLUMNS if c not in ("shipment_id", "ingested_at", "delivery_status", "shipment_weight_kg")]
    frame = spark.createDataFrame(landed, "record_id long, ingested_at timestamp_ntz, delivery_status string, shipment_weight_kg double")
    frame = frame.withColumns({**{c: F.lit(None).cast("string") for c in (*state, "reason")}, "shipment_id": F.lit("a")})
    got = history.shipment_versions(frame).orderBy("version").collect()
    assert [(r.version, r.delivery_status, r.shipment_weight_kg, r.valid_from, r.valid_to, r.is_current) for r in got] == [
        (1, "In Transit", 2.0, day(1), day(3), False), (2, "Delivered", 3.0, day(3), day(4), False), (3, "In Transit", 2.0, day(4), None, True)]


def test_history_gives_back_earlier_tables(spark, sf001):
    versions = history.build_shipment_history(spark, sf001)
    for moment in ("2023-07-01 00:00:00", "2025-01-01 00:00:00"):
        t = F.lit(moment).cast("timestamp_ntz")
        held = versions.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
        columns = [c for c in schemas.BRONZE_COLUMNS if c != "ingested_at"]
        table = ShipmentData(spark, sf001, landed_before=moment).bronze.select(columns)
        assert held.count() == table.count() > 0 and held.select(columns).exceptAll(table).isEmpty()


def test_failed_refresh_loses_nothing(spark, sf001):
    for r in history.failed_overwrite_keeps_tables(spark, sf001).collect():
        assert r.rows_before == r.rows_after_failure < r.rows_after_retry and r.rows_lost == 0
        assert r.columns_after_failure == {"bronze": 14, "silver": 22, "gold": 10}[r.layer]


def test_city_spelling_and_accents_do_not_part_lookups(spark):
    ships = spark.createDataFrame([("Rio de Janeiro", "Ubá")], "origin_city string, destination_city string")
    weather = spark.createDataFrame([("Rio De Janeiro", 0.4)], "city string, weather_severity_score double")
    traffic = spark.createDataFrame([("Rio De Janeiro", "Ubá", 0.7)], "origin_city string, destination_city string, avg_traffic_index double")
    got = features.join_traffic(features.join_weather(ships, PreparedLookup("w", weather)), PreparedLookup("t", traffic)).first()
    assert (got.city, got.weather_severity_score, got.avg_traffic_index) == ("Rio de Janeiro", 0.4, 0.7)
    texts = spark.createDataFrame([("Uba\u0301",), ("Uba",), ("",), (None,)], "t string")
    assert [r[0] for r in texts.select(nfc("t")).collect()] == ["Ub\u00e1", "Uba", "", None]
