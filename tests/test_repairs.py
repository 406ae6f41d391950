"""Repairs of rejected records, on rows made up for the tests and on the landed feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tardy import schemas
from tardy.operators import bronze as B
from tardy.operators.lookups import city_index
from tardy.operators.repairs import near_cities, repaired_records
from tardy.plans.context import ShipmentData
from tardy.plans.repairs import repair_quarantined_records
from tardy.sources.store import LayerStore, lake_root

CITIES = [("Berlin", "BE"), ("Bern", "BN"), ("Beln", "BL"), ("São Paulo", "SP"), ("Ulm", "BW")]


def test_only_one_near_city_is_taken(spark):
    cities = city_index(spark.createDataFrame(CITIES, schemas.LOOKUP_SCHEMAS["city_master"])).for_join()
    names = ["Berlni", "Brlin", "Berlinn", "Bexlin", "Sao Paulo", "Berln", "Ben", "Ul", "U", "", None]
    got = {r.name: r.city_name for r in near_cities(spark.createDataFrame([(n,) for n in names], "name string"), cities).collect()}
    # "Berln" is near to Berlin, Bern and Beln, "Ben" to Bern and Beln, and "Berlni" needs two edits.
    assert got == {"Brlin": "Berlin", "Berlinn": "Berlin", "Bexlin": "Berlin", "Sao Paulo": "São Paulo", "Ul": "Ulm"}


def test_repairs_worked_out_by_hand(spark):
    day = dt.date(2023, 5, 1)
    good = dict(record_id=1, shipment_id="S1", order_date=day, expected_delivery_date=day + dt.timedelta(4), actual_delivery_date=None,
                origin_city="Berlin", destination_city="Ulm", origin_state="x", destination_state="x", distance_km=600, carrier="Fast",
                shipping_mode="Road", shipment_weight_kg=5.0, delivery_status="In Transit", ingested_at=dt.datetime(2023, 5, 2), source_file="f")
    rows = [good] + [{**good, "record_id": i, **change} for i, change in enumerate([
        dict(distance_km=612_900), dict(origin_city="BERLIM", carrier=None), dict(distance_km=None, shipment_weight_kg=-1.0),
        dict(delivery_status="Lost"), dict(shipment_id="S2", carrier=None), dict(shipment_id="S2", destination_city=" ul "),
        dict(order_date=None, expected_delivery_date=None, origin_city="Nowhere"), dict(delivery_status="Delivered")], 2)]
    feed = spark.createDataFrame([tuple(r[f.name] for f in schemas.FEED_SCHEMA.fields) for r in rows + rows[1:3]], schemas.FEED_SCHEMA)
    cities = city_index(spark.createDataFrame(CITIES, schemas.LOOKUP_SCHEMAS["city_master"]))
    checked = B.tidy_records(feed, cities).withColumn("reason", B.reject_reason())
    got = {r.record_id: r for r in repaired_records(feed, checked, cities).collect()}
    assert {i: r.repaired for i, r in got.items()} == {
        2: ["distance_km"], 3: ["carrier", "origin_city"], 4: ["distance_km", "shipment_weight_kg"], 7: ["destination_city"],
        8: ["expected_delivery_date", "order_date", "origin_city"]}
    assert got[2].distance_km == 612 and (got[3].origin_city, got[3].origin_state, got[3].carrier) == ("Berlin", "BE", "Fast")
    assert (got[7].destination_city, got[7].destination_state) == ("Ulm", "BW") and got[8].order_date == day


def test_every_rejected_record_is_repaired_or_stays(spark, sf001):
    repaired = repair_quarantined_records(spark, sf001)
    store, data = LayerStore(spark, lake_root(spark, sf001, "repairs"), register=False), ShipmentData(spark, sf001)
    ids = lambda df: sorted(r[0] for r in df.select("record_id").collect())
    assert ids(repaired) and sorted(ids(repaired) + ids(store.read("bronze", "quarantine"))) == ids(data.quarantine)
    assert repaired.where(F.size("repaired") == 0).isEmpty()
    shipments = store.read("bronze", "shipments")
    assert data.bronze.join(shipments, "shipment_id", "left_anti").isEmpty() and shipments.count() > data.bronze.count()
