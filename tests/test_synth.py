"""Generated tables: ranges, shares within 4 standard errors, and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tardy.plans import synthetic as G
from tardy.sources import synth
from tardy.sources.inputs import load_inputs


def _share_ok(k: int, n: int, p: float) -> bool:
    return abs(k / n - p) <= 4 * (p * (1 - p) / n) ** 0.5


def test_shipments(spark, sf001):
    df = G.synth_shipments(spark, sf001).cache()
    n = df.count()
    assert n == 10_000 == df.select("shipment_id").distinct().count()
    r = df.agg(
        F.min("shipment_id"), F.max("shipment_id"), F.min("distance_km"), F.max("distance_km"),
        F.min("shipment_weight_kg"), F.max("shipment_weight_kg"), F.min("order_date"), F.max("order_date"),
        F.count(F.when(F.col("origin_city") == F.col("destination_city"), 1)).alias("same"),
        F.count(F.when(F.col("shipping_mode") == "Road", 1)).alias("road"),
        F.count(F.when(F.col("actual_delivery_date") > F.col("expected_delivery_date"), 1)).alias("late"),
        F.min(F.datediff("expected_delivery_date", "order_date")), F.max(F.datediff("expected_delivery_date", "order_date")),
    ).first()
    assert (r[0], r[1]) == ("SHP000001", "SHP010000")
    assert 100 <= r[2] and r[3] <= 2200 and 1.0 <= r[4] and r[5] <= 50.0
    assert str(r[6]) >= "2023-01-01" and str(r[7]) <= "2023-12-31"
    assert r.same == 0 and _share_ok(r.road, n, 0.7) and _share_ok(r.late, n, 0.35)
    assert (r[11], r[12]) == (2, 6)
    states = load_inputs(spark, sf001).city_master
    joined = df.join(states, (df.origin_city == states.city) & (df.origin_state == states.state))
    assert joined.count() == n
    df.unpersist()


def test_same_rows_whatever_the_partitioning(spark, sf001):
    inputs = load_inputs(spark, sf001)
    a = synth.synth_shipments(spark, inputs.city_master, inputs.carrier_reliability, 2000, partitions=1)
    b = synth.synth_shipments(spark, inputs.city_master.repartition(7), inputs.carrier_reliability, 2000, partitions=13)
    assert sorted(a.collect()) == sorted(b.collect())


def test_large_ids_are_not_truncated(spark, sf001):
    inputs = load_inputs(spark, sf001)
    ids = synth.synth_shipments(spark, inputs.city_master, inputs.carrier_reliability, 1_000_000)
    assert ids.where(F.col("shipment_id") == "SHP1000000").count() == 1


def test_lookup_generators(spark, sf001):
    k = load_inputs(spark, sf001).city_master.count()
    traffic = G.synth_traffic_risk(spark, sf001)
    assert traffic.count() == k * (k - 1)
    assert traffic.where(F.col("origin_city") == F.col("destination_city")).count() == 0
    assert traffic.select("origin_city", "destination_city").distinct().count() == k * (k - 1)
    mean = traffic.agg(F.avg("avg_traffic_index")).first()[0]
    assert abs(mean - 0.6) <= 4 * (0.8 ** 2 / 12 / (k * (k - 1))) ** 0.5
    weather = G.synth_weather_risk(spark, sf001)
    assert weather.count() == k and weather.where(~F.col("weather_severity_score").between(0, 1)).count() == 0
    carriers = G.synth_carrier_reliability(spark, sf001).collect()
    assert all(0.05 <= c.historical_delay_rate <= 0.35 and 0.5 <= c.avg_delay_days <= 3.5 for c in carriers)
    assert sorted(G.synth_weather_risk(spark, sf001).collect()) == sorted(weather.collect())
