"""Alerts on silent shipments, decisions after a new training, and the delivery-time curve."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tardy.operators import models as M
from tardy.operators.reports import delivery_time_curve
from tardy.plans import training as T
from tardy.streaming import alerts as A
from tests.compare import assert_same

LOOKUPS = ["city_master", "weather_risk", "traffic_risk", "carrier_reliability"]


def land(folder, name, rows):
    """Adds ``rows`` to a landing folder as one file."""
    rows.coalesce(1).write.parquet(f"{folder}/_{name}")
    part = next(f for f in os.listdir(f"{folder}/_{name}") if f.endswith(".parquet"))
    os.rename(f"{folder}/_{name}/{part}", f"{folder}/shipment_feed_{name}.parquet")


@pytest.fixture
def landing(spark, sf001, tmp_path):
    for name in LOOKUPS:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_silent_shipments_alert_once_whatever_the_batches(spark, sf001, landing):
    feed = spark.read.parquet(f"{sf001}/shipment_feed.parquet")
    cuts = ["2000-01-01", "2023-04-01", "2023-08-15", "2099-01-01"]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        land(landing, str(i), feed.where(F.col("ingested_at").between(F.lit(a), F.lit(b))))
        alerts = A.stream_alert_silent_shipments(spark, landing)  # each run goes on from the last one's checkpoint
    assert_same(alerts, sf001, A.SILENT_SHIPMENTS_SQL, sort_on=["shipment_id"])
    assert_same(A.stream_alert_silent_shipments(spark, sf001), sf001, A.SILENT_SHIPMENTS_SQL, sort_on=["shipment_id"])
    assert alerts.count() > 10


def test_each_recorded_run_is_a_training(spark, sf001, monkeypatch):
    fits = []
    fit = M.fit
    monkeypatch.setattr(M, "fit", lambda *a: fits.append(1) or fit(*a))
    first, second = (T.record_experiment_runs(spark, sf001).collect() for _ in range(2))
    assert len(fits) == 4 and {r.run_at for r in first}.isdisjoint({r.run_at for r in second})


def test_delivery_time_curve_worked_out_by_hand(spark):
    day = lambda n: dt.date(2023, 1, 1) + dt.timedelta(n)
    rows = [("A", 2, "Delivered"), ("A", 2, "Delivered"), ("A", 3, "In Transit"), ("A", 4, "Delivered"), ("A", -1, "Cancelled"),
            ("A", 9, "In Transit"), ("B", 1, "Delivered")]
    frame = spark.createDataFrame(
        [(c, s, day(0), day(n) if s == "Delivered" else None, dt.datetime.combine(day(n), dt.time(5))) for c, n, s in rows],
        "carrier string, delivery_status string, order_date date, actual_delivery_date date, ingested_at timestamp_ntz")
    got = sorted(map(tuple, delivery_time_curve(frame).collect()))
    assert got == [("A", 2, 5, 2, pytest.approx(0.6)), ("A", 4, 2, 1, pytest.approx(0.3)), ("B", 1, 1, 1, 0.0)]
