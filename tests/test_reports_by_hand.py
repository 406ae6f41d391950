"""Reports over a few made-up rows, with answers worked out by hand."""

from __future__ import annotations

import datetime as d

import pytest

from tardy import schemas
from tardy.operators import audits, reports
from tardy.sources.inputs import conform
from tardy.sources.store import LayerStore


def day(n: int) -> d.date:
    return d.date(2023, 5, n)


def shipments(spark, rows):
    """(carrier, status, expected day, actual day) of current shipments."""
    return spark.createDataFrame(
        [(c, s, day(e), a and day(a)) for c, s, e, a in rows],
        "carrier string, delivery_status string, expected_delivery_date date, actual_delivery_date date")


def test_carrier_scorecard_has_carriers_of_either_side(spark):
    rows = [("A", "Delivered", 5, 6), ("A", "Delivered", 5, 5), ("A", "In Transit", 5, None), ("B", "Delivered", 5, 4), ("D", "Cancelled", 5, None)]
    history = spark.createDataFrame([("A", 0.2), ("C", 0.4)], "carrier string, historical_delay_rate double")
    got = {r.carrier: tuple(r)[1:] for r in reports.carrier_scorecard(shipments(spark, rows), history).collect()}
    assert got == {"A": (2, 0.5, 0.2, pytest.approx(0.3)), "B": (1, 0.0, None, None), "C": (0, None, 0.4, None)}


def test_rolling_rate_counts_calendar_days(spark):
    rows = [("A", "Delivered", 1, 2), ("A", "Delivered", 7, 7), ("A", "Delivered", 8, 9), ("A", "Delivered", 20, 20), ("B", "Delivered", 8, 8)]
    got = sorted(tuple(r) for r in reports.rolling_late_rate_by_carrier(shipments(spark, rows)).collect())
    assert got == [("A", day(1), 1, 1, 1.0), ("A", day(7), 2, 1, 0.5), ("A", day(8), 2, 1, 0.5), ("A", day(20), 1, 0, 0.0), ("B", day(8), 1, 0, 0.0)]


def test_lag_runs_from_first_transit_to_current_delivery(spark):
    def at(n, hour=0):
        return d.datetime(2023, 5, n, hour)

    rows = [("s1", 1, at(1), "In Transit", "old", None), ("s1", 2, at(2), "In Transit", "A", None), ("s1", 3, at(3, 12), "Delivered", "A", None),
            ("s2", 4, at(1), "In Transit", "A", "bad_dates"), ("s2", 5, at(2), "Delivered", "A", None),  # its transit record is invalid
            ("s3", 6, at(1), "In Transit", "A", None), ("s3", 7, at(2), "Delivered", "A", None), ("s3", 7, at(2), "Delivered", "A", None),
            ("s4", 8, at(1), "Delivered", "B", None), ("s4", 9, at(2), "In Transit", "B", None)]  # no longer delivered
    checked = spark.createDataFrame(
        rows, "shipment_id string, record_id long, ingested_at timestamp_ntz, delivery_status string, carrier string, reason string")
    assert [tuple(r) for r in audits.status_update_lag(checked).collect()] == [("A", 2, 42.0, 60.0)]


def test_precision_among_the_highest_scores(spark):
    # 30 labelled rows: 1% and 5% flag one and two rows. Equal scores go by id, so "s00" comes before "s01".
    rows = [(f"s{i:02}", 0.9 if i < 2 else 0.5 - i / 100, int(i in (0, 2, 9))) for i in range(30)] + [("x", 1.0, None)]
    decisions = spark.createDataFrame(rows, "shipment_id string, delay_risk_score double, is_late int")
    got = {r.top_share: tuple(r)[1:] for r in reports.precision_at_top_share(decisions).collect()}
    third = pytest.approx(1 / 3)
    assert got == {0.01: (1, 1, 1.0, third), 0.05: (2, 1, 0.5, third), 0.1: (3, 2, pytest.approx(2 / 3), pytest.approx(2 / 3)),
                   0.2: (6, 2, third, pytest.approx(2 / 3))}


def test_feed_quality_counts_each_record_once(spark):
    def record(key, **values):
        return tuple({"record_id": key, **values}.get(name) for name in schemas.FEED_SCHEMA.names)

    rows = [record(1, carrier=" Ekart", shipment_weight_kg=float("nan"), shipment_id=" s1"), record(2, carrier="Ekart", shipment_weight_kg=2.0), record(3)]
    feed = spark.createDataFrame(rows + rows[:1], schemas.FEED_SCHEMA)
    got = {r.column_name: (r.records, r.nulls, r.untidy, r.distinct_values) for r in audits.feed_quality_profile(feed).collect()}
    assert set(got) == set(schemas.FEED_SCHEMA.names)
    assert got["carrier"] == (3, 1, 1, 2) and got["shipment_weight_kg"] == (3, 2, 0, 1)
    assert got["shipment_id"] == (3, 2, 0, 1) and got["record_id"] == (3, 0, 0, 3)


def test_conform_casts_text_and_drops_other_columns(spark):
    raw = spark.createDataFrame([("Pune", "x", "MH")], "city string, extra string, state string")
    assert conform(raw, schemas.CITY_MASTER_SCHEMA).schema.names == schemas.CITY_MASTER_SCHEMA.names


def test_stores_leave_names_of_other_tables_alone(spark, tmp_path):
    mine, other = (LayerStore(spark, str(tmp_path / name), prefix="named_") for name in ("a", "b"))
    mine.replace(spark.range(3), "bronze", "t")
    other.replace(spark.range(5), "bronze", "t")
    assert spark.table("named_bronze.t").count() == 3 and other.read("bronze", "t").count() == 5
    mine.replace(spark.range(4), "bronze", "t")
    assert spark.table("named_bronze.t").count() == 4
