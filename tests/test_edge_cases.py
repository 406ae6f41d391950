"""Hand-written rows for the column rules: labels, flags, bands, actions, defaults, tidying,
validation order, feature assembly, AUC and top-k ties."""

from __future__ import annotations

import datetime as d
import math

import pytest
from pyspark.sql import functions as F

from tardy import schemas
from tardy.functions import is_late, is_peak_season, is_weekend, recommended_action, risk_category, tidy
from tardy.operators import bronze as B
from tardy.operators import reports as R
from tardy.operators.evaluation import binned_roc_auc, roc_auc
from tardy.operators.features import fill_risk_defaults
from tardy.operators.lookups import LookupKeyError, guarded_lookup, prepare_lookup
from tardy.operators.models import assemble_features


def test_late_label(spark):
    df = spark.createDataFrame(
        [(d.date(2023, 5, 9), d.date(2023, 5, 10)), (d.date(2023, 5, 10), d.date(2023, 5, 10)),
         (d.date(2023, 5, 11), d.date(2023, 5, 10)), (None, d.date(2023, 5, 10))],
        "actual_delivery_date date, expected_delivery_date date",
    )
    assert [r[0] for r in df.select(is_late()).collect()] == [False, False, True, None]


def test_weekend_and_peak_flags(spark):
    days = [d.date(2023, 1, 6), d.date(2023, 1, 7), d.date(2023, 1, 8), d.date(2023, 1, 9)]
    df = spark.createDataFrame([(x,) for x in days], "x date")
    assert [r[0] for r in df.select(is_weekend("x")).collect()] == [0, 1, 1, 0]
    orders = [d.date(2023, 9, 30), d.date(2023, 10, 1), d.date(2023, 12, 31), d.date(2024, 1, 1)]
    df = spark.createDataFrame([(x,) for x in orders], "x date")
    assert [r[0] for r in df.select(is_peak_season("x")).collect()] == [0, 1, 1, 0]


def test_risk_bands_and_actions(spark):
    scores = [0.2999, 0.30, 0.6999, 0.70, None, float("nan")]
    df = spark.createDataFrame([(s,) for s in scores], "delay_risk_score double")
    out = df.select(risk_category().alias("c")).select("c", recommended_action("c").alias("a")).collect()
    assert [r.c for r in out] == ["Low", "Medium", "Medium", "High", "High", "High"]
    assert out[0].a == "No action required"
    assert out[1].a == "Monitor shipment closely"
    assert out[3].a == "Reroute shipment / Alert operations"
    unknown = spark.createDataFrame([("Severe",), (None,)], "c string").select(recommended_action("c")).collect()
    assert [r[0] for r in unknown] == ["No action required", "No action required"]


def test_defaults_fill_null_and_nan_only(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(None, nan, None, nan, 7.0), (0.9, 0.8, 0.7, 0.6, None)],
        "avg_traffic_index double, weather_severity_score double, historical_delay_rate double, "
        "avg_delay_days double, shipment_weight_kg double",
    )
    rows = fill_risk_defaults(df).collect()
    assert tuple(rows[0])[:4] == (0.5, 0.3, 0.2, 1.0)
    assert tuple(rows[1])[:4] == (0.9, 0.8, 0.7, 0.6)
    assert rows[1].shipment_weight_kg is None  # other columns are left alone


def test_tidy_text(spark):
    # Made-up spellings: case, padding, inner runs of spaces and a decomposed accent.
    raw = ["  in   TRANSIT ", "DELIVERED", "yonyoñ", "Lénostton", None]
    df = spark.createDataFrame([(x,) for x in raw], "x string")
    got = [r[0] for r in df.select(tidy("x")).collect()]
    assert got == ["In Transit", "Delivered", "Yonyoñ", "Lénostton", None]


def _record(**kw):
    base = dict(
        record_id=1, shipment_id="SHP000001", order_date=d.date(2023, 3, 1),
        expected_delivery_date=d.date(2023, 3, 4), actual_delivery_date=d.date(2023, 3, 5),
        origin_city="Alpha", destination_city="Beta", origin_state=None, destination_state=None,
        distance_km=500, carrier="Acme Freight", shipping_mode="Road", shipment_weight_kg=10.0,
        delivery_status="Delivered", ingested_at=d.datetime(2023, 3, 6, 8, 0), source_file="f",
    )
    base.update(kw)
    return tuple(base[f] for f in schemas.FEED_SCHEMA.names)


@pytest.fixture()
def cities(spark):
    # Made-up city master for the validation cases.
    return spark.createDataFrame([("Alpha", "North"), ("Beta", "South")], schemas.CITY_MASTER_SCHEMA)


def test_validation_reports_first_broken_rule(spark, cities):
    nan = float("nan")
    cases = [
        (dict(order_date=None, shipping_mode="Boat"), "missing_order_date"),
        (dict(expected_delivery_date=d.date(2023, 2, 1)), "bad_expected_date"),
        (dict(expected_delivery_date=None), "bad_expected_date"),
        (dict(delivery_status="Lost"), "bad_status"),
        (dict(delivery_status=None), "bad_status"),
        (dict(actual_delivery_date=None), "bad_actual_date"),
        (dict(actual_delivery_date=d.date(2023, 2, 1)), "bad_actual_date"),
        (dict(destination_city="Gamma"), "unknown_city"),
        (dict(origin_city=None), "unknown_city"),
        (dict(carrier=None), "missing_carrier"),
        (dict(shipping_mode="Boat"), "bad_mode"),
        (dict(distance_km=99), "bad_distance"),
        (dict(distance_km=2_200_000), "bad_distance"),
        (dict(shipment_weight_kg=nan), "bad_weight"),
        (dict(shipment_weight_kg=0.0), "bad_weight"),
        (dict(shipment_weight_kg=50.01), "bad_weight"),
        (dict(delivery_status=" in  transit ", actual_delivery_date=None), None),
        (dict(origin_city=" ALPHA ", shipment_weight_kg=50.0, distance_km=2200), None),
    ]
    rows = [_record(record_id=i, **kw) for i, (kw, _) in enumerate(cases)]
    feed = spark.createDataFrame(rows, schemas.FEED_SCHEMA)
    got = {r.record_id: r.reason for r in B.check_records(feed, cities).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_current_row_is_latest_valid_record_with_ties_to_higher_id(spark, cities):
    t = d.datetime(2023, 3, 6, 8, 0)
    rows = [
        _record(record_id=1, ingested_at=t, delivery_status="In Transit", actual_delivery_date=None),
        _record(record_id=3, ingested_at=t, carrier="second"),
        _record(record_id=2, ingested_at=t, carrier="first"),
        _record(record_id=9, ingested_at=t + d.timedelta(days=30), carrier=None),  # later but invalid
        _record(record_id=3, ingested_at=t, carrier="second"),  # exact repeat
    ]
    feed = spark.createDataFrame(rows, schemas.FEED_SCHEMA)
    bronze = B.current_shipments(feed, cities).collect()
    assert len(bronze) == 1
    assert bronze[0].carrier == "Second" and bronze[0].origin_state == "North"
    quarantine = B.quarantine_records(feed, cities).collect()
    assert [(r.record_id, r.reason) for r in quarantine] == [(9, "missing_carrier")]


def test_lookup_with_conflicting_key_stops(spark):
    # Made-up carrier lookup with one exact repeat and one conflicting key.
    df = spark.createDataFrame(
        [("Acme", 0.1, 1.0), ("acme ", 0.1, 1.0), ("Zip", 0.2, 2.0), ("ZIP", 0.3, 2.0)], schemas.CARRIER_SCHEMA
    )
    with pytest.raises(LookupKeyError):
        prepare_lookup(df, "carrier_reliability")
    with pytest.raises(Exception, match="two or more different rows"):
        guarded_lookup(df, "carrier_reliability").frame.collect()
    ok = prepare_lookup(df.where(F.col("carrier") != "ZIP"), "carrier_reliability")
    assert ok.rows == 2


def test_assemble_drops_missing_features_but_keeps_null_label(spark):
    cols = ", ".join(f"{c} double" for c in schemas.FEATURES)
    full = [1.0] * 8
    rows = [
        ("a", *full, 1),
        ("b", None, *full[1:], 0),
        ("c", full[0], float("nan"), *full[2:], 0),
        ("d", float("inf"), *full[1:], None),
    ]
    gold = spark.createDataFrame(rows, f"shipment_id string, {cols}, is_late int")
    out = {r.shipment_id: r for r in assemble_features(gold).collect()}
    assert sorted(out) == ["a", "d"]
    assert out["d"].is_late is None and math.isinf(out["d"].features[0])


@pytest.mark.parametrize(
    "scores,labels,want",
    [
        ([0.1, 0.2, 0.8, 0.9], [0, 0, 1, 1], 1.0),
        ([0.9, 0.8, 0.2, 0.1], [0, 0, 1, 1], 0.0),
        ([0.5, 0.5, 0.5, 0.5], [0, 1, 0, 1], 0.5),
        ([0.1, 0.4, 0.4, 0.9], [0, 0, 1, 1], 0.875),
    ],
)
def test_roc_auc_laws(spark, scores, labels, want):
    df = spark.createDataFrame(list(zip(scores, labels)), "delay_risk_score double, is_late int")
    exact = roc_auc(df).first()
    assert exact.roc_auc == pytest.approx(want) and (exact.positives, exact.negatives) == (2, 2)
    assert binned_roc_auc(df).first().roc_auc == pytest.approx(want, abs=1e-9)


def test_roc_auc_of_one_class_or_nothing_is_null(spark):
    df = spark.createDataFrame([(0.3, 1), (0.4, 1), (0.5, None)], "delay_risk_score double, is_late int")
    assert tuple(roc_auc(df).first()) == (None, 2, 0)
    assert tuple(roc_auc(df.where("false")).first()) == (None, 0, 0)


def test_top_k_ties_go_to_lower_id_and_no_high_rows_give_nothing(spark):
    rows = [(f"S{i:02d}", 0.9 if i % 2 else 0.8, "High", "x", 1) for i in range(30)]
    decisions = spark.createDataFrame(rows, ",".join(
        ["shipment_id string", "delay_risk_score double", "risk_category string",
         "recommended_action string", "is_late int"]))
    top = R.top_high_risk(decisions, 20).collect()
    assert [r.rank for r in top] == list(range(1, 21))
    assert [r.shipment_id for r in top[:15]] == [f"S{i:02d}" for i in range(1, 30, 2)]
    assert [r.shipment_id for r in top[15:]] == ["S00", "S02", "S04", "S06", "S08"]
    assert R.risky_shipments(decisions.where("risk_category = 'Low'"), 15).count() == 0


def test_total_on_empty_decisions_is_zero(spark):
    empty = spark.createDataFrame([], "shipment_id string, delay_risk_score double, risk_category string, "
                                      "recommended_action string, is_late int")
    assert R.total_shipments(empty).first().total_shipments == 0
    assert R.worst_risk_category(empty).count() == 0


def _bronze_rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "shipment_id string, origin_city string, destination_city string, carrier string, "
        "order_date date, expected_delivery_date date, actual_delivery_date date",
    )


def test_joins_keep_shipments_without_matches(spark):
    from tardy.operators.features import Lookups, enrich

    # Made-up lookups: weather only for the destination, traffic only for the reverse route.
    weather = spark.createDataFrame([("Beta", 0.4, "Rain")], schemas.WEATHER_SCHEMA)
    traffic = spark.createDataFrame([("Beta", "Alpha", 0.9)], schemas.TRAFFIC_SCHEMA)
    carriers = spark.createDataFrame([("Acme", 0.1, 1.0)], schemas.CARRIER_SCHEMA)
    day = d.date(2023, 5, 1)
    bronze = _bronze_rows(spark, [("S1", "Alpha", "Beta", "Acme", day, day, day),
                                  ("S2", "Alpha", "Beta", None, day, day, None)])
    rows = {r.shipment_id: r for r in enrich(bronze, Lookups(weather, traffic, carriers)).collect()}
    assert len(rows) == 2
    assert rows["S1"].city is None and rows["S1"].weather_severity_score is None
    assert rows["S1"].avg_traffic_index is None
    assert rows["S1"].historical_delay_rate == 0.1
    assert rows["S2"].historical_delay_rate is None and rows["S2"].is_late is None


def test_null_audit_on_empty_input_is_null(spark):
    cols = ", ".join(f"{c} double" for c in ["avg_traffic_index", "weather_severity_score",
                                               "historical_delay_rate", "avg_delay_days"])
    empty = spark.createDataFrame([], cols)
    row = R.null_audit(empty, empty).first()
    assert tuple(row) == (None, None, None, None, None)


def test_band_counts_and_worst_band_on_a_known_split(spark):
    # 9,517 Medium rows of which 3,517 are late, and 483 Low rows none of which is late.
    rows = [(f"M{i:05d}", 0.5, "Medium", "Monitor shipment closely", 1 if i < 3517 else 0) for i in range(9517)]
    rows += [(f"L{i:05d}", 0.1, "Low", "No action required", 0) for i in range(483)]
    decisions = spark.createDataFrame(rows, "shipment_id string, delay_risk_score double, risk_category string, "
                                            "recommended_action string, is_late int")
    assert {r.risk_category: r.shipments for r in R.risk_distribution(decisions).collect()} == {"Medium": 9517, "Low": 483}
    worst = R.worst_risk_category(decisions).collect()
    assert [(w.risk_category, w.actual_delay_rate) for w in worst] == [("Medium", pytest.approx(0.3695492276978039))]
    assert R.top_high_risk(decisions, 20).count() == 0
