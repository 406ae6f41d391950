"""Queries without exact reference SQL, checked against brute-force answers computed in DuckDB."""

from __future__ import annotations

import pytest

from tardy.functions.text import tidy
from tardy.plans import reference_sql as ref
from tardy.plans import reports as Rp
from tests.compare import duckdb_result


def test_approximate_quantiles_are_values_of_the_right_rank(spark, sf001):
    got = Rp.approx_distance_weight_quantiles(spark, sf001).collect()
    bronze = duckdb_result(sf001, ref.CURRENT_SHIPMENTS_SQL)
    assert {r.q for r in got} == {0.01, 0.25, 0.5, 0.75, 0.99}
    for r in got:
        rows = bronze[bronze.shipping_mode == r.shipping_mode]
        n = len(rows)
        for col, value in (("distance_km", r.distance_km_q), ("shipment_weight_kg", r.weight_kg_q)):
            values = rows[col]
            assert (values == value).any()
            below, at_or_below = int((values < value).sum()), int((values <= value).sum())
            # Some position among the value's copies lies within 1% of n of q * n.
            target = r.q * n
            assert below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_approximate_distinct_shipments_per_day(spark, sf01):
    got = {r.day: r for r in Rp.approx_distinct_shipments_by_day(spark, sf01).collect()}
    want = duckdb_result(
        sf01,
        "SELECT ingested_at::DATE AS day, count(*) AS records, count(DISTINCT shipment_id) AS n "
        "FROM shipment_feed GROUP BY 1",
    )
    assert len(got) == len(want)
    for day, records, n in want.itertuples(index=False):
        r = got[day.date() if hasattr(day, "date") else day]
        assert r.records == records
        assert abs(r.approx_shipments - n) <= 0.05 * n


def test_binned_auc_is_close_to_exact(spark, sf01):
    exact = Rp.roc_auc_exact(spark, sf01).first()
    binned = Rp.roc_auc_binned(spark, sf01).first()
    assert (binned.positives, binned.negatives) == (exact.positives, exact.negatives)
    assert abs(binned.roc_auc - exact.roc_auc) <= 0.002


def test_feed_quality_profile(spark, odd):
    got = {r.column_name: r for r in Rp.feed_quality_profile(spark, odd).collect()}
    assert len(got) == 16
    feed = duckdb_result(odd, "SELECT DISTINCT ON (record_id) * FROM shipment_feed")
    n = len(feed)
    for name, r in got.items():
        col = feed[name]
        missing = col.isna()
        assert r.records == n
        assert r.nulls == int(missing.sum()), name
        assert r.distinct_values == col[~missing].nunique(), name
    # Untidy counts for the tidied text columns, checked with Spark's own tidy on distinct values.
    for name in ("carrier", "delivery_status", "origin_city"):
        values = spark.createDataFrame([(v,) for v in feed[name].dropna()], "v string")
        untidy = values.where(tidy("v") != values.v).count()
        assert got[name].untidy == untidy, name
    assert got["shipment_id"].untidy == 0 and got["source_file"].untidy == 0


def test_lookup_key_check_on_repeated_rows(spark, odd):
    got = {r.lookup: r for r in Rp.lookup_key_check(spark, odd).collect()}
    weather = duckdb_result(odd, ref.LAYERS_SQL + "SELECT count(*) AS n, count(DISTINCT city) AS k FROM weather")
    raw = duckdb_result(odd, "SELECT count(*) AS n FROM weather_risk").n[0]
    w = got["weather_risk"]
    assert w.rows == raw and w.distinct_rows == weather.n[0] and w.distinct_keys == weather.k[0]
    assert w.ok == (w.conflicting_keys == 0 and w.null_keys == 0)
    assert got["city_master"].rows == 120 and got["city_master"].ok
    assert got["traffic_risk"].distinct_keys == 13848 and got["carrier_reliability"].rows == 8


@pytest.mark.parametrize("name", ["late_arrival_audit", "duplicate_record_report"])
def test_feed_audits_run_on_odd_rows(spark, odd, name):
    assert getattr(Rp, name)(spark, odd).count() >= 1
