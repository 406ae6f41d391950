"""Every report with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tardy.plans import reports as R
from tests.compare import assert_same

CASES = [
    ("risk_decisions_fixed_score", R.RISK_DECISIONS_FIXED_SCORE_SQL, ["shipment_id"]),
    ("total_shipments", R.TOTAL_SHIPMENTS_SQL, None),
    ("delivery_time_curve_by_carrier", R.DELIVERY_TIME_CURVE_BY_CARRIER_SQL, ["carrier", "day"]),
    ("late_distribution", R.LATE_DISTRIBUTION_SQL, None),
    ("weekend_distribution", R.WEEKEND_DISTRIBUTION_SQL, None),
    ("class_distribution", R.CLASS_DISTRIBUTION_SQL, None),
    ("null_audit", R.NULL_AUDIT_SQL, None),
    ("risk_distribution", R.RISK_DISTRIBUTION_SQL, None),
    ("delay_rate_by_risk", R.DELAY_RATE_BY_RISK_SQL, ["risk_category"]),
    ("delay_rate_by_risk_rounded", R.DELAY_RATE_BY_RISK_ROUNDED_SQL, ["risk_category"]),
    ("risk_summary", R.RISK_SUMMARY_SQL, ["risk_category"]),
    ("top_high_risk", R.TOP_HIGH_RISK_SQL, ["rank"]),
    ("risky_shipments", R.RISKY_SHIPMENTS_SQL, ["rank"]),
    ("worst_risk_category", R.WORST_RISK_CATEGORY_SQL, None),
    ("actionable_shipments", R.ACTIONABLE_SHIPMENTS_SQL, ["shipment_id"]),
    ("roc_auc_exact", R.ROC_AUC_EXACT_SQL, None),
    ("auc_by_carrier", R.AUC_BY_CARRIER_SQL, ["carrier"]),
    ("calibration_by_score_decile", R.CALIBRATION_BY_SCORE_DECILE_SQL, ["decile"]),
    ("precision_at_top_share", R.PRECISION_AT_TOP_SHARE_SQL, ["top_share"]),
    ("confusion_at_thresholds", R.CONFUSION_AT_THRESHOLDS_SQL, ["threshold"]),
    ("risk_band_by_carrier", R.RISK_BAND_BY_CARRIER_SQL, ["carrier", "risk_category"]),
    ("risk_band_by_origin_city", R.RISK_BAND_BY_ORIGIN_CITY_SQL, ["origin_city", "risk_category"]),
    ("open_shipment_watchlist", R.OPEN_SHIPMENT_WATCHLIST_SQL, ["shipment_id"]),
    ("expected_late_load_by_day", R.EXPECTED_LATE_LOAD_BY_DAY_SQL, ["expected_delivery_date", "origin_city"]),
    ("action_workload_by_origin_day", R.ACTION_WORKLOAD_BY_ORIGIN_DAY_SQL, ["order_date", "origin_city", "recommended_action"]),
    ("delay_rate_by_carrier", R.DELAY_RATE_BY_CARRIER_SQL, ["carrier"]),
    ("carrier_scorecard", R.CARRIER_SCORECARD_SQL, ["carrier"]),
    ("delay_rate_by_route", R.DELAY_RATE_BY_ROUTE_SQL, ["rank"]),
    ("delay_rate_by_origin_month", R.DELAY_RATE_BY_ORIGIN_MONTH_SQL, ["origin_city", "order_month"]),
    ("delay_rate_by_distance_band", R.DELAY_RATE_BY_DISTANCE_BAND_SQL, ["band_start"]),
    ("delay_rate_by_mode_season", R.DELAY_RATE_BY_MODE_SEASON_SQL, ["shipping_mode", "is_peak_season"]),
    ("delay_rate_by_destination_state", R.DELAY_RATE_BY_DESTINATION_STATE_SQL, ["destination_state"]),
    ("weekly_late_trend", R.WEEKLY_LATE_TREND_SQL, ["week_start"]),
    ("delay_rate_by_weather_type", R.DELAY_RATE_BY_WEATHER_TYPE_SQL, ["dominant_weather_type"]),
    ("delay_rate_by_traffic_band", R.DELAY_RATE_BY_TRAFFIC_BAND_SQL, ["band"]),
    ("rolling_late_rate_by_carrier", R.ROLLING_LATE_RATE_BY_CARRIER_SQL, ["carrier", "day"]),
    ("delay_days_histogram", R.DELAY_DAYS_HISTOGRAM_SQL, ["delay_days"]),
    ("transit_days_percentiles_by_carrier", R.TRANSIT_DAYS_PERCENTILES_BY_CARRIER_SQL, ["carrier"]),
    ("daily_volume_by_origin", R.DAILY_VOLUME_BY_ORIGIN_SQL, ["order_date", "origin_city"]),
    ("join_coverage_audit", R.JOIN_COVERAGE_AUDIT_SQL, ["carrier"]),
    ("validate_layer_counts", R.VALIDATE_LAYER_COUNTS_SQL, ["layer"]),
    ("late_arrival_audit", R.LATE_ARRIVAL_AUDIT_SQL, ["lag_days"]),
    ("duplicate_record_report", R.DUPLICATE_RECORD_REPORT_SQL, None),
    ("status_update_lag", R.STATUS_UPDATE_LAG_SQL, ["carrier"]),
    ("lane_delay_scorecard", R.LANE_DELAY_SCORECARD_SQL, ["origin_state", "destination_state", "carrier"]),
    ("stale_in_transit_report", R.STALE_IN_TRANSIT_REPORT_SQL, ["shipment_id"]),
    ("feed_landing_volume_anomalies", R.FEED_LANDING_VOLUME_ANOMALIES_SQL, ["day"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql, keys):
    assert_same(getattr(R, name)(spark, sf001), sf001, sql, sort_on=keys)


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, name, sql, keys):
    """The same on the copy of the tables with NULLs, repeats and repeated keys."""
    assert_same(getattr(R, name)(spark, odd), odd, sql, sort_on=keys)
