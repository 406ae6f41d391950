"""Report jobs: each takes a session and a data folder and returns its report as a DataFrame.

The data folder holds ``shipment_feed`` and the lookups as parquet tables. Reports are built
from the current shipments (bronze), the feature rows (silver), the model dataset (gold) or
the stand-in decisions, exactly as the layer jobs build them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.operators import audits as AU
from tardy.operators import reports as R
from tardy.operators.evaluation import binned_roc_auc, grouped_roc_auc, roc_auc
from tardy.operators.features import enrich, ml_dataset
from tardy.plans.context import ShipmentData
from tardy.plans.reference_sql import FIXED_SCORE_DECISIONS_SQL, LAYERS_SQL


def risk_decisions_fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions from the stand-in score for every current shipment."""
    return ShipmentData(spark, data_dir).decisions


def total_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    # Every current shipment has one decision, so no lookup is needed to count them.
    return R.total_shipments(ShipmentData(spark, data_dir).bronze)


def delivery_time_curve_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delivery_time_curve(ShipmentData(spark, data_dir).bronze)


def late_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_distribution(ShipmentData(spark, data_dir).bronze)


def weekend_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekend_distribution(ShipmentData(spark, data_dir).silver)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.class_distribution(ShipmentData(spark, data_dir).gold)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ShipmentData(spark, data_dir)
    return R.null_audit(data.silver, ml_dataset(data.silver))  # both from one shuffle


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_distribution(ShipmentData(spark, data_dir).decisions)


def delay_rate_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_rate_by_risk(ShipmentData(spark, data_dir).decisions)


def delay_rate_by_risk_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_rate_by_risk(ShipmentData(spark, data_dir).decisions, digits=3)


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_summary(ShipmentData(spark, data_dir).decisions)


def top_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_high_risk(ShipmentData(spark, data_dir).decisions, 20)


def risky_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risky_shipments(ShipmentData(spark, data_dir).decisions, 15)


def worst_risk_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.worst_risk_category(ShipmentData(spark, data_dir).decisions)


def actionable_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.actionable_shipments(ShipmentData(spark, data_dir).decisions)


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(ShipmentData(spark, data_dir).decisions)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return binned_roc_auc(ShipmentData(spark, data_dir).decisions, bins=1000)


def auc_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    decisions = ShipmentData(spark, data_dir).decisions_with("carrier")
    return grouped_roc_auc(decisions, "delay_risk_score", "is_late", ["carrier"]).select(
        "carrier", "positives", "negatives", "roc_auc"
    )


def calibration_by_score_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.calibration_by_score_decile(ShipmentData(spark, data_dir).decisions)


def precision_at_top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.precision_at_top_share(ShipmentData(spark, data_dir).decisions)


def confusion_at_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.confusion_at_thresholds(ShipmentData(spark, data_dir).decisions)


def risk_band_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_band_by_carrier(ShipmentData(spark, data_dir).decisions_with("carrier"))


def risk_band_by_origin_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_band_by_origin_city(ShipmentData(spark, data_dir).decisions_with("origin_city"))


def open_shipment_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    decisions = ShipmentData(spark, data_dir).decisions_with(
        "origin_city", "destination_city", "carrier", "expected_delivery_date", "delivery_status"
    )
    return R.open_shipment_watchlist(decisions)


def expected_late_load_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    decisions = ShipmentData(spark, data_dir).decisions_with("origin_city", "expected_delivery_date")
    return R.expected_late_load_by_day(decisions)


def action_workload_by_origin_day(spark: SparkSession, data_dir: str) -> DataFrame:
    decisions = ShipmentData(spark, data_dir).decisions_with("origin_city", "order_date")
    return R.action_workload_by_origin_day(decisions)


def delay_rate_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_rate_by_carrier(ShipmentData(spark, data_dir).bronze)


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ShipmentData(spark, data_dir)
    return R.carrier_scorecard(data.bronze, data.carriers.frame)


def delay_rate_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_rate_by_route(ShipmentData(spark, data_dir).bronze, 25)


def delay_rate_by_origin_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_rate_by_origin_month(ShipmentData(spark, data_dir).bronze)


def delay_rate_by_weather_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_rate_by_weather_type(ShipmentData(spark, data_dir).silver)


def delay_rate_by_traffic_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_rate_by_traffic_band(ShipmentData(spark, data_dir).silver)


def delay_rate_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_rate_by_distance_band(ShipmentData(spark, data_dir).bronze)


def delay_rate_by_mode_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_rate_by_mode_season(ShipmentData(spark, data_dir).bronze)


def delay_rate_by_destination_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_rate_by_destination_state(ShipmentData(spark, data_dir).bronze)


def weekly_late_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_late_trend(ShipmentData(spark, data_dir).bronze)


def rolling_late_rate_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rolling_late_rate_by_carrier(ShipmentData(spark, data_dir).bronze)


def delay_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_days_histogram(ShipmentData(spark, data_dir).bronze)


def transit_days_percentiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.transit_days_percentiles_by_carrier(ShipmentData(spark, data_dir).bronze)


def approx_distance_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distance_weight_quantiles(ShipmentData(spark, data_dir).bronze)


def daily_volume_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_volume_by_origin(ShipmentData(spark, data_dir).bronze)


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ShipmentData(spark, data_dir)
    return R.join_coverage_audit(enrich(data.bronze, data.lookups, match_flags=True))


def validate_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ShipmentData(spark, data_dir)
    return R.validate_layer_counts(data.bronze, data.silver, ml_dataset(data.silver))


def lane_delay_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier lanes between states with at least 20 deliveries: volume and lateness."""
    return R.lane_delay_scorecard(ShipmentData(spark, data_dir).bronze, 20)


def stale_in_transit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-transit shipments already past their promised day, as of the latest landing day."""
    data = ShipmentData(spark, data_dir)
    as_of = data.inputs.feed.agg(F.max(F.to_date("ingested_at"))).first()[0]
    return R.stale_in_transit(data.bronze, as_of, 1)


def feed_landing_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily landed and rejected records against their trailing 28-day baseline."""
    return R.landing_volume_anomalies(ShipmentData(spark, data_dir).checked, 28)


def approx_distinct_shipments_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.approx_distinct_shipments_by_day(ShipmentData(spark, data_dir).inputs.feed)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.late_arrival_audit(ShipmentData(spark, data_dir).inputs.feed)


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.feed_quality_profile(ShipmentData(spark, data_dir).inputs.feed)


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.duplicate_record_report(ShipmentData(spark, data_dir).inputs.feed)


def status_update_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.status_update_lag(ShipmentData(spark, data_dir).checked)


def lookup_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.lookup_key_check(ShipmentData(spark, data_dir).inputs)


# Reference SQL (DuckDB) -------------------------------------------------------------------
# Each constant states, over views named after the source tables, what the report above with
# the matching name returns; the test suite compares the two.

_L = LAYERS_SQL


def _late_rate_sql(keys: str, where: str = "") -> str:
    return (
        _L
        + f"SELECT {keys}, count(*) AS delivered, count(*) FILTER (WHERE is_late) AS late, "
        f"(count(*) FILTER (WHERE is_late))::DOUBLE / count(*) AS late_rate "
        f"FROM delivered {where} GROUP BY ALL"
    )


RISK_DECISIONS_FIXED_SCORE_SQL = FIXED_SCORE_DECISIONS_SQL
TOTAL_SHIPMENTS_SQL = _L + "SELECT count(*) AS total_shipments FROM decisions"
DELIVERY_TIME_CURVE_BY_CARRIER_SQL = _L + """, lasting AS (
    SELECT carrier, delivery_status = 'Delivered' AS done,
           greatest(date_diff('day', order_date, CASE WHEN done THEN actual_delivery_date ELSE ingested_at::DATE END), 0)::INT AS day
    FROM bronze
), days AS (
    SELECT d.carrier, d.day, count(*) AS open, count(*) FILTER (l.done AND l.day = d.day) AS delivered
    FROM (SELECT DISTINCT carrier, day FROM lasting WHERE done) d JOIN lasting l ON l.carrier = d.carrier AND l.day >= d.day
    GROUP BY 1, 2
)
SELECT a.carrier, a.day, any_value(a.open) AS open, any_value(a.delivered) AS delivered, product(1 - b.delivered / b.open) AS share_open
FROM days a JOIN days b ON a.carrier = b.carrier AND b.day <= a.day GROUP BY 1, 2"""
LATE_DISTRIBUTION_SQL = (
    _L + "SELECT actual_delivery_date > expected_delivery_date AS is_late, count(*) AS shipments "
    "FROM bronze GROUP BY 1"
)
WEEKEND_DISTRIBUTION_SQL = _L + "SELECT is_weekend, count(*) AS shipments FROM silver GROUP BY 1"
CLASS_DISTRIBUTION_SQL = _L + "SELECT is_late, count(*) AS shipments FROM gold GROUP BY 1"
NULL_AUDIT_SQL = _L + """
SELECT s.*, g.gold_nulls FROM (
    SELECT sum(CASE WHEN avg_traffic_index IS NULL OR isnan(avg_traffic_index) THEN 1 ELSE 0 END) AS traffic_nulls,
           sum(CASE WHEN weather_severity_score IS NULL OR isnan(weather_severity_score) THEN 1 ELSE 0 END) AS weather_nulls,
           sum(CASE WHEN historical_delay_rate IS NULL OR isnan(historical_delay_rate) THEN 1 ELSE 0 END) AS rate_nulls,
           sum(CASE WHEN avg_delay_days IS NULL OR isnan(avg_delay_days) THEN 1 ELSE 0 END) AS days_nulls
    FROM silver) s,
   (SELECT sum(CASE WHEN avg_traffic_index IS NULL OR isnan(avg_traffic_index)
                     OR weather_severity_score IS NULL OR isnan(weather_severity_score)
                     OR historical_delay_rate IS NULL OR isnan(historical_delay_rate)
                     OR avg_delay_days IS NULL OR isnan(avg_delay_days) THEN 1 ELSE 0 END) AS gold_nulls
    FROM gold) g
"""
RISK_DISTRIBUTION_SQL = _L + "SELECT risk_category, count(*) AS shipments FROM decisions GROUP BY 1"
DELAY_RATE_BY_RISK_SQL = (
    _L + "SELECT risk_category, avg(is_late)::DOUBLE AS actual_delay_rate FROM decisions GROUP BY 1"
)
DELAY_RATE_BY_RISK_ROUNDED_SQL = (
    _L + "SELECT risk_category, round(avg(is_late)::DOUBLE, 3) AS actual_delay_rate "
    "FROM decisions GROUP BY 1"
)
RISK_SUMMARY_SQL = _L + """
SELECT risk_category, count(*) AS shipments,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share,
       avg(delay_risk_score) AS avg_risk_score,
       avg(is_late)::DOUBLE AS actual_delay_rate,
       min(recommended_action) AS recommended_action
FROM decisions GROUP BY 1
"""
TOP_HIGH_RISK_SQL = _L + """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY delay_risk_score DESC, shipment_id)::INTEGER AS rank,
           shipment_id, delay_risk_score, risk_category, recommended_action, is_late
    FROM decisions WHERE risk_category = 'High') WHERE rank <= 20
"""
RISKY_SHIPMENTS_SQL = _L + """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY delay_risk_score DESC, shipment_id)::INTEGER AS rank,
           shipment_id, delay_risk_score, recommended_action
    FROM decisions WHERE risk_category = 'High') WHERE rank <= 15
"""
WORST_RISK_CATEGORY_SQL = _L + """
SELECT risk_category, avg(is_late)::DOUBLE AS actual_delay_rate FROM decisions
GROUP BY 1 HAVING avg(is_late) IS NOT NULL
ORDER BY actual_delay_rate DESC, risk_category LIMIT 1
"""
ACTIONABLE_SHIPMENTS_SQL = _L + """
SELECT shipment_id, delay_risk_score, risk_category, recommended_action
FROM decisions WHERE risk_category IN ('Medium', 'High')
"""
_AUC_SQL = """
by_score AS (
    SELECT {g} delay_risk_score, count(*) FILTER (WHERE is_late = 1) AS p,
           count(*) FILTER (WHERE is_late = 0) AS n
    FROM decisions WHERE is_late IS NOT NULL GROUP BY ALL
),
cum AS (
    SELECT *, sum(n) OVER ({pg} ORDER BY delay_risk_score
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn
    FROM by_score
),
auc AS (
    SELECT {g} coalesce(sum(p), 0)::BIGINT AS positives, coalesce(sum(n), 0)::BIGINT AS negatives,
           CASE WHEN sum(p) > 0 AND sum(n) > 0
                THEN sum(p * (2 * cn - n))::DOUBLE / (2.0 * sum(p) * sum(n)) END AS roc_auc
    FROM cum {gb}
)
SELECT {out} FROM auc
"""
ROC_AUC_EXACT_SQL = _L + "," + _AUC_SQL.format(g="", pg="", gb="", out="roc_auc, positives, negatives")
AUC_BY_CARRIER_SQL = _L + "," + _AUC_SQL.format(
    g="carrier,", pg="PARTITION BY carrier", gb="GROUP BY carrier", out="carrier, positives, negatives, roc_auc"
)
CALIBRATION_BY_SCORE_DECILE_SQL = _L + """
, placed AS (
    SELECT delay_risk_score, is_late,
           row_number() OVER (ORDER BY delay_risk_score, shipment_id) AS pos,
           count(*) OVER () AS n
    FROM decisions WHERE is_late IS NOT NULL
)
SELECT ((pos * 10 + n - 1) // n)::INTEGER AS decile, count(*) AS shipments,
       avg(delay_risk_score) AS avg_score, avg(is_late)::DOUBLE AS late_rate,
       min(delay_risk_score) AS min_score, max(delay_risk_score) AS max_score
FROM placed GROUP BY 1
"""
PRECISION_AT_TOP_SHARE_SQL = _L + """
, placed AS (
    SELECT is_late, row_number() OVER (ORDER BY delay_risk_score DESC, shipment_id) AS pos,
           count(*) OVER () AS n, sum(is_late) OVER () AS all_late
    FROM decisions WHERE is_late IS NOT NULL
),
shares AS (SELECT unnest([1, 5, 10, 20]) AS pct)
SELECT pct / 100.0::DOUBLE AS top_share, flagged::BIGINT AS flagged, late::BIGINT AS late,
       late::DOUBLE / flagged AS precision,
       CASE WHEN all_late > 0 THEN late::DOUBLE / all_late END AS recall
FROM (
    SELECT pct, (pct * max(n) + 99) // 100 AS flagged, max(all_late) AS all_late,
           count(*) FILTER (WHERE pos <= (pct * n + 99) // 100 AND is_late = 1) AS late
    FROM shares, placed GROUP BY pct
)
"""
CONFUSION_AT_THRESHOLDS_SQL = _L + """
, t AS (SELECT unnest([0.3::DOUBLE, 0.7::DOUBLE]) AS threshold)
SELECT threshold,
       count(*) FILTER (WHERE delay_risk_score >= threshold AND is_late = 1) AS tp,
       count(*) FILTER (WHERE delay_risk_score >= threshold AND is_late = 0) AS fp,
       count(*) FILTER (WHERE NOT delay_risk_score >= threshold AND is_late = 1) AS fn,
       count(*) FILTER (WHERE NOT delay_risk_score >= threshold AND is_late = 0) AS tn
FROM t, decisions WHERE is_late IS NOT NULL GROUP BY threshold
"""
RISK_BAND_BY_CARRIER_SQL = _L + """
SELECT carrier, risk_category, count(*) AS shipments,
       (sum(count(*) FILTER (WHERE risk_category = 'High')) OVER (PARTITION BY carrier))::DOUBLE
         / sum(count(*)) OVER (PARTITION BY carrier) AS high_share
FROM decisions GROUP BY 1, 2
"""
RISK_BAND_BY_ORIGIN_CITY_SQL = _L + """
SELECT origin_city, risk_category, count(*) AS shipments, avg(delay_risk_score) AS avg_risk_score
FROM decisions GROUP BY 1, 2
"""
OPEN_SHIPMENT_WATCHLIST_SQL = _L + """
SELECT shipment_id, origin_city, destination_city, carrier, expected_delivery_date,
       delay_risk_score, risk_category, recommended_action
FROM decisions WHERE delivery_status = 'In Transit' AND risk_category IN ('Medium', 'High')
"""
EXPECTED_LATE_LOAD_BY_DAY_SQL = _L + """
SELECT expected_delivery_date, origin_city, count(*) AS shipments,
       sum(delay_risk_score) AS expected_late,
       count(*) FILTER (WHERE risk_category = 'High') AS high_risk
FROM decisions GROUP BY 1, 2
"""
ACTION_WORKLOAD_BY_ORIGIN_DAY_SQL = _L + """
SELECT order_date, origin_city, recommended_action, count(*) AS shipments
FROM decisions GROUP BY 1, 2, 3
"""
DELAY_RATE_BY_CARRIER_SQL = _L + """
SELECT carrier, count(*) AS delivered, count(*) FILTER (WHERE is_late) AS late,
       (count(*) FILTER (WHERE is_late))::DOUBLE / count(*) AS late_rate,
       avg(CASE WHEN is_late THEN actual_delivery_date - expected_delivery_date END)::DOUBLE
         AS avg_delay_days
FROM delivered GROUP BY 1
"""
CARRIER_SCORECARD_SQL = _L + """
, observed AS (
    SELECT carrier, count(*) AS delivered,
           (count(*) FILTER (WHERE is_late))::DOUBLE / count(*) AS observed_late_rate
    FROM delivered GROUP BY 1
)
SELECT coalesce(o.carrier, c.carrier) AS carrier, coalesce(o.delivered, 0) AS delivered,
       o.observed_late_rate, c.historical_delay_rate,
       o.observed_late_rate - c.historical_delay_rate AS gap
FROM observed o FULL OUTER JOIN carriers c ON o.carrier = c.carrier
"""
DELAY_RATE_BY_ROUTE_SQL = _L + """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, origin_city, destination_city)::INTEGER AS rank,
           origin_city, destination_city, count(*) AS delivered,
           count(*) FILTER (WHERE is_late) AS late,
           (count(*) FILTER (WHERE is_late))::DOUBLE / count(*) AS late_rate
    FROM delivered GROUP BY origin_city, destination_city) WHERE rank <= 25
"""
DELAY_RATE_BY_ORIGIN_MONTH_SQL = _late_rate_sql("origin_city, month(order_date)::INTEGER AS order_month")
DELAY_RATE_BY_DISTANCE_BAND_SQL = _late_rate_sql("(distance_km // 100 * 100)::BIGINT AS band_start")
DELAY_RATE_BY_MODE_SEASON_SQL = _late_rate_sql(
    "shipping_mode, CAST(month(order_date) IN (10, 11, 12) AS INTEGER) AS is_peak_season"
)
DELAY_RATE_BY_DESTINATION_STATE_SQL = _late_rate_sql("destination_state")
WEEKLY_LATE_TREND_SQL = _late_rate_sql("date_trunc('week', expected_delivery_date)::DATE AS week_start")
DELAY_RATE_BY_WEATHER_TYPE_SQL = _L + """
SELECT dominant_weather_type, count(*) AS labelled, count(*) FILTER (WHERE is_late) AS late,
       (count(*) FILTER (WHERE is_late))::DOUBLE / count(*) AS late_rate,
       avg(weather_severity_score) AS avg_severity
FROM silver WHERE is_late IS NOT NULL GROUP BY 1
"""
DELAY_RATE_BY_TRAFFIC_BAND_SQL = _L + """
SELECT (floor(avg_traffic_index * 10 + 1e-9) / 10)::DOUBLE AS band, count(*) AS labelled,
       count(*) FILTER (WHERE is_late) AS late,
       (count(*) FILTER (WHERE is_late))::DOUBLE / count(*) AS late_rate
FROM silver WHERE is_late IS NOT NULL GROUP BY 1
"""
ROLLING_LATE_RATE_BY_CARRIER_SQL = _L + """
, daily AS (
    SELECT carrier, expected_delivery_date AS day, count(*) AS delivered,
           count(*) FILTER (WHERE is_late) AS late
    FROM delivered GROUP BY 1, 2
)
SELECT a.carrier, a.day, sum(b.delivered) AS delivered_7d, sum(b.late) AS late_7d,
       sum(b.late)::DOUBLE / sum(b.delivered) AS late_rate_7d
FROM daily a JOIN daily b ON a.carrier = b.carrier AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY 1, 2
"""
DELAY_DAYS_HISTOGRAM_SQL = _L + """
SELECT (actual_delivery_date - expected_delivery_date)::INTEGER AS delay_days, count(*) AS shipments,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM delivered GROUP BY 1
"""
TRANSIT_DAYS_PERCENTILES_BY_CARRIER_SQL = _L + """
, h AS (
    SELECT carrier, (actual_delivery_date - order_date)::INTEGER AS t, count(*) AS n
    FROM delivered GROUP BY 1, 2
),
c AS (
    SELECT carrier, t, sum(n) OVER (PARTITION BY carrier ORDER BY t) AS cum,
           sum(n) OVER (PARTITION BY carrier) AS total
    FROM h
)
SELECT carrier, max(total)::BIGINT AS delivered,
       min(t) FILTER (WHERE cum * 100 >= total * 50) AS p50,
       min(t) FILTER (WHERE cum * 100 >= total * 90) AS p90,
       min(t) FILTER (WHERE cum * 100 >= total * 99) AS p99
FROM c GROUP BY 1
"""
DAILY_VOLUME_BY_ORIGIN_SQL = _L + """
SELECT order_date, origin_city, count(*) AS shipments,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY order_date) AS day_share
FROM bronze GROUP BY 1, 2
"""
JOIN_COVERAGE_AUDIT_SQL = _L + """
SELECT coalesce(carrier, 'ALL') AS carrier, count(*) AS shipments,
       count(*) FILTER (WHERE NOT weather_match) AS no_weather,
       count(*) FILTER (WHERE NOT traffic_match) AS no_traffic,
       count(*) FILTER (WHERE NOT carrier_match) AS no_carrier
FROM silver GROUP BY ROLLUP (carrier)
"""
VALIDATE_LAYER_COUNTS_SQL = _L + """
, c AS (
    SELECT 'bronze' AS layer, count(*) AS table_rows,
           count(actual_delivery_date > expected_delivery_date) AS labelled_rows,
           count(*) FILTER (WHERE actual_delivery_date > expected_delivery_date) AS late_rows
    FROM bronze
    UNION ALL
    SELECT 'silver', count(*), count(is_late), count(*) FILTER (WHERE is_late) FROM silver
    UNION ALL
    SELECT 'gold', count(*), count(is_late), count(*) FILTER (WHERE is_late = 1) FROM gold
)
SELECT *, CASE WHEN labelled_rows > 0 THEN late_rows::DOUBLE / labelled_rows END AS late_share FROM c
"""
LATE_ARRIVAL_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) * FROM shipment_feed),
l AS (
    SELECT (ingested_at::DATE - coalesce(actual_delivery_date, order_date))::INTEGER AS lag_days,
           count(*) AS records
    FROM r WHERE coalesce(actual_delivery_date, order_date) IS NOT NULL GROUP BY 1
)
SELECT lag_days, records,
       sum(records) OVER (ORDER BY lag_days)::DOUBLE / sum(records) OVER () AS cumulative_share
FROM l
"""
DUPLICATE_RECORD_REPORT_SQL = """
WITH per_shipment AS (
    SELECT shipment_id, count(DISTINCT record_id) AS records, count(*) AS rows
    FROM shipment_feed GROUP BY 1
)
SELECT sum(rows)::BIGINT AS rows, sum(records)::BIGINT AS distinct_records,
       (sum(rows) - sum(records))::BIGINT AS repeated_rows, count(*) AS shipments,
       count(*) FILTER (WHERE records >= 2) AS multi_record_shipments,
       max(records) AS max_records_per_shipment
FROM per_shipment
"""
STATUS_UPDATE_LAG_SQL = _L + """
, v AS (SELECT DISTINCT * FROM checked WHERE reason IS NULL),
cur AS (
    SELECT shipment_id, arg_max(delivery_status, (ingested_at, record_id)) AS status,
           arg_max(carrier, (ingested_at, record_id)) AS carrier, max(ingested_at) AS cur_at,
           min(ingested_at) FILTER (WHERE delivery_status = 'In Transit') AS first_transit
    FROM v GROUP BY 1
)
SELECT carrier, count(*) AS shipments,
       avg(epoch_us(cur_at) - epoch_us(first_transit)) / 3.6e9 AS avg_lag_hours,
       max(epoch_us(cur_at) - epoch_us(first_transit)) / 3.6e9 AS max_lag_hours
FROM cur WHERE status = 'Delivered' AND first_transit IS NOT NULL GROUP BY 1
"""
LANE_DELAY_SCORECARD_SQL = _L + """
SELECT origin_state, destination_state, carrier, count(*) AS delivered,
       count(*) FILTER (WHERE is_late) AS late,
       (count(*) FILTER (WHERE is_late))::DOUBLE / count(*) AS late_rate,
       avg(CASE WHEN is_late THEN actual_delivery_date - expected_delivery_date END)::DOUBLE AS avg_days_late
FROM delivered GROUP BY 1, 2, 3 HAVING count(*) >= 20
"""
STALE_IN_TRANSIT_REPORT_SQL = _L + """
, as_of AS (SELECT max(ingested_at::DATE) AS d FROM shipment_feed)
SELECT shipment_id, origin_city, destination_city, carrier, expected_delivery_date,
       (as_of.d - expected_delivery_date)::INTEGER AS days_overdue
FROM bronze, as_of
WHERE delivery_status = 'In Transit' AND as_of.d - expected_delivery_date >= 1
"""
FEED_LANDING_VOLUME_ANOMALIES_SQL = _L + """
, per_day AS (
    SELECT ingested_at::DATE AS day, count(*) AS records,
           count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
    FROM (SELECT DISTINCT ON (record_id) * FROM checked) GROUP BY 1
),
w AS (
    SELECT a.day, avg(b.records) AS trailing_mean, stddev_samp(b.records) AS trailing_stddev
    FROM per_day a LEFT JOIN per_day b ON b.day BETWEEN a.day - 28 AND a.day - 1
    GROUP BY a.day
)
SELECT p.day, p.records, p.rejected, p.rejected::DOUBLE / p.records AS reject_share,
       w.trailing_mean, w.trailing_stddev,
       CASE WHEN w.trailing_stddev > 0 THEN (p.records - w.trailing_mean) / w.trailing_stddev END AS z_score
FROM per_day p JOIN w USING (day)
"""
