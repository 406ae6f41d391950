"""DuckDB SQL that states what the layer frames hold, for checking the Spark jobs.

``tidy_sql`` spells the text-tidying rule in DuckDB; ``LAYERS_SQL`` is a ``WITH`` prelude
defining ``checked``, ``bronze``, ``quarantine``, ``silver``, ``gold`` and ``decisions`` over
views named after the source tables. Report SQL elsewhere appends one final ``SELECT``.
"""

from __future__ import annotations


def tidy_sql(col: str) -> str:
    """NFC, whitespace runs to one space, trimmed, each space-separated word capitalised."""
    squeezed = f"trim(regexp_replace(nfc_normalize({col}), '\\s+', ' ', 'g'))"
    return (
        f"array_to_string(list_transform(string_split({squeezed}, ' '), "
        f"lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ')"
    )


LAYERS_SQL = f"""
WITH master AS (
    SELECT {tidy_sql('city')} AS city_key, city AS city_name, state FROM city_master
),
tidied AS (
    SELECT record_id, shipment_id, order_date, expected_delivery_date, actual_delivery_date,
           {tidy_sql('origin_city')} AS o_key, {tidy_sql('destination_city')} AS d_key,
           distance_km, {tidy_sql('carrier')} AS carrier, {tidy_sql('shipping_mode')} AS shipping_mode,
           shipment_weight_kg, {tidy_sql('delivery_status')} AS delivery_status,
           ingested_at, source_file
    FROM shipment_feed
),
checked AS (
    SELECT t.record_id, t.shipment_id, t.order_date, t.expected_delivery_date, t.actual_delivery_date,
           o.city_name AS origin_city, d.city_name AS destination_city,
           o.state AS origin_state, d.state AS destination_state,
           t.distance_km, t.carrier, t.shipping_mode, t.shipment_weight_kg, t.delivery_status,
           t.ingested_at, t.source_file,
           CASE
             WHEN t.order_date IS NULL THEN 'missing_order_date'
             WHEN t.expected_delivery_date IS NULL OR t.expected_delivery_date < t.order_date
               THEN 'bad_expected_date'
             WHEN t.delivery_status IS NULL
                  OR t.delivery_status NOT IN ('Delivered', 'In Transit', 'Cancelled') THEN 'bad_status'
             WHEN t.delivery_status = 'Delivered'
                  AND (t.actual_delivery_date IS NULL OR t.actual_delivery_date < t.order_date)
               THEN 'bad_actual_date'
             WHEN o.city_name IS NULL OR d.city_name IS NULL THEN 'unknown_city'
             WHEN t.carrier IS NULL OR t.carrier = '' THEN 'missing_carrier'
             WHEN t.shipping_mode IS NULL OR t.shipping_mode NOT IN ('Road', 'Air') THEN 'bad_mode'
             WHEN t.distance_km IS NULL OR t.distance_km < 100 OR t.distance_km > 2200 THEN 'bad_distance'
             WHEN t.shipment_weight_kg IS NULL OR isnan(t.shipment_weight_kg)
                  OR t.shipment_weight_kg <= 0 OR t.shipment_weight_kg > 50 THEN 'bad_weight'
           END AS reason
    FROM tidied t
    LEFT JOIN master o ON t.o_key = o.city_key
    LEFT JOIN master d ON t.d_key = d.city_key
),
bronze AS (
    SELECT shipment_id, order_date, expected_delivery_date, actual_delivery_date,
           origin_city, destination_city, origin_state, destination_state, distance_km,
           carrier, shipping_mode, shipment_weight_kg, delivery_status, ingested_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id
                                     ORDER BY ingested_at DESC, record_id DESC) AS rn
        FROM checked WHERE reason IS NULL
    ) WHERE rn = 1
),
quarantine AS (
    SELECT DISTINCT record_id, shipment_id, reason, ingested_at, source_file
    FROM checked WHERE reason IS NOT NULL
),
weather AS (
    SELECT DISTINCT {tidy_sql('city')} AS city, weather_severity_score,
           {tidy_sql('dominant_weather_type')} AS dominant_weather_type
    FROM weather_risk
),
traffic AS (
    SELECT DISTINCT {tidy_sql('origin_city')} AS origin_city,
           {tidy_sql('destination_city')} AS destination_city, avg_traffic_index
    FROM traffic_risk
),
carriers AS (
    SELECT DISTINCT {tidy_sql('carrier')} AS carrier, historical_delay_rate, avg_delay_days
    FROM carrier_reliability
),
silver AS (
    SELECT b.carrier, b.origin_city, b.destination_city, b.shipment_id, b.order_date,
           b.expected_delivery_date, b.actual_delivery_date, b.origin_state, b.destination_state,
           b.distance_km, b.shipping_mode, b.shipment_weight_kg, b.delivery_status,
           w.city, w.weather_severity_score, w.dominant_weather_type, t.avg_traffic_index,
           c.historical_delay_rate, c.avg_delay_days,
           b.actual_delivery_date > b.expected_delivery_date AS is_late,
           CAST(dayofweek(b.expected_delivery_date) IN (0, 6) AS INTEGER) AS is_weekend,
           CAST(month(b.order_date) IN (10, 11, 12) AS INTEGER) AS is_peak_season,
           b.ingested_at,
           w.city IS NOT NULL AS weather_match,
           t.origin_city IS NOT NULL AS traffic_match,
           c.carrier IS NOT NULL AS carrier_match
    FROM bronze b
    LEFT JOIN weather w ON b.origin_city = w.city
    LEFT JOIN traffic t ON b.origin_city = t.origin_city AND b.destination_city = t.destination_city
    LEFT JOIN carriers c ON b.carrier = c.carrier
),
gold AS (
    SELECT shipment_id, distance_km, shipment_weight_kg,
           CASE WHEN avg_traffic_index IS NULL OR isnan(avg_traffic_index) THEN 0.5
                ELSE avg_traffic_index END::DOUBLE AS avg_traffic_index,
           CASE WHEN weather_severity_score IS NULL OR isnan(weather_severity_score) THEN 0.3
                ELSE weather_severity_score END::DOUBLE AS weather_severity_score,
           CASE WHEN historical_delay_rate IS NULL OR isnan(historical_delay_rate) THEN 0.2
                ELSE historical_delay_rate END::DOUBLE AS historical_delay_rate,
           CASE WHEN avg_delay_days IS NULL OR isnan(avg_delay_days) THEN 1.0
                ELSE avg_delay_days END::DOUBLE AS avg_delay_days,
           is_weekend, is_peak_season, CAST(is_late AS INTEGER) AS is_late,
           carrier, origin_city, destination_city, order_date, expected_delivery_date, delivery_status
    FROM silver
),
scored AS (
    SELECT *,
           CASE WHEN points IS NULL THEN NULL
                ELSE CAST(least(1000, greatest(0, points)) AS DOUBLE) / 1000 END AS delay_risk_score
    FROM (
        SELECT *, distance_km // 3 + 300 * is_peak_season + 20 * is_weekend
                  + CAST(round(100 * avg_traffic_index) AS BIGINT) - 200 AS points
        FROM gold
    )
),
decisions AS (
    SELECT shipment_id, delay_risk_score,
           CASE WHEN delay_risk_score < 0.3::DOUBLE THEN 'Low'
                WHEN delay_risk_score < 0.7::DOUBLE THEN 'Medium' ELSE 'High' END AS risk_category,
           CASE WHEN delay_risk_score < 0.3::DOUBLE THEN 'No action required'
                WHEN delay_risk_score < 0.7::DOUBLE THEN 'Monitor shipment closely'
                ELSE 'Reroute shipment / Alert operations' END AS recommended_action,
           is_late,
           carrier, origin_city, destination_city, order_date, expected_delivery_date, delivery_status
    FROM scored
),
delivered AS (
    SELECT *, actual_delivery_date > expected_delivery_date AS is_late
    FROM bronze WHERE delivery_status = 'Delivered'
)
"""

_BRONZE_COLS = (
    "shipment_id, order_date, expected_delivery_date, actual_delivery_date, origin_city, "
    "destination_city, origin_state, destination_state, distance_km, carrier, shipping_mode, "
    "shipment_weight_kg, delivery_status, ingested_at"
)
_SILVER_COLS = (
    "carrier, origin_city, destination_city, shipment_id, order_date, expected_delivery_date, "
    "actual_delivery_date, origin_state, destination_state, distance_km, shipping_mode, "
    "shipment_weight_kg, delivery_status, city, weather_severity_score, dominant_weather_type, "
    "avg_traffic_index, historical_delay_rate, avg_delay_days, is_late, is_weekend, is_peak_season"
)
_GOLD_COLS = (
    "shipment_id, distance_km, shipment_weight_kg, avg_traffic_index, weather_severity_score, "
    "historical_delay_rate, avg_delay_days, is_weekend, is_peak_season, is_late"
)

CURRENT_SHIPMENTS_SQL = LAYERS_SQL + f"SELECT {_BRONZE_COLS} FROM bronze"
QUARANTINED_RECORDS_SQL = LAYERS_SQL + "SELECT * FROM quarantine"
SHIPMENT_FEATURES_SQL = LAYERS_SQL + f"SELECT {_SILVER_COLS} FROM silver"
ML_DELAY_DATASET_SQL = LAYERS_SQL + f"SELECT {_GOLD_COLS} FROM gold"
FIXED_SCORE_DECISIONS_SQL = (
    LAYERS_SQL
    + "SELECT shipment_id, delay_risk_score, risk_category, recommended_action, is_late FROM decisions"
)
