"""Table schemas, feature order and the business constants of the delivery-risk jobs.

Every table the jobs read or write has an explicit ``StructType`` here, so that no job
depends on schema inference and a changed upstream file fails loudly at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The landed shipment feed, as the landing zone delivers it.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("shipment_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("expected_delivery_date", T.DateType()),
        T.StructField("actual_delivery_date", T.DateType()),
        T.StructField("origin_city", T.StringType()),
        T.StructField("destination_city", T.StringType()),
        T.StructField("origin_state", T.StringType()),
        T.StructField("destination_state", T.StringType()),
        T.StructField("distance_km", T.LongType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("shipping_mode", T.StringType()),
        T.StructField("shipment_weight_kg", T.DoubleType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Weather and traffic met by a shipment at a moment, as an outside service reports them.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("shipment_id", T.StringType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("weather_severity_score", T.DoubleType()),
        T.StructField("traffic_index", T.DoubleType()),
    ]
)

CITY_MASTER_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("state", T.StringType())]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("weather_severity_score", T.DoubleType()),
        T.StructField("dominant_weather_type", T.StringType()),
    ]
)

TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("origin_city", T.StringType()),
        T.StructField("destination_city", T.StringType()),
        T.StructField("avg_traffic_index", T.DoubleType()),
    ]
)

CARRIER_SCHEMA = T.StructType(
    [
        T.StructField("carrier", T.StringType()),
        T.StructField("historical_delay_rate", T.DoubleType()),
        T.StructField("avg_delay_days", T.DoubleType()),
    ]
)

# Keys of each lookup, used for uniqueness checks and joins.
LOOKUP_KEYS = {
    "city_master": ["city"],
    "weather_risk": ["city"],
    "traffic_risk": ["origin_city", "destination_city"],
    "carrier_reliability": ["carrier"],
}

LOOKUP_SCHEMAS = {
    "city_master": CITY_MASTER_SCHEMA,
    "weather_risk": WEATHER_SCHEMA,
    "traffic_risk": TRAFFIC_SCHEMA,
    "carrier_reliability": CARRIER_SCHEMA,
}

# Text columns of each lookup that are tidied before use.
LOOKUP_TEXT_COLUMNS = {
    "city_master": ["city", "state"],
    "weather_risk": ["city", "dominant_weather_type"],
    "traffic_risk": ["origin_city", "destination_city"],
    "carrier_reliability": ["carrier"],
}

# Bronze: one current row per shipment.
BRONZE_COLUMNS = [
    "shipment_id",
    "order_date",
    "expected_delivery_date",
    "actual_delivery_date",
    "origin_city",
    "destination_city",
    "origin_state",
    "destination_state",
    "distance_km",
    "carrier",
    "shipping_mode",
    "shipment_weight_kg",
    "delivery_status",
    "ingested_at",
]

# The stored form that merges keep up to date, with the record that each row comes from.
CURRENT_SCHEMA = (
    "shipment_id string, order_date date, expected_delivery_date date, actual_delivery_date date, "
    "origin_city string, destination_city string, origin_state string, destination_state string, "
    "distance_km bigint, carrier string, shipping_mode string, shipment_weight_kg double, "
    "delivery_status string, ingested_at timestamp_ntz, record_id bigint"
)

QUARANTINE_COLUMNS = ["record_id", "shipment_id", "reason", "ingested_at", "source_file"]
QUARANTINE_SCHEMA = "record_id bigint, shipment_id string, reason string, ingested_at timestamp_ntz, source_file string"

# Silver: the 22-column feature table. Joining by name moves the join keys to the front.
SILVER_COLUMNS = [
    "carrier",
    "origin_city",
    "destination_city",
    "shipment_id",
    "order_date",
    "expected_delivery_date",
    "actual_delivery_date",
    "origin_state",
    "destination_state",
    "distance_km",
    "shipping_mode",
    "shipment_weight_kg",
    "delivery_status",
    "city",
    "weather_severity_score",
    "dominant_weather_type",
    "avg_traffic_index",
    "historical_delay_rate",
    "avg_delay_days",
    "is_late",
    "is_weekend",
    "is_peak_season",
]

# Model features, in the order the models were trained with. The order is part of the model.
FEATURES = [
    "distance_km",
    "shipment_weight_kg",
    "avg_traffic_index",
    "weather_severity_score",
    "historical_delay_rate",
    "avg_delay_days",
    "is_weekend",
    "is_peak_season",
]

GOLD_COLUMNS = ["shipment_id", *FEATURES, "is_late"]

# Columns of a current shipment from which its gold row is made.
GOLD_SOURCES = [
    "shipment_id",
    "order_date",
    "expected_delivery_date",
    "actual_delivery_date",
    "origin_city",
    "destination_city",
    "distance_km",
    "carrier",
    "shipment_weight_kg",
]

# Values used when a shipment finds no risk entry (or the entry holds no value).
RISK_DEFAULTS = {
    "avg_traffic_index": 0.5,
    "weather_severity_score": 0.3,
    "historical_delay_rate": 0.2,
    "avg_delay_days": 1.0,
}

DECISION_COLUMNS = [
    "shipment_id",
    "delay_risk_score",
    "risk_category",
    "recommended_action",
    "is_late",
]

# Streamed decisions: with the record that each comes from, and whether it could be scored.
SCORED_RECORD_SCHEMA = (
    "shipment_id string, delay_risk_score double, risk_category string, recommended_action string, is_late int, "
    "ingested_at timestamp_ntz, record_id bigint, scored boolean, model string"
)

# Risk bands: a score below LOW_THRESHOLD is Low, below HIGH_THRESHOLD Medium, otherwise High.
LOW_THRESHOLD = 0.30
HIGH_THRESHOLD = 0.70

# Recommended action per risk band; any other band gets DEFAULT_ACTION.
ACTIONS = {
    "High": "Reroute shipment / Alert operations",
    "Medium": "Monitor shipment closely",
}
DEFAULT_ACTION = "No action required"

# Accepted values after tidying.
STATUSES = ["Delivered", "In Transit", "Cancelled"]
MODES = ["Road", "Air"]
PEAK_MONTHS = [10, 11, 12]

# Plausible ranges for a valid record.
MIN_DISTANCE_KM = 100
MAX_DISTANCE_KM = 2200
MAX_WEIGHT_KG = 50.0

# Bronze validation rules, in the order they are checked; a record is quarantined with the first it breaks.
REJECT_REASONS = [
    "missing_order_date",
    "bad_expected_date",
    "bad_status",
    "bad_actual_date",
    "unknown_city",
    "missing_carrier",
    "bad_mode",
    "bad_distance",
    "bad_weight",
]

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("feature_subset_strategy", T.StringType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("run_at", T.TimestampType()),
    ]
)
