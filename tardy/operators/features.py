"""Silver and gold: join shipments to their risk lookups and build the model dataset.

All three joins are left outer equi-joins against small, checked lookups: no shipment is
added or lost, and a missing match leaves NULL attributes. Weather is looked up for the
origin city only. The gold table is one projection of silver (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy import schemas
from tardy.functions import is_late, is_peak_season, is_weekend
from tardy.operators.lookups import PreparedLookup, prepare_lookups


def _city_key(city: Column) -> Column:
    """Lookup key of a shipment's city. The master's spelling, as in "Rio de Janeiro", differs in case only."""
    return F.initcap(city)


def join_weather(shipments: DataFrame, weather: PreparedLookup, flag: str | None = None) -> DataFrame:
    """Origin-city weather; ``city`` is kept in the output and is NULL without a match."""
    w = weather.for_join()
    if flag:
        w = w.withColumn(flag, F.lit(True))
    joined = shipments.join(w, _city_key(shipments["origin_city"]) == w["city"], "left")
    return joined.withColumn("city", F.when(F.col("city").isNotNull(), F.col("origin_city")))


def join_traffic(shipments: DataFrame, traffic: PreparedLookup, flag: str | None = None) -> DataFrame:
    """Traffic index of the directed (origin_city, destination_city) route."""
    t = traffic.for_join().withColumnsRenamed({"origin_city": "_from", "destination_city": "_to"})
    if flag:
        t = t.withColumn(flag, F.lit(True))
    route = (_city_key(shipments["origin_city"]) == t["_from"]) & (_city_key(shipments["destination_city"]) == t["_to"])
    return shipments.join(t, route, "left").drop("_from", "_to")


def join_carrier(shipments: DataFrame, carriers: PreparedLookup, flag: str | None = None) -> DataFrame:
    """Historical delay rate and mean delay days of the carrier."""
    c = carriers.for_join()
    if flag:
        c = c.withColumn(flag, F.lit(True))
    return shipments.join(c, "carrier", "left")


def label_and_flags(df: DataFrame) -> DataFrame:
    """Adds ``is_late`` (boolean), ``is_weekend`` and ``is_peak_season`` (0/1)."""
    return df.withColumns(
        {
            "is_late": is_late(),
            "is_weekend": is_weekend("expected_delivery_date"),
            "is_peak_season": is_peak_season("order_date"),
        }
    )


class Lookups:
    """The three risk lookups, tidied, de-duplicated, key-checked and measured once."""

    def __init__(self, weather: DataFrame, traffic: DataFrame, carriers: DataFrame,
                 check_keys: bool = True, prepared: dict[str, PreparedLookup] | None = None):
        if prepared is None:
            prepared = prepare_lookups(
                {"weather_risk": weather, "traffic_risk": traffic, "carrier_reliability": carriers},
                check_keys,
            )
        self.weather = prepared["weather_risk"]
        self.traffic = prepared["traffic_risk"]
        self.carriers = prepared["carrier_reliability"]


def enrich(bronze: DataFrame, lookups: Lookups, match_flags: bool = False) -> DataFrame:
    """Bronze joined to weather, traffic and carrier, with label and calendar flags.

    With ``match_flags`` the output also carries ``weather_match``, ``traffic_match`` and
    ``carrier_match`` (NULL when the lookup had no row), for coverage audits.
    """
    df = join_weather(bronze, lookups.weather, "weather_match" if match_flags else None)
    df = join_traffic(df, lookups.traffic, "traffic_match" if match_flags else None)
    df = join_carrier(df, lookups.carriers, "carrier_match" if match_flags else None)
    return label_and_flags(df)


def shipment_features(bronze: DataFrame, lookups: Lookups) -> DataFrame:
    """The 22-column silver feature table."""
    return enrich(bronze, lookups).select(*schemas.SILVER_COLUMNS)


def fill_risk_defaults(df: DataFrame, defaults: dict[str, float] | None = None) -> DataFrame:
    """Replace a NULL or NaN risk value with its default; no other column is touched."""
    return df.fillna(defaults or schemas.RISK_DEFAULTS)


def ml_dataset(silver: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 10-column gold table: id, the eight features with defaults filled, integer label.

    ``keep`` carries extra silver columns (for example ``carrier``) through the same
    projection, for reports that need a shipment attribute next to its features.
    """
    extra = [c for c in (keep or []) if c not in schemas.GOLD_COLUMNS]
    df = fill_risk_defaults(silver.select("shipment_id", *schemas.FEATURES, "is_late", *extra))
    return df.select(
        "shipment_id",
        *schemas.FEATURES,
        F.col("is_late").cast("int").alias("is_late"),
        *extra,
    )
