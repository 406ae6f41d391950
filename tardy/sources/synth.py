"""Seeded table generators for load and model tests.

Every value is a keyed draw (``tardy.functions.draw``) of the row's own key and a per-column
salt derived from the seed, so the same parameters give the same rows on any cluster, with any
partitioning. Rows are generated on the executors from ``spark.range``; only the member lists
(cities, carriers) are read from stored dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.functions import uniform_hundredths, uniform_int, weighted_choice

WEATHER_TYPES = ["Clear", "Rain", "Storm", "Fog"]
# Days the actual delivery lands after the promise, and their weights out of 100.
DELAY_CHOICES = [-1, 0, 1, 2, 3]
DELAY_WEIGHTS = [10, 55, 20, 10, 5]
MODES = ["Road", "Air"]
MODE_WEIGHTS = [70, 30]


def _salt(seed: int, column: str) -> str:
    return f"{seed}:{column}"


def indexed(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """A dimension table numbered 0..k-1 in key order, and k.

    Members are numbered with a window over the dimension table, never over generated rows.
    """
    members = df.dropDuplicates([key])
    k = members.count()
    numbered = members.withColumn("_i", F.row_number().over(Window.orderBy(key)) - 1)
    return numbered, k


def synth_delivery_dates(df: DataFrame, key: str = "id", seed: int = 42) -> DataFrame:
    """Adds order, promised and actual delivery dates drawn from each row's ``key``.

    Orders fall uniformly on 2023-01-01..2023-12-31; the promise is 2..6 days later; the actual
    delivery is the promise plus -1, 0, 1, 2 or 3 days with weights 10, 55, 20, 10, 5.
    """
    k = F.col(key)
    order = F.date_add(F.lit("2023-01-01").cast("date"), uniform_int(k, _salt(seed, "order"), 0, 364).cast("int"))
    promise = uniform_int(k, _salt(seed, "promise"), 2, 6).cast("int")
    delay = weighted_choice(k, _salt(seed, "delay"), DELAY_CHOICES, DELAY_WEIGHTS).cast("int")
    expected = F.date_add(order, promise)
    return df.withColumns(
        {
            "order_date": order,
            "expected_delivery_date": expected,
            "actual_delivery_date": F.date_add(expected, delay),
        }
    )


def synth_shipments(spark: SparkSession, cities: DataFrame, carriers: DataFrame, n: int = 10_000,
                    seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` shipments over the given cities (with states) and carriers."""
    city_idx, k = indexed(cities.select("city", "state"), "city")
    carrier_idx, m = indexed(carriers.select("carrier"), "carrier")
    if k < 2 or m < 1:
        raise ValueError("need at least two cities and one carrier")
    ids = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    key = F.col("id")
    base = ids.select(
        key,
        uniform_int(key, _salt(seed, "origin"), 0, k - 1).alias("_o"),
        uniform_int(key, _salt(seed, "destination_step"), 1, k - 1).alias("_step"),
        uniform_int(key, _salt(seed, "carrier"), 0, m - 1).alias("_c"),
        uniform_int(key, _salt(seed, "distance"), 100, 2200).alias("distance_km"),
        uniform_hundredths(key, _salt(seed, "weight"), 1, 50).alias("shipment_weight_kg"),
        weighted_choice(key, _salt(seed, "mode"), MODES, MODE_WEIGHTS).alias("shipping_mode"),
    ).withColumn("_d", (F.col("_o") + F.col("_step")) % k)
    base = synth_delivery_dates(base, "id", seed)
    o = city_idx.select(F.col("_i").alias("_o"), F.col("city").alias("origin_city"), F.col("state").alias("origin_state"))
    d = city_idx.select(F.col("_i").alias("_d"), F.col("city").alias("destination_city"), F.col("state").alias("destination_state"))
    c = carrier_idx.select(F.col("_i").alias("_c"), "carrier")
    rows = base.join(o, "_o").join(d, "_d").join(c, "_c")
    return rows.select(
        F.format_string("SHP%06d", key).alias("shipment_id"),
        "order_date",
        "expected_delivery_date",
        "actual_delivery_date",
        "origin_city",
        "destination_city",
        "origin_state",
        "destination_state",
        F.col("distance_km").cast("long"),
        "carrier",
        "shipping_mode",
        "shipment_weight_kg",
        F.lit("Delivered").alias("delivery_status"),
    )


def synth_weather_risk(cities: DataFrame, seed: int = 42) -> DataFrame:
    """One row per city: severity 0..1 at 2 decimals and an independent weather type."""
    key = F.col("city")
    return cities.select("city").dropDuplicates(["city"]).select(
        "city",
        uniform_hundredths(key, _salt(seed, "severity"), 0, 1).alias("weather_severity_score"),
        F.element_at(
            F.array(*[F.lit(t) for t in WEATHER_TYPES]),
            (uniform_int(key, _salt(seed, "weather_type"), 0, len(WEATHER_TYPES) - 1) + 1).cast("int"),
        ).alias("dominant_weather_type"),
    )


#: About how many city pairs one task makes.
PAIRS_PER_TASK = 1_000_000


def synth_traffic_risk(cities: DataFrame, seed: int = 42) -> DataFrame:
    """One row per ordered pair of distinct cities, each direction drawn on its own.

    Pairs are produced by an equi-join on a member number: origin ``i`` is paired with
    ``(i + s) mod k`` for every step ``s`` in 1..k-1, which enumerates each ordered pair of
    distinct cities exactly once without a theta or cross join.
    """
    city_idx, k = indexed(cities.select("city"), "city")
    # Each city brings k - 1 pairs, so the cities are dealt out before they are paired.
    steps = city_idx.repartition(2 + k * k // PAIRS_PER_TASK, "city").select(
        F.col("_i").alias("_o"), F.col("city").alias("origin_city"),
        F.explode(F.sequence(F.lit(1), F.lit(max(k - 1, 1)))).alias("_s"),
    ).where(F.lit(k) > 1)
    pairs = steps.withColumn("_d", (F.col("_o") + F.col("_s")) % k).join(
        city_idx.select(F.col("_i").alias("_d"), F.col("city").alias("destination_city")), "_d"
    )
    key = F.concat_ws("\u0001", "origin_city", "destination_city")
    return pairs.select(
        "origin_city",
        "destination_city",
        uniform_hundredths(key, _salt(seed, "traffic"), 0.2, 1.0).alias("avg_traffic_index"),
    )


def synth_carrier_reliability(carriers: DataFrame, seed: int = 42) -> DataFrame:
    """One row per carrier: delay rate 0.05..0.35 and mean delay 0.5..3.5 days, 2 decimals."""
    key = F.col("carrier")
    return carriers.select("carrier").dropDuplicates(["carrier"]).select(
        "carrier",
        uniform_hundredths(key, _salt(seed, "delay_rate"), 0.05, 0.35).alias("historical_delay_rate"),
        uniform_hundredths(key, _salt(seed, "delay_days"), 0.5, 3.5).alias("avg_delay_days"),
    )
