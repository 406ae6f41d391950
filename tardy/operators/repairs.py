"""Repairs of rejected records whose faults have one sure correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy import schemas
from tardy.functions import is_missing, tidy
from tardy.operators import bronze as B
from tardy.operators.lookups import PreparedLookup

METRES = 1000
#: The columns in which repairs are looked for, in their order.
REPAIRABLE = ["order_date", "expected_delivery_date", "origin_city", "destination_city", "carrier", "shipping_mode",
              "distance_km", "shipment_weight_kg"]


def _without_each_letter(name: Column) -> Column:
    """A name and all that is left of it without one of its letters. Names one edit apart share an entry."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), F.when(F.length(name) > 0, shorter).otherwise(F.array(F.lit("")))))


def near_cities(names: DataFrame, cities: DataFrame) -> DataFrame:
    """``(name, city_name)`` for each of ``names`` to which exactly one city is near.

    Near is a city whose name differs, ignoring case, by one inserted, deleted or replaced letter. Names are paired with
    cities over what they share without a letter, so most pairs are never formed.
    """
    known = cities.select("city_name", F.lower("city_key").alias("city"))
    a = names.select("name", F.explode(_without_each_letter(F.lower("name"))).alias("part")).where("name IS NOT NULL")
    b = known.select("city_name", "city", F.explode(_without_each_letter(F.col("city"))).alias("part"))
    near = a.join(b, "part").where(F.levenshtein(F.lower("name"), "city") == 1)
    only = near.groupBy("name").agg(F.min("city_name").alias("city_name"), F.max("city_name").alias("last"))
    return only.where("city_name = last").drop("last")


def repaired_records(feed: DataFrame, checked: DataFrame, cities: PreparedLookup) -> DataFrame:
    """The rejected records that are valid after repair, with the columns of the current shipments and ``repaired``, the names
    of the columns that changed.

    ``checked`` holds all records of ``feed`` with their rejection reason. In this order: a distance in metres becomes one in
    kilometres; an unknown city becomes the only city near it; whatever is still missing or invalid is taken from the shipment's
    latest valid record. Status and delivery date never change. Records without a sure repair are left out.
    """
    rejected = checked.where(F.col("reason").isNotNull()).select("record_id").distinct()
    ends = ("origin_city", "destination_city")
    raw = feed.join(rejected, "record_id", "left_semi").dropDuplicates(["record_id"]).withColumns({end: tidy(end) for end in ends})
    master = cities.for_join()
    names = raw.select(F.explode(F.array(*ends)).alias("name")).distinct()
    near = near_cities(names.join(master, F.col("name") == F.col("city_key"), "left_anti"), master)
    fixed = raw
    for end in ends:
        city = near.select(F.col("name").alias("_name"), F.col("city_name").alias("_city"))
        fixed = fixed.join(city, F.col(end) == F.col("_name"), "left")
        fixed = fixed.withColumn(end, F.coalesce("_city", end)).withColumn(f"_{end}", F.col("_city").isNotNull()).drop("_name", "_city")
    in_metres = F.col("distance_km").between(schemas.MIN_DISTANCE_KM * METRES, schemas.MAX_DISTANCE_KM * METRES)
    changes = fixed.select("record_id", *[f"_{end}" for end in ends], F.coalesce(in_metres, F.lit(False)).alias("_distance_km"))
    fixed = fixed.withColumn("distance_km", F.when(in_metres, F.floor(F.col("distance_km") / METRES)).otherwise(F.col("distance_km")))
    rows = B.tidy_records(fixed, cities).join(changes, "record_id")

    donors = B.current_with_record_id(checked)
    donors = donors.select("shipment_id", F.struct(*REPAIRABLE, "origin_state", "destination_state").alias("donor"))
    rows = rows.join(donors, "shipment_id", "left")
    distance, weight = F.col("distance_km"), F.col("shipment_weight_kg")
    broken = {
        "order_date": F.col("order_date").isNull(),
        "expected_delivery_date": F.col("expected_delivery_date").isNull() | (F.col("expected_delivery_date") < F.col("order_date")),
        "origin_city": F.col("origin_city").isNull(),
        "destination_city": F.col("destination_city").isNull(),
        "carrier": F.coalesce("carrier", F.lit("")) == "",
        "shipping_mode": ~F.coalesce(F.col("shipping_mode").isin(*schemas.MODES), F.lit(False)),
        "distance_km": ~F.coalesce(distance.between(schemas.MIN_DISTANCE_KM, schemas.MAX_DISTANCE_KM), F.lit(False)),
        "shipment_weight_kg": is_missing(weight) | (weight <= 0) | (weight > schemas.MAX_WEIGHT_KG),
    }
    for column in REPAIRABLE:
        rows = rows.withColumn("_given", broken[column] & F.col("donor").isNotNull())
        taken = [column] if not column.endswith("_city") else [column, column.replace("_city", "_state")]
        rows = rows.withColumns({c: F.when(F.col("_given"), F.col(f"donor.{c}")).otherwise(F.col(c)) for c in taken})
        before = F.col(f"_{column}") if f"_{column}" in rows.columns else F.lit(False)
        rows = rows.withColumn(f"_{column}", F.col("_given") | before)
    named = F.array_compact(F.array(*[F.when(F.col(f"_{c}"), F.lit(c)) for c in sorted(REPAIRABLE)]))
    return rows.where(B.reject_reason().isNull()).select("record_id", *schemas.BRONZE_COLUMNS, named.alias("repaired"))
