"""Bronze: validate landed records, quarantine the bad ones, keep one current row per shipment.

The feed is append-only and dirty: exact repeats, status updates and corrections for the same
shipment, records landing out of order, text in case and spacing variants, NULLs and
impossible values. Bronze keeps, for each shipment, its latest valid record by
``(ingested_at, record_id)``; the state therefore depends only on the set of records landed,
never on their arrival order or on how the feed was cut into batches.

Scale notes: validation is a single projection, and the current row is chosen with a ``max(struct)``
aggregate after the records are dealt out by shipment. Most shipments have one or two records, so
combining them before the shuffle saves next to nothing, while it sorts every input split whole and
spills it to disk. A shipment with very many records streams through its task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy import schemas
from tardy.functions import is_missing, tidy
from tardy.operators.lookups import PreparedLookup, city_index

TIDY_COLUMNS = ["carrier", "shipping_mode", "delivery_status"]


def tidy_records(feed: DataFrame, cities: PreparedLookup) -> DataFrame:
    """Tidy the text of every landed record and resolve both cities against the master.

    Adds ``origin_known`` / ``destination_known``; city names take the master's spelling and
    states come from the master, so the feed's own state columns are not trusted.
    """
    master = cities.for_join()
    tidied = feed.select(
        "record_id",
        "shipment_id",
        "order_date",
        "expected_delivery_date",
        "actual_delivery_date",
        tidy("origin_city").alias("_origin_tidy"),
        tidy("destination_city").alias("_destination_tidy"),
        "distance_km",
        tidy("carrier").alias("carrier"),
        tidy("shipping_mode").alias("shipping_mode"),
        "shipment_weight_kg",
        tidy("delivery_status").alias("delivery_status"),
        "ingested_at",
        "source_file",
    )
    # Both ends join the same frame under two qualifiers and are renamed only afterwards, so
    # the two broadcasts are one plan and Spark builds and ships it once.
    o, d = master.alias("o"), master.alias("d")
    joined = tidied.join(o, tidied["_origin_tidy"] == F.col("o.city_key"), "left").join(
        d, F.col("_destination_tidy") == F.col("d.city_key"), "left"
    )
    return joined.select(
        "record_id",
        "shipment_id",
        "order_date",
        "expected_delivery_date",
        "actual_delivery_date",
        F.col("o.city_name").alias("origin_city"),
        F.col("d.city_name").alias("destination_city"),
        F.col("o.state").alias("origin_state"),
        F.col("d.state").alias("destination_state"),
        "distance_km",
        "carrier",
        "shipping_mode",
        "shipment_weight_kg",
        "delivery_status",
        "ingested_at",
        "source_file",
    )


def reject_reason() -> Column:
    """The first validation rule a tidied record breaks, or NULL for a valid record."""
    order = F.col("order_date")
    expected = F.col("expected_delivery_date")
    actual = F.col("actual_delivery_date")
    status = F.col("delivery_status")
    distance = F.col("distance_km")
    weight = F.col("shipment_weight_kg")
    rules = [
        ("missing_order_date", order.isNull()),
        ("bad_expected_date", expected.isNull() | (expected < order)),
        ("bad_status", status.isNull() | ~status.isin(*schemas.STATUSES)),
        ("bad_actual_date", (status == "Delivered") & (actual.isNull() | (actual < order))),
        ("unknown_city", F.col("origin_city").isNull() | F.col("destination_city").isNull()),
        ("missing_carrier", F.col("carrier").isNull() | (F.col("carrier") == "")),
        ("bad_mode", F.col("shipping_mode").isNull() | ~F.col("shipping_mode").isin(*schemas.MODES)),
        (
            "bad_distance",
            distance.isNull()
            | (distance < schemas.MIN_DISTANCE_KM)
            | (distance > schemas.MAX_DISTANCE_KM),
        ),
        (
            "bad_weight",
            is_missing(weight) | (weight <= 0) | (weight > schemas.MAX_WEIGHT_KG),
        ),
    ]
    out = None
    for reason, broken in rules:
        out = F.when(broken, reason) if out is None else out.when(broken, reason)
    return out


def check_records(feed: DataFrame, city_master: DataFrame) -> DataFrame:
    """Every landed record, tidied, with ``reason`` (NULL when the record is valid)."""
    return tidy_records(feed, city_index(city_master)).withColumn("reason", reject_reason())


def current_with_record_id(checked: DataFrame, columns: Sequence[str] = tuple(schemas.BRONZE_COLUMNS),
                           parts: dict[str, Column] | None = None) -> DataFrame:
    """One row per shipment: its latest valid record by (ingested_at, record_id), which merges compare.

    Only ``columns`` are shuffled. Spark cannot leave out parts of the record that is compared as a whole, so a job
    that needs few columns has to name them. Records are dealt out by shipment, or by ``parts``, which follow from
    the shipment id; rows then come in their order and carry them, and a table stored by them needs no further shuffle.
    """
    columns = [c for c in schemas.BRONZE_COLUMNS if c in {"shipment_id", "ingested_at", *columns}]
    rest = [c for c in columns if c not in ("shipment_id", "ingested_at")]
    parts = parts or {}
    latest = (
        checked.where(F.col("reason").isNull())
        .withColumns(parts)
        .repartition(*(parts or ["shipment_id"]))
        .groupBy(*parts, "shipment_id")
        .agg(F.max(F.struct("ingested_at", "record_id", *rest)).alias("_r"))
    )
    return latest.select("shipment_id", *[F.col(f"_r.{c}").alias(c) for c in [*columns[1:], "record_id"]], *parts)


def current_from_checked(checked: DataFrame, columns: Sequence[str] = tuple(schemas.BRONZE_COLUMNS)) -> DataFrame:
    """One row per shipment: ``columns`` of its latest valid record by (ingested_at, record_id)."""
    return current_with_record_id(checked, columns).drop("record_id")


def quarantine_from_checked(checked: DataFrame) -> DataFrame:
    """One row per distinct invalid record, with the first rule it breaks.

    Rows with equal ``record_id`` are copies of one landed record, so de-duplicating on the id
    (a shuffle of the invalid records only) counts each record once.
    """
    return (
        checked.where(F.col("reason").isNotNull())
        .select(*schemas.QUARANTINE_COLUMNS)
        .dropDuplicates(["record_id"])
    )


def current_shipments(feed: DataFrame, city_master: DataFrame) -> DataFrame:
    """Bronze rows: one current, valid, tidy row per shipment."""
    return current_from_checked(check_records(feed, city_master))


def quarantine_records(feed: DataFrame, city_master: DataFrame) -> DataFrame:
    """Every distinct landed record that fails validation, with its reason."""
    return quarantine_from_checked(check_records(feed, city_master))
