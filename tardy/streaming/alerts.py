"""Alerts on shipments of which no delivery is reported, raised as time passes.

A shipment is silent from the start of the second day after its promised day on, for as long as its latest valid record
says that it is in transit. It alerts once, at the first moment at which that holds. Time is the feed's own: it has come as
far as the latest landed record, of whatever shipment and valid or not.

Three keyed tables are the stream's state: the current shipments, the alerts raised, and the time reached. Each
micro-batch raises the alerts of states that its records end, then those of all shipments whose time has come, with or
without news. A replayed batch raises nothing twice, and neither the cutting into batches nor a restart changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy import schemas
from tardy.operators import bronze as B
from tardy.plans.incremental import current_table
from tardy.plans.reference_sql import LAYERS_SQL
from tardy.sources.keyed import KeyedTable
from tardy.streaming.jobs import follow_feed, stream_root

#: Days after the promised day at whose start a shipment in transit counts as silent.
DAYS_OF_GRACE = 2
ALERT_SCHEMA = ("shipment_id string, carrier string, expected_delivery_date date, last_record_at timestamp_ntz, "
                "alerted_at timestamp_ntz")
ALERT_COLUMNS = ["shipment_id", "carrier", "expected_delivery_date", "last_record_at", "alerted_at"]

SILENT_SHIPMENTS_SQL = LAYERS_SQL + f""", states AS (
    SELECT shipment_id, ingested_at, arg_max(struct_pack(s := delivery_status, c := carrier, e := expected_delivery_date), record_id) AS r,
           lead(ingested_at) OVER (PARTITION BY shipment_id ORDER BY ingested_at) AS ends
    FROM checked WHERE reason IS NULL GROUP BY shipment_id, ingested_at
), silent AS (
    SELECT *, greatest(ingested_at, (r.e + INTERVAL {DAYS_OF_GRACE} DAY)::TIMESTAMP) AS alerted_at FROM states WHERE r.s = 'In Transit'
)
SELECT shipment_id, r.c AS carrier, r.e AS expected_delivery_date, ingested_at AS last_record_at, alerted_at
FROM silent WHERE (alerted_at < ends OR ends IS NULL) AND alerted_at <= (SELECT max(ingested_at) FROM shipment_feed)
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY alerted_at) = 1"""


def silent_states(states: DataFrame) -> DataFrame:
    """The states in transit, each with the time at which its shipment alerts if it holds for so long."""
    due = F.date_add("expected_delivery_date", DAYS_OF_GRACE).cast("timestamp_ntz")
    return states.where(F.col("delivery_status") == "In Transit").withColumns(
        {"last_record_at": F.col("ingested_at"), "alerted_at": F.greatest("ingested_at", due)})


def ended_states(records: DataFrame) -> DataFrame:
    """The states that a later record of their shipment ends, with that record's landing time as ``ends``.

    ``records`` are valid ones. Of records that land at one time, the one with the largest ``record_id`` is the state.
    """
    rest = [c for c in schemas.BRONZE_COLUMNS if c not in ("shipment_id", "ingested_at")]
    states = records.repartition("shipment_id").groupBy("shipment_id", "ingested_at").agg(F.max(F.struct("record_id", *rest)).alias("_r")).select(
        "shipment_id", "ingested_at", "_r.*")
    ends = F.lead("ingested_at").over(Window.partitionBy("shipment_id").orderBy("ingested_at"))
    return states.withColumn("ends", ends).where("ends IS NOT NULL")


def stream_alert_silent_shipments(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every shipment that was ever silent, with the time of its alert and its state then."""
    root = stream_root(spark, data_dir, "silent")
    shipments = current_table(spark, root)
    alerts = KeyedTable(spark, f"{root}/alerts", ALERT_SCHEMA, "shipment_id")
    clock = KeyedTable(spark, f"{root}/clock", "clock string, reached timestamp_ntz", "clock", ("reached",), buckets=1)

    def waiting() -> DataFrame:
        return silent_states(shipments.read()).join(alerts.read().select("shipment_id"), "shipment_id", "left_anti")

    def apply(checked: DataFrame) -> None:
        now = checked.agg(F.max("ingested_at").alias("reached")).where("reached IS NOT NULL")
        clock.merge(now.select(F.lit("feed").alias("clock"), "reached"))
        valid = checked.where(F.col("reason").isNull()).select(*schemas.BRONZE_COLUMNS, "record_id")
        before = shipments.read().join(valid.select("shipment_id").distinct(), "shipment_id", "left_semi")
        ended = silent_states(ended_states(valid.unionByName(before))).where("alerted_at < ends")
        first = ended.groupBy("shipment_id").agg(F.min(F.struct("alerted_at", *ALERT_COLUMNS[1:4])).alias("_a"))
        # An alert once stored stays as it is. These come first, as the next step forgets the ended states.
        alerts.merge(first.select("shipment_id", "_a.*").select(*ALERT_COLUMNS))
        shipments.merge(B.current_with_record_id(checked))
        # More records may still land at the very time reached, so only what fell due before it is settled.
        alerts.merge(waiting().join(F.broadcast(clock.read()), F.col("alerted_at") < F.col("reached")).select(*ALERT_COLUMNS))

    follow_feed(spark, data_dir, "silent", apply, max_files_per_trigger)
    due_now = waiting().join(F.broadcast(clock.read()), F.col("alerted_at") == F.col("reached"))
    return alerts.read().select(*ALERT_COLUMNS).union(due_now.select(*ALERT_COLUMNS))
