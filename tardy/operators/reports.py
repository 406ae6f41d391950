"""Report queries over the layer tables: counts, late rates, bands, rankings and audits.

Every grouped report is a partial + final hash aggregate, so a hot key (the hub city, the
largest carrier, the Medium band) is combined map-side before the shuffle. Windows run only
over already aggregated rows (a few per group), never over raw shipments. Top-k queries use
``orderBy().limit()``, which Spark plans as a per-partition top-k followed by a merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardy import schemas
from tardy.functions import delay_days, is_late, is_peak_season, late_counts, week_start
from tardy.operators.ranking import prefix_sums, with_positions


def _rank(df: DataFrame, order: list) -> DataFrame:
    """Numbers an already limited (small) result 1..k in the given order."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# Decision reports -------------------------------------------------------------------------


def total_shipments(decisions: DataFrame) -> DataFrame:
    """One row with the number of decision rows (0 for an empty table)."""
    return decisions.agg(F.count(F.lit(1)).alias("total_shipments"))


def risk_distribution(decisions: DataFrame) -> DataFrame:
    """Shipments per risk category that occurs."""
    return decisions.groupBy("risk_category").agg(F.count(F.lit(1)).alias("shipments"))


def delay_rate_by_risk(decisions: DataFrame, digits: int | None = None) -> DataFrame:
    """Mean late label per risk category over labelled rows; optionally rounded half up."""
    rate = F.avg(F.col("is_late").cast("double"))
    if digits is not None:
        rate = F.round(rate, digits)
    return decisions.groupBy("risk_category").agg(rate.alias("actual_delay_rate"))


def risk_summary(decisions: DataFrame) -> DataFrame:
    """Per band: size, share of all decisions, mean score, delay rate and action."""
    per_band = decisions.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("delay_risk_score").alias("avg_risk_score"),
        F.avg(F.col("is_late").cast("double")).alias("actual_delay_rate"),
        F.min("recommended_action").alias("recommended_action"),
    )
    # At most three rows: a global window is free here.
    share = F.col("shipments") / F.sum("shipments").over(Window.partitionBy())
    return per_band.select(
        "risk_category",
        "shipments",
        share.cast("double").alias("share"),
        "avg_risk_score",
        "actual_delay_rate",
        "recommended_action",
    )


def top_risk(decisions: DataFrame, k: int, columns: list[str]) -> DataFrame:
    """The ``k`` highest-scoring High rows, ties to the lower shipment id, ranked 1..k."""
    order = [F.col("delay_risk_score").desc(), F.col("shipment_id").asc()]
    top = decisions.where(F.col("risk_category") == "High").orderBy(*order).limit(k)
    return _rank(top, order).select("rank", *columns)


def top_high_risk(decisions: DataFrame, k: int = 20) -> DataFrame:
    return top_risk(decisions, k, schemas.DECISION_COLUMNS)


def risky_shipments(decisions: DataFrame, k: int = 15) -> DataFrame:
    return top_risk(decisions, k, ["shipment_id", "delay_risk_score", "recommended_action"])


def worst_risk_category(decisions: DataFrame) -> DataFrame:
    """The band with the highest delay rate (ties to the first name), if any band has a rate."""
    rates = delay_rate_by_risk(decisions).where(F.col("actual_delay_rate").isNotNull())
    return rates.orderBy(F.col("actual_delay_rate").desc(), F.col("risk_category").asc()).limit(1)


def actionable_shipments(decisions: DataFrame) -> DataFrame:
    """Every Medium and High decision with its score and action."""
    return decisions.where(F.col("risk_category").isin("Medium", "High")).select(
        "shipment_id", "delay_risk_score", "risk_category", "recommended_action"
    )


def risk_band_by_carrier(decisions: DataFrame) -> DataFrame:
    """Shipments per (carrier, band) and the carrier's share of High rows."""
    per = decisions.groupBy("carrier", "risk_category").agg(F.count(F.lit(1)).alias("shipments"))
    w = Window.partitionBy("carrier")
    high = F.sum(F.when(F.col("risk_category") == "High", F.col("shipments")).otherwise(0)).over(w)
    return per.withColumn("high_share", (high / F.sum("shipments").over(w)).cast("double"))


def risk_band_by_origin_city(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("origin_city", "risk_category").agg(
        F.count(F.lit(1)).alias("shipments"), F.avg("delay_risk_score").alias("avg_risk_score")
    )


def open_shipment_watchlist(decisions: DataFrame) -> DataFrame:
    """In-transit shipments whose decision is Medium or High."""
    return decisions.where(
        (F.col("delivery_status") == "In Transit") & F.col("risk_category").isin("Medium", "High")
    ).select(
        "shipment_id",
        "origin_city",
        "destination_city",
        "carrier",
        "expected_delivery_date",
        "delay_risk_score",
        "risk_category",
        "recommended_action",
    )


def expected_late_load_by_day(decisions: DataFrame) -> DataFrame:
    """Per promised day and origin: shipments, summed risk (expected late arrivals), High count."""
    return decisions.groupBy("expected_delivery_date", "origin_city").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("delay_risk_score").alias("expected_late"),
        F.count(F.when(F.col("risk_category") == "High", 1)).alias("high_risk"),
    )


def action_workload_by_origin_day(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("order_date", "origin_city", "recommended_action").agg(
        F.count(F.lit(1)).alias("shipments")
    )


def confusion_at_thresholds(decisions: DataFrame, thresholds=(0.30, 0.70)) -> DataFrame:
    """tp, fp, fn, tn when a labelled row is flagged at score >= threshold; one pass."""
    labelled = decisions.where(F.col("is_late").isNotNull())
    late = F.col("is_late") == 1
    cells = []
    for i, t in enumerate(thresholds):
        flagged = F.col("delay_risk_score") >= F.lit(t)
        cells += [
            F.count(F.when(flagged & late, 1)).alias(f"tp{i}"),
            F.count(F.when(flagged & ~late, 1)).alias(f"fp{i}"),
            F.count(F.when(~flagged & late, 1)).alias(f"fn{i}"),
            F.count(F.when(~flagged & ~late, 1)).alias(f"tn{i}"),
        ]
    one = labelled.agg(*cells)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"tp{i}").alias("tp"),
                F.col(f"fp{i}").alias("fp"),
                F.col(f"fn{i}").alias("fn"),
                F.col(f"tn{i}").alias("tn"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return one.select(F.inline(rows))


def calibration_by_score_decile(decisions: DataFrame) -> DataFrame:
    """Ten equal groups of labelled rows in (score, shipment_id) order: mean score vs late rate."""
    labelled = decisions.where(F.col("is_late").isNotNull()).select(
        "shipment_id", "delay_risk_score", "is_late"
    )
    order = [F.col("delay_risk_score").asc_nulls_first(), F.col("shipment_id").asc()]
    placed = with_positions(labelled, order, with_total=True)
    # Decile d holds positions (d-1)*n/10 < p <= d*n/10, that is d = ceil(10 * p / n).
    n = F.col("position_total")
    decile = ((F.col("position") * 10 + n - 1) / n).cast("long").cast("int")
    return (
        placed.withColumn("decile", decile)
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.avg("delay_risk_score").alias("avg_score"),
            F.avg(F.col("is_late").cast("double")).alias("late_rate"),
            F.min("delay_risk_score").alias("min_score"),
            F.max("delay_risk_score").alias("max_score"),
        )
    )


def precision_at_top_share(decisions: DataFrame, percents=(1, 5, 10, 20)) -> DataFrame:
    """Precision and recall among the top 1/5/10/20% of labelled rows by score."""
    labelled = decisions.where(F.col("is_late").isNotNull()).select(
        "shipment_id", "delay_risk_score", "is_late"
    )
    order = [F.col("delay_risk_score").desc_nulls_last(), F.col("shipment_id").asc()]
    placed = prefix_sums(
        labelled, order, {"position": F.lit(1).cast("long"), "late_seen": F.col("is_late").cast("long")},
        with_totals=True,
    )
    n = F.col("position_total")

    def flagged(p: int):
        return ((n * p + 99) / 100).cast("long")  # ceil(p% of n), exact in integers

    one = placed.agg(
        F.max("position_total").alias("n"),
        F.max("late_seen_total").alias("all_late"),
        *[F.max(flagged(p)).alias(f"flagged{p}") for p in percents],
        *[F.count(F.when((F.col("position") <= flagged(p)) & (F.col("is_late") == 1), 1)).alias(f"late{p}")
          for p in percents],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(p / 100.0).alias("top_share"),
                F.coalesce(F.col(f"flagged{p}"), F.lit(0)).cast("long").alias("flagged"),
                F.col(f"late{p}").alias("late"),
                F.when(F.col(f"flagged{p}") > 0, F.col(f"late{p}") / F.col(f"flagged{p}")).cast("double").alias("precision"),
                F.when(F.col("all_late") > 0, F.col(f"late{p}") / F.col("all_late")).cast("double").alias("recall"),
            )
            for p in percents
        ]
    )
    return one.select(F.inline(rows))


# Bronze reports ---------------------------------------------------------------------------


def delivered(bronze: DataFrame) -> DataFrame:
    """Delivered current shipments with their boolean ``is_late``."""
    return bronze.where(F.col("delivery_status") == "Delivered").withColumn("is_late", is_late())


def late_distribution(bronze: DataFrame) -> DataFrame:
    """Current shipments per late value: true, false, or NULL (no delivery date yet)."""
    return bronze.groupBy(is_late().alias("is_late")).agg(F.count(F.lit(1)).alias("shipments"))


def delay_rate_by(bronze: DataFrame, *keys) -> DataFrame:
    """Delivered, late and late rate of delivered shipments, grouped by ``keys``."""
    return delivered(bronze).groupBy(*keys).agg(*late_counts())


def delay_rate_by_carrier(bronze: DataFrame) -> DataFrame:
    late = F.col("is_late")
    return delivered(bronze).groupBy("carrier").agg(
        *late_counts(),
        F.avg(F.when(late, delay_days()).cast("double")).alias("avg_delay_days"),
    )


def carrier_scorecard(bronze: DataFrame, carriers: DataFrame) -> DataFrame:
    """Observed late rate next to the lookup's historical rate, for every carrier on either side."""
    observed = delay_rate_by(bronze, "carrier").select(
        "carrier", "delivered", F.col("late_rate").alias("observed_late_rate")
    )
    history = carriers.select("carrier", "historical_delay_rate")
    both = observed.join(history, "carrier", "full_outer")
    return both.select(
        "carrier",
        F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
        "observed_late_rate",
        "historical_delay_rate",
        (F.col("observed_late_rate") - F.col("historical_delay_rate")).alias("gap"),
    )


def refreshed_carrier_reliability(bronze: DataFrame) -> DataFrame:
    """The carrier lookup rebuilt from observed deliveries, at 2 decimals."""
    per = delay_rate_by_carrier(bronze)
    return per.select(
        "carrier",
        F.round("late_rate", 2).alias("historical_delay_rate"),
        F.round("avg_delay_days", 2).alias("avg_delay_days"),
    )


def delay_rate_by_route(bronze: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` busiest directed routes by delivered shipments, with their late rate."""
    order = [F.col("delivered").desc(), F.col("origin_city").asc(), F.col("destination_city").asc()]
    top = delay_rate_by(bronze, "origin_city", "destination_city").orderBy(*order).limit(k)
    return _rank(top, order).select(
        "rank", "origin_city", "destination_city", "delivered", "late", "late_rate"
    )


def delay_rate_by_origin_month(bronze: DataFrame) -> DataFrame:
    return delay_rate_by(bronze, "origin_city", F.month("order_date").alias("order_month"))


def delay_rate_by_distance_band(bronze: DataFrame) -> DataFrame:
    band = (F.expr("distance_km div 100") * 100).cast("long").alias("band_start")
    return delay_rate_by(bronze, band)


def delay_rate_by_mode_season(bronze: DataFrame) -> DataFrame:
    return delay_rate_by(bronze, "shipping_mode", is_peak_season("order_date").alias("is_peak_season"))


def delay_rate_by_destination_state(bronze: DataFrame) -> DataFrame:
    return delay_rate_by(bronze, "destination_state")


def weekly_late_trend(bronze: DataFrame) -> DataFrame:
    return delay_rate_by(bronze, week_start("expected_delivery_date").alias("week_start"))


def rolling_late_rate_by_carrier(bronze: DataFrame, days: int = 7) -> DataFrame:
    """Per carrier and expected day: delivered and late over the last ``days`` calendar days."""
    daily = delay_rate_by(bronze, "carrier", F.col("expected_delivery_date").alias("day"))
    # Aggregated rows: at most one per carrier and day, so the per-carrier window stays small.
    w = (
        Window.partitionBy("carrier")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select(
        "carrier",
        "day",
        F.sum("delivered").over(w).alias("delivered_7d"),
        F.sum("late").over(w).alias("late_7d"),
    ).withColumn("late_rate_7d", (F.col("late_7d") / F.col("delivered_7d")).cast("double"))


def delay_days_histogram(bronze: DataFrame) -> DataFrame:
    per = delivered(bronze).groupBy(delay_days().alias("delay_days")).agg(
        F.count(F.lit(1)).alias("shipments")
    )
    # One row per distinct delay value: a small global window.
    share = F.col("shipments") / F.sum("shipments").over(Window.partitionBy())
    return per.withColumn("share", share.cast("double"))


def transit_days_percentiles_by_carrier(bronze: DataFrame, percents=(50, 90, 99)) -> DataFrame:
    """Nearest-rank percentiles of transit days per carrier, from a per-day histogram."""
    transit = F.datediff("actual_delivery_date", "order_date").alias("transit_days")
    hist = delivered(bronze).groupBy("carrier", transit).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("carrier").orderBy("transit_days")
    cum = hist.select(
        "carrier",
        "transit_days",
        F.sum("n").over(w).alias("cum"),
        F.sum("n").over(Window.partitionBy("carrier")).alias("delivered"),
    )
    picks = [
        F.min(F.when(F.col("cum") * 100 >= F.col("delivered") * p, F.col("transit_days"))).alias(f"p{p}")
        for p in percents
    ]
    return cum.groupBy("carrier").agg(F.max("delivered").alias("delivered"), *picks)


def approx_distance_weight_quantiles(bronze: DataFrame, qs=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches, merged across tasks) per mode."""
    probs = F.array(*[F.lit(q) for q in qs])
    per_mode = bronze.groupBy("shipping_mode").agg(
        F.percentile_approx("distance_km", probs, 10000).alias("d"),
        F.percentile_approx("shipment_weight_kg", probs, 10000).alias("w"),
    )
    zipped = F.arrays_zip(probs.alias("q"), F.col("d").alias("distance_km_q"), F.col("w").alias("weight_kg_q"))
    return per_mode.select("shipping_mode", F.inline(zipped)).select(
        "shipping_mode",
        F.col("q").cast("double").alias("q"),
        F.col("distance_km_q").cast("long").alias("distance_km_q"),
        F.col("weight_kg_q").cast("double").alias("weight_kg_q"),
    )


def daily_volume_by_origin(bronze: DataFrame) -> DataFrame:
    per = bronze.groupBy("order_date", "origin_city").agg(F.count(F.lit(1)).alias("shipments"))
    share = F.col("shipments") / F.sum("shipments").over(Window.partitionBy("order_date"))
    return per.withColumn("day_share", share.cast("double"))


# Silver and gold reports ------------------------------------------------------------------


def weekend_distribution(silver: DataFrame) -> DataFrame:
    return silver.groupBy("is_weekend").agg(F.count(F.lit(1)).alias("shipments"))


def class_distribution(gold: DataFrame) -> DataFrame:
    return gold.groupBy("is_late").agg(F.count(F.lit(1)).alias("shipments"))


def null_audit(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Risk values missing before defaults (silver) and after (gold, which must be 0)."""

    def missing(c):
        return F.col(c).isNull() | F.isnan(c)

    def total(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    names = {
        "avg_traffic_index": "traffic_nulls",
        "weather_severity_score": "weather_nulls",
        "historical_delay_rate": "rate_nulls",
        "avg_delay_days": "days_nulls",
    }
    before = silver.agg(*[total(missing(c)).alias(a) for c, a in names.items()])
    any_missing = missing("avg_traffic_index")
    for c in list(names)[1:]:
        any_missing = any_missing | missing(c)
    after = gold.agg(total(any_missing).alias("gold_nulls"))
    # Both sides are single-row global aggregates; pair them on a constant key.
    return before.withColumn("_k", F.lit(1)).join(after.withColumn("_k", F.lit(1)), "_k").drop("_k")


def delay_rate_by_weather_type(silver: DataFrame) -> DataFrame:
    labelled = silver.where(F.col("is_late").isNotNull())
    return labelled.groupBy("dominant_weather_type").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"),
        (F.count(F.when(F.col("is_late"), 1)) / F.count(F.lit(1))).cast("double").alias("late_rate"),
        F.avg("weather_severity_score").alias("avg_severity"),
    )


def delay_rate_by_traffic_band(silver: DataFrame) -> DataFrame:
    labelled = silver.where(F.col("is_late").isNotNull())
    band = (F.floor(F.col("avg_traffic_index") * 10 + 1e-9) / 10).cast("double").alias("band")
    return labelled.groupBy(band).agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"),
        (F.count(F.when(F.col("is_late"), 1)) / F.count(F.lit(1))).cast("double").alias("late_rate"),
    )


def join_coverage_audit(enriched: DataFrame) -> DataFrame:
    """Shipments without a weather, traffic or carrier match, per carrier and in total."""
    per = enriched.rollup("carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(F.col("weather_match").isNull(), 1)).alias("no_weather"),
        F.count(F.when(F.col("traffic_match").isNull(), 1)).alias("no_traffic"),
        F.count(F.when(F.col("carrier_match").isNull(), 1)).alias("no_carrier"),
        F.grouping("carrier").alias("_total"),
    )
    return per.select(
        F.when(F.col("_total") == 1, F.lit("ALL")).otherwise(F.col("carrier")).alias("carrier"),
        "shipments",
        "no_weather",
        "no_traffic",
        "no_carrier",
    )


def validate_layer_counts(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Rows, labelled rows, late rows and late share of each layer."""

    def counts(df: DataFrame, layer: str, late):
        return df.agg(
            F.lit(layer).alias("layer"),
            F.count(F.lit(1)).alias("table_rows"),
            F.count(late).alias("labelled_rows"),
            F.count(F.when(late, 1)).alias("late_rows"),
        )

    out = (
        counts(bronze, "bronze", is_late())
        .unionByName(counts(silver, "silver", F.col("is_late")))
        .unionByName(counts(gold, "gold", F.col("is_late") == 1))
    )
    return out.withColumn(
        "late_share",
        F.when(F.col("labelled_rows") > 0, F.col("late_rows") / F.col("labelled_rows")).cast("double"),
    )


# Operations reports -----------------------------------------------------------------------


def lane_delay_scorecard(bronze: DataFrame, min_delivered: int = 20) -> DataFrame:
    """Per (origin state, destination state, carrier) lane with at least ``min_delivered``
    delivered shipments: volume, late count, late rate and mean days late over late ones."""
    late = F.col("is_late")
    per = delivered(bronze).groupBy("origin_state", "destination_state", "carrier").agg(
        *late_counts(),
        F.avg(F.when(late, delay_days()).cast("double")).alias("avg_days_late"),
    )
    return per.where(F.col("delivered") >= min_delivered)


def stale_in_transit(bronze: DataFrame, as_of, min_days_overdue: int = 1) -> DataFrame:
    """In-transit shipments whose promised day lies at least ``min_days_overdue`` days before
    ``as_of`` (a date), with how many days overdue they are."""
    overdue = F.datediff(F.lit(as_of).cast("date"), "expected_delivery_date")
    return bronze.where(F.col("delivery_status") == "In Transit").select(
        "shipment_id",
        "origin_city",
        "destination_city",
        "carrier",
        "expected_delivery_date",
        overdue.alias("days_overdue"),
    ).where(F.col("days_overdue") >= min_days_overdue)


def landing_volume_anomalies(checked: DataFrame, trailing_days: int = 28) -> DataFrame:
    """Per landing day: distinct records, rejected records, reject share, and the day's record
    count against the mean and sample deviation of the previous ``trailing_days`` days."""
    records = checked.dropDuplicates(["record_id"])
    per_day = records.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )
    # One row per landing day: a small global window over days.
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-trailing_days, -1)
    mean = F.avg("records").over(w)
    sd = F.stddev_samp("records").over(w)
    return per_day.select(
        "day",
        "records",
        "rejected",
        (F.col("rejected") / F.col("records")).cast("double").alias("reject_share"),
        mean.alias("trailing_mean"),
        sd.alias("trailing_stddev"),
        F.when(sd > 0, (F.col("records") - mean) / sd).alias("z_score"),
    )


# Time to delivery ---------------------------------------------------------------------------


def delivery_time_curve(shipments: DataFrame) -> DataFrame:
    """Share of each carrier's shipments still open after each number of days on which one was delivered.

    A shipment that is not delivered counts as open up to its latest record and is left out after it, so shipments under way
    do not make a carrier look faster than it is. Windows run over one row per carrier and day.
    """
    delivered = F.col("delivery_status") == "Delivered"
    lasted = F.greatest(F.datediff(F.when(delivered, F.col("actual_delivery_date")).otherwise(F.to_date("ingested_at")), "order_date"), F.lit(0))
    per_day = shipments.groupBy("carrier", lasted.alias("day")).agg(
        F.count(F.lit(1)).alias("ended"), F.count_if(delivered).alias("delivered"))
    later = Window.partitionBy("carrier").orderBy(F.desc("day"))
    open_days = per_day.withColumn("open", F.sum("ended").over(later)).where("delivered > 0")
    share = F.product(1 - F.col("delivered") / F.col("open")).over(Window.partitionBy("carrier").orderBy("day"))
    return open_days.select("carrier", "day", "open", "delivered", share.alias("share_open"))
