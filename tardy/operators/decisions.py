"""Decisions: turn a late-delivery probability into a risk band and an action."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy import schemas
from tardy.functions import fixed_score, recommended_action, risk_category


def decide(scored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Band ``delay_risk_score`` and attach the action; returns the five decision columns.

    ``keep`` carries extra columns of the scored rows (such as the origin city) alongside.
    """
    extra = [c for c in (keep or []) if c not in schemas.DECISION_COLUMNS]
    banded = scored.withColumn("risk_category", risk_category("delay_risk_score"))
    return banded.select(
        "shipment_id",
        "delay_risk_score",
        "risk_category",
        recommended_action("risk_category").alias("recommended_action"),
        F.col("is_late").cast("int").alias("is_late"),
        *extra,
    )


def fixed_score_decisions(gold: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decisions from the transparent stand-in score, for every gold row."""
    return decide(gold.withColumn("delay_risk_score", fixed_score()), keep)
