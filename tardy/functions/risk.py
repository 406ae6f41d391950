"""Risk banding, recommended actions and the fixed stand-in score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tardy import schemas
from tardy.functions.util import as_col


def risk_category(score: Column | str = "delay_risk_score",
                  low: float = schemas.LOW_THRESHOLD,
                  high: float = schemas.HIGH_THRESHOLD) -> Column:
    """Low below ``low``, Medium below ``high``, otherwise High.

    A NULL or NaN score falls through to High: NaN compares above every number in Spark, and a
    NULL comparison is not true, so the shipment is escalated rather than silently cleared.
    """
    s = as_col(score)
    return F.when(s < F.lit(low), "Low").when(s < F.lit(high), "Medium").otherwise("High")


def recommended_action(category: Column | str = "risk_category",
                       actions: dict[str, str] | None = None,
                       default: str = schemas.DEFAULT_ACTION) -> Column:
    """The action for a band; an unknown or NULL band gets the default action."""
    actions = schemas.ACTIONS if actions is None else actions
    c = as_col(category)
    out = None
    for band, action in actions.items():
        out = F.when(c == band, action) if out is None else out.when(c == band, action)
    return out.otherwise(default) if out is not None else F.lit(default)


def fixed_score() -> Column:
    """A transparent stand-in risk score over gold columns, used where exact answers are needed.

    points = distance_km div 3 + 300 * is_peak_season + 20 * is_weekend
             + round(100 * avg_traffic_index) - 200, clamped to 0..1000 and divided by 1000.
    Spark's ``round`` rounds half away from zero.
    """
    points = (
        F.expr("distance_km div 3")
        + 300 * F.col("is_peak_season")
        + 20 * F.col("is_weekend")
        + F.round(F.col("avg_traffic_index") * 100).cast("long")
        - 200
    )
    clamped = F.least(F.lit(1000), F.greatest(F.lit(0), points))
    # greatest/least skip NULLs, so keep a missing input missing.
    return F.when(points.isNotNull(), clamped.cast("double") / 1000.0)
