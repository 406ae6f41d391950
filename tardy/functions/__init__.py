"""Column expressions: built-in Spark functions composed into the jobs' vocabulary."""

from tardy.functions.draw import bucket, draw, uniform_hundredths, uniform_int, weighted_choice
from tardy.functions.risk import fixed_score, recommended_action, risk_category
from tardy.functions.shipments import (
    delay_days,
    is_late,
    is_peak_season,
    is_weekend,
    late_counts,
    week_start,
)
from tardy.functions.text import is_untidy, nfc, tidy
from tardy.functions.util import as_col, is_missing

__all__ = [
    "as_col",
    "bucket",
    "delay_days",
    "draw",
    "fixed_score",
    "is_late",
    "is_missing",
    "is_peak_season",
    "is_untidy",
    "is_weekend",
    "late_counts",
    "nfc",
    "recommended_action",
    "risk_category",
    "tidy",
    "uniform_hundredths",
    "uniform_int",
    "week_start",
    "weighted_choice",
]
