"""Column expressions over shipment rows: lateness, calendar flags and delays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tardy import schemas
from tardy.functions.util import as_col


def is_late(actual: Column | str = "actual_delivery_date",
            expected: Column | str = "expected_delivery_date") -> Column:
    """True when delivered strictly after the promised day; NULL when either date is missing."""
    return as_col(actual) > as_col(expected)


def is_weekend(day: Column | str = "expected_delivery_date") -> Column:
    """1 when the day is a Saturday or Sunday, else 0 (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(as_col(day)).isin(1, 7).cast("int")


def is_peak_season(day: Column | str = "order_date", months=tuple(schemas.PEAK_MONTHS)) -> Column:
    """1 when the order month falls in the peak season (October to December by default)."""
    return F.month(as_col(day)).isin(*months).cast("int")


def delay_days(actual: Column | str = "actual_delivery_date",
               expected: Column | str = "expected_delivery_date") -> Column:
    """Whole days delivered after the promise; negative when early."""
    return F.datediff(as_col(actual), as_col(expected))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    d = as_col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def late_counts(late: Column | str = "is_late") -> list[Column]:
    """Aggregates shared by the late-rate reports: delivered rows, late rows and their ratio."""
    late = as_col(late)
    delivered = F.count(F.lit(1))
    late_n = F.count(F.when(late, 1))
    return [
        delivered.alias("delivered"),
        late_n.alias("late"),
        (late_n / delivered).cast("double").alias("late_rate"),
    ]
