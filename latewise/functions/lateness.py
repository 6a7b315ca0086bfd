"""Lateness flags derived from the promised and real shipping days.

A row is late only when both day counts are known and the real count is
strictly greater than the promised one. A row with a missing count counts
as on time but has no delay, so it stays out of delay means.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REAL_DAYS = "days_for_shipping_real"
SCHEDULED_DAYS = "days_for_shipment_scheduled"


def is_late(real: str = REAL_DAYS, scheduled: str = SCHEDULED_DAYS) -> Column:
    """1 when both counts are known and real > scheduled, else 0 (never NULL)."""
    r, s = F.col(real), F.col(scheduled)
    return F.when(r.isNotNull() & s.isNotNull() & (r > s), F.lit(1)).otherwise(F.lit(0)).cast("int")


def delay_days(real: str = REAL_DAYS, scheduled: str = SCHEDULED_DAYS) -> Column:
    """real - scheduled floored at 0; NULL when either count is missing."""
    diff = F.col(real).cast("long") - F.col(scheduled).cast("long")
    return F.when(diff < 0, F.lit(0)).otherwise(diff).cast("int")


def with_lateness(df: DataFrame) -> DataFrame:
    """Add (or recompute) the ``is_late`` and ``delay_days`` columns."""
    return df.withColumns({"is_late": is_late(), "delay_days": delay_days()})
