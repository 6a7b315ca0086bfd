"""Calendar keys that do not depend on the session time zone.

Order times are wall-clock ``timestamp_ntz`` values, so every key below is
derived through ``to_date`` and date arithmetic, which ignore the session
zone. Service fetch times are UTC instants; their UTC day is taken from the
epoch value rather than from a zone conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_TS = "order_date_dateorders"
_MICROS_PER_DAY = 86_400_000_000


def order_day(ts: str = ORDER_TS) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(F.col(ts))


def month_start(ts: str = ORDER_TS) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def month_start_instant(ts: str = ORDER_TS) -> Column:
    """First instant of the calendar month, as ``timestamp_ntz``."""
    return month_start(ts).cast("timestamp_ntz")


def iso_weekday(ts: str = ORDER_TS) -> Column:
    """ISO weekday, 1 = Monday ... 7 = Sunday."""
    return (F.weekday(F.to_date(F.col(ts))) + 1).cast("int")


def utc_day(ts: str) -> Column:
    """UTC calendar day of an instant, whatever the session zone is."""
    days = F.floor(F.unix_micros(F.col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_wall_clock(instant: Column) -> Column:
    """The wall clock in UTC at an instant, as ``timestamp_ntz``, whatever the session zone is."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_days_since(ts: str, start: str) -> Column:
    """Days from the date ``start`` (yyyy-MM-dd) to the UTC day of an instant."""
    return F.datediff(utc_day(ts), F.lit(start).cast("date"))


def month_index(date_col: Column) -> Column:
    """Months since year 0, so calendar-month ranges become integer ranges."""
    return F.year(date_col) * 12 + F.month(date_col) - 1
