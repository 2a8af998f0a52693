"""Arithmetic on exchange clock times. Nothing here depends on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_OPEN = timedelta(hours=9, minutes=30)
MARKET_CLOSE = timedelta(hours=16)
LOAD_CUTOFF = timedelta(hours=17)

# The resolution of the clock: "strictly after t" is the same as "at or after t + MICROSECOND".
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HALF_HOUR = timedelta(minutes=30)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def trade_date_timestamp(time_of_day: timedelta) -> Column:
    """The given time of day on the row's ``trade_dt``."""
    return F.col("trade_dt").cast("timestamp_ntz") + F.lit(time_of_day)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def time_buckets_between(start: Column, end: Column, width: timedelta) -> Column:
    """How many whole slots of ``width`` lie between ``start`` and a later ``end``."""
    return F.call_function("div", end - start, F.lit(width))


def slot_start(time: Column, width: timedelta) -> Column:
    """The start of the clock slot of ``width`` that holds ``time``."""
    return _epoch() + F.lit(width) * time_buckets_between(_epoch(), time, width)
