"""Timestamp arithmetic on epoch microseconds, so that results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasewatch.settings import WINDOW_SECONDS

SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def to_micros(seconds: float) -> int:
    """Convert a duration in seconds to integer microseconds."""
    return round(seconds * MICROS_PER_SECOND)


def period_index(time: Column | str, seconds: float) -> Column:
    """Return the index of the fixed-length period containing `time`. Period 0 starts at the epoch."""
    return F.call_function(
        "div", F.unix_micros(floor_time(time, seconds)), F.lit(to_micros(seconds))
    )


def period_start(index: Column, seconds: float) -> Column:
    """Return the start timestamp of the period with the given `period_index`."""
    return F.timestamp_micros(index.cast("long") * to_micros(seconds))


def floor_time(time: Column | str, seconds: float) -> Column:
    """Round `time` down to the start of its epoch-aligned period of the given length."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(seconds)))
    )


def add_seconds(time: Column | str, seconds: Column | float) -> Column:
    """Shift `time` by a constant number of seconds, or by a column of integer seconds."""
    offset_micros = (
        seconds.cast("long") * MICROS_PER_SECOND
        if isinstance(seconds, Column)
        else to_micros(seconds)
    )
    return F.timestamp_micros(F.unix_micros(time) + offset_micros)


def window_end(time: Column | str, seconds: float = WINDOW_SECONDS) -> Column:
    """Return the exclusive end of the tumbling window containing `time`."""
    return add_seconds(floor_time(time, seconds), seconds)


def wall_clock() -> Column:
    """Return each row's processing time, unlike Spark's `current_timestamp`, which is constant within a query."""
    return F.timestamp_millis(
        F.java_method(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast(
            "long"
        )
    )


def epoch_seconds(time: Column | str) -> Column:
    """Convert `time` to fractional seconds since the epoch."""
    return F.unix_micros(time) / MICROS_PER_SECOND


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of `time`."""
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of `time`, from 0 to 23."""
    return F.pmod(period_index(time, HOUR), F.lit(24)).cast("int")
