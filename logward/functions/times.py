"""UTC days and hours of timestamps, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR = 3_600_000_000  # microseconds


def _units(time: Column | str, micros: int) -> Column:
    time = F.col(time) if isinstance(time, str) else time
    return F.floor(F.unix_micros(time) / F.lit(micros).cast("decimal(20,0)")).cast("bigint")


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(_units(time, 24 * _HOUR).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """The start of the timestamp's UTC hour."""
    return F.timestamp_micros(_units(time, _HOUR) * _HOUR)
