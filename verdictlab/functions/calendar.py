"""Calendar expressions on epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# 1970-01-01 was a Thursday, weekday 3 when Monday is 0.
EPOCH_WEEKDAY = 3


def epoch_month(epoch_seconds: Column) -> Column:
    """Calendar month (UTC) of an epoch-seconds column, as 'YYYY-MM'."""
    day = F.date_from_unix_date(F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).cast("int"))
    return F.date_format(day, "yyyy-MM")


def epoch_weekday(epoch_seconds: Column, time_zone: str = "UTC") -> Column:
    """Weekday of an epoch-seconds column in ``time_zone``, Monday 0 ... Sunday 6.

    The local wall-clock time is taken with ``from_utc_timestamp`` and the weekday is
    read from its day number, so the result does not depend on the session time zone.
    """
    local = F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), time_zone)
    days = F.floor(F.unix_seconds(local) / F.lit(SECONDS_PER_DAY))
    return F.pmod(days + F.lit(EPOCH_WEEKDAY), F.lit(7)).cast("int")
