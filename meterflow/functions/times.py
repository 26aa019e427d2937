"""Time arithmetic in UTC.

All calculations use microseconds since the epoch, so results do not depend on the session time
zone, and timestamps before 1970 are floored correctly.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, rounding towards negative infinity. The divisor must be positive."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    """Round `ts` down to a multiple of `interval` since the epoch."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(interval)))
    )


def shift_time(ts: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def micros_into_day(ts: Column | str) -> Column:
    return F.pmod(F.unix_micros(ts), F.lit(micros(DAY)))


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), micros(DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.call_function("div", micros_into_day(ts), F.lit(micros(HOUR))).cast("int")


def day_start(day: Column | str) -> Column:
    return F.timestamp_micros(F.unix_date(day).cast("long") * micros(DAY))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing `day`."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5


def days_overlapped(start: Column | str, end: Column | str) -> Column:
    """Return an array of the UTC days that overlap the non-empty interval [start, end)."""
    return F.sequence(
        utc_day(start), utc_day(shift_time(end, timedelta(microseconds=-1)))
    )


def micros_within_day(
    start: Column | str, end: Column | str, day: Column | str
) -> Column:
    """Return the microseconds of the interval [start, end) that fall on `day`. The interval must overlap that day."""
    return micros_between(
        F.greatest(start, day_start(day)), F.least(end, day_start(F.date_add(day, 1)))
    )
