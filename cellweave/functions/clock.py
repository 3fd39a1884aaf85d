"""Date and time expressions for timestamp columns.

All calculations use epoch microseconds, so results do not depend on the session time zone. Days
and bins are in UTC; local-time predicates (night, office hours) accept a time zone.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Local start (inclusive) and end (exclusive) hours for nighttime and office hours.
NIGHT_START, NIGHT_END = 22, 6
OFFICE_START, OFFICE_END = 9, 18

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_FRIDAY = 5


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def as_datetime(dt: date) -> datetime:
    """Return a timezone-aware datetime, treating dates as midnight and naive values as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time())
    return dt.replace(tzinfo=dt.tzinfo or UTC)


def epoch_micros(dt: date) -> int:
    """Convert ``dt`` to epoch microseconds, interpreting it as in :func:`as_datetime`."""
    return to_micros(as_datetime(dt) - _EPOCH)


def timestamp_literal(dt: date) -> Column:
    """Convert ``dt`` to a timestamp literal, interpreting it as in :func:`as_datetime`."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def bin_offset(ts: Column | str, width: timedelta) -> Column:
    """Return the offset of ``ts`` from the start of its time bin, in microseconds."""
    return F.pmod(F.unix_micros(ts), F.lit(to_micros(width)))


def bin_number(ts: Column | str, width: timedelta) -> Column:
    """Return the bin index of ``ts`` relative to the epoch (negative before the epoch)."""
    return F.call_function(
        "div", F.unix_micros(ts) - bin_offset(ts, width), F.lit(to_micros(width))
    )


def bin_start(ts: Column | str, width: timedelta) -> Column:
    """Round ``ts`` down to the start of its time bin."""
    return F.timestamp_micros(F.unix_micros(ts) - bin_offset(ts, width))


def hour_start(ts: Column | str = "ts") -> Column:
    """Truncate ``ts`` to the UTC hour, aliased as ``hour_start``."""
    return bin_start(ts, HOUR).alias("hour_start")


def utc_day(ts: Column | str = "ts") -> Column:
    """Return the UTC date, aliased as ``utc_day``."""
    return F.date_from_unix_date(bin_number(ts, DAY).cast("int")).alias("utc_day")


def utc_week_start(ts: Column | str = "ts") -> Column:
    """Return the start date (Monday) of the UTC week."""
    return F.trunc(utc_day(ts), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional hours."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(HOUR)


def hour_of_day(ts: Column | str = "ts", zone: str = "UTC") -> Column:
    """Return the local hour (0 to 23), aliased as ``hour_of_day``."""
    hours = bin_number(_to_local_time(ts, zone), HOUR)
    return F.pmod(hours, F.lit(24)).cast("int").alias("hour_of_day")


def day_of_week(ts: Column | str = "ts", zone: str = "UTC") -> Column:
    """Return the local ISO weekday (Monday = 1, Sunday = 7), aliased as ``day_of_week``."""
    return (F.weekday(utc_day(_to_local_time(ts, zone))) + 1).alias("day_of_week")


def is_night(ts: Column | str = "ts", zone: str = "UTC") -> Column:
    """Check whether the local time is between 22:00 and 05:59."""
    hour = hour_of_day(ts, zone)
    return (hour >= NIGHT_START) | (hour < NIGHT_END)


def is_weekday(ts: Column | str = "ts", zone: str = "UTC") -> Column:
    """Check whether the local day is Monday to Friday."""
    return day_of_week(ts, zone) <= _FRIDAY


def is_office_hours(ts: Column | str = "ts", zone: str = "UTC") -> Column:
    """Check whether the local time is between 09:00 and 17:59 on a weekday."""
    return is_weekday(ts, zone) & hour_of_day(ts, zone).between(
        OFFICE_START, OFFICE_END - 1
    )


def _to_local_time(ts: Column | str, zone: str) -> Column | str:
    return ts if zone == "UTC" else F.from_utc_timestamp(ts, zone)
