"""Instants, local wall clocks and service-day seconds.

Delays compare a realtime arrival, read as wall-clock time in the network's
zone, with a timetable clock counted from the service date's midnight.
All arithmetic here is independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NETWORK_TZ = "Australia/Adelaide"
MICROS_PER_DAY = 86_400_000_000


def wall_micros_since(date: Column, instant: Column, tz: str) -> Column:
    """Microseconds from ``date``'s midnight to ``instant`` read as wall time in ``tz``."""
    wall = F.unix_micros(F.from_utc_timestamp(instant, tz))
    return wall - F.unix_date(date).cast("bigint") * F.lit(MICROS_PER_DAY)


def delay_minutes(start_date: Column, arrival: Column, scheduled_seconds: Column, tz: str) -> Column:
    """floor(actual/60) - floor(scheduled/60): the minute boundaries between due and actual."""
    actual_minute = F.floor(wall_micros_since(start_date, arrival, tz) / F.lit(60_000_000))
    return (actual_minute - F.floor(scheduled_seconds / F.lit(60))).cast("bigint")


def service_datetime(start_date: Column, seconds: Column) -> Column:
    """Service-date midnight plus ``seconds``, as a wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", seconds, start_date.cast("timestamp_ntz"))


def local_wall_time(instant: Column, tz: str) -> Column:
    """An instant shown as wall-clock time in ``tz`` (TIMESTAMP_NTZ)."""
    wall = F.unix_micros(F.from_utc_timestamp(instant, tz))
    return F.timestamp_add("MICROSECOND", wall, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_date(instant: Column, tz: str) -> Column:
    """The calendar date of an instant in ``tz``."""
    wall = F.unix_micros(F.from_utc_timestamp(instant, tz))
    return F.date_from_unix_date(F.floor(wall / F.lit(MICROS_PER_DAY)).cast("int"))
