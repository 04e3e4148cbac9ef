"""Service-day clocks (``H:MM:SS`` text whose hour may pass 24)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text match: digits, colon, two digits, colon, two digits.  \A and \z
# anchor at the true ends, so a trailing newline does not slip through.
CLOCK_PATTERN = r"\A[0-9]+:[0-9]{2}:[0-9]{2}\z"


def is_valid_clock(clock: Column) -> Column:
    return F.coalesce(clock.rlike(CLOCK_PATTERN), F.lit(False))


def _hours(clock: Column) -> Column:
    return F.substring_index(clock, ":", 1).cast("bigint")


def clock_seconds(clock: Column) -> Column:
    """Seconds since service-day midnight, without wrapping at 24 h; null if invalid.

    Minutes and seconds are the digits at fixed places from the end, which costs
    far less than splitting the text into an array.
    """
    minutes, seconds = F.substring(clock, -5, 2).cast("bigint"), F.substring(clock, -2, 2).cast("bigint")
    # Digits are read only from valid text, so a bad clock never raises.
    return F.when(is_valid_clock(clock), _hours(clock) * 3600 + minutes * 60 + seconds)


def clock_hour_of_day(clock: Column) -> Column:
    """The clock's hour modulo 24; null if the clock is invalid."""
    return F.when(is_valid_clock(clock), F.pmod(_hours(clock), F.lit(24)))
