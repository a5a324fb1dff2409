"""UTC timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)
_ISO_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def floor_time(instant: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of the given length."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def shift_time(instant: Column | str, seconds: int) -> Column:
    """Add the given number of seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration in microseconds. Sum these instead of seconds to avoid rounding errors."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_date(instant: Column | str) -> Column:
    """Extract the UTC date from a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from a timestamp."""
    return (
        F.pmod(F.unix_seconds(instant), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def utc_minute(instant: Column | str) -> Column:
    """Extract the UTC minute (0 to 59) from a timestamp."""
    return (
        F.pmod(F.unix_seconds(instant), F.lit(SECONDS_PER_HOUR)) / SECONDS_PER_MINUTE
    ).cast("int")


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or a UTC offset. Return null for any other text.

    Text without a time zone is rejected because the result would depend on the session time zone.
    """
    # Spark's cast accepts neither a decimal comma nor a time zone directly after the minutes.
    matches_with_seconds = text.rlike(
        rf"\A{_ISO_MINUTE_PATTERN}:\d\d(?:[.,]\d+)?{_UTC_OFFSET_PATTERN}\z"
    )
    matches_without_seconds = text.rlike(
        rf"\A{_ISO_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}\z"
    )
    return (
        F.when(matches_with_seconds, F.replace(text, F.lit(","), F.lit(".")))
        .when(
            matches_without_seconds,
            F.regexp_replace(text, _ISO_MINUTE_PATTERN, "$0:00"),
        )
        .try_cast("timestamp_ltz")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Return null outside the years 1 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds))


def valid_timestamp_or_null(instant: Column) -> Column:
    """Replace timestamps outside the years 1 to 9999 with null."""
    return F.when(F.unix_seconds(instant).between(*_EPOCH_SECONDS_RANGE), instant)


def format_instant(instant: Column | str) -> Column:
    """Format a timestamp as ISO-8601 UTC with microseconds, e.g. ``2025-03-06T01:02:03.000004Z``."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
    return F.to_csv(F.struct(instant), options)
