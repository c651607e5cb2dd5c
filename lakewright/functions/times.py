"""Duration, timestamp and age expressions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    hour,
    lit,
    months_between,
    pmod,
    timestamp_add,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 1440 * MICROS_PER_MINUTE
DAYS_PER_YEAR = 365.25

# An ISO 8601 instant: date, time, optional fraction, then Z or an offset.
INSTANT_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal in UTC."""
    return lit(as_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def micros_literal(dt: datetime) -> Column:
    """Convert a datetime to a literal in epoch microseconds."""
    return lit((as_utc(dt) - EPOCH) // timedelta(microseconds=1)).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds between two `timestamp_ntz` values.

    `timestampdiff` would interpret them in the session time zone and be off by an hour across a DST transition.
    """
    interval = end - start
    seconds = interval.cast("bigint")
    fraction = interval - seconds.cast("interval second")
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the unrounded number of minutes between two `timestamp_ntz` values."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def rounded_minutes(micros: Column) -> Column:
    """Convert to minutes with two decimals, rounding half away from zero. Integer arithmetic keeps ties exact."""
    step_micros = MICROS_PER_MINUTE // 100
    rounding_offset = when(micros < 0, -step_micros // 2).otherwise(step_micros // 2)
    return call_function("div", micros + rounding_offset, lit(step_micros)) / 100


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC `timestamp_ntz`."""
    return timestamp_add("MICROSECOND", micros, timestamp_ntz_literal(EPOCH))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC `timestamp_ntz`. Returns null outside the years 1 to 9999."""
    return when(millis.between(*EPOCH_MILLIS_RANGE), from_epoch_micros(millis * 1000))


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to epoch microseconds."""
    return micros_between(timestamp_ntz_literal(EPOCH), timestamp)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` to the start of the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def parse_instant_micros(text: Column) -> Column:
    """Parse an ISO 8601 instant to epoch microseconds; null for other formats, invalid dates or a missing offset."""
    return when(text.rlike(INSTANT_PATTERN), unix_micros(text.try_cast("timestamp")))


def utc_date(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def age_in_years(
    birth_micros: Column, as_of_micros: Column, calendar: bool = False
) -> Column:
    """Compute age as whole days divided by 365.25, truncated toward zero.

    This can be off by one year near a birthday. Set `calendar` to count completed calendar years instead.
    """
    if calendar:
        return (
            months_between(utc_date(as_of_micros), utc_date(birth_micros)) / 12
        ).cast("int")
    return (
        floor_div(as_of_micros - birth_micros, MICROS_PER_DAY) / DAYS_PER_YEAR
    ).cast("int")
