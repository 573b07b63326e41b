"""Expressions that parse, derive and format UTC timestamps."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    create_map,
    date_format,
    date_trunc,
    lit,
    regexp_extract,
    rint,
    substring_index,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)

from brontide.functions.patterns import TIME

# Timestamp format for CSV series. Spark's default format has only millisecond precision.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Supported units for a granule's time offsets.
MICROS_PER_UNIT = {
    "days": 86_400_000_000,
    "hours": 3_600_000_000,
    "minutes": 60_000_000,
    "seconds": 1_000_000,
    "milliseconds": 1_000,
    "microseconds": 1,
}

_UNITS = rf"\A(?:{'|'.join(MICROS_PER_UNIT)}) since ({TIME})\z"

_FIRST_MICRO, _LAST_MICRO = (
    (limit - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    for limit in (datetime.min, datetime.max)
)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are treated as UTC, not local time."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def parse_epoch(time_units: Column) -> Column:
    """Parse the epoch from ``<unit> since <epoch>``; null if the unit or epoch is invalid."""
    return regexp_extract(time_units, _UNITS, 1).try_cast("timestamp")


def parse_unit_micros(time_units: Column) -> Column:
    """Return the microseconds per unit for a ``<unit> since <epoch>`` string."""
    micros_by_unit = create_map(
        *(lit(item) for pair in MICROS_PER_UNIT.items() for item in pair)
    )
    return try_element_at(micros_by_unit, substring_index(time_units, " ", 1))


def offset_time(epoch: Column, offset: Column, micros_per_unit: Column) -> Column:
    """Add ``offset`` units to ``epoch``, rounding to the nearest microsecond with ties to even.

    Returns null if the offset is not finite or the result is outside the years 1 to 9999.
    """
    offset_micros = rint(offset * micros_per_unit)
    valid_offset = when(
        F.abs(offset_micros) <= float(_LAST_MICRO - _FIRST_MICRO), offset_micros
    )
    micros = unix_micros(epoch) + valid_offset.cast("bigint")
    return when(micros.between(_FIRST_MICRO, _LAST_MICRO), timestamp_micros(micros))


def hour_floor(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its hour."""
    return date_trunc("hour", timestamp)


def hour_ceiling(timestamp: Column) -> Column:
    """Return the first hour boundary at or after ``timestamp``."""
    return hour_floor(timestamp + (timedelta(hours=1) - timedelta(microseconds=1)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def day_label(timestamp: Column | str) -> Column:
    """Format the ``MM-dd-yy`` label shown on maps. It does not sort chronologically."""
    return date_format(timestamp, "MM-dd-yy")
