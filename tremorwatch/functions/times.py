"""Epoch-based time arithmetic, so that results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Devices report epoch seconds. Values at or above this limit are in milliseconds or corrupt.
EPOCH_LIMIT = 4e9

_WIRE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"


def is_valid_epoch(seconds: Column) -> Column:
    """Return whether a device's epoch seconds are in the valid range; false for NaN."""
    return (seconds >= 0) & (seconds < EPOCH_LIMIT)


def epoch_millis(seconds: Column) -> Column:
    """Convert fractional epoch seconds to whole milliseconds, truncating the remainder."""
    return (seconds * 1000).try_cast("long")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp with millisecond precision."""
    return F.timestamp_millis(epoch_millis(seconds))


def floor_epoch_to_second(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp, rounded down to the second."""
    return F.timestamp_seconds(F.floor(seconds))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def time_cell(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``seconds`` containing ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), seconds * MICROS)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned bucket of ``seconds`` containing ``timestamp``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * MICROS)))


def plus_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to fractional epoch seconds, the unit used by device clocks."""
    return F.unix_micros(timestamp) / MICROS


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_cell(timestamp, DAY).cast("int"))


def format_wire_time(timestamp: Column | str) -> Column:
    """Format a timestamp for messages as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, truncated."""
    millis_of_day = F.pmod(F.unix_millis(timestamp), F.lit(DAY * 1000))

    def format_field(unit_millis: int, modulus: int, width: int) -> Column:
        return F.lpad(
            (floor_div(millis_of_day, unit_millis) % modulus).cast("string"), width, "0"
        )

    time_of_day = F.concat_ws(
        ":",
        format_field(3_600_000, 24, 2),
        format_field(60_000, 60, 2),
        format_field(1000, 60, 2),
    )
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.lit(" "),
        time_of_day,
        F.lit("."),
        format_field(1, 1000, 3),
    )


def parse_wire_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSS`` as a UTC timestamp, returning null if it is invalid."""
    return F.when(
        text.rlike(_WIRE_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )
