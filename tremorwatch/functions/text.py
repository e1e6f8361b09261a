"""String expressions for formatting alert messages and parsing subscriber settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorwatch.functions.numbers import finite_or_null
from tremorwatch.functions.times import format_wire_time

# Templates for an alert's short and detail messages, and for the location in the detail message.
SHORT_ALERT_TEXT = "Warning!"
DETAIL_FORMAT = (
    "Detected ground shaking above threshold %s, time %s, by device %s at %s"
)
LOCATION_FORMAT = "{'latitude': %s, 'longitude': %s}"
NO_LOCATION = "{}"
NO_NUMBER = "None"

# Matches the names of streams whose warnings are sent to subscribers.
WARNING_STREAM_PATTERN = "(?i)warning"


def _format_number(col_name: str) -> Column:
    return F.coalesce(finite_or_null(col_name).cast("string"), F.lit(NO_NUMBER))


def location_text() -> Column:
    """Format a warning's coordinates, or return ``{}`` if it has no matching registry entry."""
    formatted = F.format_string(
        LOCATION_FORMAT, _format_number("latitude"), _format_number("longitude")
    )
    return F.when(F.col("entry_id").isNotNull(), formatted).otherwise(NO_LOCATION)


def alert_text() -> Column:
    """Format the detail message with a warning's acceleration, time, device and location."""
    return F.format_string(
        DETAIL_FORMAT,
        _format_number("warning_acceleration"),
        format_wire_time("warning_time"),
        "device_id",
        location_text(),
    )


def split_endpoints(endpoints: Column | str) -> Column:
    """Split a comma-separated list, trimming whitespace and dropping empty items."""
    items = F.transform(
        F.split(endpoints, ","), lambda item: F.btrim(item, F.lit(" \t\r\n"))
    )
    return F.array_remove(items, "")


def is_warning_stream(stream_name: Column | str) -> Column:
    """Return whether a stream's warnings go to subscribers. Drill warnings are only stored."""
    return F.regexp_like(stream_name, F.lit(WARNING_STREAM_PATTERN))
