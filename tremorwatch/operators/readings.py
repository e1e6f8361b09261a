"""Row-level validity checks and derived columns for readings, in batch or streaming queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorwatch.functions.numbers import (
    horizontal_magnitude,
    is_finite,
    is_finite_or_null,
)
from tremorwatch.functions.times import epoch_millis, epoch_to_timestamp, is_valid_epoch


def has_device_and_valid_time() -> Column:
    """Check that a reading has a device ID and a plausible sample time."""
    return F.col("device_id").isNotNull() & is_valid_epoch(F.col("sample_t"))


def has_valid_horizontal_axes() -> Column:
    """Check that neither horizontal axis is NaN or infinite.

    A failed (null) axis is allowed: the reading's second still counts as reported.
    """
    return is_finite_or_null("y") & is_finite_or_null("z")


def is_detectable() -> Column:
    """Check that a reading is valid input for the detector."""
    return has_device_and_valid_time() & has_valid_horizontal_axes()


def has_all_axes() -> Column:
    """Check that all three axes have a finite value."""
    return is_finite("x") & is_finite("y") & is_finite("z")


def is_complete() -> Column:
    """Check that a reading can be used as a sample in a three-axis waveform."""
    return has_device_and_valid_time() & has_all_axes()


def delay_ms() -> Column:
    """Return milliseconds from sample time (device clock) to ingestion; may be negative."""
    return F.unix_millis("ingest_time") - epoch_millis(F.col("sample_t"))


def with_acceleration(readings: DataFrame) -> DataFrame:
    """Add the horizontal ``acceleration`` and the event time ``sample_tt``."""
    return readings.withColumns(
        {
            "acceleration": horizontal_magnitude(),
            "sample_tt": epoch_to_timestamp(F.col("sample_t")),
        }
    )


def accelerations(readings: DataFrame) -> DataFrame:
    """Filter to valid readings and select the detector's input columns."""
    return with_acceleration(readings.filter(is_detectable())).select(
        "ingest_time", "device_id", "acceleration", "sample_tt"
    )


def build_audit_trail(readings: DataFrame) -> DataFrame:
    """Return the ingest time and shard of each reading with a device ID and a valid sample time.

    Axis values are not validated.
    """
    return with_acceleration(readings.filter(has_device_and_valid_time())).select(
        "ingest_time", "shard_id", "device_id", "sample_tt"
    )
