"""Compute per-second peak acceleration from readings and detect sustained shaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tremorwatch.functions.numbers import (
    finite_or_null,
    horizontal_magnitude,
    sample_energy,
)
from tremorwatch.functions.times import HOUR, floor_epoch_to_second, time_cell
from tremorwatch.operators.first_arrival import aggregate_first_arrival_windows
from tremorwatch.operators.ordered import (
    BLOCK_COLUMN,
    add_trailing_aggregates,
    assign_overlapping_blocks,
)
from tremorwatch.operators.readings import (
    has_valid_horizontal_axes,
    is_complete,
    is_detectable,
)
from tremorwatch.settings import DEFAULT_RULE, WarningRule

DEVICE_ID_KEY = ("device_id",)

# The live detector emits a device's windows in this order.
EMISSION_ORDER = ("window_open", "acceleration_time")


def sample_second() -> Column:
    """Return the sample time floored to the second, aliased as ``acceleration_time``."""
    return floor_epoch_to_second(F.col("sample_t")).alias("acceleration_time")


def hour_block() -> Column:
    """Return an hourly block key, which limits per-second data to 3,600 rows per device and block."""
    return time_cell("acceleration_time", HOUR)


def peak_aggregates(acceleration: Column) -> list[Column]:
    """Return aggregates for the count and maximum of non-null accelerations."""
    return [
        F.count(acceleration).cast("int").alias("count_accel"),
        F.max(acceleration).alias("peak_acceleration"),
    ]


def aggregate_sample_peaks(
    samples: DataFrame, keys: Sequence[str] = DEVICE_ID_KEY
) -> DataFrame:
    """Compute one peak per device and second from samples with a validated device and time."""
    return (
        samples.filter(has_valid_horizontal_axes())
        .groupBy(*keys, sample_second())
        .agg(*peak_aggregates(horizontal_magnitude()))
    )


def compute_peaks_per_second(readings: DataFrame) -> DataFrame:
    """Compute one peak per device and second, including late-arriving readings."""
    return aggregate_sample_peaks(readings.filter(is_detectable()))


def stagger_peaks(
    readings: DataFrame, range_seconds: Sequence[int] = (1,)
) -> DataFrame:
    """Compute peaks as the live detector emits them, for each stagger window length.

    A second's window opens when its first reading arrives and closes one window length later.
    Late readings open a new window, so a second can have several partial peaks.
    """
    arrivals = readings.filter(is_detectable()).select(
        "device_id",
        sample_second(),
        "ingest_time",
        horizontal_magnitude().isNotNull().cast("long").alias("count_accel"),
        horizontal_magnitude().alias("peak_acceleration"),
    )
    measures = {"count_accel": F.sum, "peak_acceleration": F.max}
    return aggregate_first_arrival_windows(
        arrivals,
        ["device_id", "acceleration_time"],
        "ingest_time",
        range_seconds,
        measures,
    ).withColumn("count_accel", F.col("count_accel").cast("int"))


def to_stored_peaks(peaks: DataFrame) -> DataFrame:
    """Rename the columns of computed peaks to match the serving table schema."""
    return peaks.withColumnRenamed("count_accel", "count_acceleration")


def clean_stored_peaks(stored_peaks: DataFrame) -> DataFrame:
    """Drop stored peaks with a null timestamp and replace NaN and infinite values with null."""
    return stored_peaks.filter(F.col("acceleration_time").isNotNull()).withColumn(
        "peak_acceleration", finite_or_null("peak_acceleration")
    )


def peak_merge_aggregates() -> list[Column]:
    """Return aggregates that merge stored peak rows for the same second."""
    return [
        F.coalesce(F.sum("count_acceleration"), F.lit(0)).alias("count_acceleration"),
        F.max("peak_acceleration").alias("peak_acceleration"),
    ]


def merge_partial_peaks(stored_peaks: DataFrame) -> DataFrame:
    """Merge partial and duplicate peaks into one row per device and timestamp."""
    per_second = clean_stored_peaks(stored_peaks).groupBy(
        "device_id", "acceleration_time"
    )
    return per_second.agg(*peak_merge_aggregates())


def trailing_min(frame_rows: int, value_col: str, window_spec: WindowSpec) -> Column:
    """Return the minimum non-null value over the current and ``frame_rows - 1`` preceding rows."""
    return F.min(value_col).over(window_spec.rowsBetween(1 - frame_rows, 0))


def add_rolling_min(
    peaks: DataFrame,
    order: Sequence[str],
    frame_rows: int = DEFAULT_RULE.frame_rows,
    block: Column | None = None,
) -> DataFrame:
    """Add ``rolling_min``, the minimum peak over each device's last ``frame_rows`` rows.

    The frame is row-based rather than time-based: it spans gaps, is shorter for a device's first
    rows, and counts rows with null peaks. Its actual size is added as ``frame_rows``.
    """

    def rolling_aggregates(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "rolling_min": trailing_min(frame_rows, "peak_acceleration", window_spec),
            "frame_rows": F.least(F.row_number().over(window_spec), F.lit(frame_rows)),
        }

    return add_trailing_aggregates(
        peaks, DEVICE_ID_KEY, order, frame_rows - 1, rolling_aggregates, block
    )


def detect_warnings(
    peaks: DataFrame,
    order: Sequence[str],
    rule: WarningRule = DEFAULT_RULE,
    block: Column | None = None,
) -> DataFrame:
    """Return peaks that trigger a warning, adding ``warning_time`` and ``warning_acceleration``."""
    return (
        add_rolling_min(peaks, order, rule.frame_rows, block)
        .filter(F.col("rolling_min") >= rule.threshold)
        .select(
            *peaks.columns,
            F.col("acceleration_time").alias("warning_time"),
            F.col("rolling_min").alias("warning_acceleration"),
        )
    )


def warnings(peaks: DataFrame, rule: WarningRule = DEFAULT_RULE) -> DataFrame:
    """Detect warnings from peaks that are unique per device and second."""
    return detect_warnings(peaks, ["acceleration_time"], rule, hour_block()).select(
        "device_id", "warning_time", "warning_acceleration"
    )


def device_seconds_window() -> WindowSpec:
    """Return a window partitioned by device and block, for range frames measured in seconds."""
    return Window.partitionBy("device_id", BLOCK_COLUMN).orderBy(
        F.unix_seconds("acceleration_time")
    )


def contiguous_warnings(
    peaks: DataFrame, rule: WarningRule = DEFAULT_RULE
) -> DataFrame:
    """Detect warnings only where a full frame of consecutive seconds meets the threshold."""
    lookback_seconds = rule.frame_rows - 1
    qualifying_peaks = peaks.filter(F.col("peak_acceleration") >= rule.threshold)
    frame = device_seconds_window().rangeBetween(-lookback_seconds, 0)
    return (
        assign_overlapping_blocks(
            qualifying_peaks, "acceleration_time", HOUR, before=lookback_seconds
        )
        .select(
            "device_id",
            F.col("acceleration_time").alias("warning_time"),
            F.min("peak_acceleration").over(frame).alias("warning_acceleration"),
            (F.col("is_own") & (F.count("*").over(frame) == rule.frame_rows)).alias(
                "warns"
            ),
        )
        .filter("warns")
        .drop("warns")
    )


def detect_onsets(
    readings: DataFrame, min_ratio: float = 4.0, background_seconds: int = 10
) -> DataFrame:
    """Find the seconds in which a device's energy first reaches ``min_ratio`` times its background.

    This STA/LTA (short-term over long-term average) trigger detects the weak first wave, which is
    often below the fixed threshold. At least half of the background seconds must have readings.
    """
    energies = (
        readings.filter(is_complete())
        .groupBy("device_id", sample_second())
        .agg(F.avg(sample_energy()).alias("energy"))
    )
    background_frame = device_seconds_window().rangeBetween(-background_seconds, -1)
    has_enough_history = F.count("*").over(background_frame) * 2 >= background_seconds
    previous_ratio = F.max("ratio").over(device_seconds_window().rangeBetween(-1, -1))
    return (
        assign_overlapping_blocks(
            energies, "acceleration_time", HOUR, before=background_seconds + 1
        )
        .withColumn(
            "background",
            F.when(has_enough_history, F.avg("energy").over(background_frame)),
        )
        .withColumn("ratio", F.try_divide("energy", "background"))
        .withColumn("was_raised", F.coalesce(previous_ratio >= min_ratio, F.lit(False)))
        .filter(F.col("is_own") & (F.col("ratio") >= min_ratio) & ~F.col("was_raised"))
        .select(
            "device_id",
            F.col("acceleration_time").alias("onset_time"),
            "energy",
            "background",
            "ratio",
        )
    )
