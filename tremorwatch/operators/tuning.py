"""Backtests, comparisons and evaluation metrics for tuning the detector's parameters."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tremorwatch.functions.numbers import horizontal_magnitude, is_finite, sample_energy
from tremorwatch.functions.times import plus_seconds
from tremorwatch.operators import detection
from tremorwatch.operators.crowds import join_lookup
from tremorwatch.operators.detection import (
    DEVICE_ID_KEY,
    EMISSION_ORDER,
    hour_block,
    trailing_min,
)
from tremorwatch.operators.ordered import join_as_of, add_trailing_aggregates
from tremorwatch.operators.quantiles import MEDIAN, compute_exact_quantiles
from tremorwatch.operators.readings import is_complete
from tremorwatch.session import materialize
from tremorwatch.settings import SHAKING_THRESHOLD, DEFAULT_RULE, WarningRule


def backtest(
    peaks: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float] = (0.25, 0.5, 1.0, 2.0),
    frame_sizes: Sequence[int] = (1, 3, 4, 8),
) -> DataFrame:
    """Count warnings, and the devices raising them, for each threshold and frame size in a grid.

    ``peaks`` has one row per device and second. All rules are evaluated in a single pass.
    """

    def build_rolling_mins(window: WindowSpec) -> dict[str, Column]:
        return {
            f"level_{n}": trailing_min(n, "peak_acceleration", window)
            for n in frame_sizes
        }

    rules = {
        f"rule_{i}": rule for i, rule in enumerate(product(thresholds, frame_sizes))
    }
    per_device = (
        add_trailing_aggregates(
            peaks,
            keys,
            ["acceleration_time"],
            max(frame_sizes) - 1,
            build_rolling_mins,
            hour_block(),
        )
        .groupBy(*keys)
        .agg(
            *(
                F.count_if(F.col(f"level_{frame_rows}") >= threshold).alias(name)
                for name, (threshold, frame_rows) in rules.items()
            )
        )
    )
    rule_metrics = [
        F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.lit(frame_rows).alias("frame_rows"),
            F.coalesce(F.sum(name), F.lit(0)).alias("warning_count"),
            F.count_if(F.col(name) > 0).alias("device_count"),
        )
        for name, (threshold, frame_rows) in rules.items()
    ]
    return per_device.agg(F.array(*rule_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def compare_stagger_ranges(
    readings: DataFrame,
    range_seconds: Sequence[int] = (1, 2),
    rule: WarningRule = DEFAULT_RULE,
) -> DataFrame:
    """Summarize split seconds, warning counts and first warning emission per device and window range."""
    keys = ["device_id", "range_seconds"]
    window_peaks = materialize(detection.stagger_peaks(readings, range_seconds))

    def build_warning_flag(window: WindowSpec) -> dict[str, Column]:
        rolling_min = trailing_min(rule.frame_rows, "peak_acceleration", window)
        return {"warns": rolling_min >= rule.threshold}

    emission_time = plus_seconds("window_open", F.col("range_seconds"))
    return (
        add_trailing_aggregates(
            window_peaks, keys, EMISSION_ORDER, rule.frame_rows - 1, build_warning_flag
        )
        .groupBy(*keys, "acceleration_time")
        .agg(
            F.count("*").alias("windows"),
            F.count_if("warns").alias("warnings"),
            F.min(F.when(F.col("warns"), emission_time)).alias("emitted"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("windows").alias("peak_rows"),
            F.count_if(F.col("windows") > 1).alias("split_seconds"),
            F.sum("warnings").alias("warning_count"),
            F.min("emitted").alias("first_emitted"),
        )
    )


def compare_axes(readings: DataFrame, rule: WarningRule = DEFAULT_RULE) -> DataFrame:
    """Compare each device's warnings using the horizontal axes versus all three axes."""
    magnitudes = {"horizontal": horizontal_magnitude(), "full": F.sqrt(sample_energy())}
    peaks = (
        readings.filter(is_complete())
        .groupBy("device_id", detection.sample_second())
        .agg(*(F.max(magnitude).alias(name) for name, magnitude in magnitudes.items()))
    )

    def build_warning_times(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_time": F.when(
                trailing_min(rule.frame_rows, name, window) >= rule.threshold,
                F.col("acceleration_time"),
            )
            for name in magnitudes
        }

    with_warning_times = add_trailing_aggregates(
        peaks,
        DEVICE_ID_KEY,
        ["acceleration_time"],
        rule.frame_rows - 1,
        build_warning_times,
        hour_block(),
    )
    return with_warning_times.groupBy("device_id").agg(
        *(F.count(f"{name}_time").alias(f"{name}_warnings") for name in magnitudes),
        *(F.min(f"{name}_time").alias(f"first_{name}") for name in magnitudes),
    )


def compute_device_thresholds(
    stored_peaks: DataFrame,
    mad_multiplier: float = 10.0,
    fixed_threshold: float = SHAKING_THRESHOLD,
) -> DataFrame:
    """Compute each device's threshold: its median peak plus ``mad_multiplier`` median absolute deviations."""
    peak = F.col("peak_acceleration")
    median = F.col("median_peak")
    peak_counts = materialize(
        stored_peaks.filter(is_finite(peak)).groupBy("device_id", peak).count()
    )
    medians = materialize(
        compute_exact_quantiles(
            peak_counts,
            DEVICE_ID_KEY,
            "peak_acceleration",
            {"median_peak": MEDIAN},
            "count",
        )
    )
    device_count = medians.count()

    def join_device_stats(device_stats: DataFrame) -> DataFrame:
        return join_lookup(
            peak_counts, device_stats, DEVICE_ID_KEY, device_count, has_copies=False
        )

    def count_at_or_above(threshold: Column | float) -> Column:
        return F.sum(F.when(peak >= threshold, F.col("count")).otherwise(0))

    deviations = join_device_stats(medians).withColumn(
        "deviation", F.abs(peak - median)
    )
    device_thresholds = compute_exact_quantiles(
        deviations,
        ["device_id", "median_peak"],
        "deviation",
        {"spread": MEDIAN},
        "count",
    ).select(
        "device_id",
        F.col("row_count").alias("peak_rows"),
        median,
        "spread",
        (median + mad_multiplier * F.col("spread")).alias("own_threshold"),
    )
    return (
        join_device_stats(device_thresholds)
        .groupBy(*device_thresholds.columns)
        .agg(
            count_at_or_above(fixed_threshold).alias("rows_at_fixed"),
            count_at_or_above(F.col("own_threshold")).alias("rows_at_own"),
        )
    )


def compute_confusion_matrix(warnings: DataFrame, labels: DataFrame) -> DataFrame:
    """Count each device's labelled quake and non-quake intervals with and without a warning.

    An interval contains a warning if and only if the last warning before its end is at or after its
    start. This allows an as-of join, whose cost doesn't depend on interval length or overlap.
    """
    labelled_intervals = labels.filter(F.col("is_quake").isNotNull()).select(
        "device_id",
        "start_time",
        "is_quake",
        (F.unix_micros("end_time") - 1).alias("at"),
    )
    warning_times = warnings.select(
        "device_id", "warning_time", F.unix_micros("warning_time").alias("at")
    )
    is_quake = F.col("is_quake")
    has_warning = F.coalesce(F.col("warning_time") >= F.col("start_time"), F.lit(False))
    return (
        join_as_of(
            labelled_intervals, warning_times, DEVICE_ID_KEY, "at", "warning_time"
        )
        .groupBy("device_id")
        .agg(
            F.count_if(is_quake & has_warning).alias("hits"),
            F.count_if(is_quake & ~has_warning).alias("misses"),
            F.count_if(~is_quake & has_warning).alias("false_alarms"),
            F.count_if(~is_quake & ~has_warning).alias("correct_quiet"),
        )
    )
