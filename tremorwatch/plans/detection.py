"""Batch queries for peaks, warnings and warning rule tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorwatch.operators import archive, detection, tuning
from tremorwatch.plans import shared_sql as sql
from tremorwatch.sources.captures import Captures


def peak_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate readings into a count and peak horizontal acceleration per device and second."""
    return detection.compute_peaks_per_second(Captures(spark, folder).readings)


PEAK_PER_SECOND_SQL = f"SELECT * FROM {sql.peaks(sql.DETECTABLE_READINGS)}"


def shaking_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return warnings for sustained shaking, where a device's last four peaks are all at least 0.5."""
    return detection.warnings(peak_per_second(spark, folder))


SHAKING_WARNINGS_SQL = f"""
SELECT device_id, warning_time, warning_acceleration FROM {sql.warnings(f"({PEAK_PER_SECOND_SQL})")}
"""


def contiguous_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return warnings only after four consecutive seconds of shaking with no gaps."""
    return detection.contiguous_warnings(peak_per_second(spark, folder))


CONTIGUOUS_WARNINGS_SQL = f"""
SELECT device_id, acceleration_time AS warning_time,
       min(peak_acceleration) OVER recent AS warning_acceleration
FROM ({PEAK_PER_SECOND_SQL})
WINDOW recent AS (PARTITION BY device_id ORDER BY epoch(acceleration_time) RANGE 3 PRECEDING)
QUALIFY count(peak_acceleration) OVER recent = 4 AND warning_acceleration >= 0.5
"""


def stagger_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Reproduce in batch the partial peaks that the streaming detector emits for late readings."""
    return detection.stagger_peaks(Captures(spark, folder).readings).drop(
        "range_seconds"
    )


STAGGER_PEAKS_SQL = f"SELECT * FROM {sql.stagger_windows('readings', 1)}"


def rolling_min_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling minimum of stored peaks over each device's last four rows."""
    peaks = detection.clean_stored_peaks(Captures(spark, folder).stored_peaks)
    return detection.add_rolling_min(peaks, ["acceleration_time", "id"]).select(
        "id", "device_id", "acceleration_time", "rolling_min", "frame_rows"
    )


ROLLING_MIN_PEAK_SQL = f"""
SELECT id, device_id, acceleration_time, min(peak_acceleration) OVER recent AS rolling_min,
       (count(*) OVER recent)::INT AS frame_rows
FROM {sql.CLEANED_PEAKS}
WINDOW recent AS (PARTITION BY device_id ORDER BY acceleration_time, id ROWS 3 PRECEDING)
"""


def onset_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the seconds in which a device's energy rises to four times its recent background level."""
    return detection.detect_onsets(Captures(spark, folder).readings)


ONSET_TRIGGERS_SQL = f"""
WITH raised AS (
    SELECT *, avg(energy) OVER recent AS background
    FROM (SELECT device_id, floor(sample_t) AS s, avg(x * x + y * y + z * z) AS energy
          FROM readings WHERE {sql.IS_COMPLETE} GROUP BY ALL)
    WINDOW recent AS (PARTITION BY device_id ORDER BY s RANGE BETWEEN 10 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent >= 5 AND background > 0 AND energy / background >= 4)
SELECT device_id, to_timestamp(s) AS onset_time, energy, background, energy / background AS ratio
FROM raised r
WHERE NOT EXISTS (SELECT 1 FROM raised p WHERE p.device_id = r.device_id AND p.s = r.s - 1)
"""


def stagger_range_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare one- and two-second stagger windows by split seconds and warnings per device."""
    return tuning.compare_stagger_ranges(Captures(spark, folder).readings)


STAGGER_RANGE_COMPARISON_SQL = " UNION ALL ".join(f"""
SELECT device_id, {seconds} AS range_seconds, count(*) AS peak_rows,
       count(DISTINCT acceleration_time) FILTER (windows > 1) AS split_seconds,
       count(*) FILTER (level >= 0.5) AS warning_count,
       min(window_open) FILTER (level >= 0.5) + INTERVAL {seconds} SECOND AS first_emitted
FROM (SELECT *, count(*) OVER (PARTITION BY device_id, acceleration_time) AS windows
      FROM {sql.levels(sql.stagger_windows("readings", seconds), "window_open, acceleration_time")})
GROUP BY device_id
""" for seconds in (1, 2))


def threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the rule over the whole archive for a grid of thresholds and frame sizes."""
    samples = archive.flatten(Captures(spark, folder).archive_records)
    peaks = detection.aggregate_sample_peaks(samples, archive.DEVICE_KEY)
    return tuning.backtest(peaks, archive.DEVICE_KEY)


THRESHOLD_BACKTEST_SQL = f"WITH peaks AS {sql.peaks(sql.SAMPLES, 'country, device_id')}" + (
    " UNION ALL ".join(f"""
SELECT {threshold}::DOUBLE AS threshold, {frame_rows} AS frame_rows, count(*) AS warning_count,
       count(DISTINCT (country, device_id)) AS device_count
FROM {sql.levels("peaks", "acceleration_time", "country, device_id", frame_rows)}
WHERE level >= {threshold}
""" for threshold in (0.25, 0.5, 1, 2) for frame_rows in (1, 3, 4, 8))
)


def three_axis_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each device's warning count and first warning time with and without the vertical axis."""
    return tuning.compare_axes(Captures(spark, folder).readings)


THREE_AXIS_COMPARISON_SQL = f"""
SELECT device_id, count(*) FILTER (flat) AS horizontal_warnings,
       count(*) FILTER (whole) AS full_warnings,
       min(s) FILTER (flat) AS first_horizontal, min(s) FILTER (whole) AS first_full
FROM (SELECT *, min(two) OVER recent >= 0.5 AS flat, min(three) OVER recent >= 0.5 AS whole
      FROM (SELECT device_id, {sql.SECOND} AS s, max({sql.ACCELERATION}) AS two,
                   max(sqrt(x * x + y * y + z * z)) AS three
            FROM readings WHERE {sql.IS_COMPLETE} GROUP BY ALL)
      WINDOW recent AS (PARTITION BY device_id ORDER BY s ROWS 3 PRECEDING))
GROUP BY device_id
"""


def adaptive_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a threshold from each device's noise level and compare it with the fixed threshold."""
    return tuning.compute_device_thresholds(Captures(spark, folder).stored_peaks)


ADAPTIVE_THRESHOLDS_SQL = """
SELECT device_id, n AS peak_rows, median_peak, spread, own AS own_threshold,
       len(list_filter(peaks, lambda p: p >= 0.5)) AS rows_at_fixed,
       len(list_filter(peaks, lambda p: p >= own)) AS rows_at_own
FROM (SELECT *, list_sort([abs(p - median_peak) FOR p IN peaks])[(n + 1) // 2] AS spread,
             median_peak + 10 * spread AS own
      FROM (SELECT device_id, list_sort(list(peak_acceleration)) AS peaks, count(*) AS n,
                   peaks[(n + 1) // 2] AS median_peak
            FROM stored_peaks WHERE isfinite(peak_acceleration) GROUP BY device_id))
"""


def rule_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a per-device confusion matrix for the fixed rule against analyst labels."""
    return tuning.compute_confusion_matrix(
        shaking_warnings(spark, folder), Captures(spark, folder).shaking_labels
    )


RULE_SCORECARD_SQL = f"""
SELECT device_id, count(*) FILTER (is_quake AND flagged) AS hits,
       count(*) FILTER (is_quake AND NOT flagged) AS misses,
       count(*) FILTER (NOT is_quake AND flagged) AS false_alarms,
       count(*) FILTER (NOT is_quake AND NOT flagged) AS correct_quiet
FROM (SELECT *, EXISTS (SELECT 1 FROM ({SHAKING_WARNINGS_SQL}) w WHERE w.device_id = l.device_id
                        AND start_time <= warning_time AND warning_time < end_time) AS flagged
      FROM shaking_labels l WHERE is_quake IS NOT NULL)
GROUP BY device_id
"""
