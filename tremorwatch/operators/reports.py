"""Reports over the two serving tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.functions.numbers import is_finite
from tremorwatch.functions.times import DAY, HOUR, MINUTE, floor_time, utc_date
from tremorwatch.operators import detection, registry
from tremorwatch.operators.alerts import filter_timed_warnings
from tremorwatch.operators.messages import union_results
from tremorwatch.operators.ordered import add_row_numbers
from tremorwatch.settings import (
    HOME_COUNTRY,
    SHAKING_THRESHOLD,
    DEFAULT_RULE,
    WarningRule,
)

GRAIN_SECONDS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def filter_valid_peaks(stored_peaks: DataFrame) -> DataFrame:
    """Keep the stored peaks that have a timestamp and a finite value."""
    return stored_peaks.filter(
        F.col("acceleration_time").isNotNull() & is_finite("peak_acceleration")
    )


def max_peak_aggregates(
    peak_col: str = "peak_acceleration", time_col: str = "acceleration_time"
) -> list[Column]:
    """Build aggregates for a group's ``max_peak`` and its earliest occurrence, ``max_time``."""
    return [
        F.max(peak_col).alias("max_peak"),
        F.min(F.struct(-F.col(peak_col), time_col))[time_col].alias("max_time"),
    ]


def table_counts(stored_peaks: DataFrame, stored_warnings: DataFrame) -> DataFrame:
    """Count the rows in each serving table."""
    row_count = F.count("*").alias("row_count")
    return union_results(stored_peaks.agg(row_count), stored_warnings.agg(row_count))


def warned_devices(stored_warnings: DataFrame) -> DataFrame:
    """Return the distinct IDs of devices with at least one warning."""
    return stored_warnings.select("device_id").distinct()


def warning_history(stored_warnings: DataFrame, device_ids: Sequence[str]) -> DataFrame:
    """Return the given devices' warnings, numbered per device in time order with nulls last."""
    filtered_df = stored_warnings.filter(
        F.col("device_id").isin(*device_ids)
    ).withColumn("is_undated", F.col("warning_time").isNull())
    return add_row_numbers(
        filtered_df, ["device_id"], ["is_undated", "warning_time", "id"], "warning_no"
    ).select("device_id", "warning_no", "id", "warning_time", "warning_acceleration")


def get_peak_series(
    stored_peaks: DataFrame, device_id: str, limit: int, since: datetime | None = None
) -> DataFrame:
    """Return a device's earliest ``limit`` rows for charting, optionally starting at ``since``."""
    filtered_df = stored_peaks.filter(F.col("device_id") == device_id)
    if since is not None:
        filtered_df = filtered_df.filter(F.col("acceleration_time") >= F.lit(since))
    order = [F.asc_nulls_last("acceleration_time"), "id"]
    point_no = F.row_number().over(Window.partitionBy("device_id").orderBy(*order))
    return (
        filtered_df.orderBy(*order)
        .limit(limit)
        .select(
            "device_id",
            point_no.alias("point_no"),
            "id",
            "acceleration_time",
            "count_acceleration",
            "peak_acceleration",
        )
    )


def count_rows_per_second(
    stored_peaks: DataFrame, after: datetime, limit: int = 500
) -> DataFrame:
    """Count peak rows for each of the first ``limit`` reported seconds later than ``after``."""
    return (
        stored_peaks.filter(F.col("acceleration_time") > F.lit(after))
        .groupBy("acceleration_time")
        .agg(F.count("*").alias("row_count"))
        .orderBy("acceleration_time")
        .limit(limit)
    )


def get_peak_snapshot(
    stored_peaks: DataFrame, timestamp: datetime, limit: int = 400
) -> DataFrame:
    """Return the first ``limit`` peak rows at ``timestamp``, ordered by device."""
    order = ["device_id", "id"]
    line_no = F.row_number().over(
        Window.partitionBy("acceleration_time").orderBy(*order)
    )
    return (
        stored_peaks.filter(F.col("acceleration_time") == F.lit(timestamp))
        .orderBy(*order)
        .limit(limit)
        .select(line_no.alias("line_no"), "*")
    )


def build_peak_rollups(
    stored_peaks: DataFrame, threshold: float = SHAKING_THRESHOLD
) -> DataFrame:
    """Aggregate each device's peaks by UTC minute, then roll the minutes up to hours and days."""
    per_minute_df = (
        detection.merge_partial_peaks(filter_valid_peaks(stored_peaks))
        .groupBy("device_id", floor_time("acceleration_time", MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("seconds_reported"),
            F.count_if(F.col("peak_acceleration") >= threshold).alias(
                "shaking_seconds"
            ),
            F.sum("count_acceleration").alias("sample_count"),
            *max_peak_aggregates(),
        )
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time("minute", seconds).alias("period_start"),
        )
        for grain, seconds in GRAIN_SECONDS.items()
    ]
    count_cols = ("seconds_reported", "shaking_seconds", "sample_count")
    return (
        per_minute_df.select("*", F.inline(F.array(*periods)))
        .groupBy("device_id", "grain", "period_start")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            *max_peak_aggregates("max_peak", "max_time"),
        )
    )


def get_top_devices_per_day(stored_peaks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` devices by peak acceleration for each UTC day.

    Spark applies the ``top_n`` limit before the window shuffle.
    """
    rank_window = Window.partitionBy("peak_date").orderBy(
        F.desc("max_peak"), "device_id"
    )
    return (
        filter_valid_peaks(stored_peaks)
        .groupBy(utc_date("acceleration_time").alias("peak_date"), "device_id")
        .agg(*max_peak_aggregates())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("peak_date", "place", "device_id", "max_peak", "max_time")
    )


def build_shaking_map(
    stored_peaks: DataFrame,
    devices: DataFrame,
    cell_degrees: float = 0.25,
    threshold: float = SHAKING_THRESHOLD,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Compute reporting and shaking device counts and the maximum peak per grid cell and minute."""

    def floor_to_grid(coordinate: str) -> Column:
        return F.floor(F.col("place")[coordinate] / cell_degrees) * cell_degrees

    return (
        registry.with_location(
            filter_valid_peaks(stored_peaks), devices, "acceleration_time", country
        )
        .filter(F.col("place").isNotNull())
        .groupBy(
            floor_time("acceleration_time", MINUTE).alias("minute_start"),
            floor_to_grid("latitude").alias("cell_lat"),
            floor_to_grid("longitude").alias("cell_lon"),
            "device_id",
        )
        .agg(F.max("peak_acceleration").alias("peak"))
        .groupBy("minute_start", "cell_lat", "cell_lon")
        .agg(
            F.count("*").alias("device_count"),
            F.count_if(F.col("peak") >= threshold).alias("shaking_devices"),
            F.max("peak").alias("max_peak"),
        )
    )


def reconcile_warnings(
    stored_peaks: DataFrame,
    stored_warnings: DataFrame,
    rule: WarningRule = DEFAULT_RULE,
) -> DataFrame:
    """Find count mismatches between stored and recomputed warnings, per device and second."""
    keys = ["device_id", "warning_time"]
    expected_df = detection.detect_warnings(
        detection.clean_stored_peaks(stored_peaks), ["id"], rule
    )
    combined_df = expected_df.select(
        *keys, F.lit(True).alias("is_implied")
    ).unionByName(
        filter_timed_warnings(stored_warnings).select(
            *keys, F.lit(False).alias("is_implied")
        )
    )
    expected_count = F.col("expected_rows")
    stored_count = F.col("stored_rows")
    finding = (
        F.when(stored_count == 0, "missing")
        .when(expected_count == 0, "unexplained")
        .otherwise("miscounted")
    )
    return (
        combined_df.groupBy(*keys)
        .agg(
            F.count_if("is_implied").alias("expected_rows"),
            F.count_if(~F.col("is_implied")).alias("stored_rows"),
        )
        .filter(expected_count != stored_count)
        .withColumn("finding", finding)
    )
