"""Sessionize warnings into device episodes and network events, and estimate epicenters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorwatch.functions import geo
from tremorwatch.functions.numbers import finite_or_null
from tremorwatch.functions.times import HOUR, plus_seconds, seconds_between, time_cell
from tremorwatch.operators.alerts import filter_timed_warnings
from tremorwatch.operators.crowds import join_lookup
from tremorwatch.operators.registry import with_location
from tremorwatch.operators.reports import filter_valid_peaks, max_peak_aggregates
from tremorwatch.operators.sessions import sessionize
from tremorwatch.session import materialize, task_count
from tremorwatch.settings import HOME_COUNTRY

EPISODE_GAP_SECONDS = 5
EVENT_GAP_SECONDS = 30
S_WAVE_KM_PER_SECOND = 3.5

_PICKS_PER_TASK = 200


def _warning_span_aggregates() -> list[Column]:
    return [
        F.min("warning_time").alias("first_time"),
        F.max("warning_time").alias("last_time"),
        F.max(finite_or_null("warning_acceleration")).alias("max_level"),
    ]


def build_episodes(
    warnings: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionize each device's warnings; a gap longer than ``gap_seconds`` starts a new episode."""
    distinct_warnings = (
        filter_timed_warnings(warnings)
        .groupBy("device_id", "warning_time")
        .agg(*_warning_span_aggregates())
        .withColumn("warning_seconds", F.lit(1))
    )
    measures = {"warning_seconds": F.sum, "max_level": F.max}
    return sessionize(
        distinct_warnings, ["device_id"], gap_seconds, measures
    ).withColumnsRenamed({"first_time": "episode_start", "last_time": "episode_end"})


def _build_event_buckets(
    warnings: DataFrame, gap_seconds: int, margin_seconds: int = 0
) -> DataFrame:
    """Return each event's start, end and first device, once per time bucket within its margin.

    Each bucket (``cell``) is ``gap_seconds`` long, so the row count is roughly bounded by the
    number of buckets in the time range, regardless of how many devices warn.
    """
    spans = (
        filter_timed_warnings(warnings)
        .groupBy(
            time_cell("warning_time", HOUR), time_cell("warning_time", gap_seconds)
        )
        .agg(
            *_warning_span_aggregates(),
            F.min(F.struct("warning_time", "device_id")).alias("first"),
        )
    )
    buckets = F.sequence(
        time_cell(plus_seconds("first_time", -margin_seconds), gap_seconds),
        time_cell(plus_seconds("last_time", margin_seconds), gap_seconds),
    )
    return materialize(
        sessionize(spans, [], gap_seconds, {"first": F.min}).select(
            F.col("first_time").alias("event_start"),
            F.col("last_time").alias("event_end"),
            F.col("first.device_id").alias("first_device"),
            F.explode(buckets).alias("cell"),
        )
    )


def _join_events(
    df: DataFrame,
    time_col: str,
    event_buckets: DataFrame,
    gap_seconds: int,
    margin_seconds: int = 0,
) -> DataFrame:
    """Range join rows to the events whose interval, padded by the margin, contains ``time_col``."""
    is_within_event = F.col(time_col).between(
        plus_seconds("event_start", -margin_seconds),
        plus_seconds("event_end", margin_seconds),
    )
    bucketed = df.withColumn("cell", time_cell(time_col, gap_seconds))
    return join_lookup(
        bucketed,
        event_buckets,
        ["cell"],
        event_buckets.count(),
        "inner",
        is_within_event,
    )


def _build_event_picks(
    warnings: DataFrame, event_buckets: DataFrame, gap_seconds: int
) -> DataFrame:
    """Aggregate warnings into one row (a pick) per event and device."""
    return (
        _join_events(
            filter_timed_warnings(warnings), "warning_time", event_buckets, gap_seconds
        )
        .groupBy("event_start", "event_end", "first_device", "device_id")
        .agg(*_warning_span_aggregates(), F.count("*").alias("warning_count"))
    )


def network_events(
    warnings: DataFrame, gap_seconds: int = EVENT_GAP_SECONDS
) -> DataFrame:
    """Sessionize all devices' warnings into events, with ``gap_seconds`` as the inactivity gap."""
    return (
        _build_event_picks(
            warnings, _build_event_buckets(warnings, gap_seconds), gap_seconds
        )
        .groupBy("event_start", "event_end", "first_device")
        .agg(
            F.count("*").alias("device_count"),
            F.sum("warning_count").alias("warning_count"),
            F.max("max_level").alias("max_level"),
        )
    )


def _build_located_picks(
    warnings: DataFrame, devices: DataFrame, gap_seconds: int, country: str
) -> DataFrame:
    picks = _build_event_picks(
        warnings, _build_event_buckets(warnings, gap_seconds), gap_seconds
    ).select(
        "event_start",
        "device_id",
        "first_device",
        "first_time",
        seconds_between("event_start", "first_time").alias("lag_seconds"),
    )
    return materialize(with_location(picks, devices, "first_time", country))


def compute_lag_by_distance(
    warnings: DataFrame,
    devices: DataFrame,
    gap_seconds: int = EVENT_GAP_SECONDS,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Compute each device's warning lag and distance from the first device to warn, per event."""
    picks = _build_located_picks(warnings, devices, gap_seconds, country)
    origins = picks.filter(F.col("device_id") == F.col("first_device")).select(
        "event_start", F.col("place").alias("origin")
    )
    return (
        join_lookup(picks, origins, ["event_start"], origins.count())
        .withColumn("distance_km", geo.great_circle_km(F.col("origin"), F.col("place")))
        .drop("origin", "place")
    )


def compute_lead_times(
    warnings: DataFrame,
    stored_peaks: DataFrame,
    gap_seconds: int = EVENT_GAP_SECONDS,
    margin_seconds: int = 10,
) -> DataFrame:
    """Compute the lead time from an event's first warning to each warning device's maximum peak."""
    keys = ["event_start", "device_id"]
    event_buckets = _build_event_buckets(warnings, gap_seconds, margin_seconds)
    max_peaks = (
        _join_events(
            filter_valid_peaks(stored_peaks),
            "acceleration_time",
            event_buckets,
            gap_seconds,
            margin_seconds,
        )
        .groupBy(*keys)
        .agg(*max_peak_aggregates())
    )
    return (
        _build_event_picks(warnings, event_buckets, gap_seconds)
        .select(*keys)
        .join(max_peaks, keys, "left")
        .withColumn("lead_seconds", seconds_between("event_start", "max_time"))
    )


def estimate_epicenters(
    warnings: DataFrame,
    devices: DataFrame,
    min_picks: int = 4,
    grid_steps_per_degree: int = 20,
    gap_seconds: int = EVENT_GAP_SECONDS,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Estimate each event's epicenter from its devices' first warning times, using a grid search.

    Subtracting the travel time from each device's first warning estimates the event's origin time.
    The estimates agree at the true epicenter, so the search selects the point that minimizes their
    standard deviation. The grid extends one degree in each direction from the earliest device.
    """
    picks = _build_located_picks(warnings, devices, gap_seconds, country).filter(
        "place IS NOT NULL"
    )
    earliest_pick = F.min(F.struct("first_time", "device_id", "place"))
    events = (
        picks.groupBy("event_start")
        .agg(F.count("*").alias("pick_count"), earliest_pick.place.alias("centre"))
        .filter(F.col("pick_count") >= min_picks)
    )
    grid_offsets = F.explode(
        F.sequence(F.lit(-grid_steps_per_degree), F.lit(grid_steps_per_degree))
    )
    # Reduce the step slightly so floating-point error can't push the grid edge beyond one degree.
    step_degrees = (1 - 1e-12) / grid_steps_per_degree
    # Each pick explodes to one row per grid point, and partial aggregation reduces a task's picks
    # to one grid per event before the next shuffle. To benefit from that, salt only large events.
    salt = F.pmod(F.hash("device_id"), F.ceil(F.col("pick_count") / _PICKS_PER_TASK))
    grid_point = geo.place(F.col("latitude"), F.col("longitude"))
    travel_seconds = (
        geo.great_circle_km(grid_point, F.col("place")) / S_WAVE_KM_PER_SECOND
    )
    return (
        join_lookup(picks, events, ["event_start"], picks.count() // min_picks)
        .repartition(task_count(warnings.sparkSession), "event_start", salt)
        .withColumn("north", grid_offsets)
        .withColumn("east", grid_offsets)
        .withColumn(
            "latitude", F.col("centre.latitude") + F.col("north") * step_degrees
        )
        .withColumn(
            "longitude", F.col("centre.longitude") + F.col("east") * step_degrees
        )
        .groupBy("event_start", "pick_count", "latitude", "longitude")
        .agg(
            F.stddev_pop(F.col("lag_seconds") - travel_seconds).alias("misfit_seconds")
        )
        .groupBy("event_start", "pick_count")
        .agg(F.min(F.struct("misfit_seconds", "latitude", "longitude")).alias("best"))
        .select(
            "event_start",
            "pick_count",
            "best.latitude",
            "best.longitude",
            "best.misfit_seconds",
        )
    )
