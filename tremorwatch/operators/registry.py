"""Point-in-time lookups of device activity and location in the device registry.

An entry is *valid* over the half-open interval ``[valid_from, valid_to)``. When a device's entries
overlap, the one listed last (the highest ``entry_id``) takes precedence. The registry grows with
the network, so its row count is checked before it is broadcast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorwatch.functions import geo
from tremorwatch.functions.times import epoch_to_timestamp
from tremorwatch.operators.crowds import find_skewed_keys, join_lookup
from tremorwatch.operators.ordered import (
    add_running_aggregates,
    join_as_of,
    max_before,
    next_value,
)
from tremorwatch.operators.readings import has_device_and_valid_time
from tremorwatch.settings import HOME_COUNTRY, LAUNCH_TIME

# A device history up to this size is resolved within a single row and matched with a range join.
MAX_SHORT_HISTORY_ENTRIES = 64

# Sentinel for open-ended intervals, in epoch microseconds; far beyond any real timestamp.
_OPEN_END_BITS = 60
_OPEN_END_MICROS = 1 << _OPEN_END_BITS


def _valid_from_micros() -> Column:
    return F.unix_micros("valid_from")


def _valid_to_micros() -> Column:
    return F.coalesce(F.unix_micros("valid_to"), F.lit(_OPEN_END_MICROS))


def get_entries_as_of(
    devices: DataFrame, as_of: datetime, country: str | None = None
) -> DataFrame:
    """Return the entries valid at ``as_of``, including overlaps, optionally filtered by country."""
    timestamp = F.lit(as_of)
    is_valid = (F.col("valid_from") <= timestamp) & (
        F.col("valid_to").isNull() | (timestamp < F.col("valid_to"))
    )
    return devices.filter(
        is_valid if country is None else is_valid & (F.col("country") == country)
    )


def filter_active_devices(
    df: DataFrame,
    devices: DataFrame,
    country: str = HOME_COUNTRY,
    as_of: datetime = LAUNCH_TIME,
) -> DataFrame:
    """Keep the rows whose device has a registry entry valid at ``as_of``."""
    entries_df = get_entries_as_of(devices, as_of, country).select("device_id")
    return join_lookup(
        df, entries_df.distinct(), ["device_id"], entries_df.count(), "left_semi"
    )


def summarize_active_devices(
    devices: DataFrame, as_of: datetime = LAUNCH_TIME
) -> DataFrame:
    """Return each country's valid entry count, device count and sorted device IDs at ``as_of``."""
    return (
        get_entries_as_of(devices, as_of)
        .groupBy("country", "device_id")
        .agg(F.count("*").alias("entries"))
        .groupBy("country")
        .agg(
            F.sum("entries").alias("entry_count"),
            F.count("*").alias("device_count"),
            F.sort_array(F.collect_list("device_id")).alias("device_ids"),
        )
    )


def _join_short_histories(
    df: DataFrame, entries_df: DataFrame, entry_count: int
) -> DataFrame:
    """Range-join rows to entries split into disjoint intervals, so each matches at most once."""

    def build_interval(start: Column, index: Column) -> Column:
        valid_entries = F.filter(
            "history", lambda item: (item.since <= start) & (start < item.until)
        )
        return F.struct(
            start.alias("_since"),
            F.get("changes", index + 1).alias("_until"),
            F.array_max(valid_entries.entry).alias("entry"),
        )

    intervals_df = (
        entries_df.groupBy("device_id")
        .agg(F.collect_list(F.struct("since", "until", "entry")).alias("history"))
        .withColumn(
            "changes", F.sort_array(F.array_union("history.since", "history.until"))
        )
        .select("device_id", F.inline(F.transform("changes", build_interval)))
        .filter(F.col("entry").isNotNull())
    )
    range_condition = F.expr("_since <= _at AND _at < _until")
    joined_df = join_lookup(
        df, intervals_df, ["device_id"], 2 * entry_count, "left", range_condition
    )
    return joined_df.select(*df.columns, "entry")


def _join_long_histories(df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Join rows to their effective entry without entry-to-entry or entry-to-row pairwise checks.

    As in a segment tree, each entry is indexed by the aligned power-of-two segments that tile its
    interval. The effective entry at a timestamp is the one with the highest ``entry_id`` in any
    segment containing it. An as-of join then assigns each row the entry from the latest change.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(_OPEN_END_BITS)))
    first_segment = F.expr("-shiftright(-since, level)")
    last_segment = F.expr("shiftright(until, level) - 1")
    segments_df = (
        entries_df.withColumn("level", levels)
        .filter(first_segment <= last_segment)
        .withColumn("tile", F.explode(F.array(first_segment, last_segment)))
        .groupBy("device_id", "level", "tile")
        .agg(F.max("entry").alias("entry"))
    )
    changes_df = (
        entries_df.select(
            "device_id", F.explode(F.array("since", "until")).alias("_at")
        )
        .distinct()
        .withColumn("level", levels)
        .withColumn("tile", F.expr("shiftright(_at, level)"))
        .join(segments_df, ["device_id", "level", "tile"], "left")
        .groupBy("device_id", "_at")
        .agg(F.max("entry").alias("entry"))
    )
    return join_as_of(df, changes_df, ["device_id"], "_at", "entry")


def join_registry_as_of(
    df: DataFrame,
    devices: DataFrame,
    time_col: Column | str,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Add ``entry_id``, ``latitude`` and ``longitude`` from the entry effective at ``time_col``.

    Each input row is returned exactly once; all three columns are null if no entry was valid.
    """
    entries_df = devices.filter(
        (F.col("country") == country) & (_valid_from_micros() < _valid_to_micros())
    ).select(
        "device_id",
        _valid_from_micros().alias("since"),
        _valid_to_micros().alias("until"),
        F.struct("entry_id", "latitude", "longitude").alias("entry"),
    )
    timed_df = df.withColumn("_at", F.unix_micros(time_col))
    history_sizes_df = entries_df.groupBy("device_id").count()
    entry_count, max_history_size = (
        history_sizes_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    if max_history_size <= MAX_SHORT_HISTORY_ENTRIES:
        joined_df = _join_short_histories(timed_df, entries_df, entry_count)
    else:
        skewed_keys = find_skewed_keys(
            entries_df, ["device_id"], MAX_SHORT_HISTORY_ENTRIES
        )
        joined_df = _join_short_histories(
            skewed_keys.outside(timed_df), skewed_keys.outside(entries_df), entry_count
        ).unionByName(
            _join_long_histories(
                skewed_keys.inside(timed_df), skewed_keys.inside(entries_df)
            )
        )
    return joined_df.select(*df.columns, "entry.*")


def with_location(
    df: DataFrame,
    devices: DataFrame,
    time_col: Column | str,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Add the device location as ``place``; null unless the row's entry has valid coordinates."""
    location = F.when(
        geo.has_valid_coordinates(), geo.place(F.col("latitude"), F.col("longitude"))
    )
    return join_registry_as_of(df, devices, time_col, country).select(
        *df.columns, location.alias("place")
    )


def find_unregistered_devices(
    readings: DataFrame, devices: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Find devices with readings that have no valid registry entry at their sample time."""
    sample_times_df = readings.filter(has_device_and_valid_time()).select(
        "device_id", epoch_to_timestamp(F.col("sample_t")).alias("time")
    )
    registered_df = (
        devices.filter(F.col("country") == country)
        .select("device_id", "country")
        .distinct()
    )
    return (
        join_registry_as_of(sample_times_df, devices, "time", country)
        .filter(F.col("entry_id").isNull())
        .groupBy("device_id")
        .agg(
            F.count("*").alias("uncovered_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .join(registered_df, "device_id", "left")
        .withColumn("ever_registered", F.col("country").isNotNull())
        .drop("country")
    )


def audit(devices: DataFrame) -> DataFrame:
    """Return one row per entry and problem: invalid interval or location, overlap, or prior gap."""
    device_keys = ["country", "device_id"]
    entries_df = devices.withColumns(
        {"since": _valid_from_micros(), "until": _valid_to_micros()}
    )
    start, end = F.col("since"), F.col("until")
    is_valid_interval = F.coalesce(start < end, F.lit(False))
    starts_df = (
        entries_df.filter(is_valid_interval)
        .groupBy(*device_keys, "since")
        .agg(F.count("*").alias("starting"), F.max("until").alias("longest"))
    )
    adjacent_bounds_df = add_running_aggregates(
        starts_df,
        device_keys,
        ["since"],
        {"earlier_end": max_before(F.col("longest")), "next_start": next_value(start)},
    )
    has_overlap = (
        (F.col("starting") > 1)
        | (F.col("earlier_end") > start)
        | (F.col("next_start") < end)
    )
    problems = F.array(
        F.when(~is_valid_interval, "bad_interval"),
        F.when(~geo.has_valid_coordinates(), "bad_place"),
        F.when(is_valid_interval & has_overlap, "overlap"),
        F.when(is_valid_interval & (F.col("earlier_end") < start), "after_hole"),
    )
    return entries_df.join(adjacent_bounds_df, [*device_keys, "since"], "left").select(
        "entry_id", F.explode(F.array_compact(problems)).alias("problem"), *device_keys
    )
