"""Waveform processing: spectral features, extraction, phase picking and time lags between devices.

Spark finds the shaking intervals and splits each into overlapping blocks with a bounded sample
count, regardless of interval length. Only these blocks are passed to Python UDFs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.functions import waves
from tremorwatch.functions.numbers import horizontal_magnitude, is_finite
from tremorwatch.functions.times import (
    epoch_seconds,
    floor_div,
    floor_epoch_to_second,
    seconds_between,
    time_cell,
)
from tremorwatch.operators import archive
from tremorwatch.operators.archive import AXES, DEVICE_KEY
from tremorwatch.operators.crowds import join_lookup
from tremorwatch.operators.detection import DEVICE_ID_KEY
from tremorwatch.operators.events import EPISODE_GAP_SECONDS
from tremorwatch.operators.nearest import compute_tree_depth, find_nearest_sites
from tremorwatch.operators.ordered import (
    add_running_aggregates,
    max_before,
    add_row_numbers,
)
from tremorwatch.operators.readings import has_all_axes, is_complete
from tremorwatch.operators.registry import with_location
from tremorwatch.operators.sessions import sessionize
from tremorwatch.schemas import BOOLEAN, DOUBLE, DOUBLE_ARRAY, LONG, struct_of
from tremorwatch.session import materialize
from tremorwatch.settings import HOME_COUNTRY, SAMPLES_PER_SECOND, SHAKING_THRESHOLD

# Samples and windows are equi-joined on device and on time buckets of this length.
_TIME_BUCKET_SECONDS = 30

# How far before an interval to search for the P wave. This is the S-P time at 1,000 km.
LEAD_IN_SECONDS = 120

# Each phase-picking block holds two chunks of this size and overlaps the next block by one chunk.
_SAMPLES_PER_CHUNK = 8192

# Envelopes are cross-correlated in tiles of this many ticks. A tick is one nominal sample period.
_TILE_TICKS = 4096
# The quiet baseline included before each interval, and the margin in ticks needed for smoothing.
_CALM_SECONDS = 10
_SMOOTHING_TICKS = 2 * SAMPLES_PER_SECOND
# Lower bound on S-wave velocity, which limits the possible lag between two devices.
_MIN_WAVE_KM_PER_SECOND = 2.0


def compute_spectral_features(records: DataFrame, low_hz: float = 5.0) -> DataFrame:
    """Compute each record's horizontal spectral centroid and fraction of power up to ``low_hz``.

    Records with missing or non-finite horizontal samples are dropped. Constant signals yield nulls.
    """

    @F.pandas_udf(struct_of(is_whole=BOOLEAN, centroid_hz=DOUBLE, low_share=DOUBLE))
    def extract_features(
        y: pd.Series, z: pd.Series, sample_rate: pd.Series
    ) -> pd.DataFrame:
        all_finite = np.zeros(len(y), dtype=bool)
        centroid, low_share = np.full((2, len(y)), np.nan)
        for length, indices in y.groupby(y.map(len).to_numpy()).indices.items():
            axes = np.array(
                [np.stack(axis.to_numpy()[indices]) for axis in (y, z)], dtype=float
            )
            all_finite[indices] = np.isfinite(axes).all(axis=(0, 2))
            frequencies = (
                np.arange(1, length // 2 + 1)
                * sample_rate.to_numpy()[indices, None]
                / length
            )
            with np.errstate(invalid="ignore"):
                # Subtract the first sample so that a constant axis has exactly zero power.
                power = (np.abs(np.fft.rfft(axes - axes[..., :1])[..., 1:]) ** 2).sum(
                    axis=0
                )
                centroid[indices] = (power * frequencies).sum(axis=1) / power.sum(
                    axis=1
                )
                low_share[indices] = (power * (frequencies <= low_hz)).sum(
                    axis=1
                ) / power.sum(axis=1)
        return pd.DataFrame(
            {"is_whole": all_finite, "centroid_hz": centroid, "low_share": low_share}
        )

    return (
        records.where(archive.is_valid_record() & (F.array_size("y") >= 2))
        .select(
            *DEVICE_KEY,
            "record_t",
            F.inline(F.array(extract_features("y", "z", "sample_rate"))),
        )
        .where("is_whole")
        .drop("is_whole")
    )


def _explode_time_buckets(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into one per time bucket (``cell``) from ``start`` to ``end``, in epoch seconds."""
    buckets = F.sequence(
        F.floor(start / _TIME_BUCKET_SECONDS), F.floor(end / _TIME_BUCKET_SECONDS)
    )
    return df.withColumn("cell", F.explode(buckets))


def extract_episode_waveforms(
    episodes: DataFrame,
    records: DataFrame,
    before_seconds: int = 10,
    after_seconds: int = 20,
) -> DataFrame:
    """Extract each device's samples around the start of each of its episodes.

    ``records`` must come from a single country. Records are joined before flattening, so only those
    near an episode are exploded into samples.
    """
    episode_start = epoch_seconds("episode_start")
    window_start = episode_start - before_seconds
    window_end = episode_start + after_seconds
    first_t = archive.sample_time(0)
    last_t = F.col("record_t")

    windows = materialize(
        _explode_time_buckets(
            episodes.select("device_id", "episode_start"), window_start, window_end
        )
    )
    has_samples = archive.is_valid_record() & (F.array_size("y") > 0)
    bucketed_records = _explode_time_buckets(
        records.where(has_samples), first_t, last_t
    )
    # A record and a window may share two buckets. Match only in the first to avoid duplicates.
    is_first_shared_bucket = F.col("cell") == F.floor(
        F.greatest(first_t, window_start) / _TIME_BUCKET_SECONDS
    )
    overlapping_records = join_lookup(
        bucketed_records, windows, ["device_id", "cell"], windows.count()
    ).where(is_first_shared_bucket & (last_t >= window_start) & (first_t < window_end))
    return (
        archive.flatten(overlapping_records)
        .where((F.col("sample_t") >= window_start) & (F.col("sample_t") < window_end))
        .select("device_id", "episode_start", "sample_t", *AXES)
    )


def find_shaking_intervals(
    samples: DataFrame, keys: Sequence[str], threshold: float = SHAKING_THRESHOLD
) -> DataFrame:
    """Find each device's shaking intervals, from second ``stretch_start`` to ``stretch_end`` inclusive.

    A second counts as shaking if both its peak and its horizontal peak-to-peak amplitude reach
    ``threshold``. The latter check excludes tilted or stuck sensors.
    """
    peak_to_peak = F.hypot(F.max("y") - F.min("y"), F.max("z") - F.min("z"))
    shaking_seconds = (
        samples.where(is_finite("y") & is_finite("z"))
        .groupBy(*keys, floor_epoch_to_second(F.col("sample_t")).alias("first_time"))
        .agg(F.least(F.max(horizontal_magnitude()), peak_to_peak).alias("level"))
        .where(F.col("level") >= threshold)
        .withColumn("last_time", F.col("first_time"))
    )
    return sessionize(
        shaking_seconds, keys, EPISODE_GAP_SECONDS, {}
    ).withColumnsRenamed({"first_time": "stretch_start", "last_time": "stretch_end"})


def _assign_interval_ids(intervals: DataFrame) -> DataFrame:
    """Materialize intervals with a surrogate key, ``stretch_no``, so samples need only carry that key."""
    return materialize(
        intervals.withColumn("stretch_no", F.monotonically_increasing_id())
    )


def _get_interval_samples(
    intervals: DataFrame, samples: DataFrame, keys: Sequence[str], lead_seconds: int
) -> DataFrame:
    """Return the samples in each interval and its lead-in, keyed by ``stretch_no``.

    The lead-in never overlaps the previous interval. Samples are deduplicated by timestamp, keeping
    the minimum, so duplicates don't affect the result.
    """
    start_t = epoch_seconds("stretch_start")
    end_t = epoch_seconds("stretch_end") + 1
    bounds = add_running_aggregates(
        intervals, keys, ["stretch_start"], {"free_t": max_before(end_t)}
    ).select(
        *keys,
        "stretch_no",
        F.greatest(start_t - lead_seconds, "free_t").alias("since_t"),
        start_t.alias("start_t"),
        end_t.alias("end_t"),
    )
    bucketed_bounds = materialize(
        _explode_time_buckets(bounds, F.col("since_t"), F.col("end_t"))
    )
    sample_t = F.col("sample_t")
    bucketed_samples = samples.select(
        *keys, sample_t, *AXES, F.floor(sample_t / _TIME_BUCKET_SECONDS).alias("cell")
    )
    in_bounds = (sample_t >= F.col("since_t")) & (sample_t < F.col("end_t"))
    return (
        join_lookup(
            bucketed_samples,
            bucketed_bounds,
            [*keys, "cell"],
            bucketed_bounds.count(),
            "inner",
            in_bounds,
        )
        .groupBy(
            "stretch_no", sample_t, (sample_t >= F.col("start_t")).alias("is_shaking")
        )
        .agg(F.min(F.struct(*AXES)).alias("least"))
        .select("stretch_no", sample_t, "is_shaking", "least.*")
    )


def _compute_energy(samples: pa.Table) -> np.ndarray:
    waveform = np.column_stack([samples[axis].to_numpy() for axis in AXES])
    return waves.split_energy(waves.remove_offset_and_spikes(waveform))


def _pick_block_phases(block: pa.Table) -> pa.Table:
    block = block.sort_by("sample_t")
    times = block["sample_t"].to_numpy()
    energy = _compute_energy(block)
    envelope = waves.moving_average(energy[:, 1], SAMPLES_PER_SECOND)
    shaking_envelope = envelope * block["is_shaking"].to_numpy()
    peak_idx = shaking_envelope.argmax()
    # Both arrivals lie between the quietest point of the contiguous segment and the peak.
    follows_gap = np.diff(times[: peak_idx + 1], prepend=-np.inf) > EPISODE_GAP_SECONDS
    segment_start = np.flatnonzero(follows_gap)[-1]
    pre_peak = envelope[segment_start : peak_idx + 1]
    search_range = slice(
        segment_start + (pre_peak <= 3 * pre_peak.min()).argmax(),
        peak_idx + SAMPLES_PER_SECOND // 2,
    )
    times = times[search_range]
    energy = energy[search_range]

    p_idx, s_idx = waves.pick_phases(energy)
    picks = dict.fromkeys(("p_sample_t", "s_sample_t", "signal_to_noise"))
    if s_idx is not None:
        picks["s_sample_t"] = times[s_idx]
        picks["signal_to_noise"] = np.sqrt(
            energy[s_idx:].mean() / energy[: p_idx or s_idx].mean()
        )
    if p_idx is not None:
        picks["p_sample_t"] = times[p_idx]
    columns = {name: pa.array([value], pa.float64()) for name, value in picks.items()}
    return pa.table(
        {
            "stretch_no": block["stretch_no"][:1],
            "level": [shaking_envelope[peak_idx]],
            **columns,
        }
    )


def pick_phase_arrivals(
    records: DataFrame,
    threshold: float = SHAKING_THRESHOLD,
    lead_seconds: int = LEAD_IN_SECONDS,
) -> DataFrame:
    """Pick the P- and S-wave arrival times for each shaking interval in the archive.

    ``p_sample_t`` is null when there is no weak vertical precursor, as with machinery, traffic and
    impacts. ``s_sample_t`` is also null if the recording misses the onset. If an interval contains
    several quakes, the strongest is picked. ``signal_to_noise`` is the ratio of S-wave amplitude to
    pre-arrival noise and indicates how reliable the picks are.
    """
    samples = archive.flatten(records).where(has_all_axes())
    intervals = _assign_interval_ids(
        find_shaking_intervals(samples, DEVICE_KEY, threshold)
    )
    interval_samples = materialize(
        _get_interval_samples(intervals, samples, DEVICE_KEY, lead_seconds)
    )
    chunk_idx = floor_div(F.col("sample_no"), _SAMPLES_PER_CHUNK)
    pick_columns = ("level", "p_sample_t", "s_sample_t", "signal_to_noise")
    ranking_key = F.struct(
        F.isnotnull("p_sample_t"), F.isnotnull("s_sample_t"), *pick_columns
    )
    picks = (
        add_row_numbers(
            interval_samples, ["stretch_no"], ["sample_t"], "sample_no", first=0
        )
        .withColumn(
            "block",
            F.explode(F.sequence(F.greatest(chunk_idx - 1, F.lit(0)), chunk_idx)),
        )
        .groupBy("stretch_no", "block")
        .applyInArrow(
            _pick_block_phases,
            struct_of(stretch_no=LONG, **dict.fromkeys(pick_columns, DOUBLE)),
        )
        .groupBy("stretch_no")
        .agg(F.max(ranking_key).alias("best"))
    )
    return intervals.join(picks, "stretch_no").select(
        *DEVICE_KEY,
        "stretch_start",
        "stretch_end",
        "best.p_sample_t",
        "best.s_sample_t",
        (F.col("best.s_sample_t") - F.col("best.p_sample_t")).alias(
            "s_minus_p_seconds"
        ),
        "best.signal_to_noise",
    )


def find_nearest_earlier_device(
    intervals: DataFrame, radius_km: float, lookback_seconds: int
) -> DataFrame:
    """For each interval, find the nearest ``other`` device that started shaking shortly before it.

    Intervals must have a location and an ID. Those starting in the same second are ordered by device
    ID. Distance ties are broken by earliest start.
    """
    interval = F.struct("stretch_start", "device_id", "stretch_no")
    time_bucket = time_cell("stretch_start", lookback_seconds)
    other = F.col("other")
    # Keep two candidates per start time and location: only the first can be selected, or the second
    # if the first belongs to the probe's own device.
    row_number = F.row_number().over(
        Window.partitionBy("stretch_start", "place").orderBy("device_id")
    )
    sites = materialize(
        intervals.withColumn("turn", row_number)
        .where("turn <= 2")
        .select(interval, "place", F.explode(F.array(time_bucket, time_bucket + 1)))
        .toDF("other", "other_place", "slot")
    )
    is_earlier = (
        (other < interval)
        & (other.device_id != F.col("device_id"))
        & (seconds_between(other.stretch_start, "stretch_start") <= lookback_seconds)
    )
    steps = (compute_tree_depth(sites, ["slot"], radius_km) + 1) // 2
    radii = [radius_km / 4**step for step in range(steps and steps + 1, -1, -1)]
    probes = intervals.drop("stretch_end").withColumn("slot", time_bucket)
    return find_nearest_sites(probes, sites, ["slot"], radii, 1, is_earlier).select(
        "device_id", "stretch_start", "stretch_no", F.inline("nearest")
    )


def _amplitude_growth_rate(ticks: pa.Table, grid: np.ndarray) -> np.ndarray:
    """Return the horizontal amplitude's growth rate at each tick of ``grid``, or 0 outside the recording."""
    if not len(ticks):
        return np.zeros(len(grid))
    ticks = ticks.sort_by("tick")
    half_window = SAMPLES_PER_SECOND // 2
    # The fourth root gives the wave's onset more weight than later amplitude peaks.
    amplitude = (
        waves.moving_average(_compute_energy(ticks)[:, 1], 2 * half_window) ** 0.25
    )
    positions = ticks["sample_t"].to_numpy() * SAMPLES_PER_SECOND
    later, earlier = (
        np.interp(grid + offset, positions, amplitude)
        for offset in (half_window, -half_window)
    )
    return np.maximum(later - earlier, 0)


def _matches(pairs: DataFrame, ticks: DataFrame, max_lag: int) -> DataFrame:
    """Compute cross-correlation sums over each pair's full envelopes for every ``lag`` within ``max_lag`` ticks."""

    def correlate_tile(key: tuple, samples: pa.Table) -> pa.Table:
        pair_id, tile = (scalar.as_py() for scalar in key)
        grid = tile * _TILE_TICKS + np.arange(-max_lag, _TILE_TICKS + max_lag)
        is_target = samples["stretch_no"].to_numpy() == pair_id
        target = _amplitude_growth_rate(
            samples.filter(is_target), grid[max_lag:-max_lag]
        )
        neighbor = _amplitude_growth_rate(samples.filter(~is_target), grid)
        sums = (
            np.correlate(neighbor, target)[::-1],
            target @ target,
            (neighbor[max_lag:-max_lag] ** 2).sum(),
        )
        return pa.table([[value] for value in (pair_id, *sums)], schema.names)

    schema = struct_of(
        pair_no=LONG, products=DOUBLE_ARRAY, own_power=DOUBLE, other_power=DOUBLE
    )
    interval_ids = F.explode(F.array("stretch_no", "other.stretch_no"))
    pair_intervals = pairs.select(
        F.col("stretch_no").alias("pair_no"), interval_ids.alias("stretch_no")
    )
    margin = max_lag + _SMOOTHING_TICKS
    first_tile, last_tile = (
        floor_div(F.col("tick") + offset, _TILE_TICKS) for offset in (-margin, margin)
    )
    return (
        join_lookup(
            ticks, pair_intervals, ["stretch_no"], 2 * pairs.count(), has_copies=False
        )
        .withColumn("tile", F.explode(F.sequence(first_tile, last_tile)))
        .groupBy("pair_no", "tile")
        .applyInArrow(correlate_tile, schema)
        .select("*", F.posexplode("products").alias("place", "product"))
        .groupBy("pair_no", (F.col("place") - max_lag).alias("lag"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("product", "own_power", "other_power")
            )
        )
    )


def _find_best_lags(correlations: DataFrame) -> DataFrame:
    """Find each pair's correlation peak, using parabolic interpolation for sub-tick precision."""
    by_lag = Window.partitionBy("pair_no").orderBy("lag")
    middle = F.col("product")
    left = F.lag(middle).over(by_lag)
    right = F.lead(middle).over(by_lag)
    peak_offset = F.coalesce(
        F.try_divide(left - right, 2 * (left - 2 * middle + right)), F.lit(0.0)
    )
    norm = F.sqrt(F.col("own_power") * F.col("other_power"))
    candidate = F.struct(
        F.coalesce(F.try_divide(middle, norm), F.lit(0.0)).alias("correlation"),
        F.when(middle > 0, (F.col("lag") + peak_offset) / SAMPLES_PER_SECOND).alias(
            "lag_seconds"
        ),
    )
    per_pair = correlations.withColumn("match", candidate).groupBy(
        F.col("pair_no").alias("stretch_no")
    )
    return per_pair.agg(F.max("match").alias("match"))


def estimate_time_lags(
    readings: DataFrame,
    devices: DataFrame,
    radius_km: float = 30.0,
    lookback_seconds: int = 10,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Estimate each device's S-wave arrival lag relative to its nearest earlier neighbor.

    The pairs form a tree over an event's devices, so the lag between any two is a sum of lags and no
    all-pairs comparison is needed. Waveforms lose coherence over kilometres, so the envelopes of the
    full intervals are cross-correlated instead. ``correlation`` is 1 for a perfect match; when it is
    0, the lag is null.
    """
    samples = readings.where(is_complete())
    located = with_location(
        find_shaking_intervals(samples, DEVICE_ID_KEY),
        devices,
        "stretch_start",
        country,
    )
    intervals = _assign_interval_ids(located.where("place IS NOT NULL"))
    pairs = find_nearest_earlier_device(intervals, radius_km, lookback_seconds)
    ticks = materialize(
        _get_interval_samples(intervals, samples, DEVICE_ID_KEY, _CALM_SECONDS)
        .groupBy(
            "stretch_no", F.floor(F.col("sample_t") * SAMPLES_PER_SECOND).alias("tick")
        )
        .agg(*(F.avg(name).alias(name) for name in ("sample_t", *AXES)))
    )
    max_lag = math.ceil(
        max(radius_km / _MIN_WAVE_KM_PER_SECOND, lookback_seconds + 1)
        * SAMPLES_PER_SECOND
    )
    return pairs.join(
        _find_best_lags(_matches(pairs, ticks, max_lag)), "stretch_no"
    ).select(
        "device_id",
        "stretch_start",
        F.col("other.device_id").alias("neighbor_id"),
        F.col("other.stretch_start").alias("neighbor_start"),
        "distance_km",
        "match.lag_seconds",
        "match.correlation",
    )
