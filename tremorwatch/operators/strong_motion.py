"""Strong-motion intensity and duration measures, used to identify likely damage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorwatch.functions.numbers import horizontal_magnitude, is_finite
from tremorwatch.operators import archive
from tremorwatch.operators.archive import DEVICE_KEY
from tremorwatch.operators.crowds import join_lookup
from tremorwatch.operators.events import EPISODE_GAP_SECONDS
from tremorwatch.operators.ordered import add_running_aggregates, max_before, sum_before
from tremorwatch.session import materialize
from tremorwatch.settings import SHAKING_THRESHOLD

_INTERVAL_KEY = (*DEVICE_KEY, "start_t")


def _split_intervals_by_second(
    strong_samples: DataFrame, gap_seconds: int
) -> DataFrame:
    """Split shaking intervals into segments keyed by second, with bounds ``(after_t, until_t]``.

    Each segment also covers the below-threshold samples since the interval's previous strong sample.
    """
    first_t = F.col("first_t")
    previous_t = F.col("before_t")
    per_second = strong_samples.groupBy(*DEVICE_KEY, "second").agg(
        F.min("sample_t").alias("first_t"), F.max("sample_t").alias("until_t")
    )
    aggregates = {"before_t": max_before(F.col("until_t"))}
    with_previous = materialize(
        add_running_aggregates(
            materialize(per_second), DEVICE_KEY, ["second"], aggregates
        )
    )
    is_continuation = F.coalesce(first_t - previous_t <= gap_seconds, F.lit(False))
    aggregates = {"started_t": max_before(F.when(~is_continuation, first_t))}
    first_second = F.floor(F.when(is_continuation, previous_t).otherwise(first_t))
    return add_running_aggregates(
        with_previous, DEVICE_KEY, ["second"], aggregates
    ).select(
        *DEVICE_KEY,
        F.explode(F.sequence(first_second, "second")).alias("second"),
        F.when(is_continuation, F.col("started_t")).otherwise(first_t).alias("start_t"),
        F.when(is_continuation, previous_t).alias("after_t"),
        "until_t",
    )


def compute_intensity_measures(
    records: DataFrame,
    threshold: float = SHAKING_THRESHOLD,
    gap_seconds: int = EPISODE_GAP_SECONDS,
) -> DataFrame:
    """Return one row of intensity measures per shaking interval.

    An interval is a run of samples that reach ``threshold`` at most ``gap_seconds`` apart. Peak
    acceleration, cumulative absolute velocity, energy and significant duration (5% to 95% of
    cumulative energy) are computed over all samples within its bounds. Samples are deduplicated by
    timestamp, keeping the largest magnitude, so duplicate records don't affect the result.
    """
    sample_t = F.col("sample_t")
    magnitude = F.col("strength")
    sample_rate = F.col("sample_rate")
    samples = (
        archive.flatten(records)
        .select(
            *DEVICE_KEY, sample_t, sample_rate, horizontal_magnitude().alias("strength")
        )
        .filter(is_finite(magnitude))
        .withColumn("second", F.floor(sample_t))
    )
    segments = materialize(
        _split_intervals_by_second(samples.filter(magnitude >= threshold), gap_seconds)
    )
    meets_lower_bound = F.coalesce(
        sample_t > F.col("after_t"), sample_t >= F.col("start_t")
    )
    in_segment = meets_lower_bound & (sample_t <= F.col("until_t"))
    strongest = F.max(
        F.struct(magnitude, (-sample_rate).alias("slowness"), sample_rate)
    ).alias("strongest")
    deduplicated = materialize(
        join_lookup(
            samples,
            segments,
            [*DEVICE_KEY, "second"],
            segments.count(),
            "inner",
            in_segment,
        )
        .groupBy(*_INTERVAL_KEY, sample_t)
        .agg(strongest)
        .select(*_INTERVAL_KEY, sample_t, "strongest.strength", "strongest.sample_rate")
    )

    energy = magnitude * magnitude / sample_rate
    row_count = deduplicated.count()
    aggregates = deduplicated.groupBy(*_INTERVAL_KEY).agg(
        F.max(sample_t).alias("end_t"),
        F.count("*").alias("sample_count"),
        F.max(magnitude).alias("peak_acceleration"),
        F.sum(magnitude / sample_rate).alias("cumulative_velocity"),
        F.sum(energy).alias("energy"),
    )

    def time_at_energy_fraction(fraction: float) -> Column:
        return F.min(
            F.when(F.col("so_far") + energy >= fraction * F.col("energy"), sample_t)
        )

    cumulative = add_running_aggregates(
        deduplicated,
        _INTERVAL_KEY,
        ["sample_t"],
        {"so_far": sum_before(energy)},
        row_count,
    )
    aggregates = materialize(aggregates)
    interval_sizes = aggregates.select(*_INTERVAL_KEY, "sample_count")
    return (
        join_lookup(
            cumulative,
            aggregates,
            _INTERVAL_KEY,
            aggregates.count(),
            sizes=interval_sizes,
            has_copies=False,
        )
        .groupBy(*aggregates.columns)
        .agg(
            (time_at_energy_fraction(0.95) - time_at_energy_fraction(0.05)).alias(
                "duration_seconds"
            )
        )
    )
