"""Device and connection health metrics: completeness, flatlines, latency, noise and clock drift."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tremorwatch.functions.numbers import finite_or_null, is_finite
from tremorwatch.functions.times import (
    DAY,
    MINUTE,
    floor_epoch_to_second,
    time_cell,
    utc_date,
)
from tremorwatch.operators import archive, messages
from tremorwatch.operators.archive import AXES, DEVICE_KEY
from tremorwatch.operators.detection import DEVICE_ID_KEY
from tremorwatch.operators.messages import WARNINGS
from tremorwatch.operators.ordered import (
    BLOCK_COLUMN,
    add_running_aggregates,
    assign_range_partitions,
    max_before,
)
from tremorwatch.operators.quantiles import MEDIAN, compute_exact_quantiles
from tremorwatch.operators.readings import (
    delay_ms,
    is_complete,
    has_device_and_valid_time,
)
from tremorwatch.session import materialize
from tremorwatch.settings import SAMPLES_PER_SECOND, DEFAULT_STREAMS, StreamNames


def compute_completeness(
    readings: DataFrame, sample_rate: int = SAMPLES_PER_SECOND
) -> DataFrame:
    """Count readings, and seconds below, at and above ``sample_rate``, per device and UTC day."""
    has_finite_yz = F.coalesce(is_finite("y") & is_finite("z"), F.lit(False))
    sample_count = F.col("samples")
    return (
        readings.filter(has_device_and_valid_time())
        .groupBy("device_id", floor_epoch_to_second(F.col("sample_t")).alias("second"))
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("sample_t").alias("samples"),
            F.count_if(~has_finite_yz).alias("bad"),
        )
        .groupBy("device_id", utc_date("second").alias("sample_date"))
        .agg(
            F.sum("readings").alias("reading_count"),
            F.sum(sample_count).alias("sample_count"),
            F.sum("bad").alias("bad_readings"),
            F.count_if(sample_count < sample_rate).alias("short_seconds"),
            F.count_if(sample_count == sample_rate).alias("full_seconds"),
            F.count_if(sample_count > sample_rate).alias("over_seconds"),
        )
    )


def _merge_runs(segments: DataFrame, window_spec: WindowSpec) -> DataFrame:
    """Merge each run segment flagged ``continues`` into the preceding one (gaps and islands)."""
    running_frame = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    return (
        segments.withColumn(
            "run_no",
            F.sum(F.when(F.col("continues"), 0).otherwise(1)).over(running_frame),
        )
        .groupBy(BLOCK_COLUMN, "device_id", "run_no", *AXES)
        .agg(
            F.min("start_t").alias("start_t"),
            F.max("end_t").alias("end_t"),
            F.sum("run_length").alias("run_length"),
            F.bool_or("opens_block").alias("opens_block"),
            F.bool_or("closes_block").alias("closes_block"),
        )
    )


def find_flatline_runs(
    readings: DataFrame, min_length: int = SAMPLES_PER_SECOND
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive distinct readings with equal axis values.

    Runs are first found within each block. Only a block's first and last runs can cross a block
    boundary, so only those are regrouped by device and merged across blocks.
    """
    if min_length < 2:
        raise ValueError(f"a run needs at least two readings, got {min_length}")
    window_spec = Window.partitionBy("device_id", BLOCK_COLUMN).orderBy(
        "start_t", *AXES
    )

    def axes_match_at(offset: int) -> Column:
        x, y, z = (
            F.col(axis) == F.lead(axis, offset).over(window_spec) for axis in AXES
        )
        return x & y & z

    samples = readings.filter(is_complete()).select(
        "device_id", F.col("sample_t").alias("start_t"), *AXES
    )
    previous_t = F.lag("start_t").over(window_spec)
    is_duplicate = axes_match_at(-1) & (F.col("start_t") == previous_t)
    meets_min_length = F.col("run_length") >= min_length
    is_at_boundary = F.col("opens_block") | F.col("closes_block")
    candidates = (
        assign_range_partitions(samples, samples.columns, folded=samples.distinct())
        .partitioned()
        .withColumns(
            {
                "end_t": F.col("start_t"),
                "run_length": F.when(is_duplicate, 0).otherwise(1),
                "continues": axes_match_at(-1),
                "is_continued": axes_match_at(1),
                "opens_block": previous_t.isNull(),
                "closes_block": F.lead("start_t").over(window_spec).isNull(),
            }
        )
        .filter(F.col("continues") | F.col("is_continued") | is_at_boundary)
    )
    regrouped = (
        _merge_runs(candidates, window_spec)
        .filter(meets_min_length | is_at_boundary)
        .withColumn(BLOCK_COLUMN, F.when(~is_at_boundary, F.col(BLOCK_COLUMN)))
        .withColumn("continues", F.col("opens_block") & axes_match_at(-1))
    )
    return (
        _merge_runs(regrouped, window_spec)
        .filter(meets_min_length)
        .select("device_id", "start_t", "end_t", "run_length", *AXES)
    )


def compute_latency_stats(
    readings: DataFrame, late_threshold_ms: int = 2000
) -> DataFrame:
    """Compute exact latency quantiles and counts of late and out-of-order readings per device."""
    # Ties on ingest time sort by sample time, so a preceding row with a later sample time must
    # have arrived strictly earlier.
    order = ["ingest_time", "sample_t"]
    per_arrival = readings.filter(has_device_and_valid_time()).groupBy(
        "device_id", *order
    )
    arrivals = materialize(per_arrival.agg(F.count("*").alias("copies")))
    per_delay = arrivals.groupBy("device_id", delay_ms().alias("delay"))
    delays = materialize(per_delay.agg(F.sum("copies").alias("copies")))

    def count_readings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    arrival_stats = (
        add_running_aggregates(
            arrivals, DEVICE_ID_KEY, order, {"newest": max_before(F.col("sample_t"))}
        )
        .groupBy("device_id")
        .agg(
            F.max(delay_ms()).alias("max_ms"),
            count_readings_if(delay_ms() > late_threshold_ms).alias("late_count"),
            count_readings_if(F.col("newest") > F.col("sample_t")).alias(
                "out_of_order_count"
            ),
        )
    )
    probabilities = {"median_ms": MEDIAN, "p99_ms": Fraction(99, 100)}
    quantiles = compute_exact_quantiles(
        delays, DEVICE_ID_KEY, "delay", probabilities, "copies"
    )
    return quantiles.withColumnRenamed("row_count", "reading_count").join(
        arrival_stats, "device_id"
    )


def compute_warning_delays(
    results: DataFrame, streams: StreamNames = DEFAULT_STREAMS
) -> DataFrame:
    """Compute the delay in milliseconds from event time to ingest time for each valid warning.

    This is the lead time lost to system latency. It can be negative if a device's clock runs ahead.
    """
    validated = messages.validate_results(
        messages.filter_by_result_kind(results, WARNINGS, streams), WARNINGS
    )
    delay = (F.unix_millis("ingest_time") - F.unix_millis("warning_time")).alias(
        "delay_ms"
    )
    return (
        messages.filter_valid_messages(validated)
        .filter(F.col("warning_time").isNotNull())
        .select(
            "sequence_no",
            "stream_name",
            "device_id",
            "warning_time",
            "ingest_time",
            delay,
        )
    )


def compute_noise_profile(records: DataFrame) -> DataFrame:
    """Compute offset and noise statistics per sensor axis and UTC day; tilt shows as an offset."""

    def axis_stats(axis: str) -> Column:
        value = finite_or_null(axis)
        return F.struct(
            F.lit(axis).alias("axis"),
            F.count(value).alias("value_count"),
            F.avg(value).alias("mean_value"),
            F.stddev_pop(value).alias("std_value"),
            F.max(F.abs(value)).alias("max_abs"),
        )

    keys = [*DEVICE_KEY, "record_date"]
    dated_records = records.filter(archive.is_valid_record()).withColumn(
        "record_date", utc_date(floor_epoch_to_second(F.col("record_t")))
    )
    return (
        archive.flatten(dated_records)
        .groupBy(*keys)
        .agg(F.array(*map(axis_stats, AXES)).alias("axes"))
        .select(*keys, F.inline("axes"))
        .filter(F.col("value_count") > 0)
    )


def clock_drift(readings: DataFrame) -> DataFrame:
    """Estimate each device's clock drift with a least-squares fit of its offset from broker time.

    Each minute contributes one point, from its lowest-latency reading. The sums use exact decimals
    because a clock reset to 1970 has offsets so large that doubles would round away the drift.
    """
    x = F.col("minute").cast("decimal(11,0)")
    y = F.col("offset").cast("decimal(15,0)")
    n = F.count("*")
    covariance = (n * F.sum(x * y) - F.sum(x) * F.sum(y)).cast("double")
    variance = (n * F.sum(x * x) - F.sum(x) * F.sum(x)).cast("double")
    return (
        readings.filter(has_device_and_valid_time())
        .groupBy("device_id", time_cell("ingest_time", MINUTE).alias("minute"))
        .agg(F.max(-delay_ms()).alias("offset"))
        .groupBy("device_id")
        .agg(
            n.alias("point_count"),
            (F.sum(y).cast("double") / n).alias("mean_offset_ms"),
            (F.try_divide(covariance, variance) * (DAY // MINUTE)).alias(
                "drift_ms_per_day"
            ),
        )
        .filter(F.col("point_count") >= 2)
    )
