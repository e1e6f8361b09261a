"""Archive records: validation, flattening into samples, slicing and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.functions.numbers import finite_or_null, is_finite
from tremorwatch.functions.times import floor_div, is_valid_epoch, plus_seconds
from tremorwatch.operators.ordered import (
    add_running_aggregates,
    choose_block_count,
    max_before,
    add_row_numbers,
)
from tremorwatch.operators.registry import filter_active_devices
from tremorwatch.session import materialize
from tremorwatch.settings import SLICE_SECONDS, ArchiveSelection, Period

AXES = ("x", "y", "z")
DEVICE_KEY = ("country", "device_id")

# Maximum number of samples in a device's slice for it to be indexed in a single task.
SMALL_SLICE_SAMPLES = 100_000


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid record must satisfy, keyed by rejection reason."""
    x, y, z = (F.array_size(axis) for axis in AXES)
    return {
        "no_device": F.col("country").isNotNull() & F.col("device_id").isNotNull(),
        "bad_time": is_valid_epoch(F.col("record_t")),
        "bad_rate": (F.col("sample_rate") >= 1) & is_finite("sample_rate"),
        "bad_axes": (x == y) & (y == z),
    }


def is_valid_record() -> Column:
    """Check that a record has a device, a valid time and rate, and three equal-length arrays."""
    is_valid = F.lit(True)
    for rule in _validation_rules().values():
        is_valid &= rule
    return is_valid


def problem() -> Column:
    """Return a record's first rejection reason, or null if it is valid."""
    return F.coalesce(
        *(
            F.when(~rule.eqNullSafe(True), reason)
            for reason, rule in _validation_rules().items()
        )
    )


def sample_time(sample_no: Column | int) -> Column:
    """Return a sample's time in epoch seconds. ``record_t`` is the time of the last sample."""
    return F.col("record_t") - F.try_divide(
        F.array_size("y") - 1 - sample_no, "sample_rate"
    )


def in_period(seconds: Column, period: Period) -> Column:
    """Check whether epoch seconds fall within ``period``."""
    return (seconds >= period.start_t) & (seconds < period.end_t)


def flatten(records: DataFrame) -> DataFrame:
    """Explode valid records into one row per sample, adding ``sample_no`` and ``sample_t``."""
    metadata_cols = [name for name in records.columns if name not in AXES]
    sample_no = F.col("sample_no")
    return (
        records.filter(is_valid_record())
        .select("*", F.posexplode("y").alias("sample_no", "_y"))
        .select(
            *metadata_cols,
            sample_no,
            *(F.col(axis)[sample_no].alias(axis) for axis in AXES),
            sample_time(sample_no).alias("sample_t"),
        )
    )


def select_records(
    records: DataFrame, devices: DataFrame, selection: ArchiveSelection
) -> DataFrame:
    """Return the selected devices' records, excluding those known to fall outside the period.

    Records with an invalid timestamp are kept so that they can be reported as invalid.
    """
    record_t = F.col("record_t")
    period = selection.period
    first_t = F.when(is_valid_record(), sample_time(0)).otherwise(record_t)
    is_outside = is_valid_epoch(record_t) & (
        (record_t < period.start_t) | (first_t >= period.end_t)
    )
    selected = records.filter(
        (F.col("country") == selection.country) & ~is_outside.eqNullSafe(True)
    )
    if selection.device_id is not None:
        selected = selected.filter(F.col("device_id") == selection.device_id)
    return filter_active_devices(
        selected, devices, selection.country, selection.registry_date
    )


def extract_samples(records: DataFrame, period: Period) -> DataFrame:
    """Flatten valid records and return the samples taken within ``period``."""
    return flatten(records).filter(in_period(F.col("sample_t"), period))


def index_slices(
    records: DataFrame, period: Period, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Split the samples in ``period`` into slices aligned to its start and index them per device.

    Adds ``slice_start`` and ``sample_index``; NaN and infinite axis values become null.
    ``source_no`` must differ between duplicates of a record, so that heavily duplicated records are
    distributed across tasks. The result is sorted by device and time.
    """

    def slice_no(seconds: Column) -> Column:
        return F.floor((seconds - period.start_t) / slice_seconds)

    spanned_slices = F.explode(
        F.sequence(slice_no(sample_time(0)), slice_no(F.col("record_t")))
    )
    total_samples, max_slice_samples = (
        records.filter(is_valid_record() & (F.array_size("y") > 0))
        .select(
            "device_id",
            spanned_slices.alias("slice_no"),
            F.array_size("y").alias("samples"),
        )
        .groupBy("device_id", "slice_no")
        .agg(F.sum("samples").alias("samples"))
        .agg(F.sum("samples"), F.max("samples"))
        .fillna(0)
        .first()
    )
    offset_seconds = slice_no(F.col("sample_t")) * slice_seconds
    sliced = extract_samples(records, period).select(
        "device_id",
        plus_seconds(F.lit(period.start), offset_seconds).alias("slice_start"),
        *(finite_or_null(axis).alias(axis) for axis in AXES),
        "sample_t",
        "source_no",
    )
    keys = ["device_id", "slice_start"]
    order = ["sample_t", *AXES, "source_no"]
    if max_slice_samples <= SMALL_SLICE_SAMPLES:
        index = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
        repartitioned = sliced.repartitionByRange(
            choose_block_count(sliced, total_samples), *keys
        )
        indexed = repartitioned.withColumn("sample_index", index)
    else:
        indexed = add_row_numbers(sliced, keys, order, "sample_index", 0, total_samples)
    return indexed.withColumn("sample_index", F.col("sample_index").cast("int")).drop(
        "source_no"
    )


def find_coverage_gaps(records: DataFrame, tolerance_seconds: float = 0.5) -> DataFrame:
    """Return the gaps longer than ``tolerance_seconds`` between each device's records."""
    covered_from = F.col("record_t") - F.array_size("y") / F.col("sample_rate")
    intervals = materialize(
        records.filter(is_valid_record() & (F.array_size("y") > 0))
        .groupBy(*DEVICE_KEY, covered_from.alias("gap_end_t"))
        .agg(F.max("record_t").alias("covered_to"))
    )
    candidates = add_running_aggregates(
        intervals,
        DEVICE_KEY,
        ["gap_end_t"],
        {"gap_start_t": max_before(F.col("covered_to"))},
    )
    return candidates.filter(
        F.col("gap_end_t") - F.col("gap_start_t") > tolerance_seconds
    ).select(*DEVICE_KEY, "gap_start_t", "gap_end_t")


def reconcile_replay(
    archived: DataFrame, received: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Count the archived, received, lost and surplus samples per device and slice.

    Counts are compared per second, so duplicates in one second can't mask losses in another.
    """

    def tag_source(samples: DataFrame, is_archived: bool) -> DataFrame:
        second = F.floor("sample_t").alias("second")
        return samples.select(
            "device_id", second, F.lit(is_archived).alias("is_archived")
        )

    per_second = (
        tag_source(archived, True)
        .unionByName(tag_source(received, False))
        .groupBy("device_id", "second")
        .agg(
            F.count_if("is_archived").alias("archived"),
            F.count_if(~F.col("is_archived")).alias("received"),
        )
    )
    count_diff = F.col("archived") - F.col("received")
    slice_start = F.timestamp_seconds(
        floor_div(F.col("second"), slice_seconds) * slice_seconds
    )
    return per_second.groupBy("device_id", slice_start.alias("slice_start")).agg(
        F.sum("archived").alias("archived"),
        F.sum("received").alias("received"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("lost"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus"),
    )
