"""Approximate aggregations that scan once and shuffle mergeable sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorwatch.functions.numbers import horizontal_magnitude, is_finite
from tremorwatch.functions.times import utc_date
from tremorwatch.operators import archive
from tremorwatch.operators.readings import delay_ms, has_device_and_valid_time

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

# 2**14 HyperLogLog registers per distinct count give a standard error of 0.8%.
REGISTER_BITS = 14

# Keys tracked per shard. A key's count error is less than 3 / TRACKED_KEYS of the shard's total.
TRACKED_KEYS = 2_000


def _approx_quantile_columns(value: Column, suffix: str = "") -> list[Column]:
    estimates = F.percentile_approx(
        value.cast("double"), [*QUANTILES.values()], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(name + suffix) for index, name in enumerate(QUANTILES)
    ]


def estimate_acceleration_quantiles(records: DataFrame) -> DataFrame:
    """Estimate horizontal acceleration quantiles for each device in the archive."""
    return (
        archive.flatten(records)
        .filter(is_finite("y") & is_finite("z"))
        .groupBy(*archive.DEVICE_KEY)
        .agg(
            F.count("*").alias("value_count"),
            *_approx_quantile_columns(horizontal_magnitude()),
        )
    )


def estimate_latency_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate ingestion latency quantiles per shard and UTC ingest date."""
    return (
        readings.filter(has_device_and_valid_time())
        .groupBy("shard_id", utc_date("ingest_time").alias("ingest_date"))
        .agg(
            F.count("*").alias("reading_count"),
            *_approx_quantile_columns(delay_ms(), "_ms"),
        )
    )


def estimate_reporting_devices(readings: DataFrame) -> DataFrame:
    """Estimate distinct devices and samples per ingest date, per month and overall.

    The monthly and overall estimates are computed by merging the daily sketches.
    """
    # Hash the keys because sketches skip empty strings. Adding 0.0 normalizes -0.0 to 0.0.
    key_hashes = {
        "device_estimate": F.xxhash64("device_id"),
        "sample_estimate": F.xxhash64("device_id", F.col("sample_t") + 0.0),
    }
    day = F.col("day").cast("string")
    return (
        readings.filter(has_device_and_valid_time())
        .select(
            utc_date("ingest_time").alias("day"),
            *(key_hash.alias(name) for name, key_hash in key_hashes.items()),
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("readings"),
            *(F.hll_sketch_agg(name, REGISTER_BITS).alias(name) for name in key_hashes),
        )
        .withColumn(
            "period_name", F.explode(F.array(day, F.left(day, F.lit(7)), F.lit("all")))
        )
        .groupBy("period_name")
        .agg(
            F.sum("readings").alias("reading_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
    )


def find_hot_keys(readings: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Find devices that account for roughly ``min_share`` or more of their shard's readings.

    The threshold is lowered by the sketch's maximum error to avoid false negatives.
    """
    threshold = min_share - 3 / TRACKED_KEYS
    if threshold < 1 / TRACKED_KEYS:
        raise ValueError(
            f"a share of {min_share} is too small for the sketch to resolve"
        )
    top_devices = F.expr(
        f"approx_top_k(device_id, {int(1 / threshold) + 1}, {TRACKED_KEYS})"
    )
    return (
        readings.filter(F.col("device_id").isNotNull())
        .groupBy("shard_id")
        .agg(F.count("*").alias("shard_total"), top_devices.alias("frequent"))
        .select(
            "shard_id",
            F.inline("frequent").alias("device_id", "reading_estimate"),
            "shard_total",
        )
        .filter(F.col("reading_estimate") >= threshold * F.col("shard_total"))
    )
