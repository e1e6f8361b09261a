"""Health checks for sensors, network links, shards and the device registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorwatch.operators import coverage, health, registry, sketches
from tremorwatch.plans import shared_sql as sql
from tremorwatch.sources.captures import Captures


def device_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Check each device's daily completeness against the expected 32 samples per second."""
    return health.compute_completeness(Captures(spark, folder).readings)


DEVICE_COMPLETENESS_SQL = f"""
SELECT device_id, {sql.utc_day("s")} AS sample_date, sum(n)::BIGINT AS reading_count,
       sum(samples)::BIGINT AS sample_count, sum(n - good)::BIGINT AS bad_readings,
       count(*) FILTER (samples < 32) AS short_seconds,
       count(*) FILTER (samples = 32) AS full_seconds,
       count(*) FILTER (samples > 32) AS over_seconds
FROM (SELECT device_id, {sql.SECOND} AS s, count(*) AS n, count(DISTINCT sample_t) AS samples,
             count(*) FILTER (isfinite(y) AND isfinite(z)) AS good
      FROM readings WHERE {sql.HAS_DEVICE_AND_VALID_TIME} GROUP BY ALL)
GROUP BY ALL
"""


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find flatlined sensors, which can mask shaking or raise continuous warnings."""
    return health.find_flatline_runs(Captures(spark, folder).readings)


STUCK_SENSORS_SQL = f"""
SELECT device_id, min(sample_t) AS start_t, max(sample_t) AS end_t, count(*) AS run_length, x, y, z
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY sample_t, x, y, z)
                - row_number() OVER (PARTITION BY device_id, x, y, z ORDER BY sample_t) AS run
      FROM (SELECT DISTINCT device_id, sample_t, x, y, z FROM readings WHERE {sql.IS_COMPLETE}))
GROUP BY device_id, x, y, z, run HAVING run_length >= 32
"""


def ingest_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ingest latency and out-of-order counts per device, for window sizing."""
    return health.compute_latency_stats(Captures(spark, folder).readings)


INGEST_LATENESS_SQL = f"""
SELECT device_id, count(*) AS reading_count,
       list_sort(list(delay))[(count(*) + 1) // 2] AS median_ms,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_ms, max(delay) AS max_ms,
       count(*) FILTER (delay > 2000) AS late_count,
       count(*) FILTER (newest > sample_t) AS out_of_order_count
FROM (SELECT *, {sql.DELAY_MS} AS delay,
             max(sample_t) OVER (PARTITION BY device_id ORDER BY epoch_us(ingest_time)
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM readings WHERE {sql.HAS_DEVICE_AND_VALID_TIME})
GROUP BY device_id
"""


def axis_noise_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile daily offset and standard deviation per axis to detect tilted or noisy sensors."""
    return health.compute_noise_profile(Captures(spark, folder).archive_records)


AXIS_NOISE_PROFILE_SQL = f"""
SELECT country, device_id, {sql.utc_day("to_timestamp(floor(record_t))")} AS record_date, axis,
       count(*) AS value_count, avg(v) AS mean_value, stddev_pop(v) AS std_value,
       max(abs(v)) AS max_abs
FROM (SELECT *, unnest(['x', 'y', 'z']) AS axis, unnest([x, y, z]) AS v FROM {sql.SAMPLES})
WHERE isfinite(v) GROUP BY ALL
"""


def clock_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each device's clock offset and drift relative to the broker's clock."""
    return health.clock_drift(Captures(spark, folder).readings)


CLOCK_DRIFT_SQL = f"""
SELECT device_id, count(*) AS point_count, avg(ahead) AS mean_offset_ms,
       regr_slope(ahead - least_ahead, m - first_m) * 1440 AS drift_ms_per_day
FROM (SELECT *, min(ahead) OVER device AS least_ahead, min(m) OVER device AS first_m
      FROM (SELECT device_id, floor(epoch(ingest_time) / 60) AS m, max(-{sql.DELAY_MS}) AS ahead
            FROM readings WHERE {sql.HAS_DEVICE_AND_VALID_TIME} GROUP BY ALL)
      WINDOW device AS (PARTITION BY device_id))
GROUP BY device_id HAVING point_count >= 2
"""


def registry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find registry entries that would give an alert an incorrect or missing location."""
    return registry.audit(Captures(spark, folder).devices)


REGISTRY_AUDIT_SQL = """
WITH sound AS (
    SELECT *, coalesce(valid_to, 'infinity') AS ends FROM devices WHERE valid_from < ends)
SELECT entry_id, 'bad_interval' AS problem, country, device_id
FROM devices ANTI JOIN sound USING (entry_id)
UNION ALL
SELECT entry_id, 'bad_place', country, device_id FROM devices
WHERE NOT coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false)
UNION ALL
SELECT entry_id, 'overlap', country, device_id FROM sound a
WHERE EXISTS (SELECT 1 FROM sound b WHERE a.country = b.country AND a.device_id = b.device_id
              AND a.entry_id <> b.entry_id AND a.valid_from < b.ends AND b.valid_from < a.ends)
UNION ALL
SELECT entry_id, 'after_hole', country, device_id FROM sound a
WHERE valid_from > (SELECT max(b.ends) FROM sound b WHERE a.country = b.country
                    AND a.device_id = b.device_id AND b.valid_from < a.valid_from)
"""


def unregistered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices that send readings with no registry entry valid at the sample time."""
    data = Captures(spark, folder)
    return registry.find_unregistered_devices(data.readings, data.devices)


UNREGISTERED_READINGS_SQL = f"""
SELECT device_id, count(*) AS uncovered_count, min(t) AS first_time, max(t) AS last_time,
       device_id IN (SELECT device_id FROM devices WHERE country = 'mx') AS ever_registered
FROM (SELECT device_id, {sql.SAMPLE_TT} AS t FROM readings WHERE {sql.HAS_DEVICE_AND_VALID_TIME}) r
WHERE NOT EXISTS (SELECT 1 FROM devices d
                  WHERE country = 'mx' AND d.device_id = r.device_id AND {sql.is_valid_at("t")})
GROUP BY device_id
"""


def approx_acceleration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each device's horizontal acceleration quantiles over the whole archive."""
    return sketches.estimate_acceleration_quantiles(
        Captures(spark, folder).archive_records
    )


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate typical and tail delivery latency per shard and day."""
    return sketches.estimate_latency_quantiles(Captures(spark, folder).readings)


def approx_reporting_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct device and sample counts per day, per month and overall."""
    return sketches.estimate_reporting_devices(Captures(spark, folder).readings)


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices that account for a disproportionate share of their shard's traffic."""
    return sketches.find_hot_keys(Captures(spark, folder).readings)


def warning_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delay between each warning's event time and its stream ingest time."""
    return health.compute_warning_delays(Captures(spark, folder).result_messages)


WARNING_DELIVERY_DELAY_SQL = f"""
SELECT sequence_no, stream_name, device_id, warning_time, ingest_time,
       floor(epoch_us(ingest_time) / 1000)::BIGINT - epoch_ms(warning_time) AS delay_ms
FROM {sql.DECODED_WARNINGS} WHERE warning_time IS NOT NULL
"""


def detection_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Map the S-wave travel time from each grid point to its third-nearest active device."""
    return coverage.build_coverage_map(Captures(spark, folder).devices)


DETECTION_COVERAGE_SQL = f"""
WITH active AS MATERIALIZED (
    SELECT * FROM devices WHERE {sql.is_valid_at(sql.LAUNCH)}
    QUALIFY row_number() OVER (PARTITION BY country, device_id ORDER BY entry_id DESC) = 1
        AND abs(latitude) <= 90 AND abs(longitude) <= 180
), grid AS (
    SELECT north / 4 AS latitude, unnest(range(-720, 720)) / 4 AS longitude
    FROM range(-359, 360) AS parallels(north)
), points AS (
    SELECT DISTINCT country, g.* FROM grid g JOIN active d
      ON g.latitude BETWEEN d.latitude - 1 AND d.latitude + 1
    WHERE {sql.distance_km("g", "d")} <= 100)
SELECT country, p.latitude, p.longitude, min({sql.distance_km("p", "d")}) AS nearest_km,
       min({sql.distance_km("p", "d")}, 3)[3] AS third_km, third_km / 3.5 AS confirm_seconds
FROM points p JOIN active d USING (country) GROUP BY country, p.latitude, p.longitude
"""
