"""Streaming jobs, each run to completion against a replayed capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorwatch.operators import messages
from tremorwatch.plans import shared_sql as sql
from tremorwatch.session import new_work_folder
from tremorwatch.settings import utc
from tremorwatch.sources.captures import Captures
from tremorwatch.sources.feeds import Playback
from tremorwatch.streaming import monitors, readings
from tremorwatch.streaming.detector import Detector
from tremorwatch.streaming.live import LiveSystem
from tremorwatch.streaming.loader import READ_LIMIT, BacklogLoader, Loader
from tremorwatch.streaming.notifier import Notifier
from tremorwatch.streaming.warnings import WarningStream

START_POSITION = utc("2020-01-09")
COOL_DOWN_SECONDS = 60


def _playback_by_ingest_time(
    rows: DataFrame, final_heartbeat: bool = False
) -> Playback:
    folder = new_work_folder(rows.sparkSession, "playback")
    return Playback(rows, "ingest_time", folder, final_heartbeat=final_heartbeat)


def _playback_by_id(rows: DataFrame) -> Playback:
    return Playback(rows, "id", new_work_folder(rows.sparkSession, "playback"))


def detect_shaking_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the detector, which turns sensor messages into peak and warning streams."""
    detector = Detector(spark, new_work_folder(spark, "detector"))
    detector.play(
        _playback_by_ingest_time(
            Captures(spark, folder).reading_messages, final_heartbeat=True
        )
    )
    return detector.published_windows()


DETECT_SHAKING_STREAM_SQL = f"""
SELECT * EXCLUDE (level), CASE WHEN level >= 0.5 THEN level END AS warning_acceleration
FROM {sql.levels(sql.stagger_windows(sql.DECODED_READINGS, 1), "window_open, acceleration_time")}
"""


def load_results_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Load the peak and warning streams into their tables, assigning each row an ID."""
    loader = Loader(spark, new_work_folder(spark, "loader"))
    loader.play(_playback_by_ingest_time(Captures(spark, folder).result_messages))
    results = messages.union_results(loader.peaks.read(), loader.warnings.read())
    return results.select("sequence_no", *results.drop("sequence_no").columns)


LOAD_RESULTS_STREAM_SQL = f"""
SELECT sequence_no, table_name,
       row_number() OVER (PARTITION BY table_name ORDER BY ingest_time, sequence_no) AS id,
       device_id, count_acceleration, acceleration, event_time
FROM {sql.DECODED_RESULTS}
"""


def drain_backlog_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Load the result backlog in bounded batches after an outage and return the progress log."""
    loader = BacklogLoader(spark, new_work_folder(spark, "backlog"))
    with loader.start(Captures(spark, folder).result_backlog) as running_job:
        running_job.catch_up()
    return loader.progress.read()


DRAIN_BACKLOG_STREAM_SQL = sql.bounded_reads(READ_LIMIT)


def alert_subscribers_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the notifier, which sends every subscriber two messages on a device's first warning."""
    capture = Captures(spark, folder)
    notifier = Notifier(spark, new_work_folder(spark, "notifier"), capture)
    notifier.play(_playback_by_ingest_time(capture.result_messages))
    return notifier.desk.outbox.read().select(
        "device_id", "message_no", "warning_time", "message"
    )


ALERT_SUBSCRIBERS_STREAM_SQL = sql.alert_messages(
    f"""(
SELECT * FROM {sql.ALERTING_WARNINGS}
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ingest_time, sequence_no) = 1)"""
)


def realert_subscribers_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the notifier from previously sent alerts, with a one-minute cooldown per device."""
    capture = Captures(spark, folder)
    work_folder = new_work_folder(spark, "notifier")
    notifier = Notifier(
        spark,
        work_folder,
        capture,
        cool_down_seconds=COOL_DOWN_SECONDS,
        earlier_alerts=capture.sent_alerts,
    )
    notifier.play(_playback_by_ingest_time(capture.result_messages))
    message_cols = ("sequence_no", "device_id", "warning_time", "warning_acceleration")
    return notifier.desk.traced_alerts().select(
        *message_cols, "previous_time", "latitude", "longitude"
    )


REALERT_SUBSCRIBERS_STREAM_SQL = f"""
WITH RECURSIVE heard AS MATERIALIZED (
    SELECT sequence_no, device_id, warning_time, warning_acceleration,
           row_number() OVER (ORDER BY ingest_time, sequence_no) AS place
    FROM {sql.ALERTING_WARNINGS}
), chain(device_id, place, last_time, previous_time) AS (
    SELECT device_id, 0::BIGINT, max(s.warning_time), NULL::TIMESTAMPTZ
    FROM heard LEFT JOIN sent_alerts s USING (device_id) GROUP BY device_id
    UNION ALL
    SELECT device_id, min(h.place), arg_min(warning_time, h.place), last_time
    FROM chain c JOIN heard h USING (device_id)
    WHERE h.place > c.place
      AND coalesce(warning_time >= last_time + INTERVAL {COOL_DOWN_SECONDS} SECOND, true)
    GROUP BY device_id, last_time
), alerts AS (
    SELECT sequence_no, device_id, warning_time, warning_acceleration, previous_time
    FROM chain JOIN heard USING (device_id, place))
SELECT * EXCLUDE (entry_id, is_placed) FROM {sql.join_registry_as_of("alerts", sql.floor_timestamp("warning_time", 1))}
"""


def live_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline from sensor messages to stored results and geolocated alerts."""
    capture = Captures(spark, folder)
    pipeline = LiveSystem(spark, new_work_folder(spark, "live"), capture)
    pipeline.play(
        _playback_by_ingest_time(capture.reading_messages, final_heartbeat=True)
    )
    return pipeline.notifier.desk.located_alerts()


LIVE_ALERTS_STREAM_SQL = f"""
WITH firsts AS (
    SELECT device_id, acceleration_time AS warning_time, warning_acceleration
    FROM ({DETECT_SHAKING_STREAM_SQL}) WHERE warning_acceleration IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY window_open, acceleration_time) = 1)
SELECT * EXCLUDE (entry_id, is_placed) FROM {sql.join_registry_as_of("firsts", "warning_time")}
"""


def stream_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one final peak per device and second, from the readings that arrive on time."""
    job = readings.BoundedPeaks(spark, new_work_folder(spark, "peaks"))
    job.play(
        _playback_by_ingest_time(Captures(spark, folder).readings, final_heartbeat=True)
    )
    return job.peaks.read()


STREAM_PEAKS_SQL = f"""
WITH on_time AS (
    SELECT * FROM {sql.DETECTABLE_READINGS}
    WHERE epoch_us(ingest_time) >= (floor(sample_t) - 2) * 1e6
      AND epoch_us(ingest_time) < (floor(sample_t) + 3) * 1e6)
SELECT * FROM {sql.peaks("on_time")}
"""


def stream_stagger_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Emit peaks from two-second windows that open on first arrival, keeping late readings."""
    job = readings.StaggerPeaks(spark, new_work_folder(spark, "stagger"))
    job.play(
        _playback_by_ingest_time(Captures(spark, folder).readings, final_heartbeat=True)
    )
    return job.peaks.read()


STREAM_STAGGER_PEAKS_SQL = f"SELECT * FROM {sql.stagger_windows('readings', 2)}"


def stream_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Emit warnings from a peak stream using a rolling window of four rows per device."""
    job = WarningStream(spark, new_work_folder(spark, "warnings"))
    job.play(_playback_by_id(Captures(spark, folder).stored_peaks))
    return job.warnings.read()


STREAM_WARNINGS_SQL = f"""
SELECT id AS peak_id, device_id, warning_time, warning_acceleration
FROM {sql.warnings(sql.CLEANED_PEAKS, "id")}
"""


def stream_from_position(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the sensor stream from a starting timestamp, stop midway, and resume."""
    playback = _playback_by_ingest_time(Captures(spark, folder).reading_messages)
    work_folder = new_work_folder(spark, "subscription")
    readings.AccelerationStream(spark, work_folder).play(
        playback, segments=1, since=START_POSITION
    )
    resumed_job = readings.AccelerationStream(spark, work_folder)
    resumed_job.play(playback)
    return resumed_job.accelerations.read()


STREAM_FROM_POSITION_SQL = f"""
SELECT sequence_no, ingest_time, device_id, {sql.ACCELERATION} AS acceleration,
       {sql.SAMPLE_TT} AS sample_tt
FROM {sql.DECODED_READINGS} WHERE ingest_time >= '2020-01-09 00:00:00+00'
"""


def stream_dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Drop duplicate readings caused by producer retries from the stream."""
    job = readings.ReadingDeduplicator(spark, new_work_folder(spark, "dedup"))
    job.play(_playback_by_ingest_time(Captures(spark, folder).readings))
    return job.kept.read()


STREAM_DEDUP_READINGS_SQL = f"""
WITH copies AS MATERIALIZED (
    SELECT struct_pack(device_id, x, y, z, sample_t) AS key, ingest_time AS arrival
    FROM readings WHERE {sql.HAS_DEVICE_AND_VALID_TIME})
SELECT unnest(key), opened AS ingest_time FROM {sql.first_arrival_window_starts("copies", 60)}
"""


def stream_silent_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Report when a device is inactive for more than five seconds, and when it resumes."""
    job = monitors.InactivityMonitor(spark, new_work_folder(spark, "silence"))
    job.play(
        _playback_by_ingest_time(
            Captures(spark, folder).reading_messages.drop("payload")
        )
    )
    return job.silences()


STREAM_SILENT_DEVICES_SQL = """
SELECT partition_key AS device_id, ingest_time AS last_seen,
       lead(ingest_time) OVER (PARTITION BY partition_key ORDER BY ingest_time) AS resumed_at
FROM reading_messages
QUALIFY coalesce(resumed_at, max(ingest_time) OVER ()) - last_seen > INTERVAL 5 SECOND
"""


def stream_shard_load(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor each shard's message rate, payload bytes and hottest key to guide resharding."""
    job = monitors.ShardThroughputMonitor(spark, new_work_folder(spark, "shard-load"))
    job.play(
        _playback_by_ingest_time(
            Captures(spark, folder).reading_messages, final_heartbeat=True
        )
    )
    return job.windows.read()


STREAM_SHARD_LOAD_SQL = f"""
SELECT shard_id, window_start, sum(n)::BIGINT AS message_count, sum(bytes)::BIGINT AS payload_bytes,
       count(*) AS key_count, first(partition_key ORDER BY n DESC, partition_key) AS busiest_key
FROM (SELECT shard_id, {sql.floor_timestamp("ingest_time", 10)} AS window_start, partition_key,
             count(*) AS n, sum(coalesce(strlen(payload), 0)) AS bytes
      FROM reading_messages GROUP BY ALL)
GROUP BY ALL
"""


def stream_network_coincidence(spark: SparkSession, folder: str) -> DataFrame:
    """Raise a network alarm when at least three devices warn in the same ten-second window."""
    job = monitors.CoincidenceAlarm(spark, new_work_folder(spark, "coincidence"))
    job.play(_playback_by_id(Captures(spark, folder).stored_warnings))
    return job.alarms.read()


STREAM_NETWORK_COINCIDENCE_SQL = f"""
SELECT window_start, count(DISTINCT device_id) AS device_count, count(*) AS warning_count,
       min(warning_time) AS first_time,
       first(device_id ORDER BY warning_time, device_id) AS first_device
FROM (SELECT *, {sql.floor_timestamp("warning_time", 5)} - to_seconds(unnest([0, 5])) AS window_start
      FROM {sql.TIMED_WARNINGS})
GROUP BY window_start HAVING device_count >= 3
"""


def stream_device_status(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a status table with each device's latest peak and last shaking time."""
    job = monitors.DeviceStatusMonitor(spark, new_work_folder(spark, "status"))
    job.play(_playback_by_id(Captures(spark, folder).stored_peaks))
    return job.status.read()


STREAM_DEVICE_STATUS_SQL = f"""
SELECT device_id, max(acceleration_time) AS last_time,
       last(peak_acceleration ORDER BY acceleration_time, peak_acceleration) AS last_peak,
       max(acceleration_time) FILTER (peak_acceleration >= 0.5) AS last_shaking,
       count(*) AS rows_seen
FROM stored_peaks WHERE {sql.IS_VALID_PEAK} GROUP BY device_id
"""
