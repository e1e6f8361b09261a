"""Ingestion plans for the archive, archive replay and sensor messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch import schemas
from tremorwatch.jobs import quarantine
from tremorwatch.jobs.compaction import Compaction
from tremorwatch.jobs.replay import Replay
from tremorwatch.operators import archive, messages, readings, registry
from tremorwatch.plans import shared_sql as sql
from tremorwatch.session import new_work_folder
from tremorwatch.settings import HOME_COUNTRY, Period
from tremorwatch.sources.captures import Captures
from tremorwatch.sources.json_archive import JsonArchive
from tremorwatch.sources.tables import new_load_id

FETCHED_DEVICES = ("001", "005", "007", "016")


def _as_json_archive(spark: SparkSession, folder: str) -> JsonArchive:
    """Write the captured records, unchanged, to a new archive in the upstream JSON layout."""
    source = JsonArchive(spark, new_work_folder(spark, "archive"))
    source.add(Captures(spark, folder).archive_records)
    return source


def scan_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch four devices' raw records for the recorded period from the JSON archive."""
    return _as_json_archive(spark, folder).fetch(
        HOME_COUNTRY, FETCHED_DEVICES, Period()
    )


SCAN_ARCHIVE_SQL = f"""
SELECT * FROM archive_records
WHERE country = 'mx' AND device_id IN ('001', '005', '007', '016')
  AND record_t >= {sql.START_T} AND record_t < {sql.END_T}
"""


def flatten_records(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each valid archive record into one timestamped row per sample."""
    return archive.flatten(Captures(spark, folder).archive_records).drop("sample_rate")


FLATTEN_RECORDS_SQL = f"SELECT * FROM {sql.SAMPLES}"


def replay_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the active devices' archived samples as sensor messages, and read them back."""
    replay = Replay(spark, new_work_folder(spark, "replay"))
    replay.run(_as_json_archive(spark, folder), Captures(spark, folder).devices)
    payload_cols = F.inline(F.array(F.from_json("payload", schemas.READING_PAYLOAD)))
    return (
        replay.messages.read()
        .select("partition_key", "slice_start", payload_cols, "payload")
        .withColumnRenamed("Index", "sample_index")
        .drop("device_id")
    )


REPLAYED_SAMPLES_SQL = f"""
SELECT device_id AS partition_key, slice_start,
       (row_number() OVER (PARTITION BY device_id, slice_start
            ORDER BY sample_t, x NULLS FIRST, y NULLS FIRST, z NULLS FIRST
        ) - 1)::INT AS sample_index,
       x, y, z, sample_t
FROM (SELECT device_id, sample_t, CASE WHEN isfinite(x) THEN x END AS x,
             CASE WHEN isfinite(y) THEN y END AS y, CASE WHEN isfinite(z) THEN z END AS z,
             floor((sample_t - {sql.START_T}) / 30) AS slice_no,
             to_timestamp({sql.START_T} + slice_no * 30) AS slice_start
      FROM {sql.SELECTED_SAMPLES})
"""


def compact_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the JSON archive into a validated table and return record counts by outcome."""
    compaction = Compaction(spark, new_work_folder(spark, "compaction"))
    compaction.run(_as_json_archive(spark, folder))
    return compaction.accounts()


COMPACT_ARCHIVE_SQL = f"""
SELECT country, device_id, sum(n)::BIGINT AS records_read,
       sum(CASE WHEN usable THEN 0 ELSE n END)::BIGINT AS quarantined,
       sum(CASE WHEN usable THEN n - 1 ELSE 0 END)::BIGINT AS copies,
       count(*) FILTER (usable) AS kept,
       sum(CASE WHEN usable THEN len(x) ELSE 0 END)::BIGINT AS samples_kept
FROM (SELECT *, {sql.IS_VALID_RECORD} AS usable, count(*) AS n FROM archive_records GROUP BY ALL)
GROUP BY ALL
"""


def archive_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps longer than half a second in each device's archive."""
    return archive.find_coverage_gaps(Captures(spark, folder).archive_records)


ARCHIVE_GAPS_SQL = f"""
SELECT country, device_id,
       max(record_t) OVER (PARTITION BY country, device_id ORDER BY gap_end_t
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start_t,
       gap_end_t
FROM (SELECT *, record_t - len(x) / sample_rate AS gap_end_t
      FROM archive_records WHERE {sql.IS_VALID_RECORD} AND len(x) > 0)
QUALIFY gap_end_t - gap_start_t > 0.5
"""


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Decode valid sensor messages into typed readings with ingest metadata."""
    return messages.decode_readings(Captures(spark, folder).reading_messages)


DECODE_READINGS_SQL = f"""
SELECT sequence_no, sample_index, device_id, x, y, z, sample_t, ingest_time, shard_id
FROM {sql.DECODED_READINGS}
"""


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid sensor messages with their raw payload and rejection reason."""
    table = quarantine.rejected_readings(spark, new_work_folder(spark, "quarantine"))
    validated = messages.validate_readings(Captures(spark, folder).reading_messages)
    table.append(messages.rejected(validated), new_load_id())
    return table.read()


REJECTED_MESSAGES_SQL = f"""
SELECT sequence_no, partition_key, ingest_time, payload, reason
FROM {sql.VALIDATED_READINGS} WHERE reason IS NOT NULL
"""


def horizontal_acceleration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the horizontal acceleration and event time of each valid reading."""
    return readings.accelerations(Captures(spark, folder).readings)


HORIZONTAL_ACCELERATION_SQL = f"""
SELECT ingest_time, device_id, {sql.ACCELERATION} AS acceleration, {sql.SAMPLE_TT} AS sample_tt
FROM readings WHERE {sql.IS_DETECTABLE}
"""


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build an audit trail of each sample's ingest time and shard."""
    return readings.build_audit_trail(Captures(spark, folder).readings)


INGEST_AUDIT_SQL = f"""
SELECT ingest_time, shard_id, device_id, {sql.SAMPLE_TT} AS sample_tt
FROM readings WHERE {sql.HAS_DEVICE_AND_VALID_TIME}
"""


def active_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Filter readings to devices registered as of the launch date."""
    data = Captures(spark, folder)
    return registry.filter_active_devices(
        data.readings.select(*schemas.SAMPLES.names), data.devices
    )


ACTIVE_READINGS_SQL = (
    f"SELECT device_id, x, y, z, sample_t FROM readings WHERE {sql.IS_ACTIVE_DEVICE}"
)


def replay_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile archive and stream per 30-second slice to find missing and duplicate samples."""
    data = Captures(spark, folder)
    archived = archive.flatten(
        data.archive_records.filter(F.col("country") == HOME_COUNTRY)
    )
    return archive.reconcile_replay(archived, decode_readings(spark, folder))


REPLAY_RECONCILIATION_SQL = f"""
WITH archived AS (
    SELECT device_id, floor(sample_t) AS s, count(*) AS n FROM {sql.HOME_SAMPLES} GROUP BY ALL),
received AS (
    SELECT device_id, floor(sample_t) AS s, count(*) AS n FROM {sql.DECODED_READINGS} GROUP BY ALL)
SELECT device_id, to_timestamp(floor(s / 30) * 30) AS slice_start,
       sum(a)::BIGINT AS archived, sum(r)::BIGINT AS received,
       sum(greatest(a - r, 0))::BIGINT AS lost, sum(greatest(r - a, 0))::BIGINT AS surplus
FROM (SELECT device_id, s, coalesce(archived.n, 0) AS a, coalesce(received.n, 0) AS r
      FROM archived FULL JOIN received USING (device_id, s))
GROUP BY ALL
"""
