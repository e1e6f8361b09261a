"""Loading, repairing, publishing and exporting the serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch.jobs import backfill, loads
from tremorwatch.operators import messages
from tremorwatch.operators.messages import PEAKS, RESULT_KINDS, WARNINGS, ResultKind
from tremorwatch.plans import shared_sql as sql
from tremorwatch.session import new_work_folder
from tremorwatch.sources.captures import Captures
from tremorwatch.sources.database import Database
from tremorwatch.sources.serving import ServingTable

# Spark config key for the JDBC URL that results are exported to.
DATABASE_URL = "spark.tremorwatch.database.url"


def _get_stored_results(data: Captures, kind: ResultKind) -> DataFrame:
    return data.stored_peaks if kind is PEAKS else data.stored_warnings


def _create_writable_copy(data: Captures, kind: ResultKind) -> ServingTable:
    """Copy a serving table so that a job can modify it, since captures are read-only."""
    table = ServingTable(data.spark, new_work_folder(data.spark, "serving"), kind)
    table.append(_get_stored_results(data, kind), "captured")
    return table


def decode_results(spark: SparkSession, folder: str) -> DataFrame:
    """Route each valid result message to its table and decode it with that table's schema."""
    result_messages = Captures(spark, folder).result_messages
    peaks, warnings = (
        messages.filter_valid_messages(
            messages.validate_results(
                messages.filter_by_result_kind(result_messages, kind), kind
            )
        )
        for kind in RESULT_KINDS
    )
    return messages.union_results(peaks, warnings).select(
        "sequence_no",
        "table_name",
        "device_id",
        "count_acceleration",
        "acceleration",
        "event_time",
    )


DECODE_RESULTS_SQL = f"SELECT * EXCLUDE (ingest_time) FROM {sql.DECODED_RESULTS}"


def publish_results(spark: SparkSession, folder: str) -> DataFrame:
    """Publish stored peaks and warnings as JSON on their two streams, and read them back."""
    data = Captures(spark, folder)
    work_folder = new_work_folder(spark, "published")

    def publish_and_read(kind: ResultKind) -> DataFrame:
        published = loads.publish(
            _get_stored_results(data, kind), kind, work_folder, "captured"
        ).read()
        payload_cols = F.inline(F.array(F.from_json("payload", kind.payload))).alias(
            *kind.keys
        )
        return published.select("*", payload_cols).withColumnsRenamed(
            {
                "count_acceleration": "count_accel",
                kind.level: "acceleration",
                kind.time: "time_text",
            }
        )

    return publish_and_read(PEAKS).unionByName(
        publish_and_read(WARNINGS), allowMissingColumns=True
    )


PUBLISHED_VALUES_SQL = f"""
SELECT 'OutputAccelerations-cli' AS stream_name, id AS source_id, device_id,
       count_acceleration AS count_accel, {sql.FINITE_PEAK} AS acceleration,
       strftime(timezone('UTC', acceleration_time), '%Y-%m-%d %H:%M:%S.%g') AS time_text
FROM stored_peaks
UNION ALL
SELECT 'OutputWarning-cli', id, device_id, NULL, {sql.FINITE_LEVEL},
       strftime(timezone('UTC', warning_time), '%Y-%m-%d %H:%M:%S.%g')
FROM stored_warnings
"""


def append_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Append newly computed peaks to the serving table, continuing its row ID sequence."""
    data = Captures(spark, folder)
    peaks = _create_writable_copy(data, PEAKS)
    max_existing_id = peaks.last_id()
    loads.append_peaks(peaks, data.readings, "readings")
    return peaks.read().withColumn("is_new", F.col("id") > max_existing_id)


APPEND_PEAKS_SQL = f"""
SELECT *, false AS is_new FROM stored_peaks
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_peaks)
         + row_number() OVER (ORDER BY acceleration_time, device_id),
       device_id, count_accel, peak_acceleration, acceleration_time, true
FROM {sql.peaks(sql.DETECTABLE_READINGS)}
"""


def rebuild_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh of the warning table from the stored peaks."""
    data = Captures(spark, folder)
    warnings = _create_writable_copy(data, WARNINGS)
    loads.rebuild_warnings(warnings, data.stored_peaks)
    return warnings.read()


REBUILD_WARNINGS_SQL = f"""
WITH folded AS (
    SELECT device_id, acceleration_time, max(peak_acceleration) AS peak_acceleration
    FROM {sql.CLEANED_PEAKS} GROUP BY ALL)
SELECT row_number() OVER (ORDER BY warning_time, device_id) AS id, device_id, warning_acceleration,
       warning_time
FROM {sql.warnings("folded")}
"""


def upsert_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert peak messages into the stored peaks, keeping one row per device and second."""
    data = Captures(spark, folder)
    merged_peaks = loads.MergedPeaks(spark, new_work_folder(spark, "folded"))
    merged_peaks.start_from(data.stored_peaks)
    merged_peaks.merge(data.result_messages, "captured")
    return merged_peaks.outcomes()


UPSERT_PEAKS_SQL = f"""
SELECT device_id, acceleration_time,
       coalesce(sum(count_acceleration), 0)::BIGINT AS count_acceleration,
       max(peak_acceleration) AS peak_acceleration,
       CASE count(id) WHEN 0 THEN 'inserted' WHEN count(*) THEN 'kept' ELSE 'updated' END AS outcome
FROM (SELECT * FROM {sql.CLEANED_PEAKS} UNION ALL BY NAME SELECT * FROM {sql.DECODED_PEAKS})
WHERE acceleration_time IS NOT NULL
GROUP BY device_id, acceleration_time
"""


def backfill_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute peaks from the archive and overwrite the device-days it covers."""
    data = Captures(spark, folder)
    peaks = _create_writable_copy(data, PEAKS)
    max_existing_id = peaks.last_id()
    backfill.replace_device_days(peaks, data.archive_records, "archive")
    return peaks.read().select(
        "device_id",
        "acceleration_time",
        "count_acceleration",
        "peak_acceleration",
        F.when(F.col("id") <= max_existing_id, F.col("id")).alias("old_id"),
    )


BACKFILL_PEAKS_SQL = f"""
WITH fresh AS {sql.peaks(sql.HOME_SAMPLES)}
SELECT device_id, acceleration_time, count_acceleration, peak_acceleration, id AS old_id
FROM stored_peaks s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.device_id = s.device_id
                  AND {sql.utc_day("f.acceleration_time")} = {sql.utc_day("s.acceleration_time")})
UNION ALL
SELECT *, NULL FROM fresh
"""


def export_results_database(
    spark: SparkSession, folder: str, url: str | None = None
) -> DataFrame:
    """Load both serving tables into a relational database and read them back.

    Connects to ``url``, falling back to the session config and then to a new embedded database.
    """
    data = Captures(spark, folder)
    url = url or spark.conf.get(DATABASE_URL, None)
    if url:
        database = Database(spark, url)
    else:
        database = Database.embedded(spark, new_work_folder(spark, "database"))
    for kind in RESULT_KINDS:
        database.write(_get_stored_results(data, kind), kind)
    return messages.union_results(database.read(PEAKS), database.read(WARNINGS))


EXPORT_RESULTS_DATABASE_SQL = f"""
SELECT 'peak_accel' AS table_name, id, device_id, count_acceleration,
       {sql.FINITE_PEAK} AS acceleration,
       acceleration_time AS event_time
FROM stored_peaks
UNION ALL
SELECT 'warnings', id, device_id, NULL, {sql.FINITE_LEVEL}, warning_time FROM stored_warnings
"""
