"""Queries for the device registry and for turning stored warnings into geolocated alerts and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorwatch.jobs import alerting
from tremorwatch.jobs.backfill import Backfill
from tremorwatch.operators import alerts, registry
from tremorwatch.plans import shared_sql as sql
from tremorwatch.session import new_work_folder
from tremorwatch.settings import HOME_COUNTRY, LAUNCH_TIME, utc
from tremorwatch.sources.captures import Captures

REARM_DATE = utc("2019-12-15")


def devices_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """List the home country's registry entries that were valid at launch time."""
    devices = Captures(spark, folder).devices
    return registry.get_entries_as_of(devices, LAUNCH_TIME, HOME_COUNTRY).drop(
        "country"
    )


DEVICES_AS_OF_SQL = f"""
SELECT * EXCLUDE (country) FROM devices WHERE country = 'mx' AND {sql.is_valid_at(sql.LAUNCH)}
"""


def active_device_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list each country's active devices at launch time."""
    return registry.summarize_active_devices(Captures(spark, folder).devices)


ACTIVE_DEVICE_SUMMARY_SQL = f"""
SELECT country, count(*) AS entry_count, count(DISTINCT device_id) AS device_count,
       list_sort(list(DISTINCT device_id)) AS device_ids
FROM devices WHERE {sql.is_valid_at(sql.LAUNCH)} GROUP BY country
"""


def locate_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each stored warning with its device's coordinates as of that second."""
    reader = Captures(spark, folder)
    return alerts.locate_warnings(reader.stored_warnings, reader.devices)


LOCATE_WARNINGS_SQL = f"""
SELECT * EXCLUDE (is_placed) FROM {sql.join_registry_as_of("stored_warnings", sql.floor_timestamp("warning_time", 1))}
"""


def first_warning_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's earliest warning, which becomes its alert."""
    earliest = alerts.get_first_warning_per_device(
        Captures(spark, folder).stored_warnings, ["warning_time", "id"]
    )
    return earliest.select("device_id", "id", "warning_time", "warning_acceleration")


FIRST_WARNING_PER_DEVICE_SQL = f"""
SELECT device_id, id, warning_time, warning_acceleration FROM {sql.TIMED_WARNINGS}
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY warning_time, id) = 1
"""


def unalerted_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return warnings from devices that have not alerted yet."""
    reader = Captures(spark, folder)
    return alerts.exclude_alerted_devices(reader.stored_warnings, reader.sent_alerts)


UNALERTED_WARNINGS_SQL = (
    "SELECT * FROM stored_warnings ANTI JOIN sent_alerts USING (device_id)"
)


def alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Compose the two messages for each unsent alert."""
    reader = Captures(spark, folder)
    unsent_alerts = alerts.exclude_alerted_devices(
        first_warning_per_device(spark, folder), reader.sent_alerts
    )
    return alerts.compose_messages(
        alerts.locate_warnings(unsent_alerts, reader.devices)
    ).select("device_id", "message_no", "warning_time", "message")


ALERT_MESSAGES_SQL = sql.alert_messages(
    f"(SELECT * FROM ({FIRST_WARNING_PER_DEVICE_SQL}) ANTI JOIN sent_alerts USING (device_id))"
)


def subscriber_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the comma-separated phone and email lists into distinct endpoints."""
    return alerts.get_distinct_endpoints(Captures(spark, folder).subscriber_lists)


SUBSCRIBER_ENDPOINTS_SQL = """
SELECT DISTINCT protocol, trim(item, ' ' || chr(9) || chr(10) || chr(13)) AS endpoint
FROM (SELECT 'sms' AS protocol, unnest(string_split(numbers, ',')) AS item FROM subscriber_lists
      UNION ALL
      SELECT 'email', unnest(string_split(emails, ',')) FROM subscriber_lists)
WHERE endpoint <> ''
"""


def alert_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Fan out both messages of each unsent alert to every subscriber."""
    reader = Captures(spark, folder)
    return alerting.deliver_unsent(
        reader.stored_warnings,
        reader.sent_alerts,
        reader.subscriber_lists,
        new_work_folder(spark, "deliveries"),
    ).read()


ALERT_DELIVERIES_SQL = f"""
SELECT device_id, message_no, member.protocol AS protocol, member.endpoint AS endpoint, warning_time
FROM (SELECT *, unnest((SELECT list(e) FROM ({SUBSCRIBER_ENDPOINTS_SQL}) e)) AS member
      FROM (SELECT *, unnest([1, 2]) AS message_no
            FROM ({FIRST_WARNING_PER_DEVICE_SQL}) ANTI JOIN sent_alerts USING (device_id)))
"""


def merge_sent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new alerts into the sent alerts table, re-arming devices last alerted before ``REARM_DATE``."""
    reader = Captures(spark, folder)
    return alerting.merge_sent_alerts(
        reader.stored_warnings,
        reader.sent_alerts,
        REARM_DATE,
        new_work_folder(spark, "record"),
    ).read()


MERGE_SENT_ALERTS_SQL = """
SELECT device_id, CASE outcome WHEN 'kept' THEN previous_time ELSE candidate END AS warning_time,
       previous_time, outcome
FROM (SELECT *, CASE WHEN previous_time IS NULL THEN 'inserted'
                     WHEN candidate IS NOT NULL AND previous_time < '2019-12-15 00:00:00+00'
                     THEN 'updated' ELSE 'kept' END AS outcome
      FROM (SELECT device_id, max(warning_time) AS previous_time FROM sent_alerts GROUP BY ALL)
      FULL JOIN (SELECT device_id, min(warning_time) AS candidate FROM stored_warnings
                 WHERE warning_time >= '2019-12-15 00:00:00+00' GROUP BY ALL) USING (device_id))
"""


def rearmed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Re-arm each device after a one-minute cooldown so that aftershock alerts aren't suppressed."""
    return alerts.apply_cooldown(Captures(spark, folder).stored_warnings).select(
        "device_id", "alert_no", "id", "warning_time", "warning_acceleration"
    )


REARMED_ALERTS_SQL = f"""
WITH firsts AS (
    SELECT *, device_id AS key, warning_time AS arrival FROM {sql.TIMED_WARNINGS}
    QUALIFY row_number() OVER (PARTITION BY device_id, warning_time ORDER BY id) = 1)
SELECT device_id,
       (row_number() OVER (PARTITION BY device_id ORDER BY warning_time))::INT AS alert_no,
       id, warning_time, warning_acceleration
FROM firsts f JOIN {sql.first_arrival_window_starts("firsts", 60)} o ON f.key = o.key AND f.arrival = o.opened
"""


def archive_to_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run an end-to-end backfill from the archive, producing one geolocated alert per device."""
    reader = Captures(spark, folder)
    backfill = Backfill(spark, new_work_folder(spark, "backfill"))
    backfill.run(reader.archive_records, reader.devices, reader.subscriber_lists)
    return backfill.summary()


ARCHIVE_TO_ALERTS_SQL = f"""
WITH firsts AS (
    SELECT device_id, count(*) AS warning_count, min(warning_time) AS warning_time,
           arg_min(warning_acceleration, warning_time) AS warning_acceleration
    FROM {sql.warnings(sql.peaks(sql.SELECTED_SAMPLES))} GROUP BY device_id)
SELECT * EXCLUDE (entry_id, is_placed) FROM {sql.join_registry_as_of("firsts", "warning_time")}
"""
