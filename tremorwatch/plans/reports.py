"""Reports and checks over the serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorwatch.jobs.report import WATCHED_DEVICES, write_report
from tremorwatch.operators import reports
from tremorwatch.plans import shared_sql as sql
from tremorwatch.session import new_work_folder
from tremorwatch.settings import utc
from tremorwatch.sources.captures import Captures

# Timestamps within the recorded period used by the standard spot checks.
SNAPSHOT_TIME = utc("2020-01-05 04:43:00")
DELIVERY_CHECK_TIME = utc("2020-01-05 04:48:00")


def results_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write row counts, warning lists and chart series to validate a load; return the series."""
    data = Captures(spark, folder)
    report = write_report(
        data.stored_peaks, data.stored_warnings, new_work_folder(spark, "report")
    )
    return report["series"].read().orderBy("device_id", "point_no")


RESULTS_REPORT_SQL = """
SELECT device_id,
       (row_number() OVER (
           PARTITION BY device_id ORDER BY acceleration_time NULLS LAST, id))::INT AS point_no,
       id, acceleration_time, count_acceleration, peak_acceleration
FROM stored_peaks
WHERE device_id IN ('005', '007')
   OR (device_id = '016' AND acceleration_time >= '2020-01-05 04:40:00+00')
QUALIFY point_no <= CASE device_id WHEN '016' THEN 500 ELSE 400 END
"""


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of each serving table to validate a load."""
    data = Captures(spark, folder)
    return reports.table_counts(data.stored_peaks, data.stored_warnings)


TABLE_COUNTS_SQL = """
SELECT 'peak_accel' AS table_name, count(*) AS row_count FROM stored_peaks
UNION ALL
SELECT 'warnings', count(*) FROM stored_warnings
"""


def warned_devices(spark: SparkSession, folder: str) -> DataFrame:
    """List the devices that have raised any warning."""
    return reports.warned_devices(Captures(spark, folder).stored_warnings)


WARNED_DEVICES_SQL = "SELECT DISTINCT device_id FROM stored_warnings"


def warning_history(spark: SparkSession, folder: str) -> DataFrame:
    """List all warnings for the watched devices in chronological order."""
    return reports.warning_history(
        Captures(spark, folder).stored_warnings, WATCHED_DEVICES
    )


WARNING_HISTORY_SQL = """
SELECT device_id,
       row_number() OVER (
           PARTITION BY device_id ORDER BY warning_time NULLS LAST, id) AS warning_no,
       id, warning_time, warning_acceleration
FROM stored_warnings WHERE device_id IN ('005', '001')
"""


def devices_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Count peak rows for each of the first 500 reported seconds after ``DELIVERY_CHECK_TIME``."""
    return reports.count_rows_per_second(
        Captures(spark, folder).stored_peaks, DELIVERY_CHECK_TIME
    )


DEVICES_PER_SECOND_SQL = """
SELECT acceleration_time, count(*) AS row_count FROM stored_peaks
WHERE acceleration_time > '2020-01-05 04:48:00+00' GROUP BY ALL ORDER BY acceleration_time LIMIT 500
"""


def network_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the device peaks at ``SNAPSHOT_TIME``, limited to 400 rows."""
    return reports.get_peak_snapshot(
        Captures(spark, folder).stored_peaks, SNAPSHOT_TIME
    )


NETWORK_SNAPSHOT_SQL = """
SELECT (row_number() OVER (ORDER BY device_id, id))::INT AS line_no, * FROM stored_peaks
WHERE acceleration_time = '2020-01-05 04:43:00+00' QUALIFY line_no <= 400
"""


def peak_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up peaks by minute, hour and day for charts over long time ranges."""
    return reports.build_peak_rollups(Captures(spark, folder).stored_peaks)


PEAK_ROLLUPS_SQL = f"""
SELECT device_id, grain, {sql.floor_timestamp("acceleration_time", "width")} AS period_start,
       count(DISTINCT acceleration_time) AS seconds_reported,
       count(DISTINCT acceleration_time) FILTER (peak_acceleration >= 0.5) AS shaking_seconds,
       coalesce(sum(count_acceleration), 0)::BIGINT AS sample_count,
       max(peak_acceleration) AS max_peak,
       first(acceleration_time ORDER BY peak_acceleration DESC, acceleration_time) AS max_time
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60, 3600, 86400]) AS width
      FROM stored_peaks WHERE {sql.IS_VALID_PEAK})
GROUP BY ALL
"""


def strongest_devices_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten devices per day by peak acceleration."""
    return reports.get_top_devices_per_day(Captures(spark, folder).stored_peaks)


STRONGEST_DEVICES_PER_DAY_SQL = f"""
SELECT peak_date,
       (row_number() OVER (PARTITION BY peak_date ORDER BY max_peak DESC, device_id))::INT AS place,
       device_id, max_peak, max_time
FROM (SELECT {sql.utc_day("acceleration_time")} AS peak_date, device_id,
             max(peak_acceleration) AS max_peak,
             first(acceleration_time ORDER BY peak_acceleration DESC, acceleration_time) AS max_time
      FROM stored_peaks WHERE {sql.IS_VALID_PEAK} GROUP BY ALL)
QUALIFY place <= 10
"""


def shaking_map(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum peak per quarter-degree grid cell and minute."""
    data = Captures(spark, folder)
    return reports.build_shaking_map(data.stored_peaks, data.devices)


SHAKING_MAP_SQL = f"""
SELECT {sql.floor_timestamp("acceleration_time", 60)} AS minute_start, floor(latitude * 4) / 4 AS cell_lat,
       floor(longitude * 4) / 4 AS cell_lon, count(DISTINCT device_id) AS device_count,
       count(DISTINCT device_id) FILTER (peak_acceleration >= 0.5) AS shaking_devices,
       max(peak_acceleration) AS max_peak
FROM {sql.join_registry_as_of("stored_peaks", "acceleration_time")} WHERE {sql.IS_VALID_PEAK} AND is_placed
GROUP BY ALL
"""


def warning_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile warnings against peaks to find missing, duplicate and unexplained warnings."""
    data = Captures(spark, folder)
    return reports.reconcile_warnings(data.stored_peaks, data.stored_warnings)


WARNING_RECONCILIATION_SQL = f"""
SELECT device_id, warning_time, coalesce(e.n, 0) AS expected_rows, coalesce(s.n, 0) AS stored_rows,
       CASE WHEN s.n IS NULL THEN 'missing' WHEN e.n IS NULL THEN 'unexplained'
            ELSE 'miscounted' END AS finding
FROM (SELECT device_id, warning_time, count(*) AS n
      FROM {sql.warnings(sql.CLEANED_PEAKS, "id")} GROUP BY ALL) e
FULL JOIN (SELECT device_id, warning_time, count(*) AS n FROM {sql.TIMED_WARNINGS} GROUP BY ALL) s
  USING (device_id, warning_time)
WHERE expected_rows <> stored_rows
"""
