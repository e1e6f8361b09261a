"""Episode detection, event detection and waveform analysis plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch.operators import events, neighbours, strong_motion, waveforms
from tremorwatch.plans import shared_sql as sql
from tremorwatch.session import new_work_folder
from tremorwatch.settings import HOME_COUNTRY
from tremorwatch.sources.captures import Captures
from tremorwatch.sources.tables import Table, new_load_id


def shaking_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each device's per-second warnings into shaking episodes."""
    return events.build_episodes(Captures(spark, folder).stored_warnings)


SHAKING_EPISODES_SQL = f"""
SELECT device_id, episode_start, max(warning_time) AS episode_end,
       count(DISTINCT warning_time) AS warning_seconds, max({sql.FINITE_LEVEL}) AS max_level
FROM {sql.EPISODE_WARNINGS} GROUP BY ALL
"""


def network_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per network-wide event, including the first device to raise a warning."""
    return events.network_events(Captures(spark, folder).stored_warnings)


NETWORK_EVENTS_SQL = f"""
SELECT event_start, max(warning_time) AS event_end,
       first(device_id ORDER BY warning_time, device_id) AS first_device,
       count(DISTINCT device_id) AS device_count, count(*) AS warning_count,
       max({sql.FINITE_LEVEL}) AS max_level
FROM {sql.EVENT_WARNINGS} GROUP BY event_start
"""


def warning_lag_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each device's warning lag and distance from the event's first device."""
    data = Captures(spark, folder)
    return events.compute_lag_by_distance(data.stored_warnings, data.devices)


LOCATED_PICKS_SQL = sql.join_registry_as_of(
    f"""(SELECT event_start, device_id, min(warning_time) AS first_time
         FROM {sql.EVENT_WARNINGS} GROUP BY ALL)""",
    "first_time",
)
WARNING_LAG_BY_DISTANCE_SQL = f"""
WITH picks AS {LOCATED_PICKS_SQL},
origins AS (
    SELECT * FROM picks
    QUALIFY row_number() OVER (PARTITION BY event_start ORDER BY first_time, device_id) = 1)
SELECT event_start, p.device_id, o.device_id AS first_device, p.first_time,
       epoch(p.first_time - event_start) AS lag_seconds,
       CASE WHEN p.is_placed AND o.is_placed THEN {sql.distance_km("o", "p")} END AS distance_km
FROM picks p JOIN origins o USING (event_start)
"""


def warning_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lead time from an event's first warning to each device's maximum peak."""
    data = Captures(spark, folder)
    return events.compute_lead_times(data.stored_warnings, data.stored_peaks)


WARNING_LEAD_TIMES_SQL = f"""
SELECT event_start, w.device_id, max(peak_acceleration) AS max_peak,
       first(acceleration_time ORDER BY peak_acceleration DESC, acceleration_time) AS max_time,
       epoch(max_time - event_start) AS lead_seconds
FROM (SELECT DISTINCT event_start, device_id,
             max(warning_time) OVER (PARTITION BY event_start) AS event_end
      FROM {sql.EVENT_WARNINGS}) w
LEFT JOIN (SELECT * FROM stored_peaks WHERE {sql.IS_VALID_PEAK}) p ON p.device_id = w.device_id
 AND acceleration_time BETWEEN event_start - INTERVAL 10 SECOND AND event_end + INTERVAL 10 SECOND
GROUP BY event_start, w.device_id
"""


def neighbor_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """Confirm warnings against nearby devices to distinguish real shaking from false alarms."""
    data = Captures(spark, folder)
    return neighbours.confirm_by_neighbours(data.stored_warnings, data.devices)


NEIGHBOR_CONFIRMATION_SQL = f"""
WITH warned AS MATERIALIZED {sql.join_registry_as_of(sql.TIMED_WARNINGS, "warning_time")},
counted AS (
    SELECT a.id, count(DISTINCT b.device_id) - 1 AS neighbor_count
    FROM warned a JOIN warned b ON b.warning_time
         BETWEEN a.warning_time - INTERVAL 10 SECOND AND a.warning_time + INTERVAL 10 SECOND
    WHERE CASE WHEN a.is_placed AND b.is_placed THEN {sql.distance_km("a", "b")} <= 30 END
    GROUP BY a.id)
SELECT id, device_id, warning_time, neighbor_count,
       coalesce(neighbor_count >= 2, false) AS confirmed
FROM warned LEFT JOIN counted USING (id)
"""


def quake_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster episodes by proximity in space and time to separate simultaneous quakes."""
    devices = Captures(spark, folder).devices
    return neighbours.cluster_episodes(shaking_episodes(spark, folder), devices)


QUAKE_CLUSTERS_SQL = f"""
WITH RECURSIVE episodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY episode_start, device_id) AS n
    FROM {sql.join_registry_as_of(f"({SHAKING_EPISODES_SQL})", "episode_start")}),
links AS MATERIALIZED (
    SELECT a.n AS here, b.n AS there
    FROM episodes a JOIN episodes b ON b.episode_start
         BETWEEN a.episode_start - INTERVAL 10 SECOND AND a.episode_start + INTERVAL 10 SECOND
    WHERE CASE WHEN a.is_placed AND b.is_placed THEN {sql.distance_km("a", "b")} <= 20 END),
reach(n, other) AS (
    SELECT n, n FROM episodes UNION SELECT n, there FROM reach JOIN links ON here = other)
SELECT e.device_id, e.episode_start, f.episode_start AS cluster_start,
       f.device_id AS cluster_device, cluster_size
FROM (SELECT n, min(other) AS first_n, count(*) AS cluster_size FROM reach GROUP BY n) c
JOIN episodes e ON e.n = c.n JOIN episodes f ON f.n = c.first_n
"""


def epicenter_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each event's epicenter from the time lags between its devices."""
    data = Captures(spark, folder)
    return events.estimate_epicenters(data.stored_warnings, data.devices)


def event_waveforms(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw samples around each episode's start to a Parquet table for analysis."""
    records = Captures(spark, folder).archive_records.filter(
        F.col("country") == HOME_COUNTRY
    )
    extracts = waveforms.extract_episode_waveforms(
        shaking_episodes(spark, folder), records
    )
    table = Table(spark, new_work_folder(spark, "waveforms"), extracts.schema)
    table.append(extracts, new_load_id())
    return table.read()


EVENT_WAVEFORMS_SQL = f"""
SELECT device_id, episode_start, sample_t, x, y, z
FROM ({SHAKING_EPISODES_SQL}) JOIN {sql.HOME_SAMPLES} USING (device_id)
WHERE sample_t >= epoch(episode_start) - 10 AND sample_t < epoch(episode_start) + 20
"""


def record_spectra(spark: SparkSession, folder: str) -> DataFrame:
    """Compute horizontal spectral features per record to separate seismic waves from machinery."""
    return waveforms.compute_spectral_features(Captures(spark, folder).archive_records)


def wave_phase_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Pick the P-wave and S-wave arrivals in each archived segment."""
    return waveforms.pick_phase_arrivals(Captures(spark, folder).archive_records)


def waveform_time_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate sub-second lags between neighbouring devices by matching their waveforms."""
    data = Captures(spark, folder)
    return waveforms.estimate_time_lags(data.readings, data.devices)


def strong_motion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak, cumulative velocity, energy and significant duration per shaking segment."""
    return strong_motion.compute_intensity_measures(
        Captures(spark, folder).archive_records
    )


STRONG_MOTION_REPORT_SQL = f"""
WITH kept AS MATERIALIZED (
    SELECT country, device_id, record_t - (n - 1 - i) / sample_rate AS t, sample_rate AS rate,
           sqrt(y[i + 1] * y[i + 1] + z[i + 1] * z[i + 1]) AS strength
    FROM (SELECT *, len(x) AS n, unnest(range(len(x))) AS i FROM archive_records WHERE {sql.IS_VALID_RECORD})
    WHERE isfinite(strength)
    QUALIFY row_number() OVER (PARTITION BY country, device_id, t ORDER BY strength DESC, rate) = 1
), stretches AS (
    SELECT country, device_id, start_t, max(t) AS end_t
    FROM (SELECT *, max(CASE WHEN coalesce(gap > 5, true) THEN t END)
                    OVER (PARTITION BY country, device_id ORDER BY t) AS start_t
          FROM (SELECT *, t - lag(t) OVER (PARTITION BY country, device_id ORDER BY t) AS gap
                FROM kept WHERE strength >= 0.5))
    GROUP BY ALL
), running AS (
    SELECT *, sum(strength * strength / rate) OVER (stretch ORDER BY t) AS so_far,
           sum(strength * strength / rate) OVER stretch AS energy
    FROM kept JOIN stretches USING (country, device_id) WHERE t BETWEEN start_t AND end_t
    WINDOW stretch AS (PARTITION BY country, device_id, start_t))
SELECT country, device_id, start_t, end_t, count(*) AS sample_count,
       max(strength) AS peak_acceleration, sum(strength / rate) AS cumulative_velocity, energy,
       min(t) FILTER (so_far >= 0.95 * energy) - min(t) FILTER (so_far >= 0.05 * energy)
           AS duration_seconds
FROM running GROUP BY country, device_id, start_t, end_t, energy
"""
