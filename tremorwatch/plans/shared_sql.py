"""DuckDB SQL fragments shared by the plain SQL queries."""

HAS_DEVICE_AND_VALID_TIME = "device_id IS NOT NULL AND sample_t >= 0 AND sample_t < 4e9"
HAS_VALID_HORIZONTAL_AXES = (
    "coalesce(isfinite(y), true) AND coalesce(isfinite(z), true)"
)
IS_DETECTABLE = f"{HAS_DEVICE_AND_VALID_TIME} AND {HAS_VALID_HORIZONTAL_AXES}"
IS_COMPLETE = (
    f"{HAS_DEVICE_AND_VALID_TIME} AND isfinite(x) AND isfinite(y) AND isfinite(z)"
)
IS_VALID_PEAK = "acceleration_time IS NOT NULL AND isfinite(peak_acceleration)"
IS_VALID_RECORD = """record_t >= 0 AND record_t < 4e9 AND isfinite(sample_rate) AND sample_rate >= 1
    AND len(x) = len(y) AND len(y) = len(z)"""

ACCELERATION = "sqrt(y * y + z * z)"
SECOND = "to_timestamp(floor(sample_t))"
SAMPLE_MS = "trunc(sample_t * 1000)::BIGINT"
SAMPLE_TT = f"make_timestamptz({SAMPLE_MS} * 1000)"
DELAY_MS = f"(epoch_us(ingest_time) // 1000 - {SAMPLE_MS})"
FINITE_PEAK = "CASE WHEN isfinite(peak_acceleration) THEN peak_acceleration END"
FINITE_LEVEL = "CASE WHEN isfinite(warning_acceleration) THEN warning_acceleration END"

LAUNCH = "TIMESTAMPTZ '2020-01-05 00:00:01+00'"
START_T = "epoch(TIMESTAMP '2020-01-05 04:39:00')"
END_T = "epoch(TIMESTAMP '2020-02-05 04:40:00')"


def is_valid_at(as_of: str) -> str:
    return f"valid_from <= {as_of} AND (valid_to IS NULL OR {as_of} < valid_to)"


def utc_day(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def floor_timestamp(timestamp: str, seconds: int | str) -> str:
    return f"to_timestamp(floor(epoch({timestamp}) / {seconds}) * {seconds})"


def distance_km(a: str, b: str) -> str:
    return f"""2 * 6371 * asin(sqrt(
        pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
          * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)))"""


def join_registry_as_of(relation: str, as_of: str) -> str:
    """Left join ``relation`` to each device's home-country registry entry valid at ``as_of``.

    If several entries match, the highest ``entry_id`` is used. ``is_placed`` flags valid coordinates.
    """
    return f"""(
    SELECT r.*, e.*, coalesce(abs(e.latitude) <= 90 AND abs(e.longitude) <= 180, false) AS is_placed
    FROM {relation} r LEFT JOIN LATERAL (
        SELECT entry_id, latitude, longitude FROM devices d
        WHERE d.country = 'mx' AND d.device_id = r.device_id AND {is_valid_at(as_of)}
        ORDER BY entry_id DESC LIMIT 1) e ON true)"""


def peaks(samples: str, keys: str = "device_id") -> str:
    return f"""(
    SELECT {keys}, {SECOND} AS acceleration_time, count({ACCELERATION})::INT AS count_accel,
           max({ACCELERATION}) AS peak_acceleration
    FROM {samples} WHERE {HAS_VALID_HORIZONTAL_AXES} GROUP BY ALL)"""


def levels(
    relation: str, order: str, keys: str = "device_id", frame_rows: int = 4
) -> str:
    """Add ``level``, the rolling minimum of the last ``frame_rows`` peaks."""
    return f"""(
    SELECT *, min(peak_acceleration) OVER (
        PARTITION BY {keys} ORDER BY {order} ROWS {frame_rows - 1} PRECEDING) AS level
    FROM {relation})"""


def warnings(relation: str, order: str = "acceleration_time") -> str:
    return f"""(
    SELECT *, acceleration_time AS warning_time, level AS warning_acceleration
    FROM {levels(relation, order)} WHERE level >= 0.5)"""


def first_arrival_window_starts(relation: str, seconds: int) -> str:
    """Select the ``key`` and start time (``opened``) of each first-arrival window.

    ``relation`` must have ``key`` and ``arrival`` columns.
    """
    return f"""(
    WITH RECURSIVE chain(key, opened) AS (
        SELECT key, min(arrival) FROM {relation} GROUP BY key
        UNION ALL
        SELECT r.key, min(r.arrival) FROM chain c JOIN {relation} r
          ON r.key IS NOT DISTINCT FROM c.key AND r.arrival >= c.opened + INTERVAL {seconds} SECOND
        GROUP BY r.key)
    SELECT * FROM chain)"""


def stagger_windows(readings: str, seconds: int) -> str:
    return f"""(
    WITH arrivals AS MATERIALIZED (
        SELECT struct_pack(device_id, second := {SECOND}) AS key, ingest_time AS arrival,
               {ACCELERATION} AS acceleration
        FROM {readings} WHERE {IS_DETECTABLE})
    SELECT a.key.device_id AS device_id, a.key.second AS acceleration_time, o.opened AS window_open,
           count(acceleration)::INT AS count_accel, max(acceleration) AS peak_acceleration
    FROM arrivals a JOIN {first_arrival_window_starts("arrivals", seconds)} o
      ON a.key = o.key AND arrival >= opened AND arrival < opened + INTERVAL {seconds} SECOND
    GROUP BY ALL)"""


def _is_absent(key: str) -> str:
    return f"coalesce(json_type(doc, '$.{key}'), 'NULL') = 'NULL'"


def _json_number(key: str) -> str:
    """Extract ``key`` from the JSON payload, or null if it is not a finite number."""
    value = f"try_cast(doc ->> '$.{key}' AS DOUBLE)"
    return f"""CASE WHEN json_type(doc, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND isfinite({value}) THEN {value} END"""


def _json_integer(key: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.{key}' AS INT) END"""


def _json_timestamp(key: str) -> str:
    text = f"(doc ->> '$.{key}')"
    fmt = "'%Y-%m-%d %H:%M:%S.%g'"
    return f"""CASE WHEN strftime(try_strptime({text}, {fmt}), {fmt}) = {text}
        THEN timezone('UTC', try_strptime({text}, {fmt})) END"""


def _with_json_doc(messages: str) -> str:
    return f"""(
    SELECT *, CASE WHEN json_valid(payload)
        THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM {messages})"""


DETECTABLE_READINGS = f"(SELECT * FROM readings WHERE {IS_DETECTABLE})"
TIMED_WARNINGS = "(SELECT * FROM stored_warnings WHERE warning_time IS NOT NULL)"
CLEANED_PEAKS = f"""(
    SELECT * REPLACE ({FINITE_PEAK} AS peak_acceleration)
    FROM stored_peaks WHERE acceleration_time IS NOT NULL)"""

IS_ACTIVE_DEVICE = f"device_id IN (SELECT device_id FROM devices WHERE country = 'mx' AND {is_valid_at(LAUNCH)})"

SAMPLES = f"""(
    SELECT country, device_id, record_t, i::INT AS sample_no, x[i + 1] AS x, y[i + 1] AS y,
           z[i + 1] AS z, record_t - (n - 1 - i) / sample_rate AS sample_t
    FROM (SELECT *, len(x) AS n, unnest(range(len(x))) AS i FROM archive_records WHERE {IS_VALID_RECORD}))"""
HOME_SAMPLES = f"(SELECT * FROM {SAMPLES} WHERE country = 'mx')"
SELECTED_SAMPLES = f"""(
    SELECT * FROM {HOME_SAMPLES} WHERE sample_t >= {START_T} AND sample_t < {END_T} AND {IS_ACTIVE_DEVICE})"""

VALIDATED_READINGS = f"""(
    SELECT *, doc ->> '$.device_id' AS device_id, {_json_integer("Index")} AS sample_index,
           {_json_number("x")} AS x, {_json_number("y")} AS y, {_json_number("z")} AS z,
           {_json_number("sample_t")} AS sample_t,
           CASE WHEN doc IS NULL THEN 'not_json'
                WHEN device_id IS NULL THEN 'no_device'
                WHEN NOT coalesce(sample_t >= 0 AND sample_t < 4e9, false) THEN 'bad_time'
                WHEN (x IS NULL AND NOT {_is_absent("x")}) OR (y IS NULL AND NOT {_is_absent("y")})
                  OR (z IS NULL AND NOT {_is_absent("z")}) THEN 'bad_axis' END AS reason
    FROM {_with_json_doc("reading_messages")})"""
DECODED_READINGS = f"(SELECT * FROM {VALIDATED_READINGS} WHERE reason IS NULL)"

DECODED_PEAKS = f"""(
    SELECT *, doc ->> '$.DEVICE_ID' AS device_id, {_json_integer("COUNT_ACCEL")} AS count_acceleration,
           {_json_number("PEAK_ACCELERATION")} AS peak_acceleration,
           {_json_timestamp("ACCELERATION_TIME")} AS acceleration_time
    FROM {_with_json_doc("result_messages")}
    WHERE stream_name = 'OutputAccelerations-cli' AND device_id IS NOT NULL
      AND (count_acceleration IS NOT NULL OR {_is_absent("COUNT_ACCEL")})
      AND (peak_acceleration IS NOT NULL OR {_is_absent("PEAK_ACCELERATION")})
      AND (acceleration_time IS NOT NULL OR {_is_absent("ACCELERATION_TIME")}))"""
DECODED_WARNINGS = f"""(
    SELECT *, doc ->> '$.DEVICE_ID' AS device_id,
           {_json_number("WARNING_ACCELERATION")} AS warning_acceleration,
           {_json_timestamp("WARNING_TIME")} AS warning_time
    FROM {_with_json_doc("result_messages")}
    WHERE stream_name <> 'OutputAccelerations-cli' AND device_id IS NOT NULL
      AND (warning_acceleration IS NOT NULL OR {_is_absent("WARNING_ACCELERATION")})
      AND (warning_time IS NOT NULL OR {_is_absent("WARNING_TIME")}))"""
DECODED_RESULTS = f"""(
    SELECT sequence_no, ingest_time, 'peak_accel' AS table_name, device_id, count_acceleration,
           peak_acceleration AS acceleration, acceleration_time AS event_time
    FROM {DECODED_PEAKS}
    UNION ALL
    SELECT sequence_no, ingest_time, 'warnings', device_id, NULL, warning_acceleration, warning_time
    FROM {DECODED_WARNINGS})"""
ALERTING_WARNINGS = f"""(
    SELECT * FROM {DECODED_WARNINGS} WHERE stream_name ILIKE '%warning%'
      AND warning_acceleration IS NOT NULL AND warning_time IS NOT NULL)"""


def bounded_reads(limit: int) -> str:
    """Select the progress log for reading each result stream in batches of ``limit`` messages."""
    return f"""
    SELECT stream_name, read_no, count(*) AS message_count, count(table_name) AS stored_count,
           count(*) - count(table_name) AS rejected_count,
           last(sequence_no ORDER BY ingest_time, sequence_no) AS last_sequence_no,
           max(max(arrival_ms)) OVER (PARTITION BY stream_name) - max(arrival_ms) AS behind_ms
    FROM (SELECT *, floor(epoch_us(ingest_time) / 1000)::BIGINT AS arrival_ms,
                 (row_number() OVER (PARTITION BY stream_name ORDER BY ingest_time, sequence_no)
                  + {limit - 1}) // {limit} AS read_no
          FROM result_messages)
    LEFT JOIN {DECODED_RESULTS} USING (sequence_no, ingest_time) GROUP BY stream_name, read_no"""


def _sessionize_warnings(
    partition_clause: str, gap_seconds: int, start_col: str
) -> str:
    """Sessionize warnings with a non-null time, adding the session start as ``start_col``."""
    return f"""(
    SELECT *, max(CASE WHEN NOT continues THEN warning_time END) OVER (
        {partition_clause} ORDER BY warning_time, id) AS {start_col}
    FROM (SELECT *, coalesce(warning_time - lag(warning_time) OVER (
              {partition_clause} ORDER BY warning_time, id
          ) <= INTERVAL {gap_seconds} SECOND, false) AS continues
          FROM {TIMED_WARNINGS}))"""


EPISODE_WARNINGS = _sessionize_warnings("PARTITION BY device_id", 5, "episode_start")
EVENT_WARNINGS = _sessionize_warnings("", 30, "event_start")


def alert_messages(first_warnings: str) -> str:
    """Select two outbox messages for each row of ``first_warnings``."""

    def format_number(column: str) -> str:
        return (
            f"coalesce(CASE WHEN isfinite({column}) THEN {column}::VARCHAR END, 'None')"
        )

    return f"""
    SELECT device_id, unnest([1, 2]) AS message_no, warning_time, unnest(['Warning!',
        'Detected ground shaking above threshold ' || {format_number("warning_acceleration")}
        || ', time ' || strftime(timezone('UTC', warning_time), '%Y-%m-%d %H:%M:%S.%g')
        || ', by device ' || device_id || ' at '
        || CASE WHEN entry_id IS NULL THEN '{{}}' ELSE '{{''latitude'': ' || {format_number("latitude")}
           || ', ''longitude'': ' || {format_number("longitude")} || '}}' END]) AS message
    FROM {join_registry_as_of(first_warnings, floor_timestamp("warning_time", 1))}"""
