"""Boundary tests for the analytic queries, using small inputs and hand-computed results."""

import math
from math import nan

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.helpers import T0, arrow_table, timestamp_at, collect_rows
from tremorwatch import plans
from tremorwatch.settings import utc

LONG_AGO = utc("2019-01-01")
KM_PER_DEGREE = math.radians(6371)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a named query on the given tables and returns sorted rows."""

    def run_query(query_name, **tables):
        for table, rows in tables.items():
            pq.write_table(
                arrow_table(rows, awkward.SCHEMAS[table]), tmp_path / f"{table}.parquet"
            )
        return sorted(
            collect_rows(plans.get_queries_by_name()[query_name](spark, str(tmp_path)))
        )

    return run_query


def reading(device_id, second, y, ingest_second=None):
    return (
        device_id,
        0.0,
        y,
        0.0,
        T0 + second,
        timestamp_at(second if ingest_second is None else ingest_second),
        "s",
    )


def record(device_id, last_second, y_values, rate=1.0):
    return (
        "mx",
        device_id,
        [0.0] * len(y_values),
        y_values,
        [0.0] * len(y_values),
        T0 + last_second,
        rate,
    )


def test_onset_requires_five_second_baseline_and_energy_ratio_of_four(run):
    series = {"five": [1] * 5 + [2, 9], "four": [1] * 4 + [2], "weak": [1] * 5 + [1.99]}
    readings = [
        reading(device_id, n, y)
        for device_id, y_values in series.items()
        for n, y in enumerate(y_values)
    ]
    assert run("onset_triggers", readings=readings) == [
        ("five", timestamp_at(5), 4, 1, 4)
    ]


def test_suppressed_warnings_do_not_extend_cooldown(run):
    seconds_by_id = {1: 0, 2: 59.999, 4: 60, 3: 60, 5: 119, 6: 125}
    warnings = [
        (warning_id, "a", 1.0, timestamp_at(second))
        for warning_id, second in seconds_by_id.items()
    ]
    alerts = run("rearmed_alerts", stored_warnings=warnings)
    assert [row[1:3] for row in alerts] == [(1, 1), (2, 3), (3, 6)]


def test_adjacent_registry_intervals_have_no_overlap_or_gap(run):
    intervals = [(0, 10), (10, 20), (21, 30), (29, 40), (5, 5)]
    entries = [
        (n, "mx", "a", 90.0, 180.0, timestamp_at(start), timestamp_at(end))
        for n, (start, end) in enumerate(intervals)
    ]
    entries.append((5, "cl", "a", 90.1, 0.0, timestamp_at(0), None))
    assert [row[:2] for row in run("registry_audit", devices=entries)] == [
        (2, "after_hole"),
        (2, "overlap"),
        (3, "overlap"),
        (4, "bad_interval"),
        (5, "bad_place"),
    ]


def test_gap_must_exceed_half_second_and_not_be_covered_by_longer_record(run):
    lengths_by_end = {10: 10, 3: 1, 11.5: 1, 13.25: 1}
    records = [
        record("a", end, [0.0] * length) for end, length in lengths_by_end.items()
    ]
    assert run("archive_gaps", archive_records=records) == [
        ("mx", "a", T0 + 11.5, T0 + 12.25)
    ]


def test_stuck_sensor_run_ignores_duplicate_and_invalid_readings(run):
    readings = [reading("stuck", 100 * n, 0.5) for n in range(32)] + [
        reading("stuck", 50, nan)
    ]
    readings += [reading("copied", n, 0.5) for n in range(31)] * 2
    assert run("stuck_sensors", readings=readings) == [
        ("stuck", T0, T0 + 3100, 32, 0, 0.5, 0)
    ]


def test_clock_drift_uses_lowest_latency_reading_per_minute(run):
    readings = [
        reading("a", s, 0, ingest_second)
        for s, ingest_second in [(0, 0), (1, 30), (60.5, 60)]
    ]
    readings.append(reading("one minute", 0, 0))
    assert run("clock_drift", readings=readings) == [
        ("a", 2, 250, pytest.approx(500 * 1440))
    ]


def test_label_interval_includes_start_and_excludes_end(run):
    intervals = [
        (10, 11, True),
        (9, 10, True),
        (10, 12, False),
        (10.5, 12, False),
        (0, 99, None),
    ]
    labels = [
        (n, "a", timestamp_at(start), timestamp_at(end), label)
        for n, (start, end, label) in enumerate(intervals)
    ]
    scores = run(
        "rule_scorecard", readings=[reading("a", 10.9, 0.5)], shaking_labels=labels
    )
    assert scores == [("a", 1, 1, 1, 1)]


def test_lead_times_use_earliest_maximum_within_ten_seconds_of_event(run):
    warnings = [
        (1, "a", 1.0, timestamp_at(0)),
        (2, "b", 1.0, timestamp_at(30)),
        (3, "c", 1.0, timestamp_at(61)),
    ]
    accelerations = [
        ("a", -11, 9),
        ("a", -10, 2),
        ("a", 5, 2),
        ("b", 40, 3),
        ("b", 41, 9),
    ]
    peaks = [
        (n, device_id, 32, peak, timestamp_at(second))
        for n, (device_id, second, peak) in enumerate(accelerations)
    ]
    assert run("warning_lead_times", stored_warnings=warnings, stored_peaks=peaks) == [
        (timestamp_at(0), "a", 2, timestamp_at(-10), -10),
        (timestamp_at(0), "b", 3, timestamp_at(40), 40),
        (timestamp_at(61), "c", None, None, None),
    ]


def test_strong_motion_segment_spans_five_second_gap_and_deduplicates_timestamps(run):
    y_values = [0.25, 0.5, 0.25, nan, 0.25, 0.25, 2.0, 1.0, 0, 0, 0, 0, 0, 0.5]
    records = [record("a", 13, y_values)] * 2 + [
        record("a", 7, [0.75]),
        record("a", 6, [2.0], rate=2.0),
    ]
    assert run("strong_motion_report", archive_records=records) == [
        ("mx", "a", T0 + 1, T0 + 7, 6, 2.0, 4.25, 5.4375, 5.0),
        ("mx", "a", T0 + 13, T0 + 13, 1, 0.5, 0.5, 0.25, 0.0),
    ]


def test_coverage_crosses_antimeridian_and_finds_third_nearest_device_at_any_distance(
    run,
):
    locations = [
        ("mx", "a", 180.0),
        ("mx", "b", 180.0),
        ("mx", "c", 5.0),
        ("mx", "c", 10.0),
    ]
    locations += [("cl", "a", 0.0), ("cl", "lost", 0.0), ("cl", "lost", None)]
    entries = [
        (n, country, device_id, 0.0, lon, LONG_AGO, None)
        for n, (country, device_id, lon) in enumerate(locations)
    ]
    grid_points = {
        row[:3]: row[3:] for row in run("detection_coverage", devices=entries)
    }
    assert len(grid_points) == 3 * 37
    third_nearest_km = 170 * KM_PER_DEGREE
    assert grid_points["mx", 0, -180] == pytest.approx(
        (0, third_nearest_km, third_nearest_km / 3.5), abs=1e-6
    )
    assert grid_points["cl", 0.75, 0] == (
        pytest.approx(0.75 * KM_PER_DEGREE),
        None,
        None,
    )


def test_delivery_delay_is_in_whole_milliseconds_and_may_be_negative(run):
    payload = '{"DEVICE_ID":5.0,"WARNING_TIME":"2020-01-05 04:39:01.000"}'
    messages = [
        (1, "Drill", payload, timestamp_at(0.9999)),
        (2, "OutputAccelerations-cli", payload, timestamp_at(2)),
    ]
    messages.append((3, "Drill", '{"DEVICE_ID":"timeless"}', timestamp_at(2)))
    assert run("warning_delivery_delay", result_messages=messages) == [
        (1, "Drill", "5.0", timestamp_at(1), timestamp_at(0.9999), -1)
    ]
