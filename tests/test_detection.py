"""Tests for the detection pipeline, from samples to alerts, with hand-computed expected values."""

from math import nan

import pytest

from tests.helpers import T0, timestamp_at, row_multiset, create_df, collect_rows
from tremorwatch import schemas
from tremorwatch.operators import alerts, archive, detection
from tremorwatch.settings import WarningRule
from tremorwatch.sources.captures import Captures

PEAK_SERIES = {
    "001": {0: 0.1, 1: 0.6, 2: 0.7, 3: 0.8, 4: 0.9, 5: 0.2},
    "002": {0: 0.5},
    "003": {0: 0.1, 10: 0.6, 20: 0.7, 30: 0.8, 40: 0.9},
    "004": {0: 0.6, 1: None, 2: 0.7},
    "005": {0: 0.49, 1: 0.49, 2: 0.49, 3: 0.49},
}


@pytest.fixture
def peaks(spark):
    rows = [
        (d, timestamp_at(s), peak)
        for d, series in PEAK_SERIES.items()
        for s, peak in series.items()
    ]
    schema = "device_id string, acceleration_time timestamp, peak_acceleration double"
    return create_df(spark, rows, schema)


def test_peaks_ignore_vertical_axis_and_keep_seconds_without_valid_samples(spark):
    samples = [
        (0, 9, 0.375, 0.5),
        (0.5, nan, -0.75, 1),
        (0.9996, 0, 0, 0.25),
        (1, 0, 0, 0.5),
        (1.5, 0, None, 1),
        (2, 0, None, 1),
        (3, 0, nan, 1),
    ]
    readings = [
        ("005", x, y, z, T0 + t, timestamp_at(t), "s") for t, x, y, z in samples
    ]
    result = detection.compute_peaks_per_second(
        create_df(spark, readings, schemas.READINGS)
    )
    assert sorted(collect_rows(result)) == [
        ("005", timestamp_at(0), 3, 1.25),
        ("005", timestamp_at(1), 1, 0.5),
        ("005", timestamp_at(2), 0, None),
    ]


def test_window_frame_spans_four_rows_across_gaps_and_nulls(peaks):
    assert sorted(collect_rows(detection.warnings(peaks))) == [
        ("001", timestamp_at(4), 0.6),
        ("002", timestamp_at(0), 0.5),
        ("003", timestamp_at(40), 0.6),
        *(("004", timestamp_at(second), 0.6) for second in range(3)),
    ]


def test_contiguous_warnings_require_consecutive_seconds(peaks):
    assert collect_rows(detection.contiguous_warnings(peaks)) == [
        ("001", timestamp_at(4), 0.6)
    ]


def test_warning_rule_accepts_custom_threshold_and_frame_size(peaks):
    warnings_df = detection.warnings(peaks, WarningRule(threshold=0.8, frame_rows=2))
    assert sorted(collect_rows(warnings_df)) == [
        ("001", timestamp_at(4), 0.8),
        ("003", timestamp_at(40), 0.8),
    ]


def test_later_arrivals_do_not_extend_stagger_window(spark):
    arrivals = {0: 0.1, 0.6: 0.2, 0.999: 0.3, 1: 0.9, 1.9: 0.4, 2.1: 0.5}
    readings = [
        ("005", 0, 0, z, T0, timestamp_at(arrival), "s")
        for arrival, z in arrivals.items()
    ]
    windows = detection.stagger_peaks(
        create_df(spark, readings, schemas.READINGS), (1, 2)
    )
    columns = ("range_seconds", "window_open", "count_accel", "peak_acceleration")
    assert sorted(collect_rows(windows, *columns)) == [
        (1, timestamp_at(0), 3, 0.3),
        (1, timestamp_at(1), 2, 0.9),
        (1, timestamp_at(2.1), 1, 0.5),
        (2, timestamp_at(0), 5, 0.9),
        (2, timestamp_at(2.1), 1, 0.5),
    ]


def test_merged_partial_peaks_match_per_second_peaks(spark, captured):
    readings = Captures(spark, captured).readings
    merged = detection.merge_partial_peaks(
        detection.to_stored_peaks(detection.stagger_peaks(readings))
    )
    assert row_multiset(merged) == row_multiset(
        detection.compute_peaks_per_second(readings)
    )


def test_flatten_aligns_last_sample_with_record_timestamp(spark):
    values = [float(n) for n in range(32)]
    records = [
        ("mx", "005", values, values, values, T0 + 1, 32),
        ("mx", "005", [], [], [], T0, 32),
        ("mx", "005", values, values[1:], values, T0, 32),
    ]
    samples = archive.flatten(create_df(spark, records, schemas.ARCHIVE_RECORDS))
    assert collect_rows(samples, "z", "sample_t") == [
        (n, T0 + (n + 1) / 32) for n in values
    ]


def test_alerts_use_device_location_as_of_warning_time(spark, peaks):
    device_rows = [
        (1, "mx", "001", 16.0, -99.0, timestamp_at(-100), timestamp_at(4)),
        (2, "mx", "001", 16.5, -99.0, timestamp_at(4), None),
        (3, "cl", "003", -33.0, -70.0, timestamp_at(-100), None),
    ]
    sent = create_df(
        spark,
        [
            ("002", timestamp_at(-9)),
            ("004", timestamp_at(-9)),
            ("003", timestamp_at(-99)),
        ],
        schemas.SENT_ALERTS,
    )
    pending = alerts.exclude_alerted_devices(
        alerts.get_first_warning_per_device(detection.warnings(peaks)),
        sent,
        timestamp_at(-9),
    )
    located = alerts.locate_warnings(
        pending, create_df(spark, device_rows, schemas.DEVICES)
    )
    prefix = "Detected ground shaking above threshold 0.6, time 2020-01-05 04:39:"
    outbox = alerts.compose_messages(located)
    assert sorted(collect_rows(outbox, "device_id", "message_no", "message")) == [
        ("001", 1, "Warning!"),
        (
            "001",
            2,
            prefix + "04.000, by device 001 at {'latitude': 16.5, 'longitude': -99.0}",
        ),
        ("003", 1, "Warning!"),
        ("003", 2, prefix + "40.000, by device 003 at {}"),
    ]


@pytest.mark.parametrize("page_size", [3, 1000])
def test_fan_out_emits_one_delivery_per_message_and_endpoint(spark, page_size):
    # The email addresses are synthetic test data.
    emails = [f"duty{n}@example.com" for n in range(40)]
    subscriber_lists = create_df(
        spark, [(1, None, ",".join(emails))], schemas.SUBSCRIBER_LISTS
    )
    endpoints = alerts.get_distinct_endpoints(subscriber_lists)
    message_keys = alerts.build_message_keys(
        create_df(
            spark, [("a", timestamp_at(0)), ("b", timestamp_at(1))], schemas.SENT_ALERTS
        )
    )
    deliveries = alerts.fan_out_messages(message_keys, endpoints, page_size)
    assert sorted(
        collect_rows(deliveries, "device_id", "message_no", "endpoint")
    ) == sorted(
        (device, message_no, email)
        for device in "ab"
        for message_no in (1, 2)
        for email in emails
    )
