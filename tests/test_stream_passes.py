"""Tests that streaming jobs avoid redundant reads and recomputation and preserve edge-case rows."""

import json
from pathlib import Path

import pytest

from tests.helpers import (
    T0,
    timestamp_at,
    row_multiset,
    create_df,
    logged_tasks,
    collect_rows,
)
from tests.test_streaming import MicroBatchDriver
from tremorwatch import schemas
from tremorwatch.settings import StreamNames
from tremorwatch.sources.captures import Captures
from tremorwatch.sources.feeds import with_heartbeat_field
from tremorwatch.streaming.detector import Detector
from tremorwatch.streaming.live import LiveSystem
from tremorwatch.streaming.readings import ReadingDeduplicator

SENSOR_FEED = with_heartbeat_field(schemas.READING_MESSAGES)


def message(device_id, second, y=1):
    payload = json.dumps(
        {"device_id": device_id, "y": y, "z": 0, "sample_t": T0 + second}
    )
    return second, "key", payload, timestamp_at(second), "s", None


def heartbeat(second):
    return None, None, None, timestamp_at(second), None, True


def rows_read_from(driver, table):
    batches = [
        batch for query in driver.running.queries for batch in query.recentProgress
    ]
    sources = [source for batch in batches for source in batch.sources]
    return sum(
        source.numInputRows for source in sources if table.path in source.description
    )


@pytest.mark.parametrize(("options", "passes"), [({}, 1), ({"low_latency": True}, 2)])
def test_detector_decodes_twice_only_in_low_latency_mode(
    spark, folder, options, passes
):
    # The null and malformed payloads are synthetic.
    invalid_rows = [
        (8, "key", None, timestamp_at(0), "s", None),
        (9, "key", "{", timestamp_at(0), "s", None),
    ]
    rows = [
        message("a", 0),
        message("a", 0),
        message("", 1, None),
        message(None, 1),
        *invalid_rows,
    ]
    job = Detector(spark, folder, **options)
    driver = MicroBatchDriver(job, SENSOR_FEED)
    with driver.running:
        driver.send(*rows, heartbeat(9))
        assert rows_read_from(driver, driver.feed) == passes * (len(rows) + 1)
    windows = row_multiset(
        job.published_windows(), "device_id", "count_accel", "warning_acceleration"
    )
    assert windows == {("a", 2, 1.0): 1, ("", 0, None): 1}
    assert row_multiset(job.audit.read(), "device_id") == {
        ("a",): 2,
        ("",): 1,
        (None,): 1,
    }
    assert row_multiset(job.rejected.read(), "reason") == {
        ("not_json",): 2,
        ("no_device",): 1,
    }


def test_checkpoint_without_source_marker_resumes_from_feed(spark, folder, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(Detector, "_follows_audit", lambda _: False)
        driver = MicroBatchDriver(Detector(spark, folder), SENSOR_FEED)
    with driver.running:
        driver.send(message("a", 0))
    job = Detector(spark, folder)
    driver = MicroBatchDriver(job, SENSOR_FEED)
    with driver.running:
        driver.send(message("a", 0), heartbeat(9))
    assert collect_rows(job.published_windows(), "count_accel") == [(2,)]


def reading(device_id, x, ingest_second):
    return device_id, x, 0.0, 1.0, T0, timestamp_at(ingest_second), "s"


def test_deduplication_tasks_write_readings_directly(spark, folder):
    job = ReadingDeduplicator(spark, folder)
    driver = MicroBatchDriver(job, schemas.READINGS)
    with logged_tasks(spark) as tasks, driver.running:
        driver.send(
            *(reading(device_id, None, 0) for device_id in ("a", "a", "", None))
        )
        driver.send(reading("a", None, 1))
    assert row_multiset(job.kept.read(), "device_id", "ingest_time") == {
        ("a", timestamp_at(0)): 1,
        ("", timestamp_at(0)): 1,
    }
    assert sum(task.written_rows for task in tasks if task.shuffled_rows) == 2
    # Batches with no output rows must not commit a load or leave a staging directory.
    assert len(job.kept.load_ids()) == 1
    assert not list(Path(folder, "kept").glob("_staged-*"))


@pytest.fixture
def drill(spark, awkward_folder, folder):
    """Return a streaming pipeline that stores warnings without sending alerts."""
    streams = StreamNames(warnings="drill")
    return LiveSystem(spark, folder, Captures(spark, awkward_folder), streams=streams)


def test_pipeline_loader_reads_each_result_once(drill):
    driver = MicroBatchDriver(drill, SENSOR_FEED)
    with driver.running:
        edge_case_rows = [message("", 1, None), message(None, 1)]
        driver.send(message("a", 0), message("a", 0), *edge_case_rows, heartbeat(9))
        assert rows_read_from(driver, drill.detector.peak_stream) == 2
        assert rows_read_from(driver, drill.detector.warning_stream) == 1
    peaks = collect_rows(
        drill.loader.peaks.read(), "id", "device_id", "peak_acceleration"
    )
    assert sorted(peaks) == [(1, "a", 1.0), (2, "", None)]
    assert collect_rows(drill.loader.warnings.read(), "id", "device_id") == [(1, "a")]


def test_loader_started_on_unioned_streams_resumes_without_duplicates(spark, drill):
    peaks = drill.detector.peak_stream
    warnings = drill.detector.warning_stream
    warning = (1, "drill", json.dumps({"DEVICE_ID": "a"}), timestamp_at(0), None)
    warnings.append(create_df(spark, [warning], warnings.schema), "first")
    with drill.loader.start(
        peaks.stream().unionByName(warnings.stream())
    ) as query_group:
        query_group.catch_up()
    with MicroBatchDriver(drill, SENSOR_FEED).running as query_group:
        query_group.catch_up()
    assert collect_rows(drill.loader.warnings.read(), "id", "device_id") == [(1, "a")]
