"""Test batch job side outputs, crash recovery and idempotency."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, connect
from tests.helpers import (
    T0,
    timestamp_at,
    row_multiset,
    crash_on_commit,
    create_df,
    collect_rows,
)
from tremorwatch import schemas
from tremorwatch.functions.times import DAY
from tremorwatch.jobs import alerting, loads
from tremorwatch.jobs.backfill import Backfill, replace_device_days
from tremorwatch.jobs.compaction import Compaction
from tremorwatch.jobs.replay import Replay
from tremorwatch.jobs.report import write_report
from tremorwatch.operators import archive
from tremorwatch.operators.messages import PEAKS, WARNINGS
from tremorwatch.plans import reports, serving
from tremorwatch.plans.alerts import REARM_DATE
from tremorwatch.settings import ArchiveSelection, Period, WarningRule, utc
from tremorwatch.sources.captures import Captures
from tremorwatch.sources.feeds import Sink
from tremorwatch.sources.json_archive import JsonArchive
from tremorwatch.sources.serving import ServingTable

SELECTION = ArchiveSelection(period=Period(timestamp_at(0), timestamp_at(70)))


@pytest.fixture
def data(spark, awkward_folder):
    return Captures(spark, awkward_folder)


@pytest.fixture
def devices(spark):
    entries = [
        (n, "mx", name, 16.0, -99.0, utc("2019-01-01"), None)
        for n, name in enumerate("ab")
    ]
    return create_df(spark, entries, schemas.DEVICES)


@pytest.fixture
def source(spark, folder):
    """Build a 2 Hz archive for a shaking, a quiet and an unregistered device, plus two invalid records."""
    records = [
        ("mx", device, [0.0] * 4, [acceleration] * 4, [0.0] * 4, T0 + second, 2)
        for device, acceleration in (("a", 1.0), ("b", 0.1), ("c", 1.0))
        for second in range(-4, 80, 2)
    ]
    records += [
        ("mx", "a", [0.0], [], [0.0], T0 + 40, 2),
        ("mx", "a", [], [], [], None, 2),
    ]
    json_archive = JsonArchive(spark, f"{folder}/archive")
    json_archive.add(create_df(spark, records, schemas.ARCHIVE_RECORDS))
    return json_archive


def test_interrupted_replay_writes_each_slice_exactly_once(
    spark, folder, source, devices
):
    with crash_on_commit("messages", after=True):
        Replay(spark, folder).run(source, devices, SELECTION, slices_per_leg=1)
    with crash_on_commit("messages"):
        Replay(spark, folder).run(source, devices, SELECTION, slices_per_leg=1)
    replay = Replay(spark, folder)
    replay.run(source, devices, SELECTION, slices_per_leg=1)
    replay.run(source, devices, SELECTION)

    payloads = [
        json.loads(text) for (text,) in collect_rows(replay.messages.read(), "payload")
    ]
    assert sorted((p["device_id"], p["sample_t"], p["Index"]) for p in payloads) == [
        (device, T0 + n / 2, n % 60) for device in "ab" for n in range(140)
    ]
    assert row_multiset(replay.unusable.read(), "reason") == {
        ("bad_axes",): 1,
        ("bad_time",): 1,
    }


def test_extended_replay_resumes_mid_slice(spark, folder, source, devices):
    replay = Replay(spark, folder, 20, Sink("parquet", {"path": f"{folder}/broker"}))
    for end in (45, 70, 60):
        replay.run(
            source,
            devices,
            ArchiveSelection(period=Period(timestamp_at(0), timestamp_at(end))),
        )
    payloads = [
        json.loads(text) for (text,) in collect_rows(replay.messages.read(), "payload")
    ]
    assert sorted((p["device_id"], p["sample_t"], p["Index"]) for p in payloads) == [
        (device, T0 + n / 2, n % 40) for device in "ab" for n in range(140)
    ]
    assert replay.unusable.read().count() == 2
    sent_df = spark.read.parquet(f"{folder}/broker")
    assert row_multiset(sent_df, "key", "value") == row_multiset(
        replay.messages.read(), "partition_key", "payload"
    )


def test_replay_commits_each_day_that_meets_size_threshold(
    spark, folder, source, devices
):
    later_records = [("mx", "a", [0.0], [1.0], [0.0], T0 + 2 * DAY, 2)]
    source.add(create_df(spark, later_records, schemas.ARCHIVE_RECORDS))
    replay = Replay(spark, folder)
    replay.run(source, devices, leg_bytes=1000)
    batches = map(replay.messages.read_load, replay.messages.load_ids())
    assert [batch_df.count() for batch_df in batches] == [314, 1]


def test_replay_of_empty_archive_writes_no_messages(spark, folder, devices):
    source = JsonArchive(spark, f"{folder}/archive")
    replay = Replay(spark, folder)
    source.add(create_df(spark, [], schemas.ARCHIVE_RECORDS))
    replay.run(source, devices)
    assert replay.messages.read().isEmpty()


@pytest.mark.parametrize("small_slice", [0, 1000])
def test_selected_device_is_replayed_in_time_order(
    strained, folder, source, devices, monkeypatch, small_slice
):
    monkeypatch.setattr(archive, "SMALL_SLICE_SAMPLES", small_slice)
    Replay(strained, folder).run(source, devices, replace(SELECTION, device_id="b"))
    files = sorted(Path(folder, "messages").glob("load=*/*.parquet"))
    payloads = [
        text for file in files for text in pq.read_table(file)["payload"].to_pylist()
    ]
    assert len(files) > 1
    assert [(p["device_id"], p["sample_t"]) for p in map(json.loads, payloads)] == [
        ("b", T0 + n / 2) for n in range(140)
    ]


def test_compaction_counts_duplicates_and_quarantines_malformed_lines(
    spark, folder, source
):
    source.add(source.read().filter("device_id = 'b'"))
    # Deliberately truncated to simulate an interrupted upload.
    truncated_line = '{"country":"mx","device_id":"a","x":[0.1,'
    Path(source.path, "region=mx", "days=undated", "cut.json").write_text(
        truncated_line
    )
    compaction = Compaction(spark, folder)
    for _ in range(2):
        compaction.run(source)
        counts_df = compaction.accounts()
        assert collect_rows(counts_df.filter("device_id = 'b'")) == [
            ("mx", "b", 84, 0, 42, 42, 168)
        ]
        assert collect_rows(counts_df.agg(F.sum("records_read"))) == [(4 * 42 + 3,)]
    malformed_df = compaction.unusable.read().filter("reason = 'bad_json'")
    assert collect_rows(malformed_df, "unparsed") == [(truncated_line,)]
    assert list(Path(folder, "records").glob("load=*/country=mx/day=2020-01-05"))


def test_backfill_alerts_once_across_crashes_and_reruns(
    spark, folder, source, devices, data
):
    def run_backfill():
        job = Backfill(spark, folder, SELECTION)
        job.run(source.read(), devices, data.subscriber_lists)
        output_tables = (job.peaks, job.warnings, job.desk.outbox, job.desk.deliveries)
        return [row_multiset(table.read()) for table in output_tables]

    with crash_on_commit("deliveries"):
        run_backfill()
    peaks, warnings, outbox, deliveries = tables = run_backfill()
    assert sorted(row[0] for row in peaks.elements()) == list(range(1, 141))
    assert sorted(row[:2] for row in warnings.elements()) == [
        (n, "a") for n in range(1, 71)
    ]
    assert (outbox.total(), deliveries.total(), len(deliveries)) == (2, 12, 12)
    assert run_backfill() == tables
    assert Backfill(spark, folder).unusable.read().count() == 2


def test_partial_backfill_replaces_only_selected_rows(
    spark, folder, source, devices, data
):
    def run_backfill(selection, threshold):
        job = Backfill(spark, folder, selection, WarningRule(threshold))
        job.run(source.read(), devices, data.subscriber_lists)
        return job

    initial_job = run_backfill(SELECTION, 0.5)
    peaks_df = initial_job.peaks.read()
    initial_peaks = row_multiset(peaks_df.drop("id"))
    device_b_peaks = row_multiset(peaks_df.filter("device_id = 'b'"))
    job = run_backfill(
        ArchiveSelection(
            period=Period(timestamp_at(10), timestamp_at(20)), device_id="a"
        ),
        5,
    )
    peaks_df = job.peaks.read()
    assert (
        row_multiset(peaks_df.drop("id")) == initial_peaks
        and row_multiset(peaks_df.filter("device_id = 'b'")) == device_b_peaks
    )
    assert len(row_multiset(peaks_df, "id")) == 140
    assert (job.warnings.read().count(), job.unusable.read().count()) == (60, 2)
    assert run_backfill(SELECTION, 5).warnings.read().isEmpty()


def test_gateway_receives_short_alert_before_detail_message(
    spark, folder, devices, data
):
    dispatcher = alerting.AlertDispatcher(spark, folder)
    warnings_df = create_df(
        spark, [(1, "a", 0.75, timestamp_at(0))], schemas.STORED_WARNINGS
    )
    dispatcher.raise_alerts(warnings_df, devices, data.subscriber_lists, "only")
    ordered_pair_count = spark.sparkContext.accumulator(0)

    def fake_gateway(deliveries):
        messages = [delivery.message for delivery in deliveries]
        ordered_pair_count.add(
            sum(
                a == "Warning!" and "0.75" in b
                for a, b in zip(messages[::2], messages[1::2])
            )
        )

    dispatcher.send("only", fake_gateway)
    assert ordered_pair_count.value == 6


def test_deliver_unsent_and_merge_sent_alerts_are_idempotent(folder, data):
    def deliver_and_merge():
        warnings_df = data.stored_warnings
        sent_df = data.sent_alerts
        deliveries = alerting.deliver_unsent(
            warnings_df, sent_df, data.subscriber_lists, folder
        )
        merged_alerts = alerting.merge_sent_alerts(
            warnings_df, sent_df, REARM_DATE, folder
        )
        return row_multiset(deliveries.read()), row_multiset(
            merged_alerts.read(), "device_id", "warning_time"
        )

    first_result = deliver_and_merge()
    assert all(first_result) and deliver_and_merge() == first_result


def test_loads_and_repairs_are_idempotent(spark, folder, source, data):
    def load_and_repair():
        peaks, warnings = (
            ServingTable(spark, folder, kind) for kind in (PEAKS, WARNINGS)
        )
        loads.append_peaks(peaks, data.readings, "readings")
        replace_device_days(peaks, source.read(), "archive")
        loads.rebuild_warnings(warnings, peaks.read())
        return row_multiset(peaks.read()), row_multiset(warnings.read())

    peaks, _ = first_result = load_and_repair()
    assert len({row[0] for row in peaks}) == peaks.total()
    assert all(first_result) and load_and_repair() == first_result


def test_peak_merge_counts_each_message_once_regardless_of_batching(
    spark, folder, data
):
    merged_peaks = loads.MergedPeaks(spark, folder)
    is_late = F.col("ingest_time") > F.lit(utc("2020-01-08"))
    merged_peaks.start_from(data.stored_peaks)
    with crash_on_commit("folded_peaks", after=True):
        merged_peaks.merge(data.result_messages.filter(is_late), "late")
    merged_peaks.start_from(data.stored_peaks)
    merged_peaks.merge(data.result_messages.filter(is_late), "late")
    merged_peaks.merge(data.result_messages.filter(~is_late), "early")

    expected = connect(data.folder).sql(serving.UPSERT_PEAKS_SQL).to_arrow_table()
    assert_same_table(merged_peaks.outcomes().toArrow(), expected)
    assert ("{oops", "not_json") in row_multiset(
        merged_peaks.rejected.read(), "payload", "reason"
    )


def test_report_side_outputs_match_sql_and_are_sorted(strained, folder, data):
    report = write_report(data.stored_peaks, data.stored_warnings, folder)
    statements = {
        "row_counts": reports.TABLE_COUNTS_SQL,
        "warned_devices": reports.WARNED_DEVICES_SQL,
        "warning_history": reports.WARNING_HISTORY_SQL,
    }
    for name, statement in statements.items():
        expected = connect(data.folder).sql(statement).to_arrow_table()
        assert_same_table(report[name].read().toArrow(), expected)
    for name, order_column in (
        ("warning_history", "warning_no"),
        ("series", "point_no"),
    ):
        files = sorted(Path(folder, name).glob("load=*/*.parquet"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        sort_keys = [(row["device_id"], row[order_column]) for row in rows]
        assert sort_keys == sorted(sort_keys)
