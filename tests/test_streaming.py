"""Compare streaming jobs with reference SQL on edge cases, across batches, restarts and crashes."""

import json
import math
import sys
from threading import Event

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
from tremorwatch.operators import alerts, messages
from tremorwatch.operators.readings import is_detectable
from tremorwatch.plans import ingest, shared_sql, streams
from tremorwatch.sources.captures import Captures
from tremorwatch.sources.feeds import Playback, Sink, with_heartbeat_field
from tremorwatch.sources.tables import Table, new_load_id
from tremorwatch.streaming import monitors, readings
from tremorwatch.streaming.backlog import ReadLimit
from tremorwatch.streaming.detector import Detector
from tremorwatch.streaming.live import LiveSystem
from tremorwatch.streaming.loader import BacklogLoader, Loader
from tremorwatch.streaming.notifier import Notifier
from tremorwatch.streaming.runs import QueryGroup, StreamingJob, for_each_batch
from tremorwatch.streaming.warnings import WarningStream


@pytest.fixture
def data(strained, awkward_folder):
    return Captures(strained, awkward_folder)


@pytest.fixture
def survive(data, folder):
    """Replay a capture across job restarts: stop after one of three segments, crash, then finish."""

    def replay_with_restarts(
        job_class,
        df,
        order_by,
        crash_table,
        *job_args,
        after=True,
        final_heartbeat=False,
    ):
        replay_feed = Playback(df, order_by, f"{folder}/playback", 3, final_heartbeat)
        job_class(data.spark, folder, *job_args).play(replay_feed, segments=1)
        with crash_on_commit(crash_table, after):
            job_class(data.spark, folder, *job_args).play(replay_feed)
        job = job_class(data.spark, folder, *job_args)
        job.play(replay_feed)
        assert not data.spark.streams.active
        return job

    return replay_with_restarts


def assert_matches(actual_df, data, reference_sql):
    assert_same_table(
        actual_df.toArrow(), connect(data.folder).sql(reference_sql).to_arrow_table()
    )


def test_streaming_pipeline(survive, data):
    pipeline = survive(
        LiveSystem,
        data.reading_messages,
        "ingest_time",
        "recent_peaks",
        data,
        final_heartbeat=True,
    )
    detector = pipeline.detector
    loader = pipeline.loader
    dispatcher = pipeline.notifier.desk
    windows_df = detector.published_windows()
    assert_matches(windows_df, data, streams.DETECT_SHAKING_STREAM_SQL)
    assert_matches(detector.rejected.read(), data, ingest.REJECTED_MESSAGES_SQL)
    assert_matches(dispatcher.located_alerts(), data, streams.LIVE_ALERTS_STREAM_SQL)

    audit_cols = ("ingest_time", "shard_id", "device_id")
    assert row_multiset(
        detector.audit.read().filter("NOT is_heartbeat"), *audit_cols
    ) == row_multiset(messages.decode_readings(data.reading_messages), *audit_cols)
    peak_cols = ("device_id", "acceleration_time", "peak_acceleration")
    assert row_multiset(loader.peaks.read(), *peak_cols) == row_multiset(
        windows_df, *peak_cols
    )
    assert (
        loader.warnings.read().count()
        == windows_df.dropna(subset="warning_acceleration").count()
    )
    endpoint_count = alerts.get_distinct_endpoints(data.subscriber_lists).count()
    assert (
        dispatcher.deliveries.read().count()
        == 2 * dispatcher.located_alerts().count() * endpoint_count
    )


def test_loader(survive, data, folder):
    loader = survive(
        Loader, data.result_messages, "ingest_time", "peak_accel", after=False
    )
    stored_df = messages.union_results(loader.peaks.read(), loader.warnings.read())
    stored_df = stored_df.select("sequence_no", *stored_df.drop("sequence_no").columns)
    assert_matches(stored_df, data, streams.LOAD_RESULTS_STREAM_SQL)
    assert (
        stored_df.count() + loader.rejected.read().count()
        == data.result_messages.count()
    )

    reset_loader = Loader(data.spark, folder, reset=True)
    assert (
        reset_loader.peaks.read().isEmpty() and reset_loader.warnings.read().isEmpty()
    )


def test_notifier(data, folder):
    replay_feed = Playback(data.result_messages, "ingest_time", f"{folder}/playback", 3)
    with crash_on_commit("outbox", after=True):
        Notifier(data.spark, folder, data).play(replay_feed)
    notifier = Notifier(data.spark, folder, data)
    notifier.play(replay_feed)
    outbox_df = notifier.desk.outbox.read().drop(
        "warning_acceleration", "latitude", "longitude"
    )
    assert_matches(outbox_df, data, streams.ALERT_SUBSCRIBERS_STREAM_SQL)
    deliveries = row_multiset(notifier.desk.deliveries.read())
    assert deliveries.total() == len(deliveries) == 6 * outbox_df.count()


def test_bounded_peaks(survive, data):
    job = survive(
        readings.BoundedPeaks,
        data.readings,
        "ingest_time",
        "peaks",
        final_heartbeat=True,
    )
    assert_matches(job.peaks.read(), data, streams.STREAM_PEAKS_SQL)
    count_expr = F.count(F.col("y") + F.col("z"))
    ((windowed_count,),) = collect_rows(job.peaks.read().agg(F.sum("count_accel")))
    quarantined_counts = dict(
        collect_rows(job.set_aside.read().groupBy("timing").agg(count_expr))
    )
    assert set(quarantined_counts) == {"early", "late"}
    assert collect_rows(data.readings.filter(is_detectable()).agg(count_expr)) == [
        (windowed_count + sum(quarantined_counts.values()),)
    ]


def test_stagger_peaks(survive, data):
    job = survive(
        readings.StaggerPeaks,
        data.readings,
        "ingest_time",
        "peaks",
        final_heartbeat=True,
    )
    assert_matches(job.peaks.read(), data, streams.STREAM_STAGGER_PEAKS_SQL)


def test_reading_deduplicator(survive, data):
    job = survive(readings.ReadingDeduplicator, data.readings, "ingest_time", "kept")
    assert_matches(job.kept.read(), data, streams.STREAM_DEDUP_READINGS_SQL)


def test_subscription_start_position_persists_across_restarts(data, folder):
    replay_feed = Playback(
        data.reading_messages, "ingest_time", f"{folder}/playback", 4
    )
    readings.AccelerationStream(data.spark, folder).play(
        replay_feed, 1, since=streams.START_POSITION
    )
    resumed_job = readings.AccelerationStream(data.spark, folder)
    resumed_job.play(replay_feed)
    assert_matches(
        resumed_job.accelerations.read(), data, streams.STREAM_FROM_POSITION_SQL
    )

    from_earliest_job = readings.AccelerationStream(data.spark, f"{folder}/other")
    from_earliest_job.play(replay_feed)
    decoded_df = messages.decode_readings(data.reading_messages)
    assert row_multiset(
        from_earliest_job.accelerations.read(), "sequence_no"
    ) == row_multiset(decoded_df, "sequence_no")


def test_warning_stream(survive, data):
    job = survive(WarningStream, data.stored_peaks, "id", "recent_peaks")
    assert_matches(job.warnings.read(), data, streams.STREAM_WARNINGS_SQL)


def test_inactivity_monitor(survive, data):
    job = survive(
        monitors.InactivityMonitor,
        data.reading_messages,
        "ingest_time",
        "last_arrivals",
    )
    assert_matches(job.silences(), data, streams.STREAM_SILENT_DEVICES_SQL)
    assert set(row_multiset(job.notices.read()).values()) == {1}


def test_shard_throughput_monitor(survive, data):
    job = survive(
        monitors.ShardThroughputMonitor,
        data.reading_messages,
        "ingest_time",
        "shard_load",
        final_heartbeat=True,
    )
    assert_matches(job.windows.read(), data, streams.STREAM_SHARD_LOAD_SQL)


def test_coincidence_alarm(survive, data):
    job = survive(monitors.CoincidenceAlarm, data.stored_warnings, "id", "tallies")
    assert_matches(job.alarms.read(), data, streams.STREAM_NETWORK_COINCIDENCE_SQL)


def test_device_status_monitor(survive, data):
    job = survive(
        monitors.DeviceStatusMonitor, data.stored_peaks, "id", "device_status"
    )
    assert_matches(job.status.read(), data, streams.STREAM_DEVICE_STATUS_SQL)


class MicroBatchDriver:
    """Test harness that starts a streaming job and sends it one micro-batch at a time."""

    def __init__(self, job, schema):
        self.feed = Table(job.spark, f"{job.folder}/feed", schema)
        self.running = job.start(self.feed.stream())

    def send(self, *rows):
        self.feed.append(
            create_df(self.feed.spark, rows, self.feed.schema), new_load_id()
        )
        self.running.catch_up()


def test_inactivity_is_reported_before_device_resumes(spark, folder):
    job = monitors.InactivityMonitor(spark, folder)
    driver = MicroBatchDriver(job, schemas.READING_MESSAGES)
    with driver.running:
        driver.send(
            (1, "a", None, timestamp_at(0), "s"), (2, "b", None, timestamp_at(5), "s")
        )
        assert collect_rows(job.silences()) == []
        driver.send((3, "b", None, timestamp_at(5.000001), "s"))
        assert collect_rows(job.silences()) == [("a", timestamp_at(0), None)]
        driver.send((4, "a", None, timestamp_at(9), "s"))
        assert collect_rows(job.silences()) == [("a", timestamp_at(0), timestamp_at(9))]


def test_reading_behind_watermark_is_still_windowed(spark, folder):
    def make_reading(device_id, ingest_second):
        return device_id, 0.0, 0.0, 1.0, T0, timestamp_at(ingest_second), "s"

    job = readings.StaggerPeaks(spark, folder)
    driver = MicroBatchDriver(job, schemas.READINGS)
    with driver.running:
        driver.send(make_reading("a", 0))
        driver.send(make_reading("a", 1.999999), make_reading("b", 100))
        assert collect_rows(job.peaks.read(), "device_id", "count_accel") == [("a", 2)]
        driver.send(make_reading("slow shard", 50))
    assert row_multiset(job.peaks.read(), "device_id") == {
        ("a",): 1,
        ("slow shard",): 1,
    }


def test_simultaneous_windows_are_sequenced_by_device_and_closed_by_heartbeat(
    spark, folder
):
    device_ids = [f"{n:03d}" for n in range(40)]
    payloads = [
        json.dumps({"device_id": device_id, "y": 1, "z": 0, "sample_t": T0})
        for device_id in device_ids
    ]
    job = Detector(spark, folder)
    driver = MicroBatchDriver(job, with_heartbeat_field(schemas.READING_MESSAGES))
    with driver.running:
        driver.send(
            *(
                (n, "key", payload, timestamp_at(0), "s", None)
                for n, payload in enumerate(payloads)
            )
        )
        assert job.peak_stream.read().isEmpty()
        driver.send((None, None, None, timestamp_at(2), None, True))
    for stream in (job.peak_stream, job.warning_stream):
        published_rows = collect_rows(stream.read().orderBy("sequence_no"), "payload")
        assert [
            json.loads(payload)["DEVICE_ID"] for (payload,) in published_rows
        ] == device_ids


def test_deduplicates_across_restarts(spark, folder):
    for ingest_seconds in ([0, 0], [0, 59.999999, 60, 119]):
        job = readings.ReadingDeduplicator(spark, folder)
        driver = MicroBatchDriver(job, schemas.READINGS)
        with driver.running:
            driver.send(
                *(
                    ("a", None, 0.0, 1.0, T0, timestamp_at(second), "s")
                    for second in ingest_seconds
                )
            )
    assert sorted(collect_rows(job.kept.read(), "ingest_time")) == [
        (timestamp_at(0),),
        (timestamp_at(60),),
    ]


def warning_message(sequence_no, device_id, second=0):
    warning_time = f"{timestamp_at(second):%Y-%m-%d %H:%M:%S.%f}"[:-3]
    payload = json.dumps(
        {
            "DEVICE_ID": device_id,
            "WARNING_ACCELERATION": 2,
            "WARNING_TIME": warning_time,
        }
    )
    return sequence_no, "OutputWarning-cli", payload, timestamp_at(sequence_no)


def test_deliveries_are_retried_after_gateway_outage(data, folder):
    def failing_gateway(_):
        raise ConnectionError("gateway is down")

    driver = MicroBatchDriver(
        Notifier(data.spark, folder, data, gateway=failing_gateway),
        schemas.RESULT_MESSAGES,
    )
    with pytest.raises(Exception, match="gateway is down"), driver.running:
        driver.send(warning_message(1, "a"))

    sent_count = data.spark.sparkContext.accumulator(0)
    job = Notifier(
        data.spark, folder, data, gateway=lambda rows: sent_count.add(len(list(rows)))
    )
    driver = MicroBatchDriver(job, schemas.RESULT_MESSAGES)
    with driver.running:
        driver.send(warning_message(2, "a"))
    assert sent_count.value == job.desk.deliveries.read().count() == 12


def test_failed_startup_leaves_no_active_queries(spark, folder):
    def failing_queries():
        feed_df = Table(spark, f"{folder}/feed", schemas.STORED_PEAKS).stream()
        yield from WarningStream(spark, folder).queries(feed_df)
        raise RuntimeError("second query")

    with pytest.raises(RuntimeError, match="second query"):
        QueryGroup(failing_queries())
    assert not spark.streams.active


def test_reading_from_lagging_shard_is_quarantined(spark, folder):
    def make_reading(device_id, second):
        return (
            device_id,
            0.0,
            0.0,
            1.0,
            T0 + second,
            timestamp_at(second + 0.5),
            device_id,
        )

    job = readings.BoundedPeaks(spark, folder)
    driver = MicroBatchDriver(job, schemas.READINGS)
    with driver.running:
        driver.send(make_reading("prompt", 0), make_reading("prompt", 40))
        driver.send(
            make_reading("lagging", 0),
            make_reading("lagging", 35),
            make_reading("prompt", 100),
        )
    assert row_multiset(job.peaks.read(), "device_id") == {
        ("prompt",): 2,
        ("lagging",): 1,
    }
    assert collect_rows(job.set_aside.read(), "sample_t", "timing") == [(T0, "behind")]


def test_every_message_from_lagging_shard_is_counted_or_quarantined(spark, folder):
    job = monitors.ShardThroughputMonitor(spark, folder)
    driver = MicroBatchDriver(job, schemas.READING_MESSAGES)
    with driver.running:
        driver.send((1, "a", "", timestamp_at(40), "prompt"))
        driver.send(
            (2, "b", "", timestamp_at(0), "slow"),
            (3, "b", "", timestamp_at(30), "slow"),
        )
        driver.send((4, "a", "", timestamp_at(99), "prompt"))
    counts = collect_rows(job.windows.read(), "shard_id", "message_count")
    assert sorted(counts) == [("prompt", 1), ("slow", 1)]
    assert collect_rows(job.behind.read(), "sequence_no") == [(2,)]


def test_overflowing_peak_triggers_alert_and_is_written_to_sink(data, folder):
    spark = data.spark
    payload = json.dumps({"device_id": "a", "y": 1e200, "z": 0, "sample_t": T0})
    pipeline = LiveSystem(
        spark, folder, data, sink=Sink("parquet", {"path": f"{folder}/broker"})
    )
    driver = MicroBatchDriver(pipeline, with_heartbeat_field(schemas.READING_MESSAGES))
    with driver.running:
        driver.send(
            (1, "a", payload, timestamp_at(0), "s", None),
            (None, None, None, timestamp_at(9), None, True),
        )
    acceleration_cols = ("peak_acceleration", "warning_acceleration")
    assert collect_rows(pipeline.detector.published_windows(), *acceleration_cols) == [
        (math.inf, math.inf)
    ]
    assert collect_rows(
        pipeline.notifier.desk.located_alerts(), acceleration_cols[1]
    ) == [(math.inf,)]
    records = collect_rows(spark.read.parquet(f"{folder}/broker"))
    payloads_by_topic = {topic: json.loads(value) for topic, _, value in records}
    assert (
        payloads_by_topic["OutputWarning-cli"]["WARNING_ACCELERATION"]
        == sys.float_info.max
    )
    assert payloads_by_topic["OutputAccelerations-cli"]["COUNT_ACCEL"] == 1


def test_realerts_exactly_once_after_cooldown(spark, awkward_folder, folder):
    earlier_alerts_df = create_df(
        spark,
        [("a", timestamp_at(-500)), ("a", timestamp_at(-30))],
        schemas.SENT_ALERTS,
    )

    def start_notifier():
        data = Captures(spark, awkward_folder)
        job = Notifier(
            spark, folder, data, cool_down_seconds=60, earlier_alerts=earlier_alerts_df
        )
        return job, MicroBatchDriver(job, schemas.RESULT_MESSAGES)

    def send_warnings(driver, first_sequence_no, *seconds):
        driver.send(
            *(
                warning_message(n, "a", s)
                for n, s in enumerate(seconds, first_sequence_no)
            )
        )

    _, driver = start_notifier()
    with crash_on_commit("outbox", after=True), driver.running:
        send_warnings(driver, 1, 29.999, 50, 30, 109.999, 50)
    job, driver = start_notifier()
    with driver.running:
        send_warnings(driver, 6, 50, 110, 300, 170, 359, 360)
    assert sorted(
        collect_rows(job.desk.traced_alerts(), "sequence_no", "previous_time")
    ) == [
        (2, timestamp_at(-30)),
        (7, timestamp_at(50)),
        (8, timestamp_at(110)),
        (11, timestamp_at(300)),
    ]
    deliveries = row_multiset(job.desk.deliveries.read())
    assert deliveries.total() == len(deliveries) == 4 * 2 * 6


def test_backlog_is_stored_and_logged_exactly_once_in_bounded_reads(
    spark, awkward_folder, folder
):
    data = Captures(spark, awkward_folder)

    def drain_backlog():
        loader = BacklogLoader(spark, folder, read_limit=600)
        with loader.start(data.result_backlog) as query_group:
            query_group.catch_up()
        return loader

    with crash_on_commit("progress", after=True):
        drain_backlog()
    loader = drain_backlog()
    assert_matches(loader.progress.read(), data, shared_sql.bounded_reads(600))
    stored_df = messages.union_results(loader.peaks.read(), loader.warnings.read())
    sequence_no_counts = row_multiset(stored_df, "sequence_no") + row_multiset(
        loader.rejected.read(), "sequence_no"
    )
    assert sequence_no_counts == row_multiset(data.result_messages, "sequence_no")


def test_bounded_reads_share_micro_batch_but_commit_separately(spark, folder):
    loader = BacklogLoader(spark, folder, read_limit=2)
    driver = MicroBatchDriver(loader, schemas.RESULT_MESSAGES)
    with driver.running:
        driver.send(*(warning_message(sequence_no, "a") for sequence_no in range(24)))
        batches = driver.running.queries[0].recentProgress
    assert sum(batch.numInputRows > 0 for batch in batches) == 1
    assert loader.progress.load_ids() == loader.warnings.load_ids()
    load_dfs = map(loader.warnings.read_load, loader.warnings.load_ids())
    assert [
        sorted(collect_rows(load_df, "id", "sequence_no")) for load_df in load_dfs
    ] == [[(n + 1, n), (n + 2, n + 1)] for n in range(0, 24, 2)]


def test_read_limit_does_not_change_stateful_result(spark, awkward_folder, folder):
    data = Captures(spark, awkward_folder)
    job = readings.StaggerPeaks(spark, folder)
    job.read_limit = ReadLimit(6000)
    job.play(
        Playback(
            data.readings, "ingest_time", f"{folder}/playback", 1, final_heartbeat=True
        )
    )
    assert len(job.peaks.load_ids()) >= 3
    assert_matches(job.peaks.read(), data, streams.STREAM_STAGGER_PEAKS_SQL)


def test_restart_mid_backlog_preserves_read_limit_and_order(spark, folder):
    batches, batch_recorded = {}, Event()

    class BatchRecorder(StreamingJob):
        def queries(self, feed_df):
            yield for_each_batch(feed_df, self.checkpoint("record"), self.record)

        def record(self, batch_df, load_id):
            batches[load_id] = sorted(row_id for (row_id,) in collect_rows(batch_df))
            batch_recorded.set()

    feed = Table(spark, f"{folder}/feed", spark.range(0).schema)
    job = BatchRecorder(spark, folder)
    feed.append(spark.range(25).repartition(3), "all")
    job.read_limit = ReadLimit(2)
    with job.start(feed.stream()):
        assert batch_recorded.wait(60)
    assert len(batches) < 13
    with job.start(feed.stream()) as query_group:
        query_group.catch_up()
    assert list(batches.values()) == [
        list(range(n, min(n + 2, 25))) for n in range(0, 25, 2)
    ]
    with pytest.raises(ValueError, match="began without"):
        BatchRecorder(spark, folder).start(feed.stream())
