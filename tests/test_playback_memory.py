"""Test that replaying a capture does not buffer a task's entire partition in memory."""

from tests.helpers import logged_tasks, collect_rows
from tremorwatch.plans import streams
from tremorwatch.sources.feeds import Playback


def assert_copies_without_buffering(spark, folder, query):
    with logged_tasks(spark) as tasks:
        query(spark, folder)
    copy_tasks = [task for task in tasks if task.scanned_rows and task.written_rows]
    assert {task.memory_bytes for task in copy_tasks} == {0}


def test_replay_preserves_rows_and_order_when_segments_exceed_open_file_limit(
    spark, folder
):
    original_conf = spark.conf.getAll
    feed = Playback(spark.range(400).repartition(3), "id", folder, segments=40)
    assert spark.conf.getAll == original_conf
    assert list(feed.publish()) == list(range(40))
    published_df = spark.read.parquet(f"{folder}/feed").orderBy("load", "id")
    assert collect_rows(published_df, "id") == [(number,) for number in range(400)]


def test_stream_peaks_does_not_sort_capture(spark, awkward_folder):
    assert_copies_without_buffering(spark, awkward_folder, streams.stream_peaks)


def test_stream_stagger_peaks_does_not_sort_capture(spark, awkward_folder):
    assert_copies_without_buffering(spark, awkward_folder, streams.stream_stagger_peaks)


def test_stream_dedup_readings_does_not_sort_capture(spark, awkward_folder):
    assert_copies_without_buffering(
        spark, awkward_folder, streams.stream_dedup_readings
    )
