"""Streaming jobs on the sensor feed: decoding, deduplication, and stagger and bounded peaks."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorwatch import schemas
from tremorwatch.functions.numbers import horizontal_magnitude
from tremorwatch.functions.times import plus_seconds, floor_epoch_to_second
from tremorwatch.operators import messages, readings
from tremorwatch.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, struct_of
from tremorwatch.session import run_concurrently
from tremorwatch.sources.feeds import is_heartbeat
from tremorwatch.sources.tables import Table
from tremorwatch.streaming import first_arrival
from tremorwatch.streaming.runs import StreamingJob, for_each_batch
from tremorwatch.streaming.windows import WindowAggregator

_DEVICE_SECOND_SCHEMA = struct_of(device_id=STRING, acceleration_time=TIMESTAMP)
_PEAKS_SCHEMA = struct_of(
    _DEVICE_SECOND_SCHEMA, count_accel=INT, peak_acceleration=DOUBLE
)
_WINDOWS_SCHEMA = struct_of(
    _DEVICE_SECOND_SCHEMA,
    window_open=TIMESTAMP,
    count_accel=INT,
    peak_acceleration=DOUBLE,
)
_DEDUPLICATED_SCHEMA = struct_of(schemas.SAMPLES, ingest_time=TIMESTAMP)
_OUT_OF_TOLERANCE_SCHEMA = struct_of(schemas.READINGS, timing=STRING)
_ACCELERATIONS_SCHEMA = struct_of(
    sequence_no=LONG,
    ingest_time=TIMESTAMP,
    device_id=STRING,
    acceleration=DOUBLE,
    sample_tt=TIMESTAMP,
)


class AccelerationStream(StreamingJob):
    """Appends one row per valid sensor message to ``accelerations``."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.accelerations = Table(
            spark, f"{base_dir}/accelerations", _ACCELERATIONS_SCHEMA
        )

    def queries(self, feed: DataFrame) -> Iterator[StreamingQuery]:
        decoded_df = readings.with_acceleration(messages.decode_readings(feed))
        yield for_each_batch(
            decoded_df, self.checkpoint("subscribe"), self.accelerations.append
        )


class ReadingDeduplicator(StreamingJob):
    """Deduplicates readings within ``retention_seconds`` and appends the result to ``kept``."""

    def __init__(
        self, spark: SparkSession, base_dir: str, retention_seconds: int = 60
    ) -> None:
        super().__init__(spark, base_dir)
        self.kept = Table(spark, f"{base_dir}/kept", _DEDUPLICATED_SCHEMA)
        self._memory_seconds = retention_seconds

    def queries(self, feed: DataFrame) -> Iterator[StreamingQuery]:
        deduplicated_df = first_arrival.deduplicate_readings(
            feed, self.lanes(), self._memory_seconds
        )
        yield for_each_batch(deduplicated_df, self.checkpoint("dedup"), self._store)

    def _store(self, deduplicated_df: DataFrame, load_id: str) -> None:
        """Evaluate the full batch exactly once so that Spark commits the deduplication state.

        Few readings are duplicates, so the batch is written directly to the table without caching.
        """
        if self.kept.has_load(load_id):
            deduplicated_df.write.format("noop").mode("append").save()
        else:
            self.kept.append(deduplicated_df, load_id, skip_empty=True)


class StaggerPeaks(StreamingJob):
    """Appends each closed stagger (first-arrival) window to ``peaks``, with no lateness limit."""

    def __init__(
        self, spark: SparkSession, base_dir: str, range_seconds: int = 2
    ) -> None:
        super().__init__(spark, base_dir)
        self.peaks = Table(spark, f"{base_dir}/peaks", _WINDOWS_SCHEMA)
        self._range_seconds = range_seconds

    def queries(self, feed: DataFrame) -> Iterator[StreamingQuery]:
        is_eligible = readings.is_detectable() | is_heartbeat(feed)
        accelerations_df = readings.with_acceleration(feed.filter(is_eligible))
        windows_df = first_arrival.stagger_peaks(
            accelerations_df, self.lanes(), self._range_seconds
        )
        yield for_each_batch(
            windows_df, self.checkpoint("stagger"), self.peaks.append, stateful=True
        )


class BoundedPeaks(StreamingJob):
    """Appends exactly one row per device and second to ``peaks``.

    A reading is included if it arrives within ``tolerance_seconds`` before or after its event-time
    second. Other readings are written to ``set_aside`` as ``early`` or ``late``. Readings whose
    window already closed because their shard lagged the others by more than ``skew_seconds`` are
    written there as ``behind``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        tolerance_seconds: int = 2,
        skew_seconds: int = 3,
    ) -> None:
        super().__init__(spark, base_dir)
        self.peaks = Table(spark, f"{base_dir}/peaks", _PEAKS_SCHEMA)
        self.set_aside = Table(spark, f"{base_dir}/set_aside", _OUT_OF_TOLERANCE_SCHEMA)
        measures = {"count_accel": F.sum, "peak_acceleration": F.max}
        self._open = WindowAggregator(
            spark, f"{base_dir}/open_seconds", _PEAKS_SCHEMA, measures, skew_seconds
        )
        self._tolerance = tolerance_seconds

    def queries(self, feed: DataFrame) -> Iterator[StreamingQuery]:
        yield for_each_batch(feed, self.checkpoint("peaks"), self._close)

    def _close(self, batch_df: DataFrame, load_id: str) -> None:
        window_start = F.col("acceleration_time")
        ingest_time = F.col("ingest_time")
        deadline = plus_seconds(window_start, 1 + self._tolerance)
        is_early = ingest_time < plus_seconds(window_start, -self._tolerance)
        is_late = ingest_time >= deadline
        measures_df = batch_df.withColumns(
            {
                "acceleration_time": F.when(
                    readings.is_detectable(), floor_epoch_to_second(F.col("sample_t"))
                ),
                "count_accel": horizontal_magnitude().isNotNull().cast("int"),
                "peak_acceleration": horizontal_magnitude(),
            }
        )
        closes_at = F.when(~is_early & ~is_late, deadline)
        closed_windows_df, is_behind_watermark = self._open.advance(
            measures_df, closes_at, load_id
        )
        timing = (
            F.when(is_early, "early")
            .when(is_late, "late")
            .when(is_behind_watermark, "behind")
        )
        out_of_tolerance_df = measures_df.withColumn("timing", timing).dropna(
            subset="timing"
        )
        run_concurrently(
            self.spark,
            lambda: self.peaks.append(closed_windows_df, load_id),
            lambda: self.set_aside.append(out_of_tolerance_df, load_id),
        )
