"""Streaming monitors for inactivity, shard throughput, coincident warnings and device status."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorwatch import schemas
from tremorwatch.functions.times import (
    HOUR,
    MICROS,
    floor_time,
    plus_seconds,
    time_cell,
)
from tremorwatch.operators.alerts import filter_timed_warnings
from tremorwatch.operators.ordered import add_trailing_aggregates
from tremorwatch.operators.reports import filter_valid_peaks
from tremorwatch.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, struct_of
from tremorwatch.session import cached, run_concurrently
from tremorwatch.settings import SHAKING_THRESHOLD
from tremorwatch.sources.feeds import is_heartbeat
from tremorwatch.sources.tables import StateTable, Table
from tremorwatch.streaming.runs import StreamingJob, for_each_batch
from tremorwatch.streaming.windows import WindowAggregator

_NOTICES_SCHEMA = struct_of(device_id=STRING, last_seen=TIMESTAMP, resumed_at=TIMESTAMP)
_LAST_ARRIVALS_SCHEMA = struct_of(
    device_id=STRING, last_time=TIMESTAMP, is_silent=BOOLEAN
)
_KEY_THROUGHPUT_SCHEMA = struct_of(
    shard_id=STRING,
    window_start=TIMESTAMP,
    partition_key=STRING,
    messages=LONG,
    bytes=LONG,
)
_SHARD_WINDOWS_SCHEMA = struct_of(
    shard_id=STRING,
    window_start=TIMESTAMP,
    message_count=LONG,
    payload_bytes=LONG,
    key_count=LONG,
    busiest_key=STRING,
)
_WARNING_COUNTS_SCHEMA = struct_of(
    window_start=TIMESTAMP, device_id=STRING, warning_count=LONG, first_time=TIMESTAMP
)
_ALARMS_SCHEMA = struct_of(
    window_start=TIMESTAMP,
    device_count=LONG,
    warning_count=LONG,
    first_time=TIMESTAMP,
    first_device=STRING,
)
_STATUS_SCHEMA = struct_of(
    device_id=STRING,
    last_time=TIMESTAMP,
    last_peak=DOUBLE,
    last_shaking=TIMESTAMP,
    rows_seen=LONG,
)


def _make_device_max_reducer(*columns: str) -> Callable[[DataFrame], DataFrame]:
    def get_max_per_device(df: DataFrame) -> DataFrame:
        max_row = F.max(F.struct(*columns)).alias("row")
        return df.groupBy("device_id").agg(max_row).select("device_id", "row.*")

    return get_max_per_device


class InactivityMonitor(StreamingJob):
    """Appends to ``notices`` when a device exceeds the inactivity timeout and when it resumes.

    The first notice has a null ``resumed_at``. It is emitted as soon as a message from any device,
    or a heartbeat, advances stream time past the timeout.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, timeout_seconds: int = 5
    ) -> None:
        super().__init__(spark, base_dir)
        self.notices = Table(spark, f"{base_dir}/silence_notices", _NOTICES_SCHEMA)
        reducer = _make_device_max_reducer("last_time", "is_silent")
        self._last_arrivals = StateTable(
            spark, f"{base_dir}/last_arrivals", _LAST_ARRIVALS_SCHEMA, reducer
        )
        self._limit = timeout_seconds

    def queries(self, feed: DataFrame) -> Iterator[StreamingQuery]:
        arrivals_df = feed.select(
            F.col("partition_key").alias("device_id"), "ingest_time"
        )
        yield for_each_batch(arrivals_df, self.checkpoint("silence"), self._watch)

    def silences(self) -> DataFrame:
        """Return one row per inactivity period, with its end time if the device has resumed."""
        notices_by_period = self.notices.read().groupBy("device_id", "last_seen")
        return notices_by_period.agg(F.max("resumed_at").alias("resumed_at"))

    def _watch(self, arrivals_df: DataFrame, load_id: str) -> None:
        # Gaps within a timeout-sized bucket cannot exceed the timeout, so its min and max suffice.
        time_bucket = time_cell("ingest_time", self._limit).alias("cell")
        buckets_df = arrivals_df.groupBy("device_id", time_bucket).agg(
            F.min("ingest_time").alias("resumed_at"),
            F.max("ingest_time").alias("last_time"),
        )
        with cached(buckets_df):
            stream_time_micros = buckets_df.agg(
                F.max(F.unix_micros("last_time"))
            ).first()[0]
            if stream_time_micros is None:
                return
            activity_df = buckets_df.filter(F.col("device_id").isNotNull()).unionByName(
                self._last_arrivals.read(before=load_id), allowMissingColumns=True
            )
            devices_df = activity_df.groupBy("device_id").agg(
                F.max("last_time").alias("last_time"),
                (
                    F.unix_micros(F.max("last_time"))
                    < stream_time_micros - self._limit * MICROS
                ).alias("is_silent"),
                F.bool_and(F.col("is_silent").eqNullSafe(True)).alias("was_reported"),
                F.bool_or(F.isnull("is_silent")).alias("was_heard"),
            )
            newly_inactive_df = devices_df.filter(
                "is_silent AND NOT was_reported"
            ).select("device_id", F.col("last_time").alias("last_seen"))
            notices_df = self._returns(activity_df).unionByName(
                newly_inactive_df, allowMissingColumns=True
            )
            self.notices.append(notices_df, load_id)
            updates_df = devices_df.filter(
                "was_heard OR (is_silent AND NOT was_reported)"
            )
            self._last_arrivals.update(updates_df, load_id)

    def _returns(self, activity_df: DataFrame) -> DataFrame:
        def build_lag_columns(window_spec: WindowSpec) -> dict[str, Column]:
            return {"last_seen": F.lag("last_time").over(window_spec)}

        return (
            add_trailing_aggregates(
                activity_df,
                ["device_id"],
                ["last_time"],
                1,
                build_lag_columns,
                time_cell("last_time", HOUR),
            )
            .filter(F.col("resumed_at") > plus_seconds("last_seen", self._limit))
            .select(*_NOTICES_SCHEMA.names)
        )


class ShardThroughputMonitor(StreamingJob):
    """Appends message, byte and key counts per shard and ingest-time window to ``windows``.

    Messages read more than ``skew_seconds`` after their window ends are written to ``behind``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        window_seconds: int = 10,
        skew_seconds: int = 10,
    ) -> None:
        super().__init__(spark, base_dir)
        self.windows = Table(spark, f"{base_dir}/shard_load", _SHARD_WINDOWS_SCHEMA)
        self.behind = Table(spark, f"{base_dir}/behind", schemas.READING_MESSAGES)
        measures = {"messages": F.sum, "bytes": F.sum}
        self._open = WindowAggregator(
            spark,
            f"{base_dir}/open_load",
            _KEY_THROUGHPUT_SCHEMA,
            measures,
            skew_seconds,
        )
        self._seconds = window_seconds

    def queries(self, feed: DataFrame) -> Iterator[StreamingQuery]:
        yield for_each_batch(feed, self.checkpoint("shards"), self._close)

    def _close(self, batch_df: DataFrame, load_id: str) -> None:
        measures_df = batch_df.withColumns(
            {
                "window_start": floor_time("ingest_time", self._seconds),
                "messages": F.lit(1),
                "bytes": F.coalesce(F.octet_length("payload"), F.lit(0)),
            }
        )
        closes_at = F.when(
            ~is_heartbeat(batch_df), plus_seconds("window_start", self._seconds)
        )
        key_throughput_df, is_behind_watermark = self._open.advance(
            measures_df, closes_at, load_id
        )
        shard_throughput_df = key_throughput_df.groupBy("window_start", "shard_id").agg(
            F.sum("messages").alias("message_count"),
            F.sum("bytes").alias("payload_bytes"),
            F.count("*").alias("key_count"),
            F.min(F.struct(-F.col("messages"), "partition_key")).partition_key.alias(
                "busiest_key"
            ),
        )
        run_concurrently(
            self.spark,
            lambda: self.windows.append(shard_throughput_df, load_id),
            lambda: self.behind.append_any(
                measures_df.filter(is_behind_watermark), load_id
            ),
        )


class CoincidenceAlarm(StreamingJob):
    """Maintains ``alarms``: sliding windows with warnings from at least ``min_devices`` devices.

    Windows overlap by half. Lateness is unbounded, so a watermark cannot limit the size of a state
    store. Instead, each batch is merged into counts partitioned by day, and only the affected days
    are recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        min_devices: int = 3,
        slide_seconds: int = 5,
    ) -> None:
        super().__init__(spark, base_dir)
        self.alarms = Table(
            spark, f"{base_dir}/alarms", _ALARMS_SCHEMA, day_of="window_start"
        )
        self._tallies = Table(
            spark, f"{base_dir}/tallies", _WARNING_COUNTS_SCHEMA, day_of="window_start"
        )
        self._least_devices = min_devices
        self._step = slide_seconds

    def queries(self, feed: DataFrame) -> Iterator[StreamingQuery]:
        warnings_df = filter_timed_warnings(feed).select("device_id", "warning_time")
        yield for_each_batch(warnings_df, self.checkpoint("coincidence"), self._update)

    def _update(self, warnings_df: DataFrame, load_id: str) -> None:
        window = F.window(
            "warning_time", f"{2 * self._step} seconds", f"{self._step} seconds"
        )
        batch_counts_df = warnings_df.groupBy(
            window.start.alias("window_start"), "device_id"
        ).agg(
            F.count("*").alias("warning_count"),
            F.min("warning_time").alias("first_time"),
        )
        agg_exprs = [
            F.sum("warning_count").alias("warning_count"),
            F.min("first_time").alias("first_time"),
        ]

        def merge_counts(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(batch_counts_df)
                .groupBy("window_start", "device_id")
                .agg(*agg_exprs)
            )

        with cached(batch_counts_df):
            self._tallies.merge(batch_counts_df, load_id, merge_counts)
        first_device = F.min(F.struct("first_time", "device_id")).device_id
        alarms_df = (
            self._tallies.read_load(load_id)
            .groupBy("window_start")
            .agg(
                F.count("*").alias("device_count"),
                *agg_exprs,
                first_device.alias("first_device"),
            )
            .filter(F.col("device_count") >= self._least_devices)
        )
        self.alarms.replace_days(alarms_df, load_id)
        self._tallies.tidy()
        self.alarms.tidy()


class DeviceStatusMonitor(StreamingJob):
    """Maintains ``status``: one row per device with its latest peak and last shaking time."""

    def __init__(
        self, spark: SparkSession, base_dir: str, threshold: float = SHAKING_THRESHOLD
    ) -> None:
        super().__init__(spark, base_dir)
        reducer = _make_device_max_reducer(
            "rows_seen", "last_time", "last_peak", "last_shaking"
        )
        self.status = StateTable(
            spark, f"{base_dir}/device_status", _STATUS_SCHEMA, reducer
        )
        self._threshold = threshold

    def queries(self, feed: DataFrame) -> Iterator[StreamingQuery]:
        event_time = F.col("acceleration_time")
        peak = F.col("peak_acceleration")
        updates_df = (
            filter_valid_peaks(feed)
            .groupBy("device_id")
            .agg(
                F.max(event_time).alias("last_time"),
                F.max(F.struct(event_time, peak)).peak_acceleration.alias("last_peak"),
                F.max(F.when(peak >= self._threshold, event_time)).alias(
                    "last_shaking"
                ),
                F.count("*").alias("rows_seen"),
            )
        )
        checkpoint_path = self.checkpoint("status")
        upsert_status = self.status.update
        yield for_each_batch(
            updates_df,
            checkpoint_path,
            upsert_status,
            stateful=True,
            output_mode="update",
        )
