"""Streaming job that computes peak and warning streams from sensor messages."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorwatch import schemas
from tremorwatch.functions.times import plus_seconds
from tremorwatch.jobs import quarantine
from tremorwatch.operators import detection, messages, readings
from tremorwatch.operators.messages import PEAKS, WARNINGS, ResultKind
from tremorwatch.operators.ordered import add_row_numbers
from tremorwatch.schemas import BOOLEAN, DOUBLE, STRING, TIMESTAMP, struct_of
from tremorwatch.session import cached, run_concurrently
from tremorwatch.settings import DEFAULT_RULE, DEFAULT_STREAMS, StreamNames, WarningRule
from tremorwatch.sources.feeds import HEARTBEAT_COLUMN, Sink, is_heartbeat
from tremorwatch.sources.folders import HadoopDirectory
from tremorwatch.sources.tables import Table
from tremorwatch.streaming import first_arrival
from tremorwatch.streaming.runs import StreamingJob, for_each_batch
from tremorwatch.streaming.warnings import RecentPeaksState

_AUDIT_SCHEMA = struct_of(
    ingest_time=TIMESTAMP,
    shard_id=STRING,
    device_id=STRING,
    sample_tt=TIMESTAMP,
    acceleration=DOUBLE,
    is_heartbeat=BOOLEAN,
)


class Detector(StreamingJob):
    """Detects peaks and warnings using two chained queries that read and decode each message once.

    The first query routes each message to ``rejected`` or the ``audit`` stream. The second reads
    that stream, closes windows and publishes JSON messages to ``peak_stream``, ``warning_stream``
    and the optional ``sink``. Each message is timestamped with its window end, and a warning's
    ``sequence_no`` immediately follows its peak's. ``on_warnings`` is called with each batch's
    warnings and load id without waiting for them to be published.

    With ``low_latency``, the second query reads the feed directly. Messages are decoded twice, but
    warnings don't wait for the audit write. A resumed job keeps the source it first started with.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        rule: WarningRule = DEFAULT_RULE,
        streams: StreamNames = DEFAULT_STREAMS,
        range_seconds: int = 1,
        shard_skew: str = first_arrival.SHARD_SKEW,
        sink: Sink | None = None,
        on_warnings: Callable[[DataFrame, str], None] | None = None,
        low_latency: bool = False,
    ) -> None:
        super().__init__(spark, job_dir)
        self.rejected = quarantine.rejected_readings(spark, job_dir)
        self.audit = Table(spark, f"{job_dir}/audit", _AUDIT_SCHEMA)
        self.peak_stream = Table(
            spark, f"{job_dir}/peak_stream", schemas.PUBLISHED_RESULTS
        )
        self.warning_stream = Table(
            spark, f"{job_dir}/warning_stream", schemas.PUBLISHED_RESULTS
        )
        self._recent = RecentPeaksState(spark, job_dir, rule)
        self._streams = streams
        self._range_seconds = range_seconds
        self._shard_skew = shard_skew
        self._sink = sink
        self._on_warnings = on_warnings
        self._low_latency = low_latency

    def queries(self, feed_df: DataFrame) -> Iterator[StreamingQuery]:
        validated_df = (
            messages.validate_readings(
                feed_df.withColumn(HEARTBEAT_COLUMN, is_heartbeat(feed_df))
            )
            .withColumn("reason", F.when(~F.col(HEARTBEAT_COLUMN), F.col("reason")))
            .transform(messages.drop_accepted_text)
            .transform(readings.with_acceleration)
            .drop("sample_index", "x", "y", "z", "sample_t")
        )
        accelerations_df = (
            self.audit.stream()
            if self._follows_audit()
            else messages.filter_valid_messages(validated_df)
        )
        windows_df = first_arrival.stagger_peaks(
            accelerations_df, self.lanes(), self._range_seconds, self._shard_skew
        )
        yield for_each_batch(validated_df, self.checkpoint("intake"), self._take_in)
        yield for_each_batch(
            windows_df, self.checkpoint("detect"), self._judge, stateful=True
        )

    def published_windows(self) -> DataFrame:
        """Decode both output streams and return each window's peak with its warning, if any."""
        peaks_df = messages.validate_results(self.peak_stream.read(), PEAKS)
        warnings_df = messages.validate_results(
            self.warning_stream.read(), WARNINGS
        ).select(
            (F.col("sequence_no") - 1).alias("sequence_no"), "warning_acceleration"
        )
        return peaks_df.join(warnings_df, "sequence_no", "left").select(
            "device_id",
            "acceleration_time",
            plus_seconds("ingest_time", -self._range_seconds).alias("window_open"),
            F.col("count_acceleration").alias("count_accel"),
            "peak_acceleration",
            "warning_acceleration",
        )

    def _follows_audit(self) -> bool:
        """Return whether the detection query reads the audit stream rather than the feed.

        A checkpoint is only valid for its original source. An existing checkpoint with no recorded
        source was started on the feed.
        """
        checkpoint_entries = HadoopDirectory(
            self.spark, self.checkpoint("detect")
        ).names()
        default_source = "feed" if self._low_latency or checkpoint_entries else "audit"
        return self.fixed_at_first_start("detect_source", default_source) == "audit"

    def _take_in(self, validated_df: DataFrame, load_id: str) -> None:
        # Write sequentially: concurrent writes would both miss the cache and decode the batch.
        with cached(validated_df):
            self.audit.append(messages.filter_valid_messages(validated_df), load_id)
            self.rejected.append_any(messages.rejected(validated_df), load_id)

    def _judge(self, windows_df: DataFrame, load_id: str) -> None:
        peaks_df = detection.to_stored_peaks(windows_df)
        with cached(
            self._recent.judge(peaks_df, load_id, detection.EMISSION_ORDER)
        ) as evaluated_df:
            tasks = [
                partial(self._publish, evaluated_df, evaluated_df.count(), load_id)
            ]
            if self._on_warnings:
                warnings_df = evaluated_df.dropna(subset=WARNINGS.level)
                tasks.insert(0, partial(self._on_warnings, warnings_df, load_id))
            run_concurrently(self.spark, *tasks)

    def _publish(self, evaluated_df: DataFrame, row_count: int, load_id: str) -> None:
        first_id = self._recent.last_id(before=load_id) + 1
        # The sort key is unique, so window ids are deterministic if the batch is recomputed.
        order_columns = [*detection.EMISSION_ORDER, "device_id"]
        with cached(
            add_row_numbers(evaluated_df, [], order_columns, "id", first_id, row_count)
        ) as peaks_df:
            run_concurrently(
                self.spark,
                lambda: self._send(
                    peaks_df.dropna(subset=WARNINGS.level), WARNINGS, load_id
                ),
                lambda: self._send(peaks_df, PEAKS, load_id),
                lambda: self._recent.remember(peaks_df, load_id),
            )

    def _send(self, windows_df: DataFrame, kind: ResultKind, load_id: str) -> None:
        level = F.col(kind.level)
        results_df = windows_df.withColumns(
            {
                "sequence_no": 2 * F.col("id") + int(kind is WARNINGS),
                "ingest_time": plus_seconds("window_open", self._range_seconds),
                "exact_level": level,
                # Clamp an overflowed level so consumers that read only the payload still alert.
                kind.level: F.when(level == math.inf, sys.float_info.max).otherwise(
                    level
                ),
            }
        )
        encoded_df = messages.encode_results(results_df, kind, self._streams)
        output_table = self.peak_stream if kind is PEAKS else self.warning_stream
        if self._sink and not output_table.has_load(load_id):
            self._sink.send(encoded_df.withColumn("partition_key", F.col("device_id")))
        output_table.append(encoded_df, load_id)
