"""Streaming sources: a message broker, or captured rows replayed in order.

Stream time only advances when a row arrives. A feed may therefore include *heartbeats*: rows
with only ``is_heartbeat`` and an arrival time set, which allow open windows to close while all
devices are idle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tremorwatch.functions.times import DAY, MICROS
from tremorwatch.schemas import BOOLEAN, struct_of
from tremorwatch.session import PLAYBACK_ROWS_PER_CORE, overridden, get_setting
from tremorwatch.sources.folders import HadoopDirectory
from tremorwatch.sources.tables import Table, new_load_id

HEARTBEAT_COLUMN = "is_heartbeat"

# Cap rows per file: Spark splits input by bytes, and duplicate rows compress to almost nothing.
_ROWS_PER_FILE = 250_000
# A task keeps one file open per segment. At this limit, Spark falls back to sorting its rows.
_MAX_OPEN_FILES = 32


def with_heartbeat_field(schema: StructType) -> StructType:
    """Add the heartbeat field to a file-based feed's schema. Its files may omit the column."""
    return struct_of(schema, **{HEARTBEAT_COLUMN: BOOLEAN})


def is_heartbeat(feed: DataFrame) -> Column:
    """Return a predicate for heartbeat rows, always false if ``feed`` lacks the column."""
    return (
        F.col(HEARTBEAT_COLUMN).eqNullSafe(True)
        if HEARTBEAT_COLUMN in feed.columns
        else F.lit(False)
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to sensor or result messages.

    Offsets are only unique per partition, so the low 16 bits of ``sequence_no`` hold the partition.
    A record with a null key and a null value is a heartbeat.
    """
    return records.select(
        (F.shiftleft("offset", 16) + F.col("partition")).alias("sequence_no"),
        F.col("topic").alias("stream_name"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("ingest_time"),
        F.col("partition").cast("string").alias("shard_id"),
        (F.col("key").isNull() & F.col("value").isNull()).alias(HEARTBEAT_COLUMN),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert sensor or result messages, batch or streaming, to rows for Spark's Kafka sink."""
    aliases = {"stream_name": "topic", "partition_key": "key", "payload": "value"}
    return messages.select(
        *(F.col(c).alias(aliases[c]) for c in aliases if c in messages.columns)
    )


@dataclass(frozen=True)
class Sink:
    """An additional sink that writes a job's messages as Kafka-style records in any Spark format.

    Delivery is at-least-once: messages are sent before their load commits, so a retry can resend.
    """

    format: str = "kafka"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    # Serialize writes: concurrent appends to one folder would delete each other's temporary files.
    _turn: Lock = field(default_factory=Lock, repr=False, compare=False)

    def send(self, messages: DataFrame) -> None:
        writer = (
            to_kafka_records(messages).write.format(self.format).options(**self.options)
        )
        with self._turn:
            writer.mode("append").save()


def read_kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read a message stream using Spark's Kafka connector, which must be on the classpath.

    ``options`` are passed to the connector, e.g. ``startingOffsets`` and ``maxOffsetsPerTrigger``.
    """
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


class Playback:
    """Replays captured rows as a stream, publishing one segment of the ``order`` range at a time.

    ``order`` must be a non-null timestamp or integer column. The capture is split in one pass into
    at least ``segments`` segments, or more if needed to bound the micro-batch size. With
    ``final_heartbeat``, the feed ends with a heartbeat one day after the last arrival. Reusing a
    ``folder`` resumes the replay from its unpublished segments.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: str,
        folder: str,
        segments: int = 2,
        final_heartbeat: bool = False,
    ) -> None:
        spark = rows.sparkSession
        schema = with_heartbeat_field(rows.drop(HEARTBEAT_COLUMN).schema)
        self._feed = Table(spark, f"{folder}/feed", schema)
        self._waiting = HadoopDirectory(spark, f"{folder}/unpublished")
        if "unpublished" not in HadoopDirectory(spark, folder).names():
            staging_path = f"{folder}/_staged-{new_load_id()}"
            segmented_df = _assign_segments(rows, order, segments, final_heartbeat)
            writer = segmented_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
            with overridden(
                spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
            ):
                writer.partitionBy("segment").parquet(staging_path)
            HadoopDirectory(spark, folder).move_in(staging_path, "unpublished")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of all segments, published so far or in the future."""
        return self._feed.stream()

    def publish(self) -> Iterator[int]:
        """Publish the remaining segments in order, yielding each segment number."""
        name_parts = (name.partition("=") for name in self._waiting.names())
        for segment_no in sorted(
            int(value) for prefix, _, value in name_parts if prefix == "segment"
        ):
            self._feed.adopt(
                f"{self._waiting.path}/segment={segment_no}", f"segment-{segment_no}"
            )
            yield segment_no


def _assign_segments(
    rows: DataFrame, order: str, segments: int, final_heartbeat: bool
) -> DataFrame:
    is_timestamp = isinstance(rows.schema[order].dataType, TimestampType)
    position = F.unix_micros(order) if is_timestamp else F.col(order)
    boundaries, max_position = _compute_segment_boundaries(rows, position, segments)
    if final_heartbeat:
        heartbeat = rows.sparkSession.range(1, numPartitions=1).select(
            F.timestamp_micros(F.lit(max_position + DAY * MICROS)).alias(order),
            F.lit(True).alias(HEARTBEAT_COLUMN),
        )
        rows = rows.unionByName(heartbeat, allowMissingColumns=True)
    segmented_df = rows.withColumn(
        "segment", _count_boundaries_below(position, boundaries)
    )
    # At or above the open-file limit, rebalance so each task writes a bounded part of a few segments.
    return (
        segmented_df
        if len(boundaries) + 1 < _MAX_OPEN_FILES
        else segmented_df.hint("rebalance", "segment")
    )


def _count_boundaries_below(position: Column, boundaries: list[int]) -> Column:
    """Count the sorted ``boundaries`` below ``position`` using binary search."""
    if not boundaries:
        return F.lit(0)
    mid = len(boundaries) // 2
    return F.when(
        position <= boundaries[mid], _count_boundaries_below(position, boundaries[:mid])
    ).otherwise(mid + 1 + _count_boundaries_below(position, boundaries[mid + 1 :]))


def _compute_segment_boundaries(
    rows: DataFrame, position: Column, min_segments: int
) -> tuple[list[int], int]:
    """Return the inclusive upper bounds of all but the last segment, and the maximum position."""
    spark = rows.sparkSession
    rows_per_segment = (
        get_setting(spark, PLAYBACK_ROWS_PER_CORE)
        * spark.sparkContext.defaultParallelism
    )
    num_segments = max(min_segments, math.ceil(rows.count() / rows_per_segment))
    probabilities = [i / num_segments for i in range(1, num_segments + 1)]
    quantiles = F.percentile_approx(
        position, probabilities, accuracy=100 * num_segments
    )
    upper_bounds, max_position = rows.agg(quantiles, F.max(position)).first()
    return sorted(set(upper_bounds[:-1])) if upper_bounds else [], max_position or 0
