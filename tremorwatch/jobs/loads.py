"""Batch jobs that load, rebuild and publish the serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch.jobs import quarantine
from tremorwatch.operators import detection, messages
from tremorwatch.operators.messages import PEAKS, ResultKind
from tremorwatch.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, struct_of
from tremorwatch.session import materialize
from tremorwatch.settings import DEFAULT_RULE, DEFAULT_STREAMS, StreamNames, WarningRule
from tremorwatch.sources.serving import ServingTable
from tremorwatch.sources.tables import Table, new_load_id

_PUBLISHED_SCHEMA = struct_of(stream_name=STRING, source_id=LONG, payload=STRING)
_MERGED_PEAKS_SCHEMA = struct_of(
    device_id=STRING,
    acceleration_time=TIMESTAMP,
    count_acceleration=LONG,
    peak_acceleration=DOUBLE,
    from_table=BOOLEAN,
    from_stream=BOOLEAN,
)


def append_peaks(
    peaks_table: ServingTable, readings_df: DataFrame, load_id: str
) -> None:
    """Append the per-second peaks of ``readings_df``. Idempotent per ``load_id``."""
    if not peaks_table.has_load(load_id):
        peaks_table.add(
            materialize(
                detection.to_stored_peaks(
                    detection.compute_peaks_per_second(readings_df)
                )
            ),
            load_id,
        )


def rebuild_warnings(
    warnings_table: ServingTable, peaks_df: DataFrame, rule: WarningRule = DEFAULT_RULE
) -> None:
    """Recompute and overwrite all warnings from stored peaks, merging partial peaks per second."""
    warnings_df = detection.warnings(detection.merge_partial_peaks(peaks_df), rule)
    warnings_table.refill(materialize(warnings_df), new_load_id())


def publish(
    results_df: DataFrame,
    kind: ResultKind,
    output_dir: str,
    load_id: str,
    streams: StreamNames = DEFAULT_STREAMS,
) -> Table:
    """Publish stored peaks or warnings as JSON messages and return the stream's output table."""
    output_table = Table(
        results_df.sparkSession,
        f"{output_dir}/{kind.table_name}_messages",
        _PUBLISHED_SCHEMA,
    )
    encoded_df = messages.encode_results(results_df, kind, streams)
    output_table.append(encoded_df.withColumnRenamed("id", "source_id"), load_id)
    return output_table


class MergedPeaks:
    """Upserts peak messages into a table in ``output_dir`` with one row per device and second."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        streams: StreamNames = DEFAULT_STREAMS,
    ) -> None:
        self.table = Table(
            spark,
            f"{output_dir}/folded_peaks",
            _MERGED_PEAKS_SCHEMA,
            "acceleration_time",
        )
        self.rejected = quarantine.rejected_results(spark, output_dir)
        self._streams = streams

    def start_from(self, peaks_df: DataFrame) -> None:
        """Initialize the table from a serving table. No-op if it is already initialized."""
        source_flags = {"from_table": F.lit(True), "from_stream": F.lit(False)}
        self.table.replace(
            detection.merge_partial_peaks(peaks_df).withColumns(source_flags), "start"
        )

    def merge(self, messages_df: DataFrame, load_id: str) -> None:
        """Upsert a batch's counts and peaks once per ``load_id``. Usable with ``foreachBatch``."""
        if self.table.has_load(load_id):
            return
        missing_time_reason = F.when(F.col("acceleration_time").isNull(), "no_time")
        validated_df = materialize(
            messages.validate_results(
                messages.filter_by_result_kind(messages_df, PEAKS, self._streams), PEAKS
            )
            .withColumn("reason", F.coalesce("reason", missing_time_reason))
            .transform(messages.drop_accepted_text)
        )
        updates_df = messages.filter_valid_messages(validated_df).select(
            *PEAKS.keys,
            F.lit(False).alias("from_table"),
            F.lit(True).alias("from_stream"),
        )

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(updates_df)
                .groupBy("device_id", "acceleration_time")
                .agg(
                    *detection.peak_merge_aggregates(),
                    F.bool_or("from_table").alias("from_table"),
                    F.bool_or("from_stream").alias("from_stream"),
                )
            )

        self.rejected.append(messages.rejected(validated_df), load_id)
        self.table.merge(updates_df, load_id, merge_updates)

    def outcomes(self) -> DataFrame:
        """Return all rows with their merge outcome: ``kept``, ``inserted`` or ``updated``."""
        outcome = (
            F.when(~F.col("from_stream"), "kept")
            .when(~F.col("from_table"), "inserted")
            .otherwise("updated")
        )
        return (
            self.table.read()
            .withColumn("outcome", outcome)
            .drop("from_table", "from_stream")
        )
