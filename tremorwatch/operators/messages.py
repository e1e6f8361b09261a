"""Encode, decode and validate JSON stream messages for sensor readings, peaks and warnings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorwatch import schemas
from tremorwatch.functions.numbers import finite_or_null, is_finite
from tremorwatch.functions.times import (
    format_wire_time,
    is_valid_epoch,
    parse_wire_time,
)
from tremorwatch.operators.json_objects import parse_objects
from tremorwatch.settings import DEFAULT_STREAMS, StreamNames

_KEEP_NULLS = {"ignoreNullFields": "false"}


@dataclass(frozen=True, eq=False)
class ResultKind:
    """Payload schema, serving table and column-to-JSON-key mapping for peaks or warnings."""

    table_name: str
    payload: StructType
    table: StructType
    keys: dict[str, str]
    level: str
    time: str


PEAKS = ResultKind(
    "peak_accel",
    schemas.PEAK_PAYLOAD,
    schemas.STORED_PEAKS,
    {
        "device_id": "DEVICE_ID",
        "count_acceleration": "COUNT_ACCEL",
        "peak_acceleration": "PEAK_ACCELERATION",
        "acceleration_time": "ACCELERATION_TIME",
    },
    level="peak_acceleration",
    time="acceleration_time",
)
WARNINGS = ResultKind(
    "warnings",
    schemas.WARNING_PAYLOAD,
    schemas.STORED_WARNINGS,
    {
        "device_id": "DEVICE_ID",
        "warning_acceleration": "WARNING_ACCELERATION",
        "warning_time": "WARNING_TIME",
    },
    level="warning_acceleration",
    time="warning_time",
)
RESULT_KINDS = (PEAKS, WARNINGS)


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _is_invalid_number(key: str) -> Column:
    """Check whether a value is present but is not a finite number of the declared type."""
    return F.col("given")[key] & _is_not_true(
        is_finite(F.col("body")[key].cast("double"))
    )


def filter_valid_messages(checked: DataFrame) -> DataFrame:
    """Return the messages that passed validation, dropping the ``reason`` column."""
    return checked.filter(F.col("reason").isNull()).drop("reason")


def rejected(checked: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their rejection ``reason``."""
    return checked.filter(F.col("reason").isNotNull())


def drop_accepted_text(checked: DataFrame) -> DataFrame:
    """Keep the raw ``payload`` of rejected messages only, so that a cached batch stays small."""
    return checked.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def validate_readings(messages: DataFrame) -> DataFrame:
    """Parse sensor messages into typed columns and record the first failed check in ``reason``."""
    body = F.col("body")
    reason = (
        F.when(~F.col("is_object"), "not_json")
        .when(body.device_id.isNull(), "no_device")
        .when(_is_not_true(is_valid_epoch(body.sample_t)), "bad_time")
        .when(
            _is_invalid_number("x") | _is_invalid_number("y") | _is_invalid_number("z"),
            "bad_axis",
        )
    )
    return parse_objects(
        messages, "payload", schemas.READING_PAYLOAD, "device_id"
    ).select(
        *messages.columns,
        body.Index.alias("sample_index"),
        *(f"body.{name}" for name in schemas.SAMPLES.names),
        reason.alias("reason"),
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    """Decode valid sensor messages into typed readings with their ingestion metadata."""
    return filter_valid_messages(validate_readings(messages)).select(
        "sequence_no", "sample_index", *schemas.READINGS.names
    )


def encode_readings(samples: DataFrame) -> DataFrame:
    """Add the ``partition_key`` and JSON ``payload`` used to publish indexed samples."""
    body = F.struct(
        F.col("sample_index").alias("Index"),
        "device_id",
        *(finite_or_null(name).alias(name) for name in ("x", "y", "z", "sample_t")),
    )
    return samples.withColumns(
        {
            "partition_key": F.col("device_id").cast("string"),
            "payload": F.to_json(body, _KEEP_NULLS),
        }
    )


def filter_by_result_kind(
    messages: DataFrame, kind: ResultKind, streams: StreamNames = DEFAULT_STREAMS
) -> DataFrame:
    """Filter result messages by kind, treating every stream except the peak stream as warnings."""
    is_peak = F.col("stream_name") == streams.peaks
    return messages.filter(is_peak if kind is PEAKS else ~is_peak)


def validate_results(messages: DataFrame, kind: ResultKind) -> DataFrame:
    """Parse result messages into their serving table columns and add any rejection ``reason``.

    Only the device ID is required. Other fields may be null or missing, but not malformed. A
    non-null value in the optional ``exact_level`` column overrides the payload's acceleration.
    """
    values = {name: F.col("body")[key] for name, key in kind.keys.items()}
    values[kind.time] = parse_wire_time(values[kind.time])
    if "exact_level" in messages.columns:
        values[kind.level] = F.coalesce("exact_level", values[kind.level])
    reason = (
        F.when(~F.col("is_object"), "not_json")
        .when(F.col("device_id").isNull(), "no_device")
        .when(
            F.col("given")[kind.keys[kind.time]] & F.col(kind.time).isNull(), "bad_time"
        )
        .when(_is_invalid_number(kind.keys[kind.level]), "bad_acceleration")
    )
    if "count_acceleration" in kind.keys:
        reason = reason.when(
            _is_invalid_number(kind.keys["count_acceleration"]), "bad_count"
        )
    return (
        parse_objects(messages, "payload", kind.payload, kind.keys["device_id"])
        .withColumns(values)
        .select(*messages.columns, *kind.keys, reason.alias("reason"))
    )


def encode_results(
    df: DataFrame, kind: ResultKind, streams: StreamNames = DEFAULT_STREAMS
) -> DataFrame:
    """Add the ``stream_name`` and JSON ``payload`` used to publish peaks or warnings."""
    values = {name: F.col(name) for name in kind.keys}
    values[kind.level] = finite_or_null(kind.level)
    values[kind.time] = format_wire_time(kind.time)
    body = F.struct(*(value.alias(kind.keys[name]) for name, value in values.items()))
    return df.withColumns(
        {
            "stream_name": F.lit(streams.peaks if kind is PEAKS else streams.warnings),
            "payload": F.to_json(body, _KEEP_NULLS),
        }
    )


def union_results(peaks: DataFrame, warnings: DataFrame) -> DataFrame:
    """Union peaks and warnings with shared ``table_name``, ``acceleration`` and ``event_time`` columns."""
    normalized_peaks, normalized_warnings = (
        df.withColumnsRenamed(
            {kind.level: "acceleration", kind.time: "event_time"}
        ).select(F.lit(kind.table_name).alias("table_name"), "*")
        for df, kind in ((peaks, PEAKS), (warnings, WARNINGS))
    )
    return normalized_peaks.unionByName(normalized_warnings, allowMissingColumns=True)
