"""Schemas for the inputs, JSON payloads and shared output tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()
DOUBLE_ARRAY = ArrayType(DOUBLE)


def struct_of(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema of nullable fields, appended to those of ``base`` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType([*(base.fields if base else []), *new_fields])


# JSON payloads. Keys are case-sensitive and listed in serialization order.
READING_PAYLOAD = struct_of(
    Index=INT, device_id=STRING, x=DOUBLE, y=DOUBLE, z=DOUBLE, sample_t=DOUBLE
)
PEAK_PAYLOAD = struct_of(
    DEVICE_ID=STRING,
    COUNT_ACCEL=INT,
    PEAK_ACCELERATION=DOUBLE,
    ACCELERATION_TIME=STRING,
)
WARNING_PAYLOAD = struct_of(
    DEVICE_ID=STRING, WARNING_ACCELERATION=DOUBLE, WARNING_TIME=STRING
)

SAMPLES = struct_of(device_id=STRING, x=DOUBLE, y=DOUBLE, z=DOUBLE, sample_t=DOUBLE)
READINGS = struct_of(SAMPLES, ingest_time=TIMESTAMP, shard_id=STRING)
READING_MESSAGES = struct_of(
    sequence_no=LONG,
    partition_key=STRING,
    payload=STRING,
    ingest_time=TIMESTAMP,
    shard_id=STRING,
)
RESULT_MESSAGES = struct_of(
    sequence_no=LONG, stream_name=STRING, payload=STRING, ingest_time=TIMESTAMP
)
# JSON cannot represent infinity, so the detector's own streams also store the level as a column.
PUBLISHED_RESULTS = struct_of(RESULT_MESSAGES, exact_level=DOUBLE)
ARCHIVE_RECORDS = struct_of(
    country=STRING,
    device_id=STRING,
    x=DOUBLE_ARRAY,
    y=DOUBLE_ARRAY,
    z=DOUBLE_ARRAY,
    record_t=DOUBLE,
    sample_rate=DOUBLE,
)
STORED_PEAKS = struct_of(
    id=LONG,
    device_id=STRING,
    count_acceleration=INT,
    peak_acceleration=DOUBLE,
    acceleration_time=TIMESTAMP,
)
STORED_WARNINGS = struct_of(
    id=LONG, device_id=STRING, warning_acceleration=DOUBLE, warning_time=TIMESTAMP
)
DEVICES = struct_of(
    entry_id=LONG,
    country=STRING,
    device_id=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)
SENT_ALERTS = struct_of(device_id=STRING, warning_time=TIMESTAMP)
SHAKING_LABELS = struct_of(
    label_id=LONG,
    device_id=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    is_quake=BOOLEAN,
)
SUBSCRIBER_LISTS = struct_of(list_id=LONG, numbers=STRING, emails=STRING)

REJECTED_READINGS = struct_of(
    sequence_no=LONG,
    partition_key=STRING,
    ingest_time=TIMESTAMP,
    payload=STRING,
    reason=STRING,
)
REJECTED_RESULTS = struct_of(RESULT_MESSAGES, reason=STRING)
