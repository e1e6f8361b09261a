"""Test helpers for building inputs and collecting results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorwatch.settings import RECORDING_START
from tremorwatch.sources.folders import HadoopDirectory

T0 = RECORDING_START.timestamp()

_LOGGED_EVENTS = (
    b'{"Event":"SparkListenerStageCompleted"',
    b'{"Event":"SparkListenerTaskEnd"',
)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the start of the recording period."""
    return RECORDING_START + timedelta(seconds=seconds)


def arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, struct_type), struct_type)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(collect_rows(df, *columns))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def crash_on_commit(table_name: str, after: bool = False) -> Iterator[None]:
    """Inject a failure when a load commits to ``table_name`` and assert that the block raises it.

    The failure occurs just before the load becomes visible, or just after if ``after`` is true.
    """
    original_move_in = HadoopDirectory.move_in

    def failing_move_in(self: HadoopDirectory, source: str, name: str) -> None:
        is_target = self.path.endswith(f"/{table_name}")
        if after or not is_target:
            original_move_in(self, source, name)
        if is_target:
            raise OSError("staged crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(HadoopDirectory, "move_in", failing_move_in)
        yield


class Task(NamedTuple):
    """Metrics for a completed task: rows read from Parquet and shuffles, and rows written.

    ``memory_bytes`` is the peak execution memory used by its sorts, joins and aggregations.
    """

    scanned_rows: int
    shuffled_rows: int
    written_rows: int
    memory_bytes: int


@contextmanager
def logged_tasks(spark: SparkSession) -> Iterator[list[Task]]:
    """Yield a list that is filled on exit with event log task metrics for all jobs in the block."""
    drain_listener_bus = spark._jsc.sc().listenerBus().waitUntilEmpty
    (path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    tasks: list[Task] = []
    drain_listener_bus()
    with path.open("rb") as log:
        log.seek(0, 2)
        yield tasks
        drain_listener_bus()
        events = [json.loads(line) for line in log if line.startswith(_LOGGED_EVENTS)]
    stages = [event["Stage Info"] for event in events if "Stage Info" in event]
    scan_stage_ids = {
        s["Stage ID"]
        for s in stages
        for rdd in s["RDD Info"]
        if rdd["Name"] == "FileScanRDD"
    }
    for event in events:
        if metrics := event.get("Task Metrics"):
            scanned = metrics["Input Metrics"]["Records Read"] * (
                event["Stage ID"] in scan_stage_ids
            )
            shuffled = metrics["Shuffle Read Metrics"]["Total Records Read"]
            written = metrics["Output Metrics"]["Records Written"]
            tasks.append(
                Task(scanned, shuffled, written, metrics["Peak Execution Memory"])
            )
