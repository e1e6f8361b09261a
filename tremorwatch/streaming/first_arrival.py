"""Streaming stagger windows, which open on first arrival, for live peaks and deduplication.

The overhead of one Python call per key would exceed the work itself, so keys are hashed into
buckets (the ``lane`` column). Each bucket is one entry in Spark's state store, holds its keys' open
windows as an Arrow table, and is updated with vectorized operations. A key identifies one second or
one reading, never a whole device, so a high-volume device is spread across all buckets and each
bucket gets an even share of a micro-batch.

The watermark uses broker ingest time, never device time, so one device's clock error can't affect
the others. It is only used to close windows and never drops a reading.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tremorwatch import schemas
from tremorwatch.functions.times import MICROS
from tremorwatch.operators.readings import has_device_and_valid_time
from tremorwatch.sources.feeds import is_heartbeat

# Watermark delay: how far a micro-batch's ingest times may lag an earlier batch's, because shards
# are read independently. Every window closes this much later.
SHARD_SKEW = "500 milliseconds"

# Number of Arrow batches that an input task pre-aggregates and serializes at a time.
_BATCHES_PER_COMPACTION = 32


def find_window_starts(
    is_key_start: np.ndarray, arrival_times: np.ndarray, window_length: int
) -> np.ndarray:
    """Return a mask of the arrivals that start a window. Input must be sorted by key and time.

    A key's first arrival starts a window, as does any arrival at least ``window_length`` after the
    previous one. The remaining starts are found by iteratively jumping from each known start to
    the first arrival past its window, vectorized across all keys.
    """
    gaps = np.where(
        is_key_start,
        window_length,
        np.minimum(np.diff(arrival_times, prepend=arrival_times[:1]), window_length),
    )
    offsets = gaps.cumsum()
    next_start = np.searchsorted(offsets, offsets + window_length)
    is_window_start = np.append(gaps == window_length, True)
    frontier = np.flatnonzero(is_window_start[:-1])
    while len(frontier := next_start[frontier][~is_window_start[next_start[frontier]]]):
        is_window_start[frontier] = True
    return is_window_start[:-1]


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(pa.py_buffer(payload)).read_all()


def _factorize_values(values: pa.ChunkedArray) -> np.ndarray:
    """Encode values as integer codes. As in Spark, nulls, NaNs and signed zeros each form one group."""
    if pa.types.is_floating(values.type):
        values = pc.if_else(pc.is_nan(values), np.nan, pc.add(values, 0.0))
    return pc.dictionary_encode(
        values.combine_chunks(), null_encoding="encode"
    ).indices.to_numpy()


@dataclass(frozen=True)
class _FirstArrivalOperator:
    """Stagger window operator with three Python stages. Rows contain ``keys``, ``at`` and ``measures``."""

    keys: Sequence[str]
    measures: Mapping[str, str]
    length: int
    emit_on_opening: bool

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate by key and arrival time, then serialize one row per bucket for the shuffle.

        ``clock`` is set only on an extra row, so Spark never drops a payload as late data.
        """
        for batch_group in batched(batches, _BATCHES_PER_COMPACTION):
            table = pa.Table.from_batches(batch_group)
            aggregated = (
                table.filter(pc.is_valid(table["lane"]))
                .group_by(["lane", *self.keys, "at"], use_threads=False)
                .aggregate(list(self.measures.items()))
                .rename_columns(table.column_names)
                .sort_by("lane")
            )
            bucket_ids, offsets, sizes = np.unique(
                aggregated["lane"], return_index=True, return_counts=True
            )
            payload_table = aggregated.drop_columns("lane")
            payloads = [
                _serialize_table(payload_table.slice(*span))
                for span in zip(offsets, sizes)
            ]
            yield pa.record_batch(
                {
                    "lane": pa.array([*bucket_ids, 0], pa.int32()),
                    "pack": pa.array([*payloads, None], pa.binary()),
                    "clock": pa.array(
                        [None] * len(payloads) + [pc.max(table["at"]).as_py()]
                    ),
                }
            )

    def advance(
        self, _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Merge a bucket's new rows into its open windows and close those behind the watermark.

        All buckets share the same watermark, so windows close in start order across buckets.
        """
        state_tables = [_deserialize_table(state.get[0])] if state.exists else []
        input_tables = [
            _deserialize_table(payload)
            for batch in batches
            for payload in batch["pack"].dropna()
        ]
        if input_tables:
            # Treat each open window as one arrival at its start time, with its partial aggregates.
            windows, start_indices = self._windows(
                pa.concat_tables(state_tables + input_tables)
            )
            if self.emit_on_opening:
                new_windows = windows.filter(
                    start_indices >= sum(map(len, state_tables))
                )
                yield pd.DataFrame({"pack": [_serialize_table(new_windows)]})
        elif state_tables:
            (windows,) = state_tables
        else:
            return

        window_ends_ms = (windows["at"].to_numpy() + self.length) // 1000
        is_open = window_ends_ms >= state.getCurrentWatermarkMs()
        if is_open.any():
            state.update((_serialize_table(windows.filter(is_open)),))
            state.setTimeoutTimestamp(int(window_ends_ms[is_open].min()))
        elif state_tables:
            state.remove()
        if not self.emit_on_opening:
            yield pd.DataFrame({"pack": [_serialize_table(windows.filter(~is_open))]})

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["pack"]:
                yield from _deserialize_table(payload.as_py()).to_batches()

    def _windows(self, table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Return the aggregated windows and the index of the row that started each one.

        Ties on arrival time are broken by input order.
        """
        key_codes = np.array([_factorize_values(table[key]) for key in self.keys])
        arrival_times = table["at"].to_numpy()
        sort_indices = np.lexsort((arrival_times, *key_codes))
        is_key_start = np.diff(key_codes[:, sort_indices], prepend=-1).any(axis=0)
        is_window_start = find_window_starts(
            is_key_start, arrival_times[sort_indices], self.length
        )

        windows = table.select([*self.keys, "at"]).take(sort_indices[is_window_start])
        for name, agg_func in self.measures.items():
            window_values = pa.table(
                {
                    "window": is_window_start.cumsum(),
                    name: table[name].take(sort_indices),
                }
            )
            aggregated = window_values.group_by("window", use_threads=False).aggregate(
                [(name, agg_func)]
            )
            windows = windows.append_column(
                name, aggregated.sort_by("window")[f"{name}_{agg_func}"]
            )
        return windows.cast(table.schema), sort_indices[is_window_start]

    def apply(self, df: DataFrame, num_buckets: int, shard_skew: str) -> DataFrame:
        """Return a stream of windows, with each window's start time as ``ingest_time``."""
        bucket_id = F.when(
            ~is_heartbeat(df), F.pmod(F.hash(*self.keys), F.lit(num_buckets))
        )
        arrivals_df = df.select(
            bucket_id.alias("lane"),
            *self.keys,
            F.unix_micros("ingest_time").alias("at"),
            *self.measures,
        )
        window_schema = schemas.struct_of(
            **{field.name: field.dataType for field in arrivals_df.schema[1:]}
        )
        return (
            arrivals_df.mapInArrow(self.pack, "lane int, pack binary, clock long")
            .withColumn("clock", F.timestamp_micros("clock"))
            .withWatermark("clock", shard_skew)
            .groupBy("lane")
            .applyInPandasWithState(
                self.advance,
                outputStructType="pack binary",
                stateStructType="open_windows binary",
                outputMode="append",
                timeoutConf=GroupStateTimeout.EventTimeTimeout,
            )
            .mapInArrow(self.unpack, window_schema)
            .withColumn("ingest_time", F.timestamp_micros("at"))
            .drop("at")
        )


def stagger_peaks(
    accelerations_df: DataFrame,
    num_buckets: int,
    range_seconds: int = 1,
    shard_skew: str = SHARD_SKEW,
) -> DataFrame:
    """Compute the peak of each closed window from a stream of accelerations and heartbeats.

    The window for a device and second opens when its first reading arrives and closes
    ``range_seconds`` later. A reading that arrives after that opens a new window, however late it
    is. ``num_buckets`` must not change for the lifetime of a checkpoint.
    """
    arrivals_df = accelerations_df.withColumns(
        {
            "second": F.unix_seconds("sample_tt"),
            "count_accel": F.col("acceleration").isNotNull().cast("long"),
        }
    )
    window_operator = _FirstArrivalOperator(
        ["device_id", "second"],
        {"count_accel": "sum", "acceleration": "max"},
        range_seconds * MICROS,
        emit_on_opening=False,
    )
    return window_operator.apply(arrivals_df, num_buckets, shard_skew).select(
        "device_id",
        F.timestamp_seconds("second").alias("acceleration_time"),
        F.col("ingest_time").alias("window_open"),
        F.col("count_accel").cast("int"),
        F.col("acceleration").alias("peak_acceleration"),
    )


def deduplicate_readings(
    readings_df: DataFrame,
    num_buckets: int,
    ttl_seconds: int = 60,
    shard_skew: str = SHARD_SKEW,
) -> DataFrame:
    """Drop duplicates that arrive within ``ttl_seconds`` of an emitted reading.

    ``dropDuplicatesWithinWatermark`` evicts a reading at some batch boundary after the TTL. Here it
    expires exactly at the TTL, so the result is independent of batch boundaries. ``num_buckets``
    must not change for the lifetime of a checkpoint.
    """
    window_operator = _FirstArrivalOperator(
        schemas.SAMPLES.names, {}, ttl_seconds * MICROS, emit_on_opening=True
    )
    return window_operator.apply(
        readings_df.where(has_device_and_valid_time() | is_heartbeat(readings_df)),
        num_buckets,
        shard_skew,
    )
