"""Producer job that replays archived samples as JSON sensor messages."""

from __future__ import annotations

import hashlib
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch.functions.times import epoch_to_timestamp
from tremorwatch.jobs import quarantine
from tremorwatch.operators import archive, messages
from tremorwatch.schemas import STRING, TIMESTAMP, struct_of
from tremorwatch.session import materialize
from tremorwatch.settings import (
    SLICE_SECONDS,
    DEFAULT_SELECTION,
    ArchiveSelection,
    Period,
)
from tremorwatch.sources.feeds import Sink
from tremorwatch.sources.json_archive import JsonArchive
from tremorwatch.sources.tables import Table

_MESSAGES_SCHEMA = struct_of(
    partition_key=STRING, slice_start=TIMESTAMP, payload=STRING
)

# A chunk accumulates whole days until it covers at least this many bytes of the archive.
CHUNK_BYTES = 256 << 20

_HIGH_WATER_MARK_FORMAT = "%Y%m%dT%H%M%S_%f"


def _get_high_water_mark(table: Table, prefix: str, period: Period) -> datetime:
    """Return the timestamp up to which a replay has written ``table``."""
    end_times = (
        load_id.removeprefix(prefix)
        for load_id in table.load_ids()
        if load_id.startswith(prefix)
    )
    latest = max(end_times, default=None)
    return (
        datetime.strptime(latest, _HIGH_WATER_MARK_FORMAT).replace(tzinfo=UTC)
        if latest
        else period.start
    )


class Replay:
    """Publishes to ``messages`` in ``output_dir`` and quarantines bad records in ``unusable``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        slice_seconds: int = SLICE_SECONDS,
        sink: Sink | None = None,
    ) -> None:
        self.messages = Table(spark, f"{output_dir}/messages", _MESSAGES_SCHEMA)
        self.unusable = quarantine.unusable_records(spark, output_dir)
        self._slice_seconds = slice_seconds
        self._sink = sink

    def run(
        self,
        source: JsonArchive,
        devices: DataFrame,
        selection: ArchiveSelection = DEFAULT_SELECTION,
        slices_per_leg: int | None = None,
        leg_bytes: int = CHUNK_BYTES,
    ) -> None:
        """Publish the selected samples, keyed by device and ordered by time within each device.

        The period is published in chunks (legs) of whole slices: one day each, or several days if
        needed to reach ``leg_bytes``. Each chunk is committed atomically under a load id containing
        its end time. A rerun resumes from that high-water mark, even if its period now ends later.
        """
        period = selection.period
        prefix = f"{self._fingerprint(selection)}-"
        if slices_per_leg:
            interval = timedelta(seconds=slices_per_leg * self._slice_seconds)
            chunk_ends = [
                period.start + n * interval
                for n in range(1, ceil((period.end - period.start) / interval))
            ]
        else:
            chunk_ends, pending_bytes = [], 0
            for day, day_bytes in source.bytes_per_day(
                selection.country, period
            ).items():
                if (pending_bytes := pending_bytes + day_bytes) >= leg_bytes:
                    chunk_ends.append(
                        self._slice_start(day + timedelta(days=1), period)
                    )
                    pending_bytes = 0
        for chunk_end in (min(end, period.end) for end in [*chunk_ends, period.end]):
            if chunk_end > _get_high_water_mark(self.messages, prefix, period):
                self._publish(source, devices, selection, chunk_end, prefix)

    def as_arrivals(self, num_shards: int = 8) -> DataFrame:
        """Return the published messages as broker records, using sample time as ingest time.

        Replaying them in ``ingest_time`` order feeds the detector without a broker.
        """
        sample_t = F.get_json_object("payload", "$.sample_t").cast("double")
        return self.messages.read().select(
            F.xxhash64("payload").alias("sequence_no"),
            "partition_key",
            "payload",
            epoch_to_timestamp(sample_t).alias("ingest_time"),
            F.pmod(F.hash("partition_key"), F.lit(num_shards))
            .cast("string")
            .alias("shard_id"),
        )

    def _fingerprint(self, selection: ArchiveSelection) -> str:
        time_params = (
            selection.registry_date.timestamp(),
            selection.period.start_t,
            self._slice_seconds,
        )
        replay_key = repr((selection.country, selection.device_id, time_params))
        return hashlib.sha256(replay_key.encode()).hexdigest()[:16]

    def _slice_start(self, timestamp: datetime, period: Period) -> datetime:
        return timestamp - (timestamp - period.start) % timedelta(
            seconds=self._slice_seconds
        )

    def _publish(
        self,
        source: JsonArchive,
        devices: DataFrame,
        selection: ArchiveSelection,
        chunk_end: datetime,
        prefix: str,
    ) -> None:
        period = selection.period
        load_id = f"{prefix}{chunk_end.astimezone(UTC):{_HIGH_WATER_MARK_FORMAT}}"
        published_until, quarantined_until = (
            _get_high_water_mark(t, prefix, period)
            for t in (self.messages, self.unusable)
        )
        # If an earlier run ended mid-slice, reindex that slice from its start.
        chunk = Period(self._slice_start(published_until, period), chunk_end)
        records_df = archive.select_records(
            source.read(selection.country, chunk),
            devices,
            replace(selection, period=chunk),
        )
        # Materialize because parsing is expensive and indexing the samples rereads the records.
        valid_df, invalid_df = quarantine.split_records(
            materialize(
                records_df.withColumn("source_no", F.monotonically_increasing_id())
            )
        )
        if quarantined_until != period.start:
            # Every chunk reads the records with no timestamp; the first already quarantined them.
            record_t = F.col("record_t")
            invalid_df = invalid_df.filter(
                (record_t >= quarantined_until.timestamp()) & (record_t < chunk.end_t)
            )
        self.unusable.append(invalid_df, load_id)

        samples_df = archive.index_slices(valid_df, chunk, self._slice_seconds)
        is_new = F.col("sample_t") >= published_until.timestamp()
        encoded_df = messages.encode_readings(samples_df.filter(is_new))
        if self._sink:
            self._sink.send(encoded_df)
        self.messages.append(encoded_df, load_id)
