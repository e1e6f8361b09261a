"""Rate-limited reads of a feed, regardless of backlog size.

Limiting files per trigger would split a load at arbitrary file boundaries and break arrival order.
Instead, the whole backlog is sorted and split into chunks (*turns*) in one distributed pass. Chunks
are then appended to the job's inbox table one at a time, each after the previous one is processed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorwatch.functions.times import floor_div
from tremorwatch.operators.crowds import join_lookup
from tremorwatch.operators.ordered import add_row_numbers
from tremorwatch.schemas import LONG, TIMESTAMP, struct_of
from tremorwatch.session import materialize
from tremorwatch.sources.folders import HadoopDirectory
from tremorwatch.sources.tables import Table, new_load_id

# With a per-stream limit, each row includes the latest ingest time in its stream's backlog and the
# zero-based index of its read within the chunk.
LATEST_PENDING_COLUMN = "newest_waiting"
READ_INDEX_COLUMN = "read_in_turn"

_ORDER_COLUMNS = ("ingest_time", "sequence_no", "id")


@dataclass(frozen=True)
class ReadLimit:
    """Maximum number of ``rows`` per read, for the whole feed or for each ``stream_name``.

    Each chunk is one micro-batch and, by default, one read. Jobs that store each read of a stream
    separately, by ``READ_INDEX_COLUMN``, can raise ``reads_per_turn`` to batch several reads.
    """

    rows: int
    per_stream: bool = False
    reads_per_turn: int = 1

    def __post_init__(self) -> None:
        if self.rows < 1:
            raise ValueError(f"a read limit must be at least 1, got {self.rows}")
        if self.reads_per_turn < 1 or (self.reads_per_turn > 1 and not self.per_stream):
            raise ValueError(
                "a turn holds one read, or more if the limit is per stream"
            )

    def in_turns(self, backlog_df: DataFrame) -> DataFrame:
        keys = ["stream_name"] if self.per_stream else []
        order_columns = [name for name in _ORDER_COLUMNS if name in backlog_df.columns]
        numbered_df = add_row_numbers(backlog_df, keys, order_columns, "turn", first=0)
        chunk_size = self.rows * self.reads_per_turn
        if self.per_stream:
            latest_df = materialize(
                backlog_df.groupBy(*keys).agg(
                    F.max("ingest_time").alias(LATEST_PENDING_COLUMN)
                )
            )
            numbered_df = join_lookup(
                numbered_df,
                latest_df,
                keys,
                latest_df.count(),
                "left",
                has_copies=False,
            )
            numbered_df = numbered_df.withColumn(
                READ_INDEX_COLUMN, floor_div(F.col("turn") % chunk_size, self.rows)
            )
        return numbered_df.withColumn("turn", floor_div(F.col("turn"), chunk_size))


class RateLimitedFeed:
    """A buffer under ``job_dir`` that a job with a read limit consumes instead of the source feed."""

    def __init__(
        self, spark: SparkSession, job_dir: str, rows: StructType, limit: ReadLimit
    ) -> None:
        schema = (
            struct_of(
                rows, **{LATEST_PENDING_COLUMN: TIMESTAMP, READ_INDEX_COLUMN: LONG}
            )
            if limit.per_stream
            else rows
        )
        self._table = Table(spark, f"{job_dir}/inbox", schema)
        self._waiting = HadoopDirectory(spark, f"{job_dir}/waiting")
        self._limit = limit

    def stream(self) -> DataFrame:
        # A processed chunk may be deleted while the directory is being listed.
        return self._table.stream(ignoreMissingFiles="true")

    def admit(
        self, backlog_df: DataFrame, load_id: str, until_handled: Callable[[], None]
    ) -> None:
        """Enqueue a batch chunk by chunk. A retry with the same ``load_id`` enqueues the remainder."""
        is_new_load = not self._waiting.has(load_id)
        if is_new_load:
            staging_dir = f"{self._waiting.path}/_staged-{new_load_id()}"
            self._limit.in_turns(backlog_df).write.partitionBy("turn").parquet(
                staging_dir
            )
            self._waiting.move_in(staging_dir, load_id)
        name_parts = (name.partition("=") for name in self._waiting.names(load_id))
        chunk_ids = sorted(int(value) for key, _, value in name_parts if key == "turn")
        until_handled()
        for chunk_id in chunk_ids:
            chunk_dir = f"{self._waiting.path}/{load_id}/turn={chunk_id}"
            self._table.adopt(chunk_dir, f"{load_id}-{chunk_id}", is_own=is_new_load)
            until_handled()
            self._table.tidy(consumed=True)
