"""Load the peak and warning streams into their serving tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorwatch.jobs import quarantine
from tremorwatch.operators import messages
from tremorwatch.operators.messages import PEAKS, WARNINGS, ResultKind
from tremorwatch.schemas import LONG, STRING, struct_of
from tremorwatch.session import cached, run_concurrently
from tremorwatch.settings import DEFAULT_STREAMS, StreamNames
from tremorwatch.sources.database import Database
from tremorwatch.sources.feeds import is_heartbeat
from tremorwatch.sources.folders import HadoopDirectory
from tremorwatch.sources.serving import ServingTable
from tremorwatch.sources.tables import StateTable, Table
from tremorwatch.streaming.backlog import (
    LATEST_PENDING_COLUMN,
    READ_INDEX_COLUMN,
    ReadLimit,
)
from tremorwatch.streaming.runs import StreamingJob, for_each_batch

READ_ORDER_COLUMNS = ("ingest_time", "sequence_no")

# Maximum number of messages per stream in a single backlog read.
READ_LIMIT = 10_000
# Maximum number of reads per stream to stage in parallel.
READ_AHEAD = 100

_READS_SCHEMA = struct_of(stream_name=STRING, read_no=LONG)
_PROGRESS_SCHEMA = struct_of(
    _READS_SCHEMA,
    message_count=LONG,
    stored_count=LONG,
    rejected_count=LONG,
    last_sequence_no=LONG,
    behind_ms=LONG,
)


def _build_rejected_load_id(load_id: str, kind: ResultKind) -> str:
    return f"{load_id}-{kind.table_name}"


def _last_reads(reads: DataFrame) -> DataFrame:
    return reads.groupBy("stream_name").agg(F.max("read_no").alias("read_no"))


def _filter_uncommitted_reads(table: Table, rows: DataFrame, load_id: str) -> DataFrame:
    """Drop rows from reads that an earlier attempt at this load already committed to ``table``."""
    id_parts = (read_id.rpartition("-") for read_id in table.load_ids())
    return rows.filter(
        ~F.col(READ_INDEX_COLUMN).isin(
            [int(index) for prefix, _, index in id_parts if prefix == load_id]
        )
    )


def _stage_reads(table: Table, rows: DataFrame, load_id: str) -> dict[int, str]:
    num_partitions = table.spark.sparkContext.defaultParallelism
    return table.stage(
        _filter_uncommitted_reads(table, rows, load_id).repartition(
            num_partitions, READ_INDEX_COLUMN
        ),
        READ_INDEX_COLUMN,
    )


class Loader(StreamingJob):
    """Writes each result message exactly once to ``peaks``, ``warnings`` or ``rejected``.

    IDs increase in read order. If ``database`` is given, serving table rows are also written to
    the matching database table. ``reset`` truncates the serving tables on construction but leaves
    the checkpointed offsets unchanged.
    """

    kind = "loader"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        streams: StreamNames = DEFAULT_STREAMS,
        reset: bool = False,
        database: Database | None = None,
    ) -> None:
        super().__init__(spark, base_dir)
        self.peaks = ServingTable(spark, base_dir, PEAKS, traced=True)
        self.warnings = ServingTable(spark, base_dir, WARNINGS, traced=True)
        self.rejected = quarantine.rejected_results(spark, base_dir)
        self._streams = streams
        self._database = database
        if reset:
            for table in (self.peaks, self.warnings):
                table.reset()
                if database:
                    database.write(table.read(), table.kind)

    def queries(
        self, feed: DataFrame, only: ResultKind | None = None
    ) -> Iterator[StreamingQuery]:
        """Start the load query. Set ``only`` for a single-kind feed to avoid one scan per table."""
        checkpoint_name = f"load_{only.table_name}" if only else "load"
        load_batch = partial(self.load, only=only) if only else self.load
        yield for_each_batch(
            feed.filter(~is_heartbeat(feed)),
            self.checkpoint(checkpoint_name),
            load_batch,
        )

    def began_on_mixed_feed(self) -> bool:
        """Return whether a previous run tracked both result kinds in a single checkpoint."""
        return bool(HadoopDirectory(self.spark, self.checkpoint("load")).names())

    def load(
        self, batch_df: DataFrame, load_id: str, only: ResultKind | None = None
    ) -> None:
        """Write one batch of result messages. Idempotent for a given ``load_id``."""
        tables = [
            table for table in (self.warnings, self.peaks) if only in (None, table.kind)
        ]
        run_concurrently(
            self.spark,
            *(partial(self._fill, table, batch_df, load_id) for table in tables),
        )

    def _checked(self, batch_df: DataFrame, kind: ResultKind) -> DataFrame:
        routed_df = messages.filter_by_result_kind(batch_df, kind, self._streams)
        return messages.drop_accepted_text(messages.validate_results(routed_df, kind))

    def _fill(self, table: ServingTable, batch_df: DataFrame, load_id: str) -> None:
        with cached(self._checked(batch_df, table.kind)) as rows:
            reason = F.col("reason")
            valid_count, rejected_count = rows.agg(
                F.count_if(reason.isNull()), F.count(reason)
            ).first()
            if valid_count:
                table.add(
                    messages.filter_valid_messages(rows),
                    load_id,
                    READ_ORDER_COLUMNS,
                    valid_count,
                )
                if self._database:
                    self._database.write(
                        table.read_load(load_id), table.kind, reset=False
                    )
            if rejected_count:
                self.rejected.append(
                    messages.rejected(rows),
                    _build_rejected_load_id(load_id, table.kind),
                )


class BacklogLoader(Loader):
    """Loads a backlog in reads of at most ``read_limit`` messages per stream.

    Each read appends a row to ``progress`` with its message count, its rejected count, and the lag
    between its last message and the latest pending one.

    A single read is too small to justify separate Spark jobs, so up to ``read_ahead`` reads are
    decoded and written to hidden staging directories in parallel. They are then committed one at
    a time in order, with progress recorded after each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        streams: StreamNames = DEFAULT_STREAMS,
        read_limit: int = READ_LIMIT,
        database: Database | None = None,
        read_ahead: int = READ_AHEAD,
    ) -> None:
        super().__init__(spark, base_dir, streams, database=database)
        self.read_limit = ReadLimit(
            read_limit, per_stream=True, reads_per_turn=read_ahead
        )
        self.progress = Table(spark, f"{base_dir}/progress", _PROGRESS_SCHEMA)
        self._last_reads = StateTable(
            spark, f"{base_dir}/last_reads", _READS_SCHEMA, _last_reads
        )

    def load(self, batch_df: DataFrame, load_id: str) -> None:
        """Commit each read in the batch and record its progress. Retries skip committed reads."""
        with (
            cached(self._checked(batch_df, WARNINGS)) as warnings_df,
            cached(self._checked(batch_df, PEAKS)) as peaks_df,
        ):
            rejected_df = messages.rejected(
                messages.union_results(peaks_df, warnings_df)
            )
            staged_paths_by_table = run_concurrently(
                self.spark,
                partial(self._stage_accepted, self.warnings, warnings_df, load_id),
                partial(self._stage_accepted, self.peaks, peaks_df, load_id),
            )
            with cached(self._log(batch_df, rejected_df, load_id)) as progress_df:
                rejected_paths, progress_paths = run_concurrently(
                    self.spark,
                    partial(_stage_reads, self.rejected, rejected_df, load_id),
                    partial(_stage_reads, self.progress, progress_df, load_id),
                )
                for read_index in sorted(progress_paths):
                    read_id = f"{load_id}-{read_index}"
                    for table, staged_paths in zip(
                        (self.warnings, self.peaks), staged_paths_by_table
                    ):
                        self._store(table, staged_paths.get(read_index), read_id)
                    if read_index in rejected_paths:
                        self.rejected.adopt(rejected_paths[read_index], read_id)
                    self.progress.adopt(progress_paths[read_index], read_id)
                self._last_reads.update(_last_reads(progress_df), load_id)

    def _stage_accepted(
        self, table: ServingTable, rows: DataFrame, load_id: str
    ) -> dict[int, str]:
        valid_df = _filter_uncommitted_reads(
            table, messages.filter_valid_messages(rows), load_id
        )
        if not (row_count := valid_df.count()):
            return {}
        order = (READ_INDEX_COLUMN, *READ_ORDER_COLUMNS)
        return table.stage(
            table.with_ids(valid_df, table.last_id() + 1, order, row_count),
            READ_INDEX_COLUMN,
        )

    def _store(
        self, table: ServingTable, staged_path: str | None, read_id: str
    ) -> None:
        if staged_path:
            table.add_staged(staged_path, read_id)
        if self._database and table.has_load(read_id):
            self._database.write(table.read_load(read_id), table.kind, reset=False)

    def _log(
        self, batch_df: DataFrame, rejected_df: DataFrame, load_id: str
    ) -> DataFrame:
        reasons_df = rejected_df.select("stream_name", READ_INDEX_COLUMN, "reason")
        combined_df = batch_df.unionByName(reasons_df, allowMissingColumns=True)
        message_count = F.count("ingest_time")
        last_message = F.max(F.struct(*READ_ORDER_COLUMNS))
        reads = combined_df.groupBy("stream_name", READ_INDEX_COLUMN).agg(
            message_count.alias("message_count"),
            (message_count - F.count("reason")).alias("stored_count"),
            F.count("reason").alias("rejected_count"),
            last_message.sequence_no.alias("last_sequence_no"),
            (
                F.unix_millis(F.max(LATEST_PENDING_COLUMN))
                - F.unix_millis(last_message.ingest_time)
            ).alias("behind_ms"),
        )
        previous_reads_df = self._last_reads.read(before=load_id).toDF(
            "earlier_stream", "earlier_reads"
        )
        is_same_stream = F.col("stream_name").eqNullSafe(F.col("earlier_stream"))
        read_no = F.coalesce("earlier_reads", F.lit(0)) + F.col(READ_INDEX_COLUMN) + 1
        return reads.join(previous_reads_df, is_same_stream, "left").withColumn(
            "read_no", read_no
        )
