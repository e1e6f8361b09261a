"""Lifecycle management for the queries of a streaming job."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import islice
from threading import Event
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorwatch.session import cached, task_count
from tremorwatch.settings import utc
from tremorwatch.sources.feeds import Playback
from tremorwatch.sources.folders import HadoopDirectory
from tremorwatch.streaming.backlog import RateLimitedFeed, ReadLimit

BUCKETS_PER_TASK = 4

_OLDEST = "oldest"


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame, str], None],
    stateful: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch_df, load_id)`` per micro-batch, committing offsets after it returns.

    A retried batch reuses its load ID, which gives exactly-once table writes. The load ID includes
    the query ID, so batches from a new checkpoint never collide with earlier ones.

    A ``stateful`` stream commits state only when its batch is evaluated. Each batch is therefore
    fully materialized exactly once, regardless of ``handler``, which is skipped for empty batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_id = f"{query_id}-{batch_id}"
        if not stateful:
            handler(batch_df, load_id)
            return
        # Spark 4.1 fails to cache the batch of a sort-based aggregate without a projection on top.
        with cached(batch_df.withColumn("_batch_no", F.lit(batch_id))) as cached_df:
            if cached_df.count():
                handler(cached_df.drop("_batch_no"), load_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.start(queryName=checkpoint_path, checkpointLocation=checkpoint_path)


class QueryGroup:
    """Manages a job's queries, ordered upstream first, and stops them when a ``with`` block exits.

    If a query fails to start, the queries already started are stopped.
    """

    def __init__(self, queries: Iterable[StreamingQuery]) -> None:
        self.queries: list[StreamingQuery] = []
        try:
            for query in queries:
                self.queries.append(query)
        except BaseException:
            self.stop()
            raise

    def catch_up(self) -> None:
        """Block until every query has processed all data published so far."""
        for query in self.queries:
            query.processAllAvailable()

    def follow(self, replay_feed: Playback, segments: int | None = None) -> None:
        """Replay up to ``segments`` capture segments (default: all remaining), then stop."""
        with self:
            for _ in islice(replay_feed.publish(), segments):
                # Wait on downstream queries first so each query can process a different segment.
                for query in reversed(self.queries):
                    query.processAllAvailable()
            self.catch_up()

    def wait(self, until: Event) -> None:
        """Block until the event is set or a query terminates, raising its error if it failed."""
        while not until.is_set() and not any(
            query.awaitTermination(1) for query in self.queries
        ):
            continue

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()


class StreamingJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints under ``base_dir``.

    Each micro-batch reads all available data unless ``read_limit`` is set before the first run.
    The limit can be resized between runs, but not added or removed.
    """

    # Jobs of different kinds may share a base directory.
    kind = "job"

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = base_dir
        self.read_limit: ReadLimit | None = None

    @abstractmethod
    def queries(self, feed: DataFrame) -> Iterable[StreamingQuery]:
        """Start the job's queries one at a time, upstream first."""

    def checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    def fixed_at_first_start(self, name: str, value: str) -> str:
        """Persist ``value`` with the checkpoints unless already set; return the stored value."""
        marker_dir = HadoopDirectory(self.spark, self.checkpoint(name))
        if not marker_dir.names():
            HadoopDirectory(self.spark, f"{marker_dir.path}/{value}").create()
        return marker_dir.names()[0]

    def lanes(self) -> int:
        """Return the number of keyed-state buckets, fixed by cluster parallelism on the first run."""
        return int(
            self.fixed_at_first_start(
                "lanes", str(BUCKETS_PER_TASK * task_count(self.spark))
            )
        )

    def start(self, feed: DataFrame, since: datetime | None = None) -> QueryGroup:
        """Start reading the streaming DataFrame ``feed``, or resume from the checkpoint.

        The first run reads from the earliest row, or from rows ingested at or after ``since``. The
        start position is persisted, so a resumed job ignores ``since``.
        """
        requested_position = (
            _OLDEST if since is None else f"{since.astimezone(UTC):%Y%m%dT%H%M%S.%f}"
        )
        start_position = self.fixed_at_first_start("start_position", requested_position)
        if start_position != _OLDEST:
            feed = feed.filter(F.col("ingest_time") >= F.lit(utc(start_position)))
        read_mode = "limited" if self.read_limit else "whole"
        if self.fixed_at_first_start(f"{self.kind}_reads", read_mode) != read_mode:
            raise ValueError(
                f"the job in {self.folder} began without {read_mode} reads"
            )
        return QueryGroup(
            self._behind_inbox(feed) if self.read_limit else self.queries(feed)
        )

    def _behind_inbox(self, feed: DataFrame) -> Iterator[StreamingQuery]:
        """Start the job's queries, then the rate-limiting query that feeds and waits on them."""
        backlog_path = f"{self.folder}/{self.kind}_backlog"
        rate_limited_feed = RateLimitedFeed(
            self.spark, backlog_path, feed.schema, self.read_limit
        )
        query_group = QueryGroup(self.queries(rate_limited_feed.stream()))
        yield from query_group.queries

        def wait_until_processed() -> None:
            query_group.catch_up()
            if not all(query.isActive for query in query_group.queries):
                raise InterruptedError(
                    "the job was stopped; the rest of the backlog keeps waiting"
                )

        admit_batch = partial(
            rate_limited_feed.admit, until_handled=wait_until_processed
        )
        yield for_each_batch(feed, self.checkpoint(f"{self.kind}_admit"), admit_batch)

    def play(
        self,
        replay_feed: Playback,
        segments: int | None = None,
        since: datetime | None = None,
    ) -> None:
        """Start or resume on a replayed capture; stop after ``segments`` segments or at its end."""
        self.start(replay_feed.stream(), since).follow(replay_feed, segments)
