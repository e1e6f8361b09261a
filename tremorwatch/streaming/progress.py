"""Log streaming query progress for each micro-batch."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import listener

_LOGGER = logging.getLogger(__name__)


class _ProgressLoggingListener(listener.StreamingQueryListener):
    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        _LOGGER.info("%s: started as %s", event.name, event.id)

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        _LOGGER.info(
            "%s: batch %d read %d rows in %.1f s; stream time %s",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration / 1000,
            progress.eventTime.get("max", "not kept"),
        )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        _LOGGER.info("%s: %s", event.id, event.exception or "stopped")


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log the row count and duration of the session's micro-batches within the ``with`` block."""
    progress_listener = _ProgressLoggingListener()
    spark.streams.addListener(progress_listener)
    try:
        yield
    finally:
        spark.streams.removeListener(progress_listener)
