"""End-to-end streaming pipeline that runs the detector, loader and notifier as one job."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tremorwatch.functions.text import WARNING_STREAM_PATTERN
from tremorwatch.jobs.alerting import AlertGateway
from tremorwatch.operators.detection import EMISSION_ORDER
from tremorwatch.operators.messages import PEAKS, WARNINGS
from tremorwatch.settings import (
    HOME_COUNTRY,
    DEFAULT_RULE,
    DEFAULT_STREAMS,
    StreamNames,
    WarningRule,
)
from tremorwatch.sources.database import Database
from tremorwatch.sources.feeds import Sink
from tremorwatch.streaming.detector import Detector
from tremorwatch.streaming.loader import Loader
from tremorwatch.streaming.notifier import ReferenceData, Notifier
from tremorwatch.streaming.runs import StreamingJob


class LiveSystem(StreamingJob):
    """Processes sensor messages into stored results and location-enriched alerts.

    The detector passes warnings directly to the notifier in the same micro-batch, so alerts don't
    wait for the output streams or the loader. With ``low_latency``, they don't wait for the audit
    write either.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        reference_data: ReferenceData,
        rule: WarningRule = DEFAULT_RULE,
        country: str = HOME_COUNTRY,
        database: Database | None = None,
        gateway: AlertGateway | None = None,
        streams: StreamNames = DEFAULT_STREAMS,
        range_seconds: int = 1,
        cool_down_seconds: int | None = None,
        earlier_alerts: DataFrame | None = None,
        sink: Sink | None = None,
        low_latency: bool = False,
    ) -> None:
        super().__init__(spark, job_dir)
        self._streams = streams
        self.loader = Loader(spark, job_dir, streams, database=database)
        self.notifier = Notifier(
            spark,
            job_dir,
            reference_data,
            country,
            gateway,
            cool_down_seconds,
            earlier_alerts,
        )
        send_alerts = partial(self.notifier.notify, order=EMISSION_ORDER)
        # Warnings from a drill are stored but don't trigger alerts.
        on_warnings = (
            send_alerts if re.search(WARNING_STREAM_PATTERN, streams.warnings) else None
        )
        self.detector = Detector(
            spark,
            job_dir,
            rule,
            streams,
            range_seconds,
            sink=sink,
            on_warnings=on_warnings,
            low_latency=low_latency,
        )

    def queries(self, feed_df: DataFrame) -> Iterator[StreamingQuery]:
        peaks_table = self.detector.peak_stream
        warnings_table = self.detector.warning_stream
        yield from self.detector.queries(feed_df)
        # Messages are routed by stream name, so streams that share a name must be loaded together.
        if (
            self._streams.peaks == self._streams.warnings
            or self.loader.began_on_mixed_feed()
        ):
            yield from self.loader.queries(
                peaks_table.stream().unionByName(warnings_table.stream())
            )
        else:
            yield from self.loader.queries(warnings_table.stream(), only=WARNINGS)
            yield from self.loader.queries(peaks_table.stream(), only=PEAKS)
