"""Raise alerts for eligible warnings, add the device location and notify all subscribers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorwatch.functions.text import is_warning_stream
from tremorwatch.jobs.alerting import AlertDispatcher, AlertGateway
from tremorwatch.operators import messages
from tremorwatch.operators.messages import WARNINGS
from tremorwatch.session import cached
from tremorwatch.settings import HOME_COUNTRY
from tremorwatch.streaming.loader import READ_ORDER_COLUMNS
from tremorwatch.streaming.runs import StreamingJob, for_each_batch


class ReferenceData(Protocol):
    """Provides the device registry and subscriber lists, both fetched on every micro-batch."""

    @property
    def devices(self) -> DataFrame: ...

    @property
    def subscriber_lists(self) -> DataFrame: ...


class Notifier(StreamingJob):
    """Populates the alert dispatcher's outbox and deliveries from a stream of result messages.

    If ``gateway`` is given, a micro-batch completes only after its deliveries have been sent. If
    ``cool_down_seconds`` is set, a device can alert again after that interval. On the first run,
    ``earlier_alerts`` seeds the state with another notifier's alert history.
    """

    kind = "notifier"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        reference_data: ReferenceData,
        country: str = HOME_COUNTRY,
        gateway: AlertGateway | None = None,
        cool_down_seconds: int | None = None,
        earlier_alerts: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, base_dir)
        self.desk = AlertDispatcher(spark, base_dir, country, cool_down_seconds)
        if earlier_alerts is not None:
            self.desk.start_from(earlier_alerts)
        self._directory = reference_data
        self._gateway = gateway

    def queries(self, feed: DataFrame) -> Iterator[StreamingQuery]:
        validated_df = messages.validate_results(
            feed.filter(is_warning_stream("stream_name")), WARNINGS
        )
        warnings_df = (
            messages.filter_valid_messages(validated_df)
            .filter(F.col("warning_acceleration").isNotNull())
            .select(*WARNINGS.keys, *READ_ORDER_COLUMNS)
        )
        yield for_each_batch(warnings_df, self.checkpoint("notify"), self._read)

    def _read(self, warnings_df: DataFrame, load_id: str) -> None:
        with cached(warnings_df):
            self.notify(warnings_df, load_id, READ_ORDER_COLUMNS)

    def notify(
        self, warnings_df: DataFrame, load_id: str, order: Sequence[str]
    ) -> None:
        """Raise alerts for one batch of decoded warnings. Idempotent for a given ``load_id``."""
        devices_df = self._directory.devices
        subscriber_lists_df = self._directory.subscriber_lists
        projected_df = warnings_df.select(*WARNINGS.keys, *order)
        self.desk.raise_alerts(
            projected_df, devices_df, subscriber_lists_df, load_id, order
        )
        if self._gateway and self.desk.outbox.has_load(load_id):
            self.desk.send(load_id, self._gateway)
