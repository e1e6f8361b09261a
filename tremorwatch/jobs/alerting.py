"""Alert persistence: the outbox, the deliveries and per-device alert state."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tremorwatch import schemas
from tremorwatch.operators import alerts
from tremorwatch.operators.crowds import join_lookup
from tremorwatch.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, struct_of
from tremorwatch.session import cached, materialize
from tremorwatch.settings import HOME_COUNTRY
from tremorwatch.sources.tables import StateTable, Table, new_load_id

# Sends each delivery by SMS or e-mail, according to its ``protocol``.
AlertGateway = Callable[[Iterable[Row]], None]

_OUTBOX_SCHEMA = struct_of(
    device_id=STRING,
    message_no=INT,
    warning_time=TIMESTAMP,
    message=STRING,
    warning_acceleration=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
_POSTED_SCHEMA = struct_of(_OUTBOX_SCHEMA, sequence_no=LONG, previous_time=TIMESTAMP)
_DELIVERIES_SCHEMA = struct_of(
    device_id=STRING,
    message_no=INT,
    protocol=STRING,
    endpoint=STRING,
    warning_time=TIMESTAMP,
)
_ALERT_RECORD_SCHEMA = struct_of(
    schemas.SENT_ALERTS, previous_time=TIMESTAMP, outcome=STRING
)


class AlertDispatcher:
    """Maintains the ``outbox`` and ``deliveries`` tables in ``output_dir``.

    Each device's latest alert is persisted across restarts. A device alerts only once, unless
    ``cool_down_seconds`` is set: then a warning that long after its last alert triggers another.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        country: str = HOME_COUNTRY,
        cool_down_seconds: int | None = None,
    ) -> None:
        if cool_down_seconds is not None and cool_down_seconds < 1:
            raise ValueError(
                f"a cool-down must last at least a second, got {cool_down_seconds}"
            )
        self.outbox = Table(spark, f"{output_dir}/outbox", _OUTBOX_SCHEMA)
        self.deliveries = Table(spark, f"{output_dir}/deliveries", _DELIVERIES_SCHEMA)
        self._posted = Table(spark, self.outbox.path, _POSTED_SCHEMA)
        self._latest = StateTable(
            spark,
            f"{output_dir}/latest_alerts",
            schemas.SENT_ALERTS,
            alerts.latest_alerts,
        )
        self._country = country
        self._cool_down = cool_down_seconds

    def start_from(self, sent_alerts: DataFrame) -> None:
        """Seed the alert state from a previous notifier's alerts, unless state already exists."""
        if not self._latest.load_ids():
            self._latest.update(alerts.latest_alerts(sent_alerts), "earlier")

    def raise_alerts(
        self,
        warnings: DataFrame,
        devices: DataFrame,
        subscriber_lists: DataFrame,
        load_id: str,
        order: Sequence[str] = ("warning_time",),
    ) -> None:
        """Evaluate warnings in ``order`` and write their alerts, with locations, to the outbox.

        Deliveries and state derive from the committed outbox, so they are recovered after a failure.
        """
        self._follow_up(subscriber_lists)
        if self._posted.has_load(load_id) or warnings.isEmpty():
            return
        latest_alerts = self._latest.read()
        if self._cool_down:
            eligible = alerts.apply_cooldown_in_order(
                warnings, latest_alerts, order, self._cool_down
            )
        else:
            eligible = alerts.exclude_alerted_devices(
                alerts.get_first_warning_per_device(warnings, order), latest_alerts
            )
        with cached(eligible):
            if eligible.count():
                messages = alerts.compose_messages(
                    alerts.locate_warnings(eligible, devices, self._country)
                )
                missing_columns = {
                    name: F.lit(None)
                    for name in _POSTED_SCHEMA.names
                    if name not in messages.columns
                }
                self._posted.append(messages.withColumns(missing_columns), load_id)
        self._follow_up(subscriber_lists)

    def _follow_up(self, subscriber_lists: DataFrame) -> None:
        ids_newest_first = reversed(self._posted.load_ids())
        pending_ids = takewhile(
            lambda posted_id: not self.deliveries.has_load(posted_id), ids_newest_first
        )
        for load_id in reversed(list(pending_ids)):
            messages = self._posted.read_load(load_id)
            self._latest.update(messages.filter("message_no = 1"), load_id)
            self.deliveries.append(
                alerts.fan_out_messages(
                    messages, alerts.get_distinct_endpoints(subscriber_lists)
                ),
                load_id,
            )

    def traced_alerts(self) -> DataFrame:
        """Return one row per alert, with ``previous_time`` and its message's ``sequence_no``."""
        return (
            self._posted.read().filter("message_no = 1").drop("message_no", "message")
        )

    def located_alerts(self) -> DataFrame:
        """Return one row per alert, with its time, acceleration and coordinates."""
        return self.traced_alerts().drop("sequence_no", "previous_time")

    def send(self, load_id: str, gateway: AlertGateway) -> None:
        """Send one load's deliveries, with their message text, via ``gateway`` on the executors.

        Each endpoint receives an alert's short message before its detail message. Delivery is
        at-least-once because retried tasks resend, so the gateway should deduplicate.
        """
        message_key = ["device_id", "warning_time", "message_no"]
        messages = self.outbox.read_load(load_id).select(*message_key, "message")
        deliveries = self.deliveries.read_load(load_id)
        partition_key = ["device_id", "protocol", "endpoint"]
        (
            join_lookup(
                deliveries, messages, message_key, messages.count(), has_copies=False
            )
            .repartition(*partition_key)
            .sortWithinPartitions(*partition_key, "warning_time", "message_no")
            .foreachPartition(gateway)
        )


def deliver_unsent(
    warnings: DataFrame,
    sent_alerts: DataFrame,
    subscriber_lists: DataFrame,
    output_dir: str,
) -> Table:
    """Write deliveries for the first warning of each device with no sent alert or late delivery.

    Returns the table of these late deliveries in ``output_dir``.
    """
    deliveries = Table(
        warnings.sparkSession, f"{output_dir}/late_deliveries", _DELIVERIES_SCHEMA
    )
    alerted_devices = sent_alerts.select("device_id").union(
        deliveries.read().select("device_id")
    )
    first_warnings = alerts.get_first_warning_per_device(
        warnings.select("device_id", "warning_time")
    )
    message_keys = alerts.build_message_keys(
        alerts.exclude_alerted_devices(first_warnings, alerted_devices)
    )
    deliveries.append(
        alerts.fan_out_messages(
            message_keys, alerts.get_distinct_endpoints(subscriber_lists)
        ),
        new_load_id(),
    )
    return deliveries


def merge_sent_alerts(
    warnings: DataFrame, sent_alerts: DataFrame, rearm_date: datetime, output_dir: str
) -> Table:
    """Upsert new alerts into the table in ``output_dir``, one row per device, and return it.

    On first use the table is seeded from the ``sent_alerts`` log. A row's ``outcome`` and
    ``previous_time`` describe its most recent change.
    """
    table = Table(
        warnings.sparkSession, f"{output_dir}/alerted_devices", _ALERT_RECORD_SCHEMA
    )
    empty_warnings = warnings.filter("false")
    table.replace(
        alerts.upsert_latest_alerts(sent_alerts, empty_warnings, rearm_date), "start"
    )
    merged = alerts.upsert_latest_alerts(table.read(), warnings, rearm_date)
    table.upsert(
        materialize(merged.filter("outcome != 'kept'")), ["device_id"], new_load_id()
    )
    return table
