"""Turn warnings into alerts, compose two messages per alert and fan them out to subscribers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorwatch.functions.text import SHORT_ALERT_TEXT, alert_text, split_endpoints
from tremorwatch.functions.times import floor_time, plus_seconds
from tremorwatch.operators import registry
from tremorwatch.operators.crowds import join_lookup
from tremorwatch.operators.first_arrival import aggregate_first_arrival_windows
from tremorwatch.operators.ordered import (
    add_running_aggregates,
    max_before,
    add_row_numbers,
)
from tremorwatch.session import broadcast_if_small, materialize, task_count
from tremorwatch.settings import HOME_COUNTRY

ENDPOINTS_PER_PAGE = 1_000


def filter_timed_warnings(warnings: DataFrame) -> DataFrame:
    """Return the warnings with a non-null ``warning_time``."""
    return warnings.filter(F.col("warning_time").isNotNull())


def get_first_warning_per_device(
    warnings: DataFrame, order: Sequence[str] = ("warning_time",)
) -> DataFrame:
    """Return each device's first warning by ``order``, which becomes its alert.

    Uses an aggregate rather than a ranking window, so a hot key is reduced before the shuffle.
    """
    other_cols = [
        name for name in warnings.columns if name not in ("device_id", *order)
    ]
    first = F.min(F.struct(*order, *other_cols)).alias("first")
    return (
        filter_timed_warnings(warnings)
        .groupBy("device_id")
        .agg(first)
        .select("device_id", "first.*")
    )


def exclude_alerted_devices(
    df: DataFrame, alerted: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Drop the rows of devices that have already alerted, ignoring alerts before ``since``."""
    if since is not None:
        alerted = alerted.filter(F.col("warning_time") >= F.lit(since))
    alerted_devices = alerted.select("device_id").distinct()
    return join_lookup(df, alerted_devices, ["device_id"], alerted.count(), "left_anti")


def apply_cooldown(warnings: DataFrame, cooldown_seconds: int = 60) -> DataFrame:
    """Return the stored warnings that trigger alerts, at most one per device and cooldown period.

    Suppressed warnings don't extend the cooldown, so it is computed as a first-arrival window.
    """
    candidates = filter_timed_warnings(warnings).withColumn(
        "first", F.struct("warning_time", "id", "warning_acceleration")
    )
    alerts = aggregate_first_arrival_windows(
        candidates, ["device_id"], "warning_time", [cooldown_seconds], {"first": F.min}
    ).select("device_id", "first.*")
    numbered = add_row_numbers(
        materialize(alerts), ["device_id"], ["warning_time"], "alert_no"
    )
    return numbered.withColumn("alert_no", F.col("alert_no").cast("int"))


def latest_alerts(alerted: DataFrame) -> DataFrame:
    """Return the latest ``warning_time`` for each device."""
    return alerted.groupBy("device_id").agg(F.max("warning_time").alias("warning_time"))


def apply_cooldown_in_order(
    warnings: DataFrame,
    last_alerts: DataFrame,
    order: Sequence[str],
    cooldown_seconds: int,
) -> DataFrame:
    """Return the warnings that trigger alerts when processed in ``order``, given ``last_alerts``.

    A warning triggers an alert if it is at least one cooldown after its device's last alert, whose
    time becomes its ``previous_time``. Only warnings newer than all preceding ones can qualify, and
    those are in time order, so their cooldowns can be computed as first-arrival windows.
    """
    time = F.col("warning_time")
    last_time = F.col("last_time")
    keys = ["device_id"]
    lookup = last_alerts.select("device_id", time.alias("last_time"))
    eligible = materialize(
        join_lookup(
            filter_timed_warnings(warnings), lookup, keys, lookup.count(), "left"
        ).filter(
            last_time.isNull() | (time >= plus_seconds(last_time, cooldown_seconds))
        )
    )
    count = eligible.count()
    running_aggs = {"previous_time": max_before(time)}
    row_struct = F.struct(time, *eligible.drop("device_id", "warning_time").columns)
    in_order = add_running_aggregates(
        eligible, keys, order, running_aggs, count
    ).filter(F.isnull("previous_time") | (time > F.col("previous_time")))
    packed = in_order.withColumn("row", row_struct)
    durations = [cooldown_seconds]
    first_rows = aggregate_first_arrival_windows(
        packed, keys, "warning_time", durations, {"row": F.min}
    )
    alerts = add_running_aggregates(
        first_rows.select(*keys, "row.*"), keys, ["warning_time"], running_aggs, count
    )
    return alerts.select(
        *warnings.columns, F.coalesce("previous_time", last_time).alias("previous_time")
    )


def upsert_latest_alerts(
    existing: DataFrame, warnings: DataFrame, rearm_date: datetime
) -> DataFrame:
    """Upsert each device's latest alert from ``warnings`` and tag each row with its ``outcome``.

    A device alerts on its first warning since ``rearm_date``, unless it already has since then.
    """
    previous = existing.groupBy("device_id").agg(
        F.max("warning_time").alias("previous_time")
    )
    candidates = (
        warnings.filter(F.col("warning_time") >= F.lit(rearm_date))
        .groupBy("device_id")
        .agg(F.min("warning_time").alias("candidate"))
    )
    previous_time = F.col("previous_time")
    candidate = F.col("candidate")
    outcome = (
        F.when(previous_time.isNull(), "inserted")
        .when(candidate.isNotNull() & (previous_time < F.lit(rearm_date)), "updated")
        .otherwise("kept")
    )
    return previous.join(candidates, "device_id", "full").select(
        "device_id",
        F.when(outcome == "kept", previous_time)
        .otherwise(candidate)
        .alias("warning_time"),
        previous_time,
        outcome.alias("outcome"),
    )


def locate_warnings(
    warnings: DataFrame, devices: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Add the device's registry entry and coordinates as of the second of each warning."""
    return registry.join_registry_as_of(
        warnings, devices, floor_time("warning_time", 1), country
    )


def compose_messages(located_alerts: DataFrame) -> DataFrame:
    """Return two rows per located alert: ``message_no`` 1 is the short text and 2 the details."""
    texts = F.create_map(F.lit(1), F.lit(SHORT_ALERT_TEXT), F.lit(2), alert_text())
    return located_alerts.select("*", F.explode(texts).alias("message_no", "message"))


def build_message_keys(alerts: DataFrame) -> DataFrame:
    """Explode each alert into ``message_no`` 1 and 2, for routing messages without their text."""
    return alerts.withColumn("message_no", F.explode(F.lit([1, 2])))


def get_distinct_endpoints(subscriber_lists: DataFrame) -> DataFrame:
    """Return the distinct ``protocol`` and ``endpoint`` pairs across all subscriber lists."""
    by_protocol = F.create_map(F.lit("sms"), "numbers", F.lit("email"), "emails")
    return (
        subscriber_lists.select(F.explode(by_protocol).alias("protocol", "listed"))
        .select("protocol", F.explode(split_endpoints("listed")).alias("endpoint"))
        .distinct()
    )


def fan_out_messages(
    messages: DataFrame, endpoints: DataFrame, page_size: int = ENDPOINTS_PER_PAGE
) -> DataFrame:
    """Return one delivery per message and endpoint.

    Endpoints are counted and hashed into pages of about ``page_size``, and each message is joined
    to each page, so the fan-out is distributed across tasks regardless of which side is larger.
    """
    endpoint_count = endpoints.count()
    page_count = max(1, math.ceil(endpoint_count / page_size))
    recipient = F.struct("protocol", "endpoint")
    pages = endpoints.groupBy(
        F.pmod(F.hash(recipient), F.lit(page_count)).alias("page")
    ).agg(F.collect_list(recipient).alias("members"))
    paged = messages.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.lit(page_count - 1)))
    )
    repartitioned = paged.repartition(
        task_count(messages.sparkSession), "device_id", "page"
    )
    return repartitioned.join(broadcast_if_small(pages, endpoint_count), "page").select(
        "device_id", "message_no", F.inline("members"), "warning_time"
    )
