"""Load validation report for checking that the serving tables received the expected data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from tremorwatch.operators import reports
from tremorwatch.session import run_concurrently
from tremorwatch.settings import utc
from tremorwatch.sources.tables import Table, new_load_id


@dataclass(frozen=True)
class Chart:
    """Selects a device's earliest ``points`` peaks, optionally starting at ``since``."""

    device_id: str
    points: int
    since: datetime | None = None


# Report defaults: the devices whose peaks are charted, and those whose warnings are listed.
STANDARD_CHARTS = (
    Chart("005", 400),
    Chart("007", 400),
    Chart("016", 500, utc("2020-01-05 04:40:00")),
)
WATCHED_DEVICES = ("005", "001")


def write_report(
    peaks_df: DataFrame,
    warnings_df: DataFrame,
    output_dir: str,
    charts: Sequence[Chart] = STANDARD_CHARTS,
    watched_devices: Sequence[str] = WATCHED_DEVICES,
) -> dict[str, Table]:
    """Write the report's four sections as tables in ``output_dir`` and return them by name."""
    series_df = reduce(
        DataFrame.unionByName,
        (
            reports.get_peak_series(peaks_df, c.device_id, c.points, c.since)
            for c in charts
        ),
    )
    sections = {
        "row_counts": reports.table_counts(peaks_df, warnings_df),
        "warned_devices": reports.warned_devices(warnings_df),
        "warning_history": reports.warning_history(warnings_df, watched_devices),
        "series": series_df.sortWithinPartitions("device_id", "point_no"),
    }
    spark = peaks_df.sparkSession
    load_id = new_load_id()
    tables = {
        name: Table(spark, f"{output_dir}/{name}", sections[name].schema)
        for name in sections
    }
    write_tasks = (
        partial(table.replace, sections[name], load_id)
        for name, table in tables.items()
    )
    run_concurrently(spark, *write_tasks)
    return tables
