"""Backfills from the archive: run the full pipeline as one batch, or recompute only the peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch.functions.times import utc_date
from tremorwatch.jobs import quarantine
from tremorwatch.jobs.alerting import AlertDispatcher
from tremorwatch.operators import archive, detection, registry
from tremorwatch.operators.crowds import join_lookup
from tremorwatch.operators.messages import PEAKS, WARNINGS
from tremorwatch.session import run_concurrently, materialize
from tremorwatch.settings import (
    HOME_COUNTRY,
    DEFAULT_RULE,
    DEFAULT_SELECTION,
    ArchiveSelection,
    WarningRule,
)
from tremorwatch.sources.serving import ServingTable
from tremorwatch.sources.tables import new_load_id


def _materialize_peaks(samples: DataFrame) -> DataFrame:
    return materialize(
        detection.to_stored_peaks(detection.aggregate_sample_peaks(samples))
    )


class Backfill:
    """Builds serving tables and alerts in ``output_dir`` from archive records."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        selection: ArchiveSelection = DEFAULT_SELECTION,
        rule: WarningRule = DEFAULT_RULE,
    ) -> None:
        self.unusable = quarantine.unusable_records(spark, output_dir)
        self.peaks = ServingTable(spark, output_dir, PEAKS)
        self.warnings = ServingTable(spark, output_dir, WARNINGS)
        self.desk = AlertDispatcher(spark, output_dir, selection.country)
        self._selection = selection
        self._rule = rule

    def run(
        self, records: DataFrame, devices: DataFrame, subscriber_lists: DataFrame
    ) -> None:
        """Rebuild the rows for the selected devices and period, leaving other rows unchanged.

        Raises an alert for each device that has a warning and no previous alert.
        """
        load_id = new_load_id()
        valid_records, invalid_records = quarantine.split_records(
            archive.select_records(records, devices, self._selection)
        )

        def merge_quarantined(existing: DataFrame) -> DataFrame:
            superseded = archive.select_records(existing, devices, self._selection)
            return existing.exceptAll(superseded).unionByName(invalid_records)

        spark = records.sparkSession
        peaks, _ = run_concurrently(
            spark,
            lambda: _materialize_peaks(
                archive.extract_samples(valid_records, self._selection.period)
            ),
            lambda: self.unusable.merge(invalid_records, load_id, merge_quarantined),
        )
        warnings = materialize(detection.warnings(peaks, self._rule))
        run_concurrently(
            spark,
            lambda: self.desk.raise_alerts(
                warnings, devices, subscriber_lists, load_id
            ),
            lambda: self._store(self.warnings, warnings, devices, load_id),
            lambda: self._store(self.peaks, peaks, devices, load_id),
        )

    def summary(self) -> DataFrame:
        """Return each alert with the number of warnings stored for its device."""
        counts = (
            self.warnings.read()
            .groupBy("device_id")
            .agg(F.count("*").alias("warning_count"))
        )
        return counts.join(self.desk.located_alerts(), "device_id")

    def _store(
        self, table: ServingTable, new_rows: DataFrame, devices: DataFrame, load_id: str
    ) -> None:
        """Replace the selected rows with ``new_rows``, assigning ids above all retained ids."""
        if not table.load_ids():
            table.refill(new_rows, load_id)
            return
        selection = self._selection
        time_col = table.kind.time
        entries = registry.get_entries_as_of(
            devices, selection.registry_date, selection.country
        )
        if selection.device_id is not None:
            entries = entries.filter(F.col("device_id") == selection.device_id)
        device_ids = entries.select("device_id").distinct()
        start = selection.period.start.replace(microsecond=0)
        end = selection.period.end
        in_period = (F.col(time_col) >= start) & (F.col(time_col) < end)
        device_count = device_ids.count()

        def exclude_selection(existing: DataFrame) -> DataFrame:
            return join_lookup(
                existing,
                device_ids,
                ["device_id"],
                device_count,
                "left_anti",
                in_period,
            )

        last_id = exclude_selection(table.read()).agg(F.max("id")).first()[0] or 0
        superseded = join_lookup(
            table.read(),
            device_ids,
            ["device_id"],
            device_count,
            "left_semi",
            in_period,
        )
        table.merge(
            superseded.select(time_col).union(new_rows.select(time_col)),
            load_id,
            lambda existing: exclude_selection(existing).unionByName(
                table.with_ids(new_rows, last_id + 1)
            ),
        )


def replace_device_days(
    peaks: ServingTable, records: DataFrame, load_id: str, country: str = HOME_COUNTRY
) -> None:
    """Recompute peaks from the archive and overwrite existing rows for the same device and day.

    The new rows get new ids. A rerun with the same ``load_id`` is a no-op.
    """
    if peaks.has_load(load_id):
        return
    new_peaks = _materialize_peaks(
        archive.flatten(records.filter(F.col("country") == country))
    )
    peak_date = utc_date("acceleration_time")
    device_days = materialize(
        new_peaks.select("device_id", peak_date.alias("peak_date")).distinct()
    )

    def merge_peaks(existing: DataFrame) -> DataFrame:
        dated_peaks = existing.withColumn("peak_date", peak_date)
        join_keys = device_days.columns
        retained = join_lookup(
            dated_peaks, device_days, join_keys, device_days.count(), "left_anti"
        )
        return retained.drop("peak_date").unionByName(
            peaks.with_ids(new_peaks, peaks.last_id() + 1)
        )

    peaks.merge(new_peaks, load_id, merge_peaks)
