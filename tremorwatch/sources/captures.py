"""Reader for a folder of captured network data, with one Parquet table per input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorwatch import schemas


@dataclass(frozen=True)
class Captures:
    """Reads ``<folder>/<name>.parquet`` with each table's declared schema."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def readings(self) -> DataFrame:
        """The detector's typed input, one row per received sample."""
        return self._read("readings", schemas.READINGS)

    @property
    def reading_messages(self) -> DataFrame:
        """Raw messages from the sensor stream."""
        return self._read("reading_messages", schemas.READING_MESSAGES)

    @property
    def result_messages(self) -> DataFrame:
        """Raw messages from the detector's output streams."""
        return self._read("result_messages", schemas.RESULT_MESSAGES)

    @property
    def result_backlog(self) -> DataFrame:
        """The result messages as a streaming DataFrame, with the full backlog available at start."""
        # A glob pattern lets the path match either a single file or a folder.
        pattern = f"{self.folder}/{{result_messages.parquet}}"
        return self.spark.readStream.schema(schemas.RESULT_MESSAGES).parquet(pattern)

    @property
    def archive_records(self) -> DataFrame:
        """The uploaded records, each with about a second of samples."""
        return self._read("archive_records", schemas.ARCHIVE_RECORDS)

    @property
    def stored_peaks(self) -> DataFrame:
        """The serving table of peaks."""
        return self._read("stored_peaks", schemas.STORED_PEAKS)

    @property
    def stored_warnings(self) -> DataFrame:
        """The serving table of warnings."""
        return self._read("stored_warnings", schemas.STORED_WARNINGS)

    @property
    def devices(self) -> DataFrame:
        """The device registry with its history."""
        return self._read("devices", schemas.DEVICES)

    @property
    def sent_alerts(self) -> DataFrame:
        """The log of alerts from earlier runs."""
        return self._read("sent_alerts", schemas.SENT_ALERTS)

    @property
    def shaking_labels(self) -> DataFrame:
        """Analyst-assigned labels for short intervals of readings."""
        return self._read("shaking_labels", schemas.SHAKING_LABELS)

    @property
    def subscriber_lists(self) -> DataFrame:
        """Comma-separated phone numbers and e-mail addresses."""
        return self._read("subscriber_lists", schemas.SUBSCRIBER_LISTS)
