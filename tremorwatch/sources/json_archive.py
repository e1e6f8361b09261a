"""Sensor archive stored as JSON Lines, partitioned by country and date range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch import schemas
from tremorwatch.functions.times import is_valid_epoch, floor_epoch_to_second, utc_date
from tremorwatch.operators import archive
from tremorwatch.settings import Period, utc

_PARTITION_COLUMNS = ("region", "days")
_UNDATED_PARTITION = "undated"
_STORAGE_SCHEMA = schemas.struct_of(
    schemas.ARCHIVE_RECORDS,
    unparsed=schemas.STRING,
    **dict.fromkeys(_PARTITION_COLUMNS, schemas.STRING),
)


def _format_utc_date(timestamp: Column | datetime) -> Column:
    return utc_date(F.lit(timestamp)).cast("string")


def _prune_partitions(
    df: DataFrame, country: str | None, period: Period | None
) -> DataFrame:
    if country is not None:
        df = df.filter(F.nvl("region", F.lit("")) == F.url_encode(F.lit(country)))
    if period is not None:
        date_range = F.col("days")
        overlaps_period = (
            F.substring_index(date_range, "_", -1) >= _format_utc_date(period.start)
        ) & (F.substring_index(date_range, "_", 1) <= _format_utc_date(period.end))
        df = df.filter((date_range == _UNDATED_PARTITION) | overlaps_period)
    return df


@dataclass(frozen=True)
class JsonArchive:
    """Archive of records stored under ``<path>/region=<country>/days=<first>_<last>``.

    Records are partitioned by the UTC dates of their first and last samples, so partition pruning
    never misses a record that spans several days. Reads return the record columns plus
    ``unparsed``, the raw text of any line that doesn't match the schema.
    """

    spark: SparkSession
    path: str

    def add(self, records_df: DataFrame) -> None:
        """Append records to the archive as partitioned JSON files."""
        record_t = F.col("record_t")
        first_sample_t = F.least(
            F.when(archive.is_valid_record(), archive.sample_time(0)), record_t
        )
        date_range = F.concat_ws(
            "_",
            _format_utc_date(floor_epoch_to_second(first_sample_t)),
            _format_utc_date(floor_epoch_to_second(record_t)),
        )
        output_df = records_df.select(
            *schemas.ARCHIVE_RECORDS.names,
            F.url_encode("country").alias("region"),
            F.when(is_valid_epoch(record_t), date_range)
            .otherwise(_UNDATED_PARTITION)
            .alias("days"),
        )
        output_df.hint("rebalance", *_PARTITION_COLUMNS).write.partitionBy(
            *_PARTITION_COLUMNS
        ).json(self.path, "append")

    def read(
        self, country: str | None = None, period: Period | None = None
    ) -> DataFrame:
        """Read the partitions that may contain samples for ``country`` and ``period``.

        This only prunes partitions, so the result also includes nearby and undated records.
        """
        records_df = self.spark.read.json(
            self.path, _STORAGE_SCHEMA, columnNameOfCorruptRecord="unparsed"
        )
        return _prune_partitions(records_df, country, period).drop(*_PARTITION_COLUMNS)

    def bytes_per_day(self, country: str, period: Period) -> dict[datetime, int]:
        """Return the size of the dated partitions :meth:`read` scans, keyed and sorted by end date."""
        files_df = self.spark.read.load(self.path, "binaryFile")
        if "days" not in files_df.columns:
            return {}
        files_df = files_df.withColumns(
            {name: F.col(name).cast("string") for name in _PARTITION_COLUMNS}
        )
        dated_files_df = _prune_partitions(files_df, country, period).filter(
            F.col("days") != _UNDATED_PARTITION
        )
        daily_sizes = (
            dated_files_df.groupBy(F.substring_index("days", "_", -1))
            .sum("length")
            .collect()
        )
        return {utc(day): size for day, size in sorted(daily_sizes)}

    def fetch(
        self, country: str, device_ids: Sequence[str], period: Period
    ) -> DataFrame:
        """Return the given devices' unmodified records whose ``record_t`` is within ``period``."""
        return (
            self.read(country, period)
            .filter(
                (F.col("country") == country) & F.col("device_id").isin(*device_ids)
            )
            .filter(archive.in_period(F.col("record_t"), period))
            .select(*schemas.ARCHIVE_RECORDS.names)
        )
