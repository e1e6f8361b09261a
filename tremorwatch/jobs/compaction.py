"""Compact the JSON archive into a validated, deduplicated Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch import schemas
from tremorwatch.functions.times import floor_epoch_to_second
from tremorwatch.jobs import quarantine
from tremorwatch.operators.archive import DEVICE_KEY
from tremorwatch.session import materialize
from tremorwatch.sources.json_archive import JsonArchive
from tremorwatch.sources.tables import Table, new_load_id

_COMPACTED_SCHEMA = schemas.struct_of(
    schemas.ARCHIVE_RECORDS, record_second=schemas.TIMESTAMP, copies=schemas.LONG
)


class Compaction:
    """Maintains ``kept``, partitioned by country and UTC day, and ``unusable`` in ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.kept = Table(
            spark,
            f"{output_dir}/records",
            _COMPACTED_SCHEMA,
            "record_second",
            ["country"],
        )
        self.unusable = quarantine.unusable_records(spark, output_dir)

    def run(self, source: JsonArchive) -> None:
        """Rebuild both tables. ``copies`` counts the exact duplicates dropped for each record."""
        valid_records, invalid_records = quarantine.split_records(
            materialize(source.read())
        )
        deduplicated = (
            valid_records.groupBy(*schemas.ARCHIVE_RECORDS.names)
            .agg((F.count("*") - 1).alias("copies"))
            .withColumn("record_second", floor_epoch_to_second(F.col("record_t")))
        )
        load_id = new_load_id()
        self.unusable.replace(invalid_records, load_id)
        self.kept.replace(deduplicated, load_id)

    def accounts(self) -> DataFrame:
        """Return per-device reconciliation counts, computed from the output tables."""
        compacted = self.kept.read().select(
            *DEVICE_KEY, "copies", F.array_size("y").alias("samples")
        )
        quarantined = self.unusable.read().select(*DEVICE_KEY, "reason")
        duplicate_count = F.coalesce(F.sum("copies"), F.lit(0))
        return (
            compacted.unionByName(quarantined, allowMissingColumns=True)
            .groupBy(*DEVICE_KEY)
            .agg(
                (F.count("*") + duplicate_count).alias("records_read"),
                F.count("reason").alias("quarantined"),
                duplicate_count.alias("copies"),
                F.count("samples").alias("kept"),
                F.coalesce(F.sum("samples"), F.lit(0)).alias("samples_kept"),
            )
        )
