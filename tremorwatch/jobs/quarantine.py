"""Quarantine tables that store invalid input with its raw content and a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch import schemas
from tremorwatch.operators import archive
from tremorwatch.sources.tables import Table

_UNUSABLE_RECORDS_SCHEMA = schemas.struct_of(
    schemas.ARCHIVE_RECORDS, unparsed=schemas.STRING, reason=schemas.STRING
)


def unusable_records(spark: SparkSession, output_dir: str) -> Table:
    """Return the quarantine table for invalid archive records in ``output_dir``."""
    return Table(spark, f"{output_dir}/unusable_records", _UNUSABLE_RECORDS_SCHEMA)


def rejected_readings(spark: SparkSession, output_dir: str) -> Table:
    """Return the quarantine table for rejected sensor messages in ``output_dir``."""
    return Table(spark, f"{output_dir}/rejected_readings", schemas.REJECTED_READINGS)


def rejected_results(spark: SparkSession, output_dir: str) -> Table:
    """Return the quarantine table for rejected peak and warning messages in ``output_dir``."""
    return Table(spark, f"{output_dir}/rejected_results", schemas.REJECTED_RESULTS)


def split_records(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split archive records, typed or parsed from JSON, into valid and quarantined rows."""
    if "unparsed" not in records_df.columns:
        records_df = records_df.withColumn("unparsed", F.lit(None).cast("string"))
    reason = F.when(F.col("unparsed").isNotNull(), "bad_json").otherwise(
        archive.problem()
    )
    valid_df = records_df.filter(
        F.col("unparsed").isNull() & archive.is_valid_record()
    ).drop("unparsed")
    return valid_df, records_df.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )
