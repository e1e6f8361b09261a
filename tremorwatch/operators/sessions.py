"""Skew-resistant, gap-based sessionization, per key or global."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.functions.times import HOUR, plus_seconds, time_cell
from tremorwatch.operators.ordered import BLOCK_COLUMN

Measures = Mapping[str, Callable[[str], Column]]


def build_aggregates(measures: Measures) -> list[Column]:
    """Build one aggregate expression per measure, aliased to its column name."""
    return [agg_func(name).alias(name) for name, agg_func in measures.items()]


def _merge_in_blocks(
    spans_df: DataFrame, keys: Sequence[str], gap_seconds: int, measures: Measures
) -> DataFrame:
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy("first_time")
    is_same_session = F.col("first_time") <= plus_seconds(
        F.lag("last_time").over(block_window), gap_seconds
    )
    return (
        spans_df.withColumn("_starts", F.when(is_same_session, 0).otherwise(1))
        .withColumn("_session", F.sum("_starts").over(block_window))
        .groupBy(*keys, BLOCK_COLUMN, "_session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *build_aggregates(measures),
        )
        .drop("_session")
    )


def sessionize(
    spans_df: DataFrame, keys: Sequence[str], gap_seconds: int, measures: Measures
) -> DataFrame:
    """Merge each key's spans into sessions, splitting at gaps longer than ``gap_seconds``.

    A span runs from ``first_time`` to ``last_time``. A key's spans must not overlap or cross an
    hour boundary; aggregating by timestamp, or by time buckets no longer than the gap, produces
    such spans. ``measures`` maps the remaining columns to their aggregate functions.

    Sessions are first built within each hour. Only those near an hour boundary, at most two per
    hour, are then merged in a window over the entire key.
    """
    hourly_df = _merge_in_blocks(
        spans_df.withColumn(BLOCK_COLUMN, time_cell("first_time", HOUR)),
        keys,
        gap_seconds,
        measures,
    )
    is_final = time_cell(plus_seconds("first_time", -gap_seconds), HOUR) == time_cell(
        plus_seconds("last_time", gap_seconds), HOUR
    )
    regrouped_df = hourly_df.withColumn(
        BLOCK_COLUMN, F.when(is_final, F.col(BLOCK_COLUMN))
    )
    return _merge_in_blocks(regrouped_df, keys, gap_seconds, measures).drop(
        BLOCK_COLUMN
    )
