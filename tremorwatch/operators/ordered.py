"""Skew-resistant window operations that avoid processing an entire key in a single task.

``Window.partitionBy("device_id")`` sorts a device's entire history in one task, and one device
may account for a third of a table. These operators split each key's ordered rows into *blocks*,
process each block separately, and propagate only a few rows per block to subsequent blocks.

When the row count per time interval is bounded (one peak per second), the caller supplies a time
bucket as the block. Otherwise blocks are ranges of roughly equal size; see
:func:`assign_range_partitions`. It scans the input more than once, so expensive inputs should be
materialized first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tremorwatch.functions.arrays import evaluated_once
from tremorwatch.functions.times import plus_seconds, time_cell
from tremorwatch.session import (
    MAX_BLOCK_ROWS,
    MIN_BLOCK_ROWS,
    materialize,
    get_setting,
    task_count,
)

BLOCK_COLUMN = "_block"

_SAMPLES_PER_BLOCK = 100


def choose_block_count(df: DataFrame, row_count: int) -> int:
    """Choose one block per task, subject to the configured minimum and maximum block sizes."""
    spark = df.sparkSession
    max_useful_blocks = math.ceil(row_count / get_setting(spark, MIN_BLOCK_ROWS))
    min_required_blocks = math.ceil(row_count / get_setting(spark, MAX_BLOCK_ROWS))
    return max(1, min_required_blocks, min(task_count(spark), max_useful_blocks))


def _compute_range_bounds(
    keys_df: DataFrame, row_count: int, block_count: int
) -> tuple[Column, bool]:
    """Return sampled range bounds as a sorted literal array, and whether it has duplicates."""
    fraction = min(1.0, block_count * _SAMPLES_PER_BLOCK / row_count)
    sample_df = keys_df.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list("key")).alias("probes")
    )
    sample_size = F.size("probes").cast("long")
    bounds = F.array_compact(
        F.transform(
            F.sequence(F.lit(1), F.lit(block_count - 1)),
            lambda block_id: F.get(
                "probes", (block_id * sample_size / block_count).cast("int")
            ),
        )
    )
    bounds_json, has_duplicates = sample_df.select(
        F.to_json(bounds), bounds != F.array_distinct(bounds)
    ).first()
    return (
        F.sort_array(
            F.from_json(F.lit(bounds_json), ArrayType(keys_df.schema["key"].dataType))
        ),
        has_duplicates,
    )


@dataclass(frozen=True)
class RangePartitions:
    """Rows tagged with their range ID in ``BLOCK_COLUMN``, and the number of ranges."""

    rows: DataFrame
    count: int

    def partitioned(self) -> DataFrame:
        """Repartition the rows into one partition per range, in range order."""
        return self.rows.repartitionById(self.count, BLOCK_COLUMN)


def assign_range_partitions(
    df: DataFrame,
    order: Sequence[str],
    folded: DataFrame | None = None,
    row_count: int | None = None,
) -> RangePartitions:
    """Assign rows to contiguous, roughly equal-sized ranges of the sort key ``order``.

    Unlike with ``repartitionByRange``, the bounds are literals in the plan, so every branch and
    every retried task sees the same ranges. The bounds are estimated; a poor estimate can cause
    skew but never affects correctness.

    Rows with equal sort keys share a range. If one key is frequent enough to fill a range,
    ``folded`` is partitioned instead, when provided. It holds the same rows pre-aggregated by sort
    key, which costs another shuffle. Pass an approximate ``row_count`` to skip the counting pass.
    """
    row_count = df.count() if row_count is None else row_count
    block_count = choose_block_count(df, row_count)
    if block_count == 1:
        return RangePartitions(df.withColumn(BLOCK_COLUMN, evaluated_once(F.lit(0))), 1)

    sort_key = F.struct(*order)
    block_id = F.col(BLOCK_COLUMN)
    bounds, has_hot_key = _compute_range_bounds(
        df.select(sort_key.alias("key")), row_count, block_count
    )
    blocks_df = (folded if has_hot_key and folded is not None else df).withColumn(
        BLOCK_COLUMN, F.lit(0)
    )
    # Binary search with one projection per step, so that it stays within whole-stage codegen.
    for step in (1 << bit for bit in reversed(range((block_count - 1).bit_length()))):
        is_above_bound = F.get(bounds, block_id + (step - 1)) < sort_key
        blocks_df = blocks_df.withColumn(
            BLOCK_COLUMN, block_id + F.when(is_above_bound, step).otherwise(0)
        )
    return RangePartitions(
        blocks_df.withColumn(BLOCK_COLUMN, evaluated_once(block_id)), block_count
    )


def add_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback_rows: int,
    measures: Callable[[WindowSpec], dict[str, Column]],
    block_id: Column | None = None,
) -> DataFrame:
    """Add window measures over at most ``lookback_rows`` preceding rows, regardless of time gaps.

    Only a block's first ``lookback_rows`` rows depend on earlier blocks, and only on the last
    ``lookback_rows`` rows of each. Only these boundary rows go through a window over the entire
    key. ``block_id`` must be non-decreasing when sorted by ``order``.
    """
    ranges = assign_range_partitions(df, [*keys, *order]) if block_id is None else None
    blocks_df = (
        ranges.partitioned() if ranges else df.withColumn(BLOCK_COLUMN, block_id)
    )
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)
    if lookback_rows == 0 or (ranges and ranges.count == 1):
        return blocks_df.withColumns(measures(block_window)).drop(BLOCK_COLUMN)

    flagged_df = blocks_df.withColumns(
        {
            "_head": F.row_number().over(block_window) <= lookback_rows,
            "_tail": F.lead(BLOCK_COLUMN, lookback_rows).over(block_window).isNull(),
        }
    )
    interior_df = flagged_df.withColumns(measures(block_window)).filter(~F.col("_head"))
    head_df = (
        flagged_df.filter(F.col("_head") | F.col("_tail"))
        .withColumns(measures(Window.partitionBy(*keys).orderBy(*order)))
        .filter("_head")
    )
    return interior_df.unionByName(head_df).drop(BLOCK_COLUMN, "_head", "_tail")


def assign_overlapping_blocks(
    df: DataFrame, time_col: str, block_seconds: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign rows to time blocks padded with ``before`` and ``after`` seconds of overlap.

    Use this for windows with a bounded time range. Each row is replicated to every block that
    needs it; ``is_own`` flags the single copy whose result should be kept.
    """
    block_ids = F.sequence(
        time_cell(plus_seconds(time_col, -after), block_seconds),
        time_cell(plus_seconds(time_col, before), block_seconds),
    )
    return df.withColumn(BLOCK_COLUMN, F.explode(block_ids)).withColumn(
        "is_own", F.col(BLOCK_COLUMN) == time_cell(time_col, block_seconds)
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all of a key's rows preceding, or following, the current row.

    ``scan`` computes it over an ordered window and returns null where no row contributes.
    ``aggregate`` reduces an entire block, and ``combine`` merges two partial results.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over preceding rows; 0 if there are none."""
    return RunningAggregate(
        value,
        lambda v, window: F.sum(v).over(_preceding_rows(window)),
        F.sum,
        _null_safe_add,
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over preceding rows; null if there are none."""
    return RunningAggregate(
        value,
        lambda v, window: F.max(v).over(_preceding_rows(window)),
        F.max,
        F.greatest,
    )


def next_value(value: Column) -> RunningAggregate:
    """Build a ``lead`` over a non-decreasing column; null for a key's last row."""
    return RunningAggregate(
        value, lambda v, window: F.lead(v).over(window), F.min, F.least
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    row_count: int | None = None,
) -> DataFrame:
    """Add running aggregates per key using a parallel prefix scan.

    Blocks come from :func:`assign_range_partitions`. Each row's result within its block is combined
    with the carry from the key's other blocks. Only keys that span a block boundary have a carry,
    so the broadcast holds at most two rows per block regardless of input size.
    """
    ranges = assign_range_partitions(df, [*keys, *order], row_count=row_count)
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)
    scanned_df = ranges.partitioned().withColumns(
        {name: agg.scan(agg.value, block_window) for name, agg in aggregates.items()}
    )
    carry = dict.fromkeys(aggregates, F.lit(None))
    if ranges.count > 1:
        join_key = F.struct(*keys, BLOCK_COLUMN)
        carry_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
        carry_df = (
            ranges.rows.groupBy(*keys, BLOCK_COLUMN)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .withColumns(
                {
                    name: aggregates[name].scan(F.col(name), carry_window)
                    for name in aggregates
                }
            )
            .dropna("all", subset=list(aggregates))
            .select(join_key.alias("_group"), F.struct(*aggregates).alias("_carry"))
        )
        scanned_df = scanned_df.join(
            F.broadcast(carry_df), join_key == F.col("_group"), "left"
        )
        carry = {name: F.col("_carry")[name] for name in aggregates}
    return scanned_df.withColumns(
        {
            name: agg.combine(F.col(name), carry[name])
            for name, agg in aggregates.items()
        }
    ).drop(BLOCK_COLUMN, "_group", "_carry")


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    first: int = 1,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, per key or globally if there are no keys.

    The result is sorted by ``keys`` and ``order``, within and across its partitions.
    """
    numbered_df = add_running_aggregates(
        df, keys, order, {output_col: sum_before(F.lit(1))}, row_count
    )
    return numbered_df.withColumn(output_col, F.col(output_col) + first)


def join_as_of(
    df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the key's latest change at or before each row's ``time_col``.

    Both sides are sorted together and scanned once, so the work is linear regardless of how many
    rows and changes a key has.
    """
    change_structs_df = changes_df.select(
        *keys, time_col, F.struct(time_col, value_col).alias("_change")
    )
    combined_df = materialize(
        df.withColumn("_row_no", F.monotonically_increasing_id()).unionByName(
            change_structs_df, allowMissingColumns=True
        )
    )
    scanned_df = add_running_aggregates(
        combined_df,
        keys,
        [time_col, "_row_no"],
        {"_latest": max_before(F.col("_change"))},
    )
    return scanned_df.filter(F.col("_row_no").isNotNull()).select(
        *df.columns, f"_latest.{value_col}"
    )
