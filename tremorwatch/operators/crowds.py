"""Skewed key detection and skew-aware joins.

Most keys have few rows, and the cheapest plan processes each of them in a single task. Operators
that use that plan first count rows per key, then route the few skewed keys to a separate plan that
splits them across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorwatch.session import fits_broadcast, materialize, task_count

_EXPLODE_CHUNK_ROWS = 10_000


@dataclass(frozen=True)
class SkewedKeys:
    """Keys whose row count exceeds a threshold."""

    keys: DataFrame
    count: int

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not skewed."""
        return join_lookup(df, self.keys, self.keys.columns, self.count, "left_anti")

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is skewed."""
        return join_lookup(df, self.keys, self.keys.columns, self.count, "left_semi")


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("_rows"))


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> SkewedKeys | None:
    """Return the keys with more than ``threshold`` rows, or None if there are none."""
    skewed = materialize(
        _count_rows_per_key(df, keys).filter(F.col("_rows") > threshold).drop("_rows")
    )
    skewed_count = skewed.count()
    return SkewedKeys(skewed, skewed_count) if skewed_count else None


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding in chunks to avoid one large array."""
    chunk_starts = F.explode(
        F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_EXPLODE_CHUNK_ROWS))
    )
    chunk_size = F.least(
        F.col(count_col) - F.col("_run_start"), F.lit(_EXPLODE_CHUNK_ROWS)
    ).cast("int")
    return (
        df.withColumn("_run_start", chunk_starts)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), chunk_size)))
        .drop(count_col, "_run_start", "_copy")
    )


def _distribute_copies(df: DataFrame) -> DataFrame:
    """Distribute duplicates round-robin over ``_parts`` salt buckets, as counts in ``_copies``."""
    deduplicated = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    salt_offsets = F.explode(F.sequence(F.lit(0), F.least("_copies", "_parts") - 1))
    return deduplicated.withColumn("_turn", salt_offsets).withColumn(
        "_copies", F.expr("(_copies - _turn + _parts - 1) div _parts")
    )


def _salt_skewed_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    sizes: DataFrame | None,
    has_copies: bool,
) -> tuple[DataFrame, DataFrame]:
    """Salt the keys that exceed one task's share of rows, and replicate their lookup rows.

    There can't be more such keys than tasks, so they are safe to broadcast.
    """
    sizes = (
        materialize(_count_rows_per_key(df, keys))
        if sizes is None
        else sizes.toDF(*keys, "_rows")
    )
    total_rows, max_key_rows = sizes.agg(F.sum("_rows"), F.max("_rows")).first()
    rows_per_task = math.ceil((total_rows or 1) / task_count(df.sparkSession))
    if (max_key_rows or 0) <= rows_per_task:
        return df, lookup

    salt_count = F.ceil(F.col("_rows") / rows_per_task).alias("_parts")
    hot_keys = F.broadcast(
        sizes.filter(F.col("_rows") > rows_per_task).select(*keys, salt_count)
    )
    tagged = df.join(hot_keys, keys, "left").withColumn("_turn", F.lit(0))
    if has_copies:
        non_skewed = tagged.filter(F.isnull("_parts")).withColumn("_copies", F.lit(1))
        tagged = non_skewed.unionByName(_distribute_copies(df.join(hot_keys, keys)))
    # Derive the salt from the row's content so that it is deterministic across task retries.
    salt = F.pmod(F.pmod(F.xxhash64(*df.columns), "_parts") + F.col("_turn"), "_parts")
    all_salts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    return (
        tagged.withColumn("_salt", F.coalesce(salt, F.lit(0))).drop("_parts", "_turn"),
        lookup.join(hot_keys, keys, "left")
        .withColumn("_salt", F.explode(all_salts))
        .drop("_parts"),
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_row_count: int,
    how: str = "inner",
    condition: Column | None = None,
    *,
    sizes: DataFrame | None = None,
    has_copies: bool = True,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a narrow lookup table.

    ``lookup_row_count`` is the exact row count or an upper bound. A small lookup is broadcast;
    a large one is shuffled, with the hot keys salted. ``condition`` is an extra join predicate.

    Two hints save passes over ``df`` and never change the result: ``sizes`` holds the keys and
    their row counts, and ``has_copies=False`` indicates that no row is heavily duplicated.
    """
    input_cols, keys = df.columns, list(keys)
    if fits_broadcast(df.sparkSession, lookup_row_count):
        lookup = F.broadcast(lookup)
    else:
        df, lookup = _salt_skewed_keys(df, lookup, keys, sizes, has_copies)
    temp_cols = [name for name in df.columns if name not in input_cols]
    aliases = {key: f"_lookup_{key}" for key in (*keys, *temp_cols) if key != "_copies"}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    joined = df.join(lookup.withColumnsRenamed(aliases), join_conditions, how)
    if "_copies" in temp_cols:
        joined = replicate_rows(joined, "_copies")
    return joined.select(
        *input_cols, *joined.drop(*input_cols, *temp_cols, *aliases.values()).columns
    )
