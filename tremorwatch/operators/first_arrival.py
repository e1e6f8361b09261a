"""Fixed-length windows that start at a key's first arrival.

A key's earliest timestamp starts a window, and the first timestamp at or after that window's end
starts the next. Unlike a tumbling window it is not aligned to the clock, and unlike a session
window it is never extended, so each window start depends on all earlier ones.

A small key is collected into one row and scanned sequentially for window starts. A skewed key is
never collected. Instead, each of its timestamps points to the one that would start the next
window, and the chain is traversed by pointer doubling, in a logarithmic number of joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorwatch.functions.times import MICROS
from tremorwatch.operators.crowds import find_skewed_keys, join_lookup
from tremorwatch.operators.ordered import add_running_aggregates, join_as_of, max_before
from tremorwatch.operators.sessions import Measures, build_aggregates
from tremorwatch.session import materialize

# Keys with at most this many rows are collected into a single array.
SMALL_KEY_ROWS = 10_000


def _window_length_micros() -> Column:
    return F.col("range_seconds").cast("long") * MICROS


def _assign_small_key_windows(collected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the sorted ``members`` of small keys, adding their window start as ``opening``."""

    def micros_at(index: Column) -> Column:
        return F.get("members", index).micros

    def append_if_window_start(acc: Column, index: Column) -> Column:
        is_in_window = (
            micros_at(index)
            < micros_at(F.element_at(acc, -1)) + _window_length_micros()
        )
        return F.when(is_in_window, acc).otherwise(F.concat(acc, F.array(index)))

    def build_window(start_index: Column, window_index: Column) -> Column:
        end_index = F.coalesce(F.get("openers", window_index + 1), F.size("members"))
        members = F.slice("members", start_index + 1, end_index - start_index)
        return F.struct(
            micros_at(start_index).alias("opening"), members.alias("members")
        )

    indexes = F.sequence(F.lit(0), F.size("members") - 1)
    return (
        collected.withColumn(
            "openers", F.aggregate(indexes, F.array(F.lit(0)), append_if_window_start)
        )
        .select(*keys, F.inline(F.transform("openers", build_window)))
        .select(*keys, "opening", F.inline("members"))
    )


def _find_window_starts(timestamps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find which of the distinct timestamps start a window, using pointer doubling.

    A timestamp at least one window length after its predecessor is a guaranteed start. After n
    iterations, ``ahead`` points 2^n windows forward, and every start fewer than 2^n windows after
    a guaranteed start has been found.
    """
    micros = F.col("micros")
    row_count = timestamps.count()
    lagged = add_running_aggregates(
        timestamps, keys, ["micros"], {"before": max_before(micros)}, row_count
    )
    is_known_start = F.coalesce(
        micros >= F.col("before") + _window_length_micros(), F.lit(True)
    )
    # Negate the timestamps so an as-of join finds the first one at or after each window's end.
    ends = lagged.select(
        *keys,
        micros,
        is_known_start.alias("opens"),
        (-micros - _window_length_micros()).alias("back"),
    )
    starts = timestamps.select(*keys, (-micros).alias("back"), micros.alias("ahead"))
    chain = materialize(join_as_of(ends, starts, keys, "back", "ahead").drop("back"))

    while not (active_starts := chain.filter("opens AND ahead IS NOT NULL")).isEmpty():
        next_hops = chain.select(
            *keys, micros.alias("ahead"), F.col("ahead").alias("beyond")
        )
        pointers = chain.filter("ahead IS NOT NULL")
        doubled = join_lookup(
            pointers, next_hops, [*keys, "ahead"], row_count, has_copies=False
        )
        known_starts = (
            chain.filter("opens")
            .select(*keys, micros)
            .union(active_starts.select(*keys, "ahead"))
        )
        chain = materialize(
            doubled.unionByName(
                known_starts.withColumn("opens", F.lit(True)), allowMissingColumns=True
            )
            .groupBy(*keys, micros)
            .agg(F.max("opens").alias("opens"), F.max("beyond").alias("ahead"))
        )
    return chain.filter("opens").select(*keys, micros, micros.alias("opening"))


def aggregate_first_arrival_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    range_seconds: Sequence[int],
    measures: Measures,
    skew_threshold: int = SMALL_KEY_ROWS,
) -> DataFrame:
    """Aggregate to one row per key, length in ``range_seconds`` and window start (``window_open``).

    Keys and ``time_col`` must not be null. ``measures`` maps the other columns to keep to their
    aggregate functions.
    """
    arrivals = df.select(*keys, F.unix_micros(time_col).alias("micros"), *measures)
    exploded_ranges = F.explode(F.lit(list(range_seconds)))
    window_keys = [*keys, "range_seconds"]

    def assign_unskewed_windows(unskewed: DataFrame) -> DataFrame:
        members = F.sort_array(F.collect_list(F.struct("micros", *measures))).alias(
            "members"
        )
        collected = (
            unskewed.groupBy(*keys)
            .agg(members)
            .withColumn("range_seconds", exploded_ranges)
        )
        return _assign_small_key_windows(collected, window_keys)

    def assign_skewed_windows(skewed: DataFrame) -> DataFrame:
        preaggregated = skewed.groupBy(*keys, "micros").agg(*build_aggregates(measures))
        preaggregated = materialize(
            preaggregated.withColumn("range_seconds", exploded_ranges)
        )
        window_starts = _find_window_starts(preaggregated.drop(*measures), window_keys)
        return join_as_of(
            preaggregated, window_starts, window_keys, "micros", "opening"
        )

    def aggregate_windows(windowed: DataFrame) -> DataFrame:
        window_open = F.timestamp_micros("opening").alias("window_open")
        return windowed.groupBy(*window_keys, window_open).agg(
            *build_aggregates(measures)
        )

    skewed_keys = find_skewed_keys(arrivals, keys, skew_threshold)
    if skewed_keys is None:
        return aggregate_windows(assign_unskewed_windows(arrivals))
    return aggregate_windows(
        assign_unskewed_windows(skewed_keys.outside(arrivals))
    ).union(aggregate_windows(assign_skewed_windows(skewed_keys.inside(arrivals))))
