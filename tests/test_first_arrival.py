"""Test first-arrival windows against a sequential per-key reference implementation."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import (
    timestamp_at,
    row_multiset,
    configured,
    create_df,
    logged_tasks,
)
from tremorwatch.operators.first_arrival import aggregate_first_arrival_windows
from tremorwatch.streaming.first_arrival import find_window_starts


def window_starts(sorted_arrivals, window_length):
    """Yield the key and window start time for each arrival."""
    start_by_key = {}
    for key, time in sorted_arrivals:
        if key not in start_by_key or time >= start_by_key[key] + window_length:
            start_by_key[key] = time
        yield key, start_by_key[key]


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(-30, 30)), min_size=1),
    st.integers(1, 9),
)
def test_find_window_starts_matches_reference(arrivals, window_length):
    arrivals.sort()
    keys, times = np.array(arrivals).T
    starts = find_window_starts(np.diff(keys, prepend=-1) != 0, times, window_length)
    assert list(zip(keys[starts], times[starts])) == sorted(
        set(window_starts(arrivals, window_length))
    )


@pytest.mark.parametrize(
    ("session", "small_key_rows"), [("spark", 10_000), ("strained", 100), ("spark", 0)]
)
def test_splitting_skewed_key_preserves_results(request, session, small_key_rows):
    spark = request.getfixturevalue(session)
    rng = random.Random(5)
    arrivals_in_tenths = sorted(
        (key, rng.randrange(span))
        for key, count, span in (
            ("dense", 2000, 3000),
            ("sparse", 300, 6000),
            ("small", 40, 50),
        )
        for _ in range(count)
    )
    df = create_df(
        spark,
        [(k, timestamp_at(t / 10), 1) for k, t in arrivals_in_tenths],
        "key string, t timestamp, n long",
    )
    windows_df = aggregate_first_arrival_windows(
        df, ["key"], "t", [1, 2], {"n": F.sum}, small_key_rows
    )
    assert row_multiset(windows_df) == Counter(
        (key, seconds, timestamp_at(start / 10), count)
        for seconds in (1, 2)
        for (key, start), count in Counter(
            window_starts(arrivals_in_tenths, 10 * seconds)
        ).items()
    )


def test_frozen_clock_rows_are_distributed_across_tasks(spark):
    arrival_time = F.timestamp_micros(F.col("id") * 20).alias("t")
    df = spark.range(200_000).select(
        F.lit("frozen").alias("key"), arrival_time, F.lit(1).alias("n")
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, no_coalesce_conf), logged_tasks(spark) as tasks:
        windows_df = aggregate_first_arrival_windows(
            df, ["key"], "t", [1], {"n": F.sum}
        )
        assert row_multiset(windows_df, "n") == {(50_000,): 4}
    assert max(task.shuffled_rows for task in tasks) < 100_000
