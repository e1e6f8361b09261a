"""Test operators that split a key across tasks against sequential reference implementations."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    timestamp_at,
    row_multiset,
    configured,
    create_df,
    collect_rows,
)
from tremorwatch.operators import ordered
from tremorwatch.operators.components import connected_components
from tremorwatch.operators.crowds import join_lookup
from tremorwatch.operators.quantiles import compute_exact_quantiles
from tremorwatch.operators.sessions import sessionize
from tremorwatch.session import MAX_BLOCK_ROWS

SCHEMA = "key string, position long, value long"


@pytest.fixture(scope="module")
def rows():
    """Return sorted, skewed rows with one hot key, many small keys, a null key and null values."""
    rng = random.Random(2)
    keys = [None] * 300 + ["hot"] * 1500 + [f"k{rng.randrange(60)}" for _ in range(200)]
    positions = rng.sample(range(100_000), len(keys))
    unsorted_rows = [
        (k, p, rng.choice([None, *range(50)])) for k, p in zip(keys, positions)
    ]
    return sorted(unsorted_rows, key=lambda row: (row[0] or "", row[1]))


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


def values(rows):
    return [value for *_, value in rows if value is not None]


def test_range_partitions_are_balanced_despite_key_skew(strained, rows):
    ranges = ordered.assign_range_partitions(
        create_df(strained, rows, SCHEMA), ["key", "position"]
    )
    partition_sizes = row_multiset(ranges.partitioned().select(F.spark_partition_id()))
    assert len(partition_sizes) == ranges.count >= 8
    assert max(partition_sizes.values()) < 1.6 * len(rows) / ranges.count


def test_range_partition_count_scales_with_row_count(spark, rows):
    with configured(spark, {MAX_BLOCK_ROWS: "50"}):
        assert (
            ordered.assign_range_partitions(
                create_df(spark, rows, SCHEMA), ["position"]
            ).count
            == len(rows) / 50
        )


def test_heavily_duplicated_input_is_deduplicated_before_partitioning(strained, rows):
    few_duplicates_df = create_df(strained, rows + rows[:5], SCHEMA)
    many_duplicates_df = create_df(strained, rows + rows[-1:] * 2000, SCHEMA)
    for df, expected in (
        (few_duplicates_df, len(rows) + 5),
        (many_duplicates_df, len(rows)),
    ):
        assert (
            ordered.assign_range_partitions(df, df.columns, df.distinct()).rows.count()
            == expected
        )


@pytest.mark.parametrize("reach", [0, 1, 7])
@pytest.mark.parametrize("block_width", [None, 150])
def test_trailing_window_frames_span_any_number_of_blocks(
    strained, rows, reach, block_width
):
    result_df = ordered.add_trailing_aggregates(
        create_df(strained, rows, SCHEMA),
        ["key"],
        ["position"],
        reach,
        lambda window: {"least": F.min("value").over(window.rowsBetween(-reach, 0))},
        F.floor(F.col("position") / block_width) if block_width else None,
    )
    assert row_multiset(result_df) == Counter(
        (*row, min(values(group[max(0, n - reach) : n + 1]), default=None))
        for group in group_by_key(rows)
        for n, row in enumerate(group)
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_running_aggregates_match_reference(request, session, rows):
    df = create_df(request.getfixturevalue(session), rows, SCHEMA)
    aggregates = {
        "before": ordered.sum_before(F.col("value")),
        "top": ordered.max_before(F.col("value")),
        "next": ordered.next_value(F.col("position")),
    }
    assert row_multiset(
        ordered.add_running_aggregates(df, ["key"], ["position"], aggregates)
    ) == Counter(
        (
            *row,
            sum(values(group[:n])),
            max(values(group[:n]), default=None),
            group[n + 1][1] if n + 1 < len(group) else None,
        )
        for group in group_by_key(rows)
        for n, row in enumerate(group)
    )


def test_row_numbers_are_consecutive_and_output_is_sorted(strained, rows):
    shuffled_df = create_df(strained, random.Random(0).sample(rows, len(rows)), SCHEMA)
    numbered_df = ordered.add_row_numbers(
        shuffled_df, [], ["key", "position"], "id", first=2**40
    )
    assert collect_rows(numbered_df) == [
        (*row, 2**40 + n) for n, row in enumerate(rows)
    ]


def test_quantiles_are_exact_for_any_distribution(strained):
    rng = random.Random(8)
    values_by_key = {
        "one bucket": [1000 + rng.random() for _ in range(1500)],
        "repeats": [float(rng.randrange(-2, 3)) for _ in range(700)],
        "wide": [
            rng.gauss(0, 1) * 10.0 ** rng.randrange(-300, 300) for _ in range(301)
        ],
        "extremes": [
            -math.inf,
            -1e308,
            -5e-324,
            -0.0,
            0.0,
            5e-324,
            1.0,
            1.0,
            1e308,
            math.inf,
        ],
        "single": [7.0],
    }
    quantiles = {f"share_{n}": Fraction(n, 100) for n in (1, 10, 30, 50, 60, 99, 100)}
    input_rows = [(key, value) for key in values_by_key for value in values_by_key[key]]
    df = create_df(strained, input_rows, "key string, value double")
    assert row_multiset(
        compute_exact_quantiles(df, ["key"], "value", quantiles)
    ) == Counter(
        (
            key,
            len(group),
            *(sorted(group)[math.ceil(q * len(group)) - 1] for q in quantiles.values()),
        )
        for key, group in values_by_key.items()
    )


def test_as_of_join_returns_latest_value_even_if_null(strained, rows):
    left_rows = [
        (key, position + offset)
        for key, position, _ in rows[::7]
        for offset in (-1, 0, 0, 1)
    ]
    joined_df = ordered.join_as_of(
        create_df(strained, left_rows, "key string, position long"),
        create_df(strained, rows, SCHEMA),
        ["key"],
        "position",
        "value",
    )
    assert row_multiset(joined_df) == Counter(
        (
            key,
            position,
            next((v for k, p, v in rows[::-1] if k == key and p <= position), None),
        )
        for key, position in left_rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, rows, how):
    df = create_df(strained, rows, SCHEMA)
    tags = [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)]
    lookup_df = create_df(strained, tags, "key string, tag int")
    assert row_multiset(join_lookup(df, lookup_df, ["key"], 5, how)) == row_multiset(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("copies", [0, 50_000])
def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    strained, rows, copies
):
    rows = rows + [("hot", 0, 0)] * copies
    lookup_df = create_df(strained, [("hot",)], "key string")
    with configured(strained, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(
            create_df(strained, rows, SCHEMA), lookup_df, ["key"], 1
        )
        partition_sizes = row_multiset(joined_df.select(F.spark_partition_id()))
    assert max(partition_sizes.values()) < partition_sizes.total() / 2
    assert partition_sizes.total() == 1500 + copies


@pytest.mark.parametrize("keys", [["key"], []])
def test_sessions_span_hours_and_split_only_when_gap_is_exceeded(spark, keys):
    rng, seconds = random.Random(3), [0]
    for gap in [rng.choice([1, 29, 30, 30, 31, 3600]) for _ in range(600)] + [30] * 400:
        seconds.append(seconds[-1] + gap)
    expected = []
    for second in seconds:
        if expected and second - expected[-1][-1] <= 30:
            expected[-1].append(second)
        else:
            expected.append([second])
    schema = "key string, first_time timestamp, last_time timestamp, n long"
    intervals_df = create_df(
        spark, [("a", timestamp_at(s), timestamp_at(s), 1) for s in seconds], schema
    )
    sessions_df = sessionize(intervals_df, keys, 30, {"n": F.sum})
    assert sorted(collect_rows(sessions_df, "first_time", "last_time", "n")) == [
        (timestamp_at(event_times[0]), timestamp_at(event_times[-1]), len(event_times))
        for event_times in expected
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(300), 300)
    star = [(999, node) for node in range(500, 600)]
    cycle = [(701, 702), (702, 703), (703, 701), (701, 702), (800, 800)]
    edges_df = create_df(
        spark, [*zip(chain, chain[1:]), *star, *cycle], "a long, b long"
    )
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert row_multiset(connected_components(edges_df)) == Counter(
        [*expected, (702, 701), (703, 701)]
    )
