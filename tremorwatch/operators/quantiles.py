"""Exact quantiles per key, without sorting all of a key's values or collecting them in one task.

The first pass builds a histogram with buckets about 4% wide to find the bucket containing each
target rank. The second pass ranks only the values in those buckets, in blocks, so the result is
exact regardless of bucket size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.operators.crowds import join_lookup
from tremorwatch.operators.ordered import add_running_aggregates, sum_before
from tremorwatch.session import materialize

MEDIAN = Fraction(1, 2)

_BUCKETS_PER_DOUBLING = 16

# Every positive double exceeds 2**-1075, so a key has fewer than 70,000 buckets.
_DOUBLINGS_BELOW_ONE = 1075


def _bucket(value_col: str) -> Column:
    """Return a log-scale bucket index that is non-decreasing in the value."""
    unsigned_index = F.rint(
        (F.log2(F.abs(value_col)) + _DOUBLINGS_BELOW_ONE) * _BUCKETS_PER_DOUBLING
    )
    return F.coalesce(F.signum(value_col) * unsigned_index, F.lit(0.0))


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
    weight_col: str | None = None,
) -> DataFrame:
    """Return each key's ``row_count`` and its exact quantile for each of ``probabilities``.

    A quantile is the value at the 1-based ascending rank ``ceil(probability * row_count)``.
    ``value_col`` must be numeric, without nulls or NaNs. The optional ``weight_col`` holds the
    number of identical rows that each row represents.
    """

    def reaches_quantile(rank: Column, probability: Fraction) -> Column:
        return (
            rank * probability.denominator >= F.col("row_count") * probability.numerator
        )

    bucket_keys = [*keys, "bucket"]
    count_below = F.col("below")
    frequency = F.col("count")
    weight = (F.col(weight_col) if weight_col else F.lit(1)).alias("count")
    bucketed_df = df.select(
        *keys, _bucket(value_col).alias("bucket"), value_col, weight
    )
    total_count = F.sum("count").alias("count")
    key_window = Window.partitionBy(*keys)
    contains_quantile = [
        reaches_quantile(count_below + frequency, p) & ~reaches_quantile(count_below, p)
        for p in probabilities.values()
    ]
    target_buckets_df = materialize(
        bucketed_df.groupBy(*bucket_keys)
        .agg(total_count)
        .withColumn(
            "below", F.sum(frequency).over(key_window.orderBy("bucket")) - frequency
        )
        .withColumn("row_count", F.sum(frequency).over(key_window))
        .filter(reduce(or_, contains_quantile))
        .drop("count")
    )
    candidates_df = materialize(
        join_lookup(
            bucketed_df,
            target_buckets_df,
            bucket_keys,
            target_buckets_df.count(),
            has_copies=not weight_col,
        )
        .groupBy(*target_buckets_df.columns, value_col)
        .agg(total_count)
    )
    last_rank = count_below + F.col("before") + frequency
    quantiles = [
        F.min(F.when(reaches_quantile(last_rank, probability), F.col(value_col))).alias(
            name
        )
        for name, probability in probabilities.items()
    ]
    return (
        add_running_aggregates(
            candidates_df, bucket_keys, [value_col], {"before": sum_before(frequency)}
        )
        .groupBy(*keys, "row_count")
        .agg(*quantiles)
    )
