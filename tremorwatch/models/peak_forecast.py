"""Forecast a shaking device's maximum peak acceleration over the next few seconds.

The model is linear in log space: it predicts the ratio of the future peak to the current one, from
the current level and its changes over the last few seconds.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorwatch.functions.times import HOUR, MICROS, plus_seconds
from tremorwatch.operators.detection import device_seconds_window
from tremorwatch.operators.ordered import BLOCK_COLUMN, assign_overlapping_blocks
from tremorwatch.operators.reports import filter_valid_peaks
from tremorwatch.settings import SHAKING_THRESHOLD

HISTORY_SECONDS = 3
HORIZON_SECONDS = 5

_LAG_COLUMNS = [f"peak_{lag}_before" for lag in range(1, HISTORY_SECONDS + 1)]

# Exponents are clamped to this magnitude so that exp() doesn't overflow or underflow to zero.
_MAX_EXPONENT = 709.0


def build_examples(
    stored_peaks: DataFrame, threshold: float = SHAKING_THRESHOLD
) -> DataFrame:
    """Return the per-second peaks that reach ``threshold`` and have a gap-free lag history.

    ``actual_peak`` is the maximum peak over the forecast horizon, or null if any second is missing.
    """
    time = F.col("acceleration_time")
    peaks = (
        filter_valid_peaks(stored_peaks)
        .filter(F.col("peak_acceleration") > 0)
        .groupBy("device_id", time)
        .agg(F.max("peak_acceleration").alias("current_peak"))
    )
    # Partition by sub-second offset so that a misaligned row doesn't break a consecutive series.
    window = device_seconds_window().partitionBy(
        "device_id", BLOCK_COLUMN, F.pmod(F.unix_micros(time), F.lit(MICROS))
    )
    has_history = F.lag(time, HISTORY_SECONDS).over(window) == plus_seconds(
        time, -HISTORY_SECONDS
    )
    has_horizon = F.lead(time, HORIZON_SECONDS).over(window) == plus_seconds(
        time, HORIZON_SECONDS
    )
    future_peak = F.max("current_peak").over(window.rowsBetween(1, HORIZON_SECONDS))
    return (
        assign_overlapping_blocks(
            peaks, "acceleration_time", HOUR, HISTORY_SECONDS, HORIZON_SECONDS
        )
        .select(
            *peaks.columns,
            F.when(has_horizon, future_peak).alias("actual_peak"),
            *(
                F.lag("current_peak", n).over(window).alias(name)
                for n, name in enumerate(_LAG_COLUMNS, 1)
            ),
            (F.col("is_own") & has_history).alias("is_case"),
        )
        .filter(F.col("is_case") & (F.col("current_peak") >= threshold))
        .drop("is_case")
    )


def _feature_columns() -> dict[str, Column]:
    level = F.log("current_peak")
    features = {"level": level}
    for name in _LAG_COLUMNS:
        change = level - F.log(name)
        # Rises predict further growth while falls carry little signal, so weight rises separately.
        rise = F.greatest(change, F.lit(0.0))
        features |= {
            f"{name}_change": change,
            f"{name}_rise": rise,
            f"{name}_surge": rise * level,
        }
    return features


def train(examples: DataFrame) -> PipelineModel:
    """Fit a linear regression to the examples with an ``actual_peak``, in one distributed pass.

    One constant-peak example is added, so that an empty training set forecasts "no change".
    """
    features = _feature_columns()
    labelled = examples.filter(F.col("actual_peak").isNotNull()).select(
        (F.log("actual_peak") - F.log("current_peak")).alias("label"),
        *(value.alias(name) for name, value in features.items()),
    )
    synthetic = examples.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(0.0) for _ in labelled.columns)
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-3, standardization=False),
    ]
    return Pipeline(stages=stages).fit(labelled.union(synthetic))


def forecast(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``predicted_peak`` to each example."""
    limit = F.lit(_MAX_EXPONENT)
    exponent = F.greatest(
        F.least(F.log("current_peak") + F.col("prediction"), limit), -limit
    )
    return model.transform(examples.withColumns(_feature_columns())).select(
        *examples.columns, F.exp(exponent).alias("predicted_peak")
    )
