"""Classify short waveform segments as quakes or false alarms (machinery, traffic or no activity).

Quakes are high-amplitude, mostly horizontal and low-frequency. Machinery is high-frequency, and
impacts produce a single spike.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorwatch.functions.times import epoch_seconds
from tremorwatch.operators.archive import AXES
from tremorwatch.operators.crowds import join_lookup
from tremorwatch.operators.readings import is_complete
from tremorwatch.session import materialize

FEATURES = ("level", "verticality", "slowness", "vertical_slowness", "spikiness")

_SEGMENT_KEYS = ["device_id", "start_time", "end_time"]

# Readings are matched to segments by an equi-join on device and time bucket. Each segment uses the
# smallest of these bucket widths that is at least its duration, so it spans at most two buckets.
_CELL_SECONDS = [8 * 32**step for step in range(8)]

# Averaging over 1/8 second is a low-pass filter: it keeps seismic waves and removes machine hum.
_BINS_PER_SECOND = 8

# Values are scaled roughly linearly up to this magnitude and logarithmically above it, so that one
# clipped sample can't dominate a segment.
_LINEAR_RANGE = 3.0

# Roughly the squared sensor resolution; keeps ratios finite for a sensor stuck at one value.
_ENERGY_FLOOR = 1e-5


def _aggregate_interval_bins(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute counts, sums, minima and maxima per segment and sub-second bin, with no ordering."""
    start_t = epoch_seconds("start_time")
    end_t = epoch_seconds("end_time")
    sample_t = F.col("sample_t")
    width = F.col("width")
    segments = materialize(
        labels.filter(start_t < end_t)
        .select(*_SEGMENT_KEYS)
        .distinct()
        .withColumn(
            "width",
            F.coalesce(*(F.when(end_t - start_t <= w, w) for w in _CELL_SECONDS)),
        )
        .withColumn(
            "cell",
            F.explode(F.sequence(F.floor(start_t / width), F.floor(end_t / width))),
        )
    )
    widths_in_use = segments.agg(F.collect_set(width)).first()[0] or _CELL_SECONDS[:1]
    aggregates = [F.count("*").alias("n")]
    for axis in AXES:
        value = _LINEAR_RANGE * F.signum(axis) * F.log1p(F.abs(axis) / _LINEAR_RANGE)
        aggregates += [
            F.sum(value).alias(f"{axis}_sum"),
            F.sum(value * value).alias(f"{axis}_squares"),
            F.min(value).alias(f"{axis}_min"),
            F.max(value).alias(f"{axis}_max"),
        ]
    bucketed_readings = (
        readings.filter(is_complete())
        .select("device_id", "sample_t", *AXES)
        .withColumn("width", F.explode(F.lit(widths_in_use)))
        .withColumn("cell", F.floor(sample_t / width))
    )
    return (
        join_lookup(
            bucketed_readings,
            segments,
            ["device_id", "width", "cell"],
            segments.count(),
        )
        .filter((start_t <= sample_t) & (sample_t < end_t))
        .groupBy(*_SEGMENT_KEYS, F.floor((sample_t - start_t) * _BINS_PER_SECOND))
        .agg(*aggregates)
    )


def build_labelled_features(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each label to its segment's ``FEATURES``, dropping labels that have no readings."""

    def variance(axes: str, low_pass: bool = False) -> Column:
        total = F.lit(_ENERGY_FLOOR)
        for axis in axes:
            sums = F.col(f"{axis}_sum")
            squares = sums * sums / F.col("n") if low_pass else F.col(f"{axis}_squares")
            total += F.sum(squares) / F.sum("n") - (F.sum(sums) / F.sum("n")) ** 2
        return total

    squared_range = sum(
        (F.max(f"{axis}_max") - F.min(f"{axis}_min")) ** 2 for axis in "yz"
    )
    ratios = {
        "level": variance("yz"),
        "verticality": variance("x") / variance("yz"),
        "slowness": variance("yz", low_pass=True) / variance("yz"),
        "vertical_slowness": variance("x", low_pass=True) / variance("x"),
        "spikiness": (squared_range + _ENERGY_FLOOR) / variance("yz"),
    }
    features = (
        _aggregate_interval_bins(readings, labels)
        .groupBy(*_SEGMENT_KEYS)
        .agg(*(F.log(ratios[name]).alias(name) for name in FEATURES))
    )
    return labels.join(features, _SEGMENT_KEYS)


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the examples with a non-null ``is_quake`` label.

    One all-zero example per class is added, so that a small, single-class or empty training set
    yields a conservative model rather than an error.
    """
    labelled = examples.filter(F.col("is_quake").isNotNull()).select(
        F.col("is_quake").cast("double").alias("label"), *FEATURES
    )
    synthetic = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double"), *(F.lit(0.0) for _ in FEATURES)
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(labelled.union(synthetic))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``quake_score``, from 0 to 1, and ``predicted_quake``.

    Scores are rounded to six decimals, as further digits vary with the order of distributed sums.
    """
    quake_score = F.round(vector_to_array("probability")[1], 6)
    return model.transform(features).select(
        *features.columns,
        quake_score.alias("quake_score"),
        (quake_score >= 0.5).alias("predicted_quake"),
    )
