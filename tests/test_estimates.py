"""Test sketches against exact results and evaluate models on held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.comparison import connect
from tests.helpers import timestamp_at, row_multiset, create_df, collect_rows
from tremorwatch import schemas
from tremorwatch.models import false_alarms, noise_classes, peak_forecast
from tremorwatch.operators import sketches
from tremorwatch.plans import health, models
from tremorwatch.plans import shared_sql as sql
from tremorwatch.sources.captures import Captures


@pytest.fixture(params=["captured", "awkward_folder"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def assert_quantiles_within_tolerance(estimates, data_dir, reference_sql):
    groups = connect(data_dir).sql(reference_sql).fetchall()
    exact = {tuple(key): sorted(values) for *key, values in groups}
    rows = collect_rows(estimates)
    assert len(rows) == len(exact)
    for *key, count, p50, p95, p99 in rows:
        values = exact[tuple(key)]
        assert count == len(values) and p50 <= p95 <= p99
        for quantile, estimate in ((0.5, p50), (0.95, p95), (0.99, p99)):
            min_rank = max(1, math.floor((quantile - 0.002) * count))
            max_rank = min(count, math.ceil((quantile + 0.002) * count))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_acceleration_quantiles(spark, tables):
    reference_sql = f"""SELECT country, device_id, list({sql.ACCELERATION}) FROM {sql.SAMPLES}
                    WHERE isfinite(y) AND isfinite(z) GROUP BY ALL"""
    assert_quantiles_within_tolerance(
        health.approx_acceleration_quantiles(spark, tables), tables, reference_sql
    )


def test_latency_quantiles(spark, tables):
    reference_sql = f"""SELECT shard_id, {sql.utc_day("ingest_time")}, list({sql.DELAY_MS})
                    FROM readings WHERE {sql.HAS_DEVICE_AND_VALID_TIME} GROUP BY ALL"""
    assert_quantiles_within_tolerance(
        health.approx_latency_quantiles(spark, tables), tables, reference_sql
    )


def test_distinct_counts(strained, tables):
    exact = connect(tables).sql(f"""SELECT period, count(*), count(DISTINCT device_id),
                   count(DISTINCT (device_id, sample_t))
            FROM (SELECT *, unnest([strftime(ingest_time, '%Y-%m-%d'),
                                    strftime(ingest_time, '%Y-%m'),
                                    'all']) AS period FROM readings WHERE {sql.HAS_DEVICE_AND_VALID_TIME})
            GROUP BY period ORDER BY period""")
    assert sorted(collect_rows(health.approx_reporting_devices(strained, tables))) == [
        (
            period,
            row_count,
            *(pytest.approx(n, rel=0.05, abs=2) for n in distinct_counts),
        )
        for period, row_count, *distinct_counts in exact.fetchall()
    ]


def assert_hot_keys_within_tolerance(estimates, readings):
    valid_df = readings.where("device_id IS NOT NULL")
    counts = row_multiset(valid_df, "shard_id", "device_id")
    totals = row_multiset(valid_df, "shard_id")
    rows = collect_rows(estimates)
    hot_keys = {key for key, count in counts.items() if count >= 0.05 * totals[key[:1]]}
    assert hot_keys <= {row[:2] for row in rows}
    for shard, device, estimate, total in rows:
        assert total == totals[(shard,)] and counts[shard, device] >= 0.04 * total
        assert abs(estimate - counts[shard, device]) <= 0.01 * total


def test_hot_keys(spark, tables):
    assert_hot_keys_within_tolerance(
        health.approx_hot_keys(spark, tables), Captures(spark, tables).readings
    )


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    device = (
        F.when(row_id % 20 == 0, "")
        .when(row_id % 26 == 1, "warm")
        .otherwise(F.hex(row_id))
    )
    readings = spark.range(200_000).select(
        F.lit("s").alias("shard_id"), device.alias("device_id")
    )
    assert_hot_keys_within_tolerance(sketches.find_hot_keys(readings), readings)


def test_classifier_meets_held_out_auc_and_can_be_reloaded(spark, large, folder):
    scored = models.false_alarm_classifier(spark, large, f"{folder}/model")
    labelled = scored.dropna().toArrow().to_pandas()
    scores = labelled.quake_score.to_numpy()
    is_quake = labelled.is_quake.to_numpy()
    positive_scores = scores[is_quake]
    negative_scores = scores[~is_quake]
    assert min(len(positive_scores), len(negative_scores)) >= 100
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.9

    # Changing the labels and shifting the intervals by a day must not affect the saved model's scores.
    reader = Captures(spark, large)
    one_day = F.expr("INTERVAL 24 HOURS")
    labels = reader.shaking_labels.join(
        scored.select("label_id"), "label_id"
    ).withColumns(
        {
            "is_quake": F.lit(False),
            "start_time": F.col("start_time") + one_day,
            "end_time": F.col("end_time") + one_day,
        }
    )
    readings = reader.readings.withColumn("sample_t", F.col("sample_t") + 86_400)
    rescored = false_alarms.score(
        PipelineModel.load(f"{folder}/model"),
        false_alarms.build_labelled_features(readings, labels),
    )
    assert dict(collect_rows(rescored, "label_id", "quake_score")) == pytest.approx(
        dict(collect_rows(scored, "label_id", "quake_score")), abs=2e-6
    )


def test_classifier_scores_exactly_the_held_out_intervals_with_readings(
    spark, awkward_folder
):
    expected = connect(awkward_folder).sql(
        f"""SELECT label_id, device_id, is_quake FROM shaking_labels l
            WHERE start_time >= '2020-01-25' AND EXISTS (
                SELECT 1 FROM readings WHERE device_id = l.device_id AND {sql.IS_COMPLETE}
                AND epoch(start_time) <= sample_t AND sample_t < epoch(end_time))"""
    )
    first_run = sorted(
        collect_rows(models.false_alarm_classifier(spark, awkward_folder))
    )
    second_run = sorted(
        collect_rows(models.false_alarm_classifier(spark, awkward_folder))
    )
    assert first_run == second_run
    assert [row[:3] for row in first_run] == sorted(expected.fetchall())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in first_run
    )


def test_forecast_beats_naive_baseline_without_target_leakage(spark, large, folder):
    held_out = (
        models.early_peak_forecast(spark, large, f"{folder}/model")
        .toArrow()
        .to_pandas()
    )
    model_error, naive_error = (
        np.sqrt((np.log(held_out[prediction_col] / held_out.actual_peak) ** 2).mean())
        for prediction_col in ("predicted_peak", "current_peak")
    )
    assert len(held_out) >= 1000 and model_error <= 0.9 * naive_error

    history = [0.1, 0.2, 0.4, 0.8]
    series = {
        "fading": history + [0.01] * 5,
        "growing": history + [9.0] * 5,
        "ongoing": history,
    }
    peaks = [
        (0, name, 32, peak, timestamp_at(n))
        for name in series
        for n, peak in enumerate(series[name])
    ]
    peaks_df = create_df(spark, peaks, schemas.STORED_PEAKS)
    examples = peak_forecast.build_examples(peaks_df).where("current_peak = 0.8")
    forecasts = peak_forecast.forecast(PipelineModel.load(f"{folder}/model"), examples)
    assert list(row_multiset(forecasts, "predicted_peak").values()) == [3]


def test_forecast_covers_exactly_the_held_out_examples(strained, tables):
    expected = connect(tables).sql(f"""WITH peaks AS (
                SELECT device_id, epoch_us(acceleration_time) AS t, max(peak_acceleration) AS peak
                FROM stored_peaks WHERE {sql.IS_VALID_PEAK} AND peak_acceleration > 0 GROUP BY ALL)
            SELECT a.device_id, a.t, a.peak, max(b.peak) FILTER (b.t > a.t)
            FROM peaks a JOIN peaks b ON a.device_id = b.device_id
             AND b.t BETWEEN a.t - 3000000 AND a.t + 5000000 AND (b.t - a.t) % 1000000 = 0
            WHERE a.peak >= 0.5 AND a.t >= epoch_us(TIMESTAMP '2020-01-25')
            GROUP BY ALL HAVING count(*) = 9""")
    result = models.early_peak_forecast(strained, tables)
    rows = collect_rows(
        result.withColumn("acceleration_time", F.unix_micros("acceleration_time"))
    )
    assert rows and sorted(row[:4] for row in rows) == sorted(expected.fetchall())
    assert all(0 < predicted < math.inf for *_, predicted in rows)


def assert_classes_are_settled(classified):
    result = (
        classified.toArrow().to_pandas().sort_values(["typical_level", "device_id"])
    )
    points = result[["typical_level", "floor_level"]].to_numpy()
    classes = result.noise_class.to_numpy()
    centroids = np.array(
        [points[classes == class_id].mean(axis=0) for class_id in range(3)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), classes]
    assert (np.diff(centroids[:, 0]) >= 0).all()
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).all()
    tertile_inertia = sum(
        len(part) * part.var(axis=0).sum() for part in np.array_split(points, 3)
    )
    assert assigned_distances.sum() <= tertile_inertia + 1e-12
    return result


def test_noise_classes(strained, tables):
    result = assert_classes_are_settled(models.device_noise_clusters(strained, tables))
    expected = connect(tables).sql(
        """SELECT device_id, log10(peaks[(n + 9) // 10]) AS floor_level,
                  log10(peaks[(n + 1) // 2]) AS typical_level
           FROM (SELECT device_id, list_sort(list(peak_acceleration)) AS peaks, count(*) AS n
                 FROM stored_peaks WHERE isfinite(peak_acceleration) AND peak_acceleration > 0
                 GROUP BY ALL HAVING n >= 10)"""
    )
    pd.testing.assert_frame_equal(
        result.drop(columns="noise_class").set_index("device_id").sort_index(),
        expected.df().set_index("device_id").sort_index(),
    )


def test_no_noise_class_is_empty_when_most_devices_are_identical(spark):
    levels = [(-1.0, -1.0)] * 30 + [(-1.0, 0.5), (-0.9, 0.5)]
    rows = [(f"d{n}", *point) for n, point in enumerate(levels)]
    schema = "device_id string, floor_level double, typical_level double"
    classified = noise_classes.classify(create_df(spark, rows, schema))
    assert_classes_are_settled(classified)
    shuffled = create_df(
        spark, random.Random(0).sample(rows, len(rows)), schema
    ).repartition(3)
    assert row_multiset(noise_classes.classify(shuffled)) == row_multiset(classified)
    assert row_multiset(
        noise_classes.classify(create_df(spark, rows[:2], schema)), "noise_class"
    ) == {(0,): 2}
