"""Model training and scoring plans, using a time-based train/test split of the captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch.models import false_alarms, noise_classes, peak_forecast
from tremorwatch.session import materialize, new_work_folder
from tremorwatch.settings import utc
from tremorwatch.sources.captures import Captures

TRAINING_END = utc("2020-01-25")


def false_alarm_classifier(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Train a quake vs. local noise classifier on labelled segments and score the test split.

    The model is saved to ``model_path``, by default a new folder, for ``PipelineModel.load``.
    """
    data = Captures(spark, folder)
    examples = materialize(
        false_alarms.build_labelled_features(data.readings, data.shaking_labels)
    )
    is_train = F.col("start_time") < F.lit(TRAINING_END)
    model = false_alarms.train(examples.filter(is_train))
    model.save(model_path or new_work_folder(spark, "false-alarm-model"))
    return false_alarms.score(model, examples.filter(~is_train)).select(
        "label_id", "device_id", "is_quake", "quake_score", "predicted_quake"
    )


def early_peak_forecast(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Train a model to forecast the peak over the next five seconds and score the test split.

    The model is saved to ``model_path``, by default a new folder, for ``PipelineModel.load``.
    """
    all_examples = peak_forecast.build_examples(Captures(spark, folder).stored_peaks)
    examples = materialize(all_examples.filter(F.col("actual_peak").isNotNull()))
    is_train = F.col("acceleration_time") < F.lit(TRAINING_END)
    model = peak_forecast.train(examples.filter(is_train))
    model.save(model_path or new_work_folder(spark, "peak-forecast-model"))
    return peak_forecast.forecast(model, examples.filter(~is_train)).select(
        "device_id",
        "acceleration_time",
        "current_peak",
        "actual_peak",
        "predicted_peak",
    )


def device_noise_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster devices into three background noise classes for threshold tuning and maintenance."""
    return noise_classes.classify(
        noise_classes.compute_noise_levels(Captures(spark, folder).stored_peaks)
    )
