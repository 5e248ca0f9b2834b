"""Queries that train and evaluate the models on a directory of recorded tables.

Each query saves its model and any evaluation report to its own run directory in shared storage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth

from stridewind import storage
from stridewind.plans.learning import activity, clusters, verification, weather
from stridewind.plans.learning.activity import ActivityModel, is_labelled
from stridewind.plans.monitoring.resends import dedup_job
from stridewind.plans.motion.frames import FRAME_KEYS, MEAN_STD_FEATURES, frame_stats
from stridewind.plans.motion.samples import SAMPLE, filter_accelerometers, drop_nulls
from stridewind.plans.weather.queries import read_station_days
from stridewind.schemas import AXES
from stridewind.sources.tables import read_table
from stridewind.streaming.replay import Replay

FORECASTS_FROM = date(2023, 11, 1)


def _is_held_out(split_key: Column) -> Column:
    """Return a predicate that holds out every fifth wearer ID or day of the month for testing."""
    return split_key % 5 == 0


def _build_frame_features(samples: DataFrame) -> DataFrame:
    return frame_stats(samples).select(*FRAME_KEYS, *MEAN_STD_FEATURES)


def _train_excluding_holdout(frames: DataFrame, model_path: str) -> ActivityModel:
    return ActivityModel.fit(
        frames.filter(is_labelled() & ~_is_held_out(col("usid"))), model_path
    )


def activity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted activity for each labelled frame of the held-out wearers.

    Splitting by wearer tests how well the model generalises to new people. Reports accuracy and confusion counts.
    """
    run_dir = storage.new_run_path(spark, "activity_classifier")
    frames = storage.materialize(
        _build_frame_features(read_table(spark, data_dir, "motion_samples")).filter(
            is_labelled()
        )
    )
    model = _train_excluding_holdout(frames, f"{run_dir}/model")
    test_frames = frames.filter(_is_held_out(col("usid")))
    predictions = storage.materialize(
        model.predict(test_frames).select(*FRAME_KEYS, "predicted_action")
    )
    activity.evaluate(predictions, f"{run_dir}/confusion")
    return predictions


def activity_label_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the activity for each two-second frame of the motion stream, labelled or not.

    Trains and saves a model, then loads it in a streaming job that upserts one row per frame.
    """
    run_dir = storage.new_run_path(spark, "activity_label_stream")
    replay = Replay(spark, data_dir, "motion_samples")
    _train_excluding_holdout(_build_frame_features(replay.rows), f"{run_dir}/model")
    model = ActivityModel(spark, f"{run_dir}/model")
    for wave in replay:
        samples = drop_nulls(wave.stream(), *SAMPLE, *AXES).withColumn(
            "labelled", is_labelled()
        )
        dedup, deduped_table = dedup_job(
            samples.drop("action", "arrival_ts"), run_dir, replay.largest_wave
        )
        job, table = activity.label_job(
            deduped_table.stream(), model, run_dir, replay.largest_wave
        )
        wave.run([dedup], [job])
    return table.read()


def motion_novelty_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank frames from most to least anomalous, to help find faults or new activities.

    ``novelty`` is a frame's distance, in standard deviations, from the nearest known activity for its sensor.
    """
    frames = storage.materialize(
        _build_frame_features(read_table(spark, data_dir, "motion_samples"))
    )
    return activity.rank_anomalous_frames(
        frames, f"{storage.new_run_path(spark, 'motion_novelty_scores')}/model"
    )


def motion_frame_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=8) per accelerometer and return each frame's cluster and distance to its centroid."""
    frames = _build_frame_features(
        filter_accelerometers(read_table(spark, data_dir, "motion_samples"))
    )
    return clusters.cluster_movement_patterns(
        frames, f"{storage.new_run_path(spark, 'motion_frame_clusters')}/centres"
    )


def wearer_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate movement as a biometric by computing genuine and impostor scores for each wearer's later frames.

    Wearers are enrolled on the first half of their frames. A higher score means a better match.
    """
    frames = _build_frame_features(
        filter_accelerometers(read_table(spark, data_dir, "motion_samples"))
    ).filter(is_labelled())
    return verification.run_verification_trial(
        frames, f"{storage.new_run_path(spark, 'wearer_verification')}/templates"
    )


def rain_tomorrow(
    spark: SparkSession, data_dir: str, since: date = FORECASTS_FROM
) -> DataFrame:
    """Return each station's day-ahead rain probability and the observed outcome from ``since`` onwards."""
    return weather.forecast_rain(
        read_station_days(spark, data_dir),
        since,
        storage.new_run_path(spark, "rain_tomorrow"),
    )


def temperature_forecast(
    spark: SparkSession, data_dir: str, since: date = FORECASTS_FROM
) -> DataFrame:
    """Return each station's day-ahead mean temperature forecast and the observed value from ``since`` onwards."""
    days = read_station_days(spark, data_dir, "tmin", "tmax")
    return weather.forecast_temperature(
        days, since, storage.new_run_path(spark, "temperature_forecast")
    )


def sunshine_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily sunshine hours from humidity, precipitation and temperature range.

    Every fifth day of the month is held out and also returned, so the error can be measured.
    """
    days = read_station_days(spark, data_dir, "tmin", "tmax")
    run_dir = storage.new_run_path(spark, "sunshine_imputation")
    return weather.estimate_sunshine(days, _is_held_out(dayofmonth("fecha")), run_dir)
