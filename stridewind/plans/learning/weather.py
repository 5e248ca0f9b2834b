"""Weather models for day-ahead rain and temperature forecasting, and for sunshine imputation.

The ``build_*_examples`` functions turn station days into rows with ``features`` and a ``label`` for
:func:`fit_and_predict`. Missing features are zero-filled, and the sunshine model adds missing-value indicators.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    date_add,
    dayofyear,
    greatest,
    lead,
    least,
    lit,
    log1p,
    sin,
    unix_date,
    when,
)

from stridewind import storage
from stridewind.operators.joins import prepare_lookup
from stridewind.plans.weather.days import (
    PLAUSIBLE_EXTREMES,
    PLAUSIBLE_TMED,
    RAIN_DAY_THRESHOLD,
    STATION_DAY_KEYS,
)

log = logging.getLogger(__name__)

# Physically plausible range for each measure. Out-of-range values are treated as missing.
_PLAUSIBLE_RANGES = {
    "tmed": PLAUSIBLE_TMED,
    "tmin": PLAUSIBLE_EXTREMES,
    "tmax": PLAUSIBLE_EXTREMES,
    "prec": (0, 500),
    "hrmedia": (0, 100),
    "sol": (0, 24),
}
_RIDGE = 1e-4
_YEAR_DAYS = 365.25


def _null_if_implausible(measure: str) -> Column:
    return when(col(measure).between(*_PLAUSIBLE_RANGES[measure]), col(measure))


def _feature_array(*values: Column) -> Column:
    return array(*(coalesce(value.cast("double"), lit(0.0)) for value in values)).alias(
        "features"
    )


def _season_angle() -> Column:
    """Return the day of the year as an angle in radians, for cyclical encoding."""
    return dayofyear("fecha") * (2 * math.pi / _YEAR_DAYS)


def _rolling_mean(value: Column | str, days: int) -> Column:
    """Return the per-station mean over the trailing ``days`` calendar days, including the current day."""
    return avg(value).over(
        Window.partitionBy("indicativo").orderBy("day_no").rangeBetween(1 - days, 0)
    )


def _next_day_value(value_col: str) -> Column:
    station_window = Window.partitionBy("indicativo").orderBy("day_no")
    return when(
        lead("day_no").over(station_window) == col("day_no") + 1,
        lead(value_col).over(station_window),
    )


def _with_province_mean(days: DataFrame, value: Column, *extra_cols: str) -> DataFrame:
    """Select ``value`` as ``today``, drop rows where it is null, and add its daily province mean as ``province``."""
    df = days.select(
        *STATION_DAY_KEYS,
        "provincia",
        *extra_cols,
        value.alias("today"),
        unix_date("fecha").alias("day_no"),
    )
    df = storage.materialize(df.filter("today IS NOT NULL"))
    province_means = df.groupBy("provincia", "fecha").agg(
        avg("today").alias("province")
    )
    return df.join(prepare_lookup(province_means), ["provincia", "fecha"], "left")


def _next_day_example_columns(features: Column, label: Column) -> list[Column]:
    return [
        col("indicativo"),
        date_add("fecha", 1).alias("fecha"),
        features,
        label.alias("label"),
    ]


def build_rain_examples(days: DataFrame) -> DataFrame:
    """Build examples for predicting next-day rain from humidity and recent station and province rainfall."""
    humidity = (_null_if_implausible("hrmedia") - 65) / 20
    features = _feature_array(
        col("today"),
        log1p(_null_if_implausible("prec")),
        coalesce("province", "today"),
        _rolling_mean("today", 3),
        _rolling_mean("today", 30),
        humidity,
    )
    history = _with_province_mean(
        days, (col("prec") >= RAIN_DAY_THRESHOLD).cast("double"), "prec", "hrmedia"
    )
    return history.select(
        *_next_day_example_columns(features, _next_day_value("today"))
    ).filter("label IS NOT NULL")


def build_temperature_examples(days: DataFrame) -> DataFrame:
    """Build examples for predicting the next-day temperature change from the current day's anomalies."""
    today = col("today")
    features = _feature_array(
        *(_rolling_mean("today", window_days) - today for window_days in (2, 7, 21)),
        (_null_if_implausible("tmin") + _null_if_implausible("tmax")) / 2 - today,
        col("province") + _rolling_mean(today - col("province"), 21) - today,
    )
    history = _with_province_mean(days, _null_if_implausible("tmed"), "tmin", "tmax")
    temperature_cols = _next_day_value("today").alias("tmed"), today.alias(
        "previous_tmed"
    )
    change = _next_day_value("today") - today
    return history.select(
        *_next_day_example_columns(features, change), *temperature_cols
    ).filter("label IS NOT NULL")


def build_sunshine_examples(days: DataFrame) -> DataFrame:
    """Build examples for predicting sunshine hours (null if unknown) from cloud proxies and seasonal interactions."""
    daily_range = _null_if_implausible("tmax") - _null_if_implausible("tmin")
    cloud_proxies = {
        "humid": (_null_if_implausible("hrmedia") - 65) / 20,
        "swing": (when(daily_range.between(0, 35), daily_range) - 10) / 5,
        "wet": (_null_if_implausible("prec") > 0).cast("double") - 0.3,
        "soaked": log1p(_null_if_implausible("prec")),
    }
    proxy_cols = [col(name) for name in cloud_proxies]
    missing_flags = [
        col(name).isNull().cast("double") for name in ("humid", "swing", "wet")
    ]
    # Interaction terms let the other proxies carry more weight when one is missing.
    interactions = [
        proxy * flag
        for i, flag in enumerate(missing_flags)
        for j, proxy in enumerate(proxy_cols)
        if j != i
    ]
    seasonal = [
        proxy * term
        for proxy in [lit(1.0), *proxy_cols]
        for term in (cos(_season_angle()), sin(_season_angle()))
    ]
    features = _feature_array(*proxy_cols, *missing_flags, *interactions, *seasonal)
    return days.withColumns(cloud_proxies).select(
        *STATION_DAY_KEYS, features, _null_if_implausible("sol").alias("label")
    )


def fit_and_predict(
    examples: DataFrame, is_training: Column, estimator: Estimator, model_path: str
) -> DataFrame:
    """Fit and save a model on the training examples, and return the remaining examples with an ``estimate``.

    The result also includes the training set's ``mean_label``, used as the estimate if the training labels are constant.
    """
    train_label = when(col("training"), col("label"))
    examples, label_stats = storage.materialize_with_metrics(
        examples.withColumn("training", is_training),
        mean=avg(train_label),
        vary=F.min(train_label) < F.max(train_label),
    )
    mean_label = lit(label_stats["mean"] or 0.0)
    examples = examples.withColumns(
        {"features": array_to_vector(col("features")), "mean_label": mean_label}
    )
    inference_examples = examples.filter("NOT training")
    if not label_stats["vary"]:
        return inference_examples.withColumn("estimate", col("mean_label"))
    fitted_model = estimator.fit(examples.filter("training"))
    fitted_model.save(model_path)
    # Reload the model to drop its training summary, which cannot be serialized to executors.
    model = type(fitted_model).load(model_path)
    is_classifier = model.hasParam("probabilityCol")
    estimate = (
        vector_to_array(col("probability"))[1] if is_classifier else col("prediction")
    )
    return model.transform(inference_examples).withColumn("estimate", estimate)


def _report_metrics(
    predictions: DataFrame,
    loss: Callable[[Column], Column],
    baseline: Column,
    path: str,
) -> None:
    label = col("label")
    metrics = predictions.agg(
        count(label).alias("cases"),
        avg(loss(col("estimate") - label)).alias("error"),
        avg(loss(baseline - label)).alias("baseline_error"),
    )
    metrics, observation = storage.observe_metrics(
        metrics, **{name: F.max(name) for name in metrics.columns}
    )
    metrics.write.parquet(path)
    log.info(
        "error %(error)s beside the baseline's %(baseline_error)s, on %(cases)d held-out cases",
        observation.get,
    )


def forecast_rain(days: DataFrame, since: date, folder: str) -> DataFrame:
    """Train on days before ``since``, predict rain probability for the rest, and report the Brier score."""
    estimator = LogisticRegression(regParam=_RIDGE, maxIter=30, tol=1e-4)
    predictions = fit_and_predict(
        build_rain_examples(days), col("fecha") < since, estimator, f"{folder}/model"
    )
    _report_metrics(
        predictions, lambda error: error * error, col("mean_label"), f"{folder}/errors"
    )
    return predictions.selectExpr(
        *STATION_DAY_KEYS, "label = 1 AS rained", "estimate AS rain_probability"
    )


def forecast_temperature(days: DataFrame, since: date, folder: str) -> DataFrame:
    """Train on days before ``since``, forecast mean temperature for the rest, and compare to a persistence baseline."""
    estimator = LinearRegression(regParam=_RIDGE, solver="normal", fitIntercept=False)
    predictions = fit_and_predict(
        build_temperature_examples(days),
        col("fecha") < since,
        estimator,
        f"{folder}/model",
    )
    _report_metrics(predictions, F.abs, lit(0.0), f"{folder}/errors")
    return predictions.selectExpr(
        *STATION_DAY_KEYS,
        "tmed",
        "previous_tmed",
        "previous_tmed + estimate AS forecast",
    )


def estimate_sunshine(days: DataFrame, is_held_out: Column, folder: str) -> DataFrame:
    """Estimate sunshine hours for days where they are missing and for the held-out days used for evaluation."""
    is_training = col("label").isNotNull() & ~is_held_out
    estimator = LinearRegression(regParam=0.01, solver="normal")
    predictions = fit_and_predict(
        build_sunshine_examples(days), is_training, estimator, f"{folder}/model"
    )
    min_hours, max_hours = (lit(float(hours)) for hours in _PLAUSIBLE_RANGES["sol"])
    predictions = predictions.withColumn(
        "estimate", least(greatest("estimate", min_hours), max_hours)
    )
    _report_metrics(predictions, F.abs, col("mean_label"), f"{folder}/errors")
    return predictions.selectExpr(
        *STATION_DAY_KEYS, "label AS sol", "estimate AS sol_estimate"
    )
