"""Reconcile the output tables to verify that no job dropped or duplicated a message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stridewind.functions.signal import pooled_mean
from stridewind.operators.joins import union_by_name
from stridewind.plans.core.consumers import MESSAGES_PER_ROW, Consumers


def _sum_columns(*column_names: str) -> list[Column]:
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in column_names]


def reconcile_motion_outputs(consumers: Consumers) -> DataFrame:
    """Return each motion output's message count and the overall means per sensor and activity."""
    archive_key_exprs = (
        f"variant_get(document, '$.{key}', 'string') AS {key}"
        for key in ("sensor", "action")
    )
    outputs = [
        consumers.read("motion_raw").selectExpr("sensor", "action", "1 AS raw_rows"),
        consumers.read("motion_archive").selectExpr(
            *archive_key_exprs, "1 AS archived"
        ),
        consumers.read("activity_count").selectExpr(
            "sensor", "action", "cnt AS counted"
        ),
        consumers.read("signal_stats").selectExpr(
            "sensor", "action", "sample_cnt AS sampled", "avg_magnitude", "sma"
        ),
    ]
    means = (
        pooled_mean("sampled", name).alias(name) for name in ("avg_magnitude", "sma")
    )
    counts = _sum_columns("raw_rows", "archived", "counted", "sampled")
    return union_by_name(outputs).groupBy("sensor", "action").agg(*counts, *means)


def reconcile_weather_outputs(consumers: Consumers) -> DataFrame:
    """Return each weather output's reading count, the total precipitation and the maximum gust per province."""
    outputs = [
        consumers.read("weather_raw").selectExpr("provincia", "1 AS raw_rows"),
        consumers.read("province_stats"),
    ]
    max_gust = F.max("racha_maxima").alias("racha_maxima")
    return (
        union_by_name(outputs)
        .groupBy("provincia")
        .agg(*_sum_columns("raw_rows", "num_lecturas", "prec_acumulada"), max_gust)
    )


def count_messages_per_job(consumers: Consumers) -> DataFrame:
    """Count the messages represented in the output of each of the six consumers."""
    return union_by_name(
        consumers.read(job).selectExpr(
            f"'{job}' AS job", f"coalesce(sum({count_expr}), 0) AS messages"
        )
        for job, count_expr in MESSAGES_PER_ROW.items()
    )
