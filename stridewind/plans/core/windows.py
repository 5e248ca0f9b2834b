"""Tumbling-window aggregations over ``arrival_ts`` for both batch and streaming DataFrames.

Windows are epoch-aligned, with an inclusive start and an exclusive end. Null keys form their own groups.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    window,
)

from stridewind.functions.clock import MINUTE, format_duration, format_iso_timestamp
from stridewind.functions.signal import (
    magnitude,
    magnitude_area,
    pooled_stddev,
    pooled_mean,
)
from stridewind.schemas import AXES
from stridewind.streaming.closing import message_count

WINDOW_KEYS = ["sensor", "action", "window_start"]

ACTIVITY_COUNT_SCHEMA = (
    "sensor string, action string, cnt bigint, window_start timestamp"
)
SIGNAL_STATS_SCHEMA = (
    "sensor string, action string, avg_magnitude double, sma double, std_x double, std_y double, std_z double, "
    "range_x double, range_y double, range_z double, unique_users bigint, sample_cnt bigint, window_start timestamp"
)
WEARER_SUMMARIES_SCHEMA = (
    "sensor string, action string, usid bigint, window_start timestamp, "
    "sample_cnt bigint, complete_cnt bigint, avg_magnitude double, sma double, "
) + ", ".join(
    f"cnt_{axis} bigint, mean_{axis} double, var_{axis} double, min_{axis} double, max_{axis} double"
    for axis in AXES
)
WEARER_COUNTS_SCHEMA = (
    "sensor string, action string, usid bigint, window_start timestamp, cnt bigint"
)
PROVINCE_SUMMARIES_SCHEMA = (
    "provincia string, window_start timestamp, window_end string, num_lecturas bigint, tmed_cnt bigint, "
    "tmed_promedio double, prec_acumulada double, racha_maxima double"
)
PROVINCE_STATS_SCHEMA = (
    "provincia string, window_end string, num_lecturas bigint, "
    "tmed_promedio double, prec_acumulada double, racha_maxima double"
)


def _window(length: timedelta) -> Column:
    return window("arrival_ts", format_duration(length))


def _last_arrival() -> Column:
    return F.max("arrival_ts").alias("last_arrival")


def activity_counts(samples: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Count messages per sensor, activity and window."""
    counts = samples.groupBy("sensor", "action", _window(length)).agg(
        message_count(samples).alias("cnt")
    )
    return counts.filter("cnt > 0").selectExpr(
        "sensor", "action", "cnt", "window.start AS window_start"
    )


def wearer_counts(samples: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Count messages per sensor, activity, window and wearer."""
    grouped = samples.groupBy(
        "sensor", "action", col("usid").cast("bigint").alias("usid"), _window(length)
    )
    counts = grouped.agg(message_count(samples).alias("cnt"), _last_arrival())
    return counts.withColumn("window_start", col("window.start"))


def pooled_activity_counts(counts: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`wearer_counts` into the :func:`activity_counts` result."""
    return counts.groupBy(*WINDOW_KEYS).agg(F.sum("cnt").alias("cnt"))


def wearer_summaries(samples: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Compute partial signal aggregates per sensor, activity, window and wearer.

    Pre-aggregating by wearer spreads a skewed activity across tasks and reduces the exact distinct
    wearer count to a row count, so no task or state row has to hold a set of wearer ids.
    """
    agg_functions = {
        "cnt": "count",
        "mean": "avg",
        "var": "var_pop",
        "min": "min",
        "max": "max",
    }
    return (
        samples.groupBy(
            "sensor",
            "action",
            col("usid").cast("bigint").alias("usid"),
            _window(length),
        )
        .agg(
            message_count(samples).alias("sample_cnt"),
            _last_arrival(),
            count(magnitude()).alias("complete_cnt"),
            avg(magnitude()).alias("avg_magnitude"),
            avg(magnitude_area()).alias("sma"),
            *(
                expr(f"{func}({axis}) AS {prefix}_{axis}")
                for axis in AXES
                for prefix, func in agg_functions.items()
            ),
        )
        .withColumn("window_start", col("window.start"))
    )


def _pooled_measures(wearer_count: Column) -> list[Column]:
    return [
        pooled_mean("complete_cnt", "avg_magnitude").alias("avg_magnitude"),
        pooled_mean("complete_cnt", "sma").alias("sma"),
        *(
            pooled_stddev(f"cnt_{axis}", f"mean_{axis}", f"var_{axis}").alias(
                f"std_{axis}"
            )
            for axis in AXES
        ),
        *(expr(f"max(max_{axis}) - min(min_{axis}) AS range_{axis}") for axis in AXES),
        wearer_count.alias("unique_users"),
        F.sum("sample_cnt").alias("sample_cnt"),
    ]


def signal_stats(samples: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Compute magnitude, per-axis dispersion, distinct wearers and message count per sensor, activity and window."""
    return (
        wearer_summaries(samples, length)
        .groupBy("sensor", "action", "window")
        .agg(*_pooled_measures(count("usid")))
        .filter("sample_cnt > 0")
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )


def pooled_signal_stats(summaries: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`wearer_summaries` into the :func:`signal_stats` result."""
    return summaries.groupBy(*WINDOW_KEYS).agg(
        *_pooled_measures(count_distinct("usid"))
    )


def province_measures() -> list[Column]:
    """Return aggregate expressions for mean temperature, total precipitation (nulls as 0) and maximum gust."""
    return [
        avg("tmed").alias("tmed_promedio"),
        F.sum(coalesce("prec", lit(0.0))).alias("prec_acumulada"),
        F.max("racha").alias("racha_maxima"),
    ]


def province_summaries(readings: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Compute partial aggregates for :func:`province_stats`, including the columns needed to merge them."""
    counts = message_count(readings).alias("num_lecturas"), count("tmed").alias(
        "tmed_cnt"
    )
    return (
        readings.groupBy("provincia", _window(length))
        .agg(*counts, *province_measures(), _last_arrival())
        .withColumns(
            {
                "window_start": col("window.start"),
                "window": format_iso_timestamp(col("window.end")),
            }
        )
        .withColumnRenamed("window", "window_end")
    )


def province_stats(readings: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Compute weather statistics per province and window, labelled by the window end as an ISO string."""
    summaries = province_summaries(readings, length).filter("num_lecturas > 0")
    return summaries.drop("window_start", "tmed_cnt", "last_arrival")


def pooled_province_stats(summaries: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`province_summaries` into the :func:`province_stats` result."""
    return summaries.groupBy("provincia", "window_end").agg(
        F.sum("num_lecturas").alias("num_lecturas"),
        pooled_mean("tmed_cnt", "tmed_promedio").alias("tmed_promedio"),
        F.sum("prec_acumulada").alias("prec_acumulada"),
        F.max("racha_maxima").alias("racha_maxima"),
    )


@dataclass(frozen=True)
class Aggregate:
    """An aggregation computed either from input rows (``direct``) or from per-batch partial aggregates.

    ``summarise`` produces partial aggregates with the schema ``layout``, and ``pool`` merges those with
    the same ``keys`` into one output row.
    """

    name: str
    direct: Callable[[DataFrame, timedelta], DataFrame]
    summarise: Callable[[DataFrame, timedelta], DataFrame]
    pool: Callable[[DataFrame], DataFrame]
    layout: str
    keys: tuple[str, ...] = ("window_start", "sensor", "action")


COUNTS = Aggregate(
    "activity_count",
    activity_counts,
    wearer_counts,
    pooled_activity_counts,
    WEARER_COUNTS_SCHEMA,
)
SIGNALS = Aggregate(
    "signal_stats",
    signal_stats,
    wearer_summaries,
    pooled_signal_stats,
    WEARER_SUMMARIES_SCHEMA,
)
PROVINCES = Aggregate(
    "province_stats",
    province_stats,
    province_summaries,
    pooled_province_stats,
    PROVINCE_SUMMARIES_SCHEMA,
    keys=("window_start", "provincia"),
)
