"""Activity intensity and accelerometer gain error, both derived from acceleration relative to gravity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, greatest, lit, when

from stridewind.functions.numbers import floor_divide
from stridewind.functions.signal import pooled_mean
from stridewind.plans.motion.frames import FRAME_LENGTH, frame_stats
from stridewind.plans.motion.samples import (
    SECOND,
    SERIES,
    filter_accelerometers,
    select_keyed_samples,
    with_adjacent_samples,
)
from stridewind.schemas import AXES

# Standard gravity, in metres per second squared.
GRAVITY = 9.80665

# Lower bound of each intensity level, in g above gravity. Rounded from the wrist cut points of
# Hildebrand et al. (2014, 2017).
INTENSITIES = {"sedentary": 0.0, "light": 0.045, "moderate": 0.1, "vigorous": 0.43}


def time_by_intensity(
    samples: DataFrame,
    intensities: Mapping[str, float] = INTENSITIES,
    max_gap: int = SECOND // 2,
) -> DataFrame:
    """Compute the seconds spent at each intensity level per accelerometer recording.

    A frame's intensity is its mean magnitude above 1 g, with negative values clipped to 0 (ENMO). Its duration is
    the sum of its sample durations. Each is the interval to the next sample or, if that exceeds ``max_gap``, the
    interval from the previous one. Isolated samples are therefore excluded.
    """
    sample_enmo = greatest(col("magnitude") / GRAVITY - 1, lit(0.0))
    levels_desc = sorted(intensities, key=intensities.get, reverse=True)
    intensity = coalesce(
        *(when(col("enmo") >= intensities[level], level) for level in levels_desc)
    )
    return (
        with_adjacent_samples(
            select_keyed_samples(filter_accelerometers(samples), "magnitude"),
            before=max_gap,
            after=max_gap,
        )
        .withColumn("covered", expr("coalesce(following.ts - ts, ts - previous.ts)"))
        .filter("covered IS NOT NULL")
        .groupBy(*SERIES, floor_divide("ts", FRAME_LENGTH))
        .agg(F.sum("covered").alias("covered"), avg(sample_enmo).alias("enmo"))
        .groupBy(*SERIES, intensity.alias("intensity"))
        .agg(
            (F.sum("covered") / SECOND).alias("seconds"),
            pooled_mean("covered", "enmo").alias("mean_enmo"),
        )
    )


def gain_errors(samples: DataFrame, rest_threshold: float = 1.0) -> DataFrame:
    """Compute the relative error of each accelerometer's resting magnitude against standard gravity.

    A frame is at rest if every axis has a range below ``rest_threshold``. Frames with zero range on all axes
    indicate a stuck sensor and are excluded.
    """
    max_axis_range = greatest(*(f"range_{axis}" for axis in AXES))
    resting_magnitude = pooled_mean("samples", "avg_magnitude")
    return (
        frame_stats(filter_accelerometers(samples))
        .filter((max_axis_range > 0) & (max_axis_range < rest_threshold))
        .groupBy(*SERIES)
        .agg(
            count("*").alias("still_frames"),
            resting_magnitude.alias("resting_magnitude"),
        )
        .withColumn("gain_error", col("resting_magnitude") / GRAVITY - 1)
    )
