"""Statistics over short frames of device time, independent of arrival time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    element_at,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    stddev_pop,
    transform,
    try_divide,
)

from stridewind.functions.signal import magnitude, magnitude_area
from stridewind.operators.joins import prepare_lookup
from stridewind.plans.motion.samples import (
    SECOND,
    SERIES,
    select_keyed_samples,
    assign_frames,
    is_deduplicated,
)
from stridewind.schemas import AXES

FRAME_KEYS = [*SERIES, "action", "frame_no"]
FRAME_LENGTH = 2 * SECOND
FRAME_SAMPLES = 10

# Features that capture device orientation (mean) and amount of movement (standard deviation).
MEAN_STD_FEATURES = [f"{stat}_{axis}" for stat in ("mean", "std") for axis in AXES]

# Candidate frequencies in Hz: steps of 0.25 below the Nyquist frequency for 10 Hz sampling.
FREQUENCIES = tuple(i / 4 for i in range(1, 20))


def frame_measures() -> list[Column]:
    """Return aggregates for count, mean magnitude, SMA, and per-axis mean, standard deviation and range."""
    return [
        count("*").alias("samples"),
        *(avg(axis).alias(f"mean_{axis}") for axis in AXES),
        avg(magnitude()).alias("avg_magnitude"),
        avg(magnitude_area()).alias("sma"),
        *(stddev_pop(axis).alias(f"std_{axis}") for axis in AXES),
        *(expr(f"max({axis}) - min({axis}) AS range_{axis}") for axis in AXES),
    ]


def frame_stats(samples: DataFrame) -> DataFrame:
    """Compute :func:`frame_measures` per series, activity and two-second frame.

    Frames with fewer than :data:`FRAME_SAMPLES` samples are dropped.
    """
    framed_samples = assign_frames(
        select_keyed_samples(samples, "action", *AXES), FRAME_LENGTH
    )
    return (
        framed_samples.groupBy(*FRAME_KEYS)
        .agg(*frame_measures())
        .filter(col("samples") >= FRAME_SAMPLES)
    )


def downsampled(samples: DataFrame) -> DataFrame:
    """Downsample to the first, last, minimum and maximum magnitude per second, preserving peaks for plotting."""
    return (
        assign_frames(select_keyed_samples(samples, "magnitude"), SECOND)
        .groupBy(*SERIES, col("frame_no").alias("second_no"))
        .agg(
            count("*").alias("samples"),
            min_by("magnitude", "ts").alias("first_magnitude"),
            max_by("magnitude", "ts").alias("last_magnitude"),
            F.min("magnitude").alias("min_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
        )
    )


def dominant_frequencies(
    samples: DataFrame, length: int = 4 * SECOND, min_samples: int = 20
) -> DataFrame:
    """Find which of :data:`FREQUENCIES` dominates each frame's magnitude, and its share of their total power.

    The Fourier sums use each sample's own timestamp, so jitter and missing samples require no resampling.
    """

    def spectral_power(frequency: float) -> Column:
        cos_sum, sin_sum = (
            f"sum(swing * {trig_fn}({2 * math.pi * frequency!r}D * seconds))"
            for trig_fn in ("cos", "sin")
        )
        return expr(f"(pow({cos_sum}, 2) + pow({sin_sum}, 2)) / count(*)")

    group_keys = [*SERIES, "frame_no"]
    keyed_samples = select_keyed_samples(samples, "magnitude")
    mean_magnitude = avg("magnitude")
    framed_samples = assign_frames(keyed_samples, length)
    if is_deduplicated(keyed_samples):
        framed_samples = framed_samples.join(
            prepare_lookup(
                framed_samples.groupBy(*group_keys).agg(mean_magnitude.alias("level"))
            ),
            group_keys,
        )
    else:
        framed_samples = framed_samples.withColumn(
            "level", mean_magnitude.over(Window.partitionBy("frame_no", *SERIES))
        )
    is_near_peak = transform(
        "powers", lambda power: power >= col("peak_power") * (1 - 1e-9)
    )
    return (
        framed_samples.withColumn("seconds", pmod("ts", lit(length)) / SECOND)
        .withColumn("swing", col("magnitude") - col("level"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("samples"),
            (F.max("magnitude") - F.min("magnitude")).alias("span"),
            array(*map(spectral_power, FREQUENCIES)).alias("powers"),
        )
        .filter((col("samples") >= min_samples) & (col("span") > 1e-6))
        .withColumn("peak_power", array_max("powers"))
        .select(
            *group_keys,
            "samples",
            element_at(
                lit(list(FREQUENCIES)), array_position(is_near_peak, True).cast("int")
            ).alias("frequency"),
            "peak_power",
            try_divide(
                "peak_power", aggregate("powers", lit(0.0), lambda acc, x: acc + x)
            ).alias("power_share"),
        )
    )
