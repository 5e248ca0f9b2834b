"""Approximate aggregations using bounded-size sketches, each built in one pass with map-side merging."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from stridewind.functions.clock import HOUR, arrival_minute, period_start
from stridewind.plans.motion.samples import (
    ACTIVITY,
    SERIES,
    filter_complete_samples,
    drop_nulls,
)

# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Gives a rank error of 0.05%.
_QUANTILE_ACCURACY = 2_000
# Keeps the count error below 0.1% of a sensor's rows.
_TRACKED_WEARERS = 2_000


def build_wearer_sketches(samples: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of wearers and an exact row count per sensor, activity and minute."""
    sketch = hll_sketch_agg("usid", _REGISTER_BITS).alias("wearers")
    return samples.groupBy(*ACTIVITY, arrival_minute()).agg(
        count("*").alias("sample_cnt"), sketch
    )


def estimate_distinct_wearers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct wearers per minute, per hour and overall, using only :func:`build_wearer_sketches` output."""
    start_by_level = {
        "minute": col("window_start"),
        "hour": period_start("window_start", HOUR),
        "all": lit(None),
    }
    periods = (
        struct(lit(level).alias("level"), start.alias("period_start"))
        for level, start in start_by_level.items()
    )
    estimate = hll_sketch_estimate(hll_union_agg("wearers"))
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("level", *ACTIVITY, "period_start")
        .agg(F.sum("sample_cnt").alias("sample_cnt"), estimate.alias("unique_users"))
    )


def magnitude_quantiles(samples: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 and the exact maximum of magnitude per sensor, activity and hour."""
    return (
        filter_complete_samples(samples)
        .groupBy(*ACTIVITY, period_start("arrival_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("samples"),
            percentile_approx("magnitude", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "at"
            ),
            F.max("magnitude").alias("max_magnitude"),
        )
        .selectExpr(
            *ACTIVITY,
            "hour_start",
            "samples",
            "at[0] AS p50",
            "at[1] AS p95",
            "at[2] AS p99",
            "max_magnitude",
        )
    )


def heavy_wearers(
    samples: DataFrame, share: float = 0.03, slack: float = 0.005
) -> DataFrame:
    """Find heavy hitters: all wearers with at least ``share`` of a sensor's rows, and none below ``share - slack``."""
    threshold = share - slack / 2
    top_wearers = expr(
        f"approx_top_k(usid, {math.ceil(1 / (share - slack))}, {_TRACKED_WEARERS})"
    )
    return (
        drop_nulls(samples, *SERIES)
        .groupBy("sensor")
        .agg(top_wearers.alias("leaders"), count("*").alias("sensor_rows"))
        .select("sensor", inline("leaders").alias("usid", "messages"), "sensor_rows")
        .filter(col("messages") >= threshold * col("sensor_rows"))
    )
