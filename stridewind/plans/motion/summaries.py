"""Aggregate reports on the motion feed as received, without deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    get,
    grouping_id,
    lag,
    lit,
    rank,
    when,
)

from stridewind.functions.clock import HOUR, MINUTE, arrival_minute, period_start
from stridewind.functions.signal import magnitude, magnitude_area, pooled_mean
from stridewind.plans.motion.samples import (
    ACTIVITY,
    filter_complete_samples,
    drop_nulls,
)
from stridewind.schemas import SENSORS


def signal_rollup(samples: DataFrame) -> DataFrame:
    """Compute hourly signal statistics, with subtotals per activity and per sensor and a grand total.

    Samples are pre-aggregated by wearer and hour, so only the aggregated rows are expanded for each rollup level.
    """
    hourly_wearer_stats = samples.groupBy(
        *ACTIVITY, "usid", period_start("arrival_ts", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("sample_cnt"),
        count(magnitude()).alias("complete_cnt"),
        avg(magnitude()).alias("avg_magnitude"),
        avg(magnitude_area()).alias("sma"),
    )
    level = get(lit(["hour", "action", "sensor", "total"]), bit_count(grouping_id()))
    rollup_stats = hourly_wearer_stats.rollup(*ACTIVITY, "hour_start").agg(
        F.sum("sample_cnt").alias("sample_cnt"),
        count_distinct("usid").alias("unique_users"),
        pooled_mean("complete_cnt", "avg_magnitude").alias("avg_magnitude"),
        pooled_mean("complete_cnt", "sma").alias("sma"),
        level.alias("level"),
    )
    return rollup_stats.select("level", *rollup_stats.columns[:-1])


def activity_shares(samples: DataFrame) -> DataFrame:
    """Compute each activity's count, share and rank per sensor and minute, and its change from the previous minute.

    The windows run over aggregated counts, so each partition holds one row per label or one per minute.
    """
    rank_window = Window.partitionBy("sensor", "window_start").orderBy(desc("cnt"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    time_window = Window.partitionBy(*ACTIVITY).orderBy("window_start")
    is_consecutive = lag("window_start").over(time_window) + MINUTE == col(
        "window_start"
    )
    counts = samples.groupBy(*ACTIVITY, arrival_minute()).agg(count("*").alias("cnt"))
    return counts.withColumns(
        {
            "share": col("cnt") / F.sum("cnt").over(total_window),
            "action_rank": rank().over(rank_window),
            "cnt_change": col("cnt")
            - when(is_consecutive, lag("cnt").over(time_window)).otherwise(0),
        }
    )


def wearer_profiles(samples: DataFrame) -> DataFrame:
    """Compute sensor row counts, active minutes and mean phone and watch acceleration per wearer and activity."""
    sensor = col("sensor")
    return (
        drop_nulls(samples, "usid")
        .filter(sensor.isin(*SENSORS))
        .groupBy("usid", "action")
        .agg(
            *(count_if(sensor == name).alias(f"{name}_cnt") for name in SENSORS),
            count_distinct(period_start("arrival_ts", MINUTE)).alias("active_minutes"),
            avg(when(sensor == "phone_accel", magnitude())).alias("phone_magnitude"),
            avg(when(sensor == "watch_accel", magnitude())).alias("watch_magnitude"),
        )
    )


def magnitude_bins(samples: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """Build a magnitude histogram per sensor and activity, with the cumulative share of rows at each bin."""
    bin_window = Window.partitionBy(*ACTIVITY).orderBy("bin_no")
    total = F.sum("cnt").over(
        bin_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        filter_complete_samples(samples)
        .groupBy(*ACTIVITY, floor(col("magnitude") / bin_width).alias("bin_no"))
        .agg(count("*").alias("cnt"))
        .withColumn("cumulative_share", F.sum("cnt").over(bin_window) / total)
    )
