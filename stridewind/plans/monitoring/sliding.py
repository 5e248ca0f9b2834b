"""Signal statistics over five-minute windows that slide every minute.

Samples are pre-aggregated per wearer and minute, so only the aggregates are exploded into five windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
)

from stridewind.functions.clock import MINUTE, arrival_minute
from stridewind.functions.signal import magnitude, magnitude_area, pooled_mean
from stridewind.plans.core.windows import WINDOW_KEYS
from stridewind.sinks.tables import AppendTable, KeyedTable
from stridewind.streaming.jobs import Job
from stridewind.streaming.rollup import Rollup

WINDOW_MINUTES = 5

_KEYS_SCHEMA = "sensor string, action string, window_start timestamp"
_MEASURES_SCHEMA = "avg_magnitude double, max_magnitude double, sma double"
WEARER_MINUTES_SCHEMA = f"{_KEYS_SCHEMA}, usid bigint, sample_cnt bigint, complete_cnt bigint, {_MEASURES_SCHEMA}"
SLIDING_STATS_SCHEMA = (
    f"{_KEYS_SCHEMA}, sample_cnt bigint, unique_users bigint, {_MEASURES_SCHEMA}"
)


def wearer_minutes(samples: DataFrame) -> DataFrame:
    """Aggregate sample counts and magnitude statistics per sensor, activity, wearer and minute."""
    return samples.groupBy("sensor", "action", "usid", arrival_minute()).agg(
        count("*").alias("sample_cnt"),
        count(magnitude()).alias("complete_cnt"),
        avg(magnitude()).alias("avg_magnitude"),
        F.max(magnitude()).alias("max_magnitude"),
        avg(magnitude_area()).alias("sma"),
    )


def _explode_to_windows(minute_stats: DataFrame) -> DataFrame:
    window_starts = (
        col("window_start") - offset * MINUTE for offset in range(WINDOW_MINUTES)
    )
    return minute_stats.withColumn("window_start", explode(array(*window_starts)))


def _minutes_in_affected_windows(fresh: DataFrame) -> DataFrame:
    minute_starts = (
        col("window_start") + offset * MINUTE
        for offset in range(1 - WINDOW_MINUTES, WINDOW_MINUTES)
    )
    return fresh.select(*WINDOW_KEYS).withColumn(
        "window_start", explode(array(*minute_starts))
    )


def refreshed_windows(stored: DataFrame) -> DataFrame:
    """Recompute statistics for each window containing a stored :func:`wearer_minutes` row flagged ``fresh``."""
    return (
        _explode_to_windows(stored)
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.sum("sample_cnt").alias("sample_cnt"),
            count_distinct("usid").alias("unique_users"),
            pooled_mean("complete_cnt", "avg_magnitude").alias("avg_magnitude"),
            F.max("max_magnitude").alias("max_magnitude"),
            pooled_mean("complete_cnt", "sma").alias("sma"),
            bool_or("fresh").alias("fresh"),
        )
        .filter("fresh")
    )


def sliding_stats_job(samples: DataFrame, folder: str) -> tuple[Job, KeyedTable]:
    """Build a job that upserts sliding-window statistics into a keyed table, recomputing windows for late samples."""
    spark = samples.sparkSession
    table = KeyedTable(
        spark, f"{folder}/tables/sliding_stats", SLIDING_STATS_SCHEMA, WINDOW_KEYS
    )
    state_table = AppendTable(
        spark,
        f"{folder}/state/wearer_minutes",
        WEARER_MINUTES_SCHEMA,
        cluster_by=["window_start"],
    )
    rollup = Rollup(
        wearer_minutes,
        state_table,
        refreshed_windows,
        table,
        needs=_minutes_in_affected_windows,
    )
    return Job("sliding_stats", samples.drop("msg_id", "ts"), rollup, folder), table
