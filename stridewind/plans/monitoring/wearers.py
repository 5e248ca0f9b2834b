"""Per-wearer monitoring of the motion stream: latest samples, sessions and device agreement."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    session_window,
    size,
    struct,
    when,
    window,
)

from stridewind.functions.clock import MINUTE, format_duration
from stridewind.operators.winners import highest_per_key
from stridewind.plans.motion.samples import SERIES, drop_nulls
from stridewind.sinks.base import TransformingSink
from stridewind.sinks.tables import FileTable, LatestRecordTable
from stridewind.streaming.closing import RECORDED_CLOCK, Clock, message_count
from stridewind.streaming.jobs import Job
from stridewind.streaming.patterns import build_closed_window_job

LATEST_SAMPLES_SCHEMA = (
    "sensor string, usid bigint, msg_id bigint, action string, ts bigint, x double, y double, z double, "
    "arrival_ts timestamp"
)

_DEVICES = ("phone", "watch")


def latest_sample_table(spark: SparkSession, folder: str) -> LatestRecordTable:
    """Return a table that keeps the message with the highest ``msg_id`` per sensor and wearer."""
    return LatestRecordTable(
        spark,
        f"{folder}/tables/latest_samples",
        LATEST_SAMPLES_SCHEMA,
        SERIES,
        rank="msg_id",
    )


def latest_sample_job(samples: DataFrame, table: LatestRecordTable, folder: str) -> Job:
    """Build a job that upserts the stream into a :func:`latest_sample_table`."""
    # Grouping by ``action``, the only non-key string column, lets this pre-aggregation use a hash aggregate
    # instead of a sort aggregate.
    latest_per_action = partial(
        highest_per_key, keys=[*SERIES, "action"], rank="msg_id"
    )
    return Job(
        "latest_samples", samples, TransformingSink(latest_per_action, table), folder
    )


def sessions(
    samples: DataFrame, silence: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Group each wearer's messages into session windows with an inactivity gap of ``silence``.

    Distinct sensors and actions are counted with ``collect_set``; both have low cardinality.
    """
    return (
        samples.groupBy("usid", session_window("arrival_ts", format_duration(silence)))
        .agg(
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
            message_count(samples).alias("messages"),
            size(collect_set("sensor")).cast("bigint").alias("sensors"),
            size(collect_set("action")).cast("bigint").alias("actions"),
        )
        .filter("messages > 0")
        .drop("session_window")
    )


def session_job(
    samples: DataFrame, folder: str, clock: Clock = RECORDED_CLOCK
) -> tuple[Job, FileTable]:
    """Build a job that appends each session once late data can no longer extend it.

    Sessions are merged within each partition first, so a high-volume wearer shuffles only a few rows.
    """
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    events = drop_nulls(samples, "usid").select(
        "usid", "sensor", "action", "arrival_ts"
    )
    return build_closed_window_job(
        "sessions", sessions, events, folder, clock, local_merge_conf
    )


def device_agreement(samples: DataFrame) -> DataFrame:
    """Return each device's row count and most frequent label per wearer and minute, and whether the labels agree."""

    def most_frequent_action(device: str) -> Column:
        count = col(f"{device}_cnt")
        candidate = when(
            col("action").isNotNull() & (count > 0),
            struct((-count).alias("rarity"), "action"),
        )
        return F.min(candidate)["action"].alias(f"{device}_action")

    return (
        samples.groupBy("usid", "action", window("arrival_ts", format_duration(MINUTE)))
        .agg(
            *(
                count_if(col("device") == device).alias(f"{device}_cnt")
                for device in _DEVICES
            )
        )
        .groupBy("usid", "window")
        .agg(
            *(F.sum(f"{device}_cnt").alias(f"{device}_cnt") for device in _DEVICES),
            *map(most_frequent_action, _DEVICES),
        )
        .filter("phone_cnt + watch_cnt > 0")
        .withColumns(
            {
                "window": col("window.start"),
                "agree": col("phone_action") == col("watch_action"),
            }
        )
        .withColumnRenamed("window", "window_start")
    )


def agreement_job(
    phone_df: DataFrame, watch_df: DataFrame, folder: str, clock: Clock = RECORDED_CLOCK
) -> tuple[Job, FileTable]:
    """Build a job that appends one final :func:`device_agreement` row per wearer and minute.

    The streams are unioned to avoid the state that a stream-stream join would buffer.
    """
    columns = ("usid", "action", "arrival_ts")
    events = phone_df.selectExpr("'phone' AS device", *columns).unionByName(
        watch_df.selectExpr("'watch' AS device", *columns)
    )
    return build_closed_window_job(
        "device_agreement", device_agreement, drop_nulls(events, "usid"), folder, clock
    )
