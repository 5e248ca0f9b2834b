"""Topic health metrics: throughput per minute, message lateness, and where a strict consumer would fail."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
)

from stridewind.functions.clock import (
    DAY,
    MINUTE,
    arrival_minute,
    to_microseconds,
    period_start,
)
from stridewind.functions.numbers import floor_divide
from stridewind.operators.joins import union_by_name
from stridewind.operators.running import running_maximum
from stridewind.sinks.tables import KeyedTable
from stridewind.sources.feeds import Feed
from stridewind.streaming.jobs import Job
from stridewind.streaming.patterns import build_upsert_job


def _named(topics: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.withColumn("topic", lit(name)) for name, df in topics.items()
    )


def throughput_job(
    topics: Mapping[str, DataFrame], folder: str
) -> tuple[Job, KeyedTable]:
    """Build a job that upserts the message count and total payload bytes per topic and minute."""
    aggregates = count("*").alias("messages"), F.sum(octet_length("payload")).alias(
        "payload_bytes"
    )
    counts = _named(topics).groupBy("topic", arrival_minute()).agg(*aggregates)
    return build_upsert_job("throughput", counts, ["topic", "window_start"], folder)


def _explode_time_range(step: timedelta, start: Column, end: Column) -> Column:
    epoch_micros = sequence(
        unix_micros(start), unix_micros(end), lit(to_microseconds(step))
    )
    return explode(transform(epoch_micros, lambda micros: timestamp_micros(micros)))


def fill_missing_minutes(counts: DataFrame) -> DataFrame:
    """Zero-fill each topic's missing minutes and add a cumulative message count.

    The time spine and running total are both built per day, so an old outlier timestamp cannot overload a task.
    """
    day = col("day")
    start = col("first")
    end = col("last")
    time_ranges = counts.groupBy("topic").agg(
        F.min("window_start").alias("first"), F.max("window_start").alias("last")
    )
    counts_with_day = counts.withColumn("day", period_start("window_start", DAY))
    daily_counts = counts_with_day.groupBy("topic", "day").agg(
        F.sum("messages").alias("that_day")
    )
    prior_days_window = (
        Window.partitionBy("topic")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intraday_total = F.sum("messages").over(
        Window.partitionBy("topic", "day").orderBy("window_start")
    )
    return (
        time_ranges.withColumn(
            "day", _explode_time_range(DAY, period_start(start, DAY), end)
        )
        .join(daily_counts, ["topic", "day"], "left")
        .withColumn("carried", F.sum("that_day").over(prior_days_window))
        .repartition("topic", "day")
        .withColumn(
            "window_start",
            _explode_time_range(
                MINUTE, greatest(start, day), least(end, day + (DAY - MINUTE))
            ),
        )
        .join(counts, ["topic", "window_start"], "left")
        .fillna(0, ["messages", "payload_bytes", "carried"])
        .withColumn("messages_so_far", col("carried") + intraday_total)
        .select("topic", "window_start", "messages", "payload_bytes", "messages_so_far")
    )


def lateness_profile(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count messages per topic by minutes of lateness, with the cumulative share that each delay would cover.

    Lateness is how far ``arrival_ts`` lags the topic's running maximum in ``msg_id`` order, rounded up to minutes.
    """
    arrivals = _named(topics).select("topic", "msg_id", "arrival_ts")
    minutes_late = -floor_divide(
        unix_micros("arrival_ts") - unix_micros("newest"), to_microseconds(MINUTE)
    )
    lateness_window = Window.partitionBy("topic").orderBy("minutes_late")
    total = F.sum("messages").over(
        lateness_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return (
        running_maximum(arrivals, ["topic"], ["msg_id"], "arrival_ts", "newest")
        .groupBy("topic", minutes_late.alias("minutes_late"))
        .agg(count("*").alias("messages"))
        .withColumn("covered_share", F.sum("messages").over(lateness_window) / total)
    )


def summarise_strict_check(feed: Feed, messages: DataFrame) -> DataFrame:
    """Return a one-row validation summary for a topic.

    It reports the number of invalid messages, the first invalid ID, and how many messages a strict job delivers
    before failing. The first pass validates the payloads; the second reads only the IDs.
    """
    invalid_count, first_invalid_id = (
        feed.rejects(messages).agg(count("*"), F.min("msg_id")).first()
    )
    is_delivered = col("msg_id") < first_invalid_id if invalid_count else lit(True)
    return messages.agg(
        lit(feed.name).alias("topic"),
        count("*").alias("messages"),
        lit(invalid_count).cast("bigint").alias("bad_messages"),
        lit(first_invalid_id).cast("bigint").alias("first_bad_id"),
        count_if(is_delivered).alias("delivered_before"),
        lit(invalid_count == 0).alias("passes"),
    )
