"""Synchronisation of independent phone and watch clocks to a common wall clock, free of transport jitter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    substring_index,
    timestamp_micros,
    try_subtract,
    unix_micros,
    when,
)

from stridewind.functions.numbers import floor_divide
from stridewind.operators.joins import prepare_lookup
from stridewind.operators.medians import grouped_median
from stridewind.operators.running import running_maximum
from stridewind.operators.winners import lowest_per_key
from stridewind.plans.motion.recordings import PAUSE
from stridewind.plans.motion.samples import SAMPLE, drop_nulls
from stridewind.schemas import SENSORS
from stridewind.storage import materialize_step

_CLOCK_KEYS = ["usid", "device"]
_RECORDING_KEYS = [*_CLOCK_KEYS, "recording_ts"]


def _with_recording_start(samples: DataFrame, max_gap: int) -> DataFrame:
    """Add ``recording_ts``, the start time of each sample's recording.

    A time bucket of width ``max_gap`` cannot contain a longer gap, so only the buckets need sorting.
    """
    bucketed_samples = samples.withColumn("cell", floor_divide("ts", max_gap))
    buckets = bucketed_samples.groupBy(*_CLOCK_KEYS, "cell").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    buckets = running_maximum(
        buckets, _CLOCK_KEYS, ["cell"], "last_ts", "previous_ts", inclusive=False
    )
    is_continuation = (try_subtract("first_ts", "previous_ts") <= max_gap).eqNullSafe(
        True
    )
    starts = buckets.select(
        *_CLOCK_KEYS, "cell", when(~is_continuation, col("first_ts")).alias("start")
    )
    recordings = running_maximum(
        starts, _CLOCK_KEYS, ["cell"], "start", "recording_ts"
    ).drop("start")
    return bucketed_samples.join(prepare_lookup(recordings), [*_CLOCK_KEYS, "cell"])


def synchronise_clocks(samples: DataFrame, max_gap: int = PAUSE) -> DataFrame:
    """Deduplicate samples and shift device time by each recording's median offset from arrival time.

    A device's two sensors share a clock, and a gap longer than ``max_gap`` starts a new recording.
    """
    device_time_us = floor_divide("ts", 1_000)
    valid_samples = drop_nulls(samples, *SAMPLE).filter(col("sensor").isin(*SENSORS))
    lags = valid_samples.select(
        *SAMPLE, "msg_id", (unix_micros("arrival_ts") - device_time_us).alias("lag")
    )
    deduplicated = lowest_per_key(lags, SAMPLE, "msg_id").withColumn(
        "device", substring_index("sensor", "_", 1)
    )
    recording_samples = _with_recording_start(materialize_step(deduplicated), max_gap)
    offsets = grouped_median(recording_samples, _RECORDING_KEYS, "lag").selectExpr(
        *_RECORDING_KEYS, "lower AS offset_us"
    )
    synced_at = timestamp_micros(device_time_us + col("offset_us")).alias("synced_at")
    joined = recording_samples.join(prepare_lookup(offsets), _RECORDING_KEYS)
    return joined.select(
        "msg_id", "sensor", *_CLOCK_KEYS, "ts", "recording_ts", "offset_us", synced_at
    )
