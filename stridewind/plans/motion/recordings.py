"""Recording-level analyses: sampling quality, stuck sensor runs and activity bouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    try_subtract,
    when,
)

from stridewind.operators.joins import null_safe_join, prepare_lookup, union_by_name
from stridewind.operators.medians import grouped_median
from stridewind.operators.series import assign_blocks, find_runs, with_neighbours
from stridewind.plans.motion.samples import (
    SAMPLE,
    SECOND,
    SERIES,
    select_keyed_samples,
    sample_blocks,
    with_adjacent_samples,
    drop_nulls,
)
from stridewind.schemas import AXES
from stridewind.storage import materialize

# Intervals longer than this count as recording pauses rather than lost samples.
PAUSE = 5 * SECOND
_MAX_INTERVAL = 2**63 - 1


def _count_intervals(samples: DataFrame) -> DataFrame:
    """Count distinct ``samples`` per series and ``interval`` since the previous sample (null for the first).

    The first sample of each block also carries ``received``, the block's row count including duplicates.
    """
    time_window = Window.partitionBy("block", *SERIES).orderBy("ts")
    timestamps, block_bits = sample_blocks(samples, need_axes=False)
    within_blocks = timestamps.withColumn(
        "previous", lag("ts").over(time_window)
    ).filter("previous IS NOT NULL")
    block_bounds = (
        assign_blocks(drop_nulls(samples, *SAMPLE), "ts", block_bits=block_bits)
        .groupBy("block", *SERIES)
        .agg(
            F.min("ts").alias("ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("received"),
        )
    )
    across_blocks = with_neighbours(
        materialize(block_bounds), SERIES, "ts", "last_ts", block_bits
    )
    elapsed = coalesce(try_subtract("ts", "previous"), lit(_MAX_INTERVAL))
    interval = when(col("previous").isNotNull(), elapsed)
    interval_groups = union_by_name([within_blocks, across_blocks]).groupBy(
        *SERIES, interval.alias("interval")
    )
    return interval_groups.agg(
        count("*").alias("samples"), F.sum("received").alias("received")
    )


def sampling_report(samples: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Report the median sampling interval and the number of duplicate and lost samples per series."""
    intervals = materialize(_count_intervals(samples))
    medians = grouped_median(
        intervals, SERIES, "interval", weight="samples"
    ).selectExpr(*SERIES, "lower AS usual")
    interval = col("interval")
    median_interval = col("usual")
    is_gap = (interval <= pause) & (interval > 1.5 * median_interval)
    lost_per_gap = (
        call_function("div", 2 * interval + median_interval, 2 * median_interval) - 1
    )

    def sum_samples_if(condition: Column, multiplier: Column | int = 1) -> Column:
        return F.sum(when(condition, col("samples") * multiplier).otherwise(0))

    return (
        null_safe_join(intervals, prepare_lookup(medians), SERIES, "left")
        .groupBy(*SERIES)
        .agg(
            F.sum("samples").alias("samples"),
            (F.sum("received") - F.sum("samples")).alias("repeats"),
            F.max(median_interval).alias("median_interval"),
            sum_samples_if(interval > pause).alias("pauses"),
            sum_samples_if(is_gap).alias("gaps"),
            sum_samples_if(is_gap, lost_per_gap).alias("lost_samples"),
        )
    )


def frozen_stretches(samples: DataFrame, min_samples: int = 5) -> DataFrame:
    """Find runs of consecutive samples in which a sensor reported identical readings."""
    readings, block_bits = sample_blocks(samples, *AXES)
    stuck_runs = find_runs(
        readings,
        SERIES,
        "ts",
        constant=AXES,
        min_length=min_samples,
        block_bits=block_bits,
    )
    return stuck_runs.selectExpr(
        *SERIES, "start AS start_ts", "end AS end_ts", "length AS samples", *AXES
    )


def bouts(samples: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Sessionize each series into uninterrupted bouts of one activity, with their mean magnitude."""
    readings, block_bits = sample_blocks(
        samples, "action", "magnitude", need_axes=False
    )
    readings = readings.withColumn("measured", col("magnitude").isNotNull().cast("int"))
    runs = find_runs(
        readings,
        SERIES,
        "ts",
        ["action"],
        totals=["magnitude", "measured"],
        max_gap=pause,
        block_bits=block_bits,
    )
    return runs.selectExpr(
        *SERIES,
        "start AS start_ts",
        "end AS end_ts",
        "action",
        "length AS samples",
        "try_divide(magnitude, measured) AS avg_magnitude",
    )


def transitions(samples: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Compute the count, distinct wearers and probability of each direct transition between labelled activities."""
    labelled = with_adjacent_samples(
        select_keyed_samples(samples, "action", need_axes=False),
        before=pause,
        only=col("action") != "",
    )
    changes = labelled.withColumn("from_action", col("previous.action")).filter(
        "from_action <> action"
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("sensor", "from_action")
    )
    return (
        changes.groupBy("sensor", "from_action", col("action").alias("to_action"))
        .agg(count("*").alias("transitions"), count_distinct("usid").alias("wearers"))
        .withColumn("probability", col("transitions") / total_outgoing)
    )
