"""Signal processing in device time: alignment, resampling, gravity removal and step detection.

Data is partitioned into blocks of about a minute, so even a single long recording is processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    substring_index,
    when,
)

from stridewind.functions.numbers import floor_divide
from stridewind.functions.signal import magnitude
from stridewind.operators.joins import union_by_name
from stridewind.operators.running import running_maximum, running_sums
from stridewind.operators.series import (
    BLOCK_BITS,
    at_block_edge,
    block_window,
    assign_blocks,
    neighbours_across_blocks,
    neighbours_in_block,
)
from stridewind.operators.spacing import spaced_dense_events, spaced_events
from stridewind.plans.motion.samples import (
    SAMPLE,
    SECOND,
    SERIES,
    filter_accelerometers,
    select_keyed_samples,
    is_deduplicated,
    sample_blocks,
    deduplicate_samples,
    with_adjacent_samples,
)
from stridewind.schemas import AXES, SENSORS
from stridewind.storage import materialize

_DEVICE_KEYS = ["device", "usid"]


def _gyro_struct() -> Column:
    return when(col("sensor").endswith("gyro"), struct("ts", *AXES))


def _with_adjacent_gyros_in_block(readings: DataFrame, reach: int) -> DataFrame:
    """Add the previous (``earlier``) and the next or simultaneous (``later``) gyroscope sample, if within ``reach``."""
    order_columns = ["offset", "sensor"]
    window = block_window(_DEVICE_KEYS).orderBy(*order_columns)
    return (
        deduplicate_samples(
            assign_blocks(readings, "ts", reach, reach),
            ["block", *_DEVICE_KEYS],
            order_columns,
        )
        .withColumn("gyro", _gyro_struct())
        .withColumn("earlier", expr("lag(gyro) IGNORE NULLS").over(window))
        .withColumn("later", expr("lead(gyro) IGNORE NULLS").over(window))
        .filter("own")
    )


def _with_adjacent_gyros_distributed(readings: DataFrame) -> DataFrame:
    """Skew-safe :func:`_with_adjacent_gyros_in_block`, using distributed forward and backward running maxima."""
    rows = readings.withColumns(
        {
            "gyro": _gyro_struct(),
            "backwards": bitwise_not("ts"),
            "asks": _gyro_struct().isNull(),
        }
    )
    rows = running_maximum(rows, _DEVICE_KEYS, ["ts", "sensor"], "gyro", "earlier")
    rows = rows.withColumn("soonest", when(~col("asks"), struct("backwards", "gyro")))
    rows = running_maximum(
        rows, _DEVICE_KEYS, ["backwards", "asks"], "soonest", "later"
    )
    return rows.withColumn("later", col("later.gyro"))


def six_axis_readings(samples: DataFrame, tolerance: int = SECOND // 10) -> DataFrame:
    """Match each accelerometer sample to its device's nearest gyroscope sample, preferring the earlier on ties.

    Both sensors are sorted into one sequence, so matching uses the surrounding rows and avoids a join.
    """
    readings = select_keyed_samples(
        samples.filter(col("sensor").isin(*SENSORS)), "action", *AXES
    )
    readings = readings.withColumn("device", substring_index("sensor", "_", 1))
    with_gyros = (
        _with_adjacent_gyros_distributed(readings)
        if is_deduplicated(readings)
        else _with_adjacent_gyros_in_block(readings, tolerance)
    )
    nearest_gyro = expr(
        f"""CASE WHEN try_subtract(ts, earlier.ts) <= least(try_subtract(later.ts, ts), {tolerance}) THEN earlier
                 WHEN try_subtract(later.ts, ts) <= {tolerance} THEN later END"""
    )
    gyro_columns = (f"partner.{name} AS gyro_{name}" for name in ("ts", *AXES))
    matched = with_gyros.filter("gyro IS NULL").withColumn("partner", nearest_gyro)
    return matched.selectExpr(*_DEVICE_KEYS, "ts", "action", *AXES, *gyro_columns)


def resampled(
    samples: DataFrame, step: int = SECOND // 10, max_gap: int = SECOND // 2
) -> DataFrame:
    """Resample each series at multiples of ``step``, interpolating linearly across gaps of up to ``max_gap``."""
    readings = with_adjacent_samples(
        select_keyed_samples(samples, "action", *AXES), after=max_gap
    )
    gap = col("following.ts") - col("ts")
    grid_offset = col("ahead")
    # Each sample generates the grid points in [ts, following.ts), as offsets from its own timestamp.
    first_offset = pmod(-(col("ts") % step), lit(step))
    max_offset = coalesce(gap - 1, lit(0))

    def interpolate(axis: str) -> Column:
        start = col(axis)
        end = col(f"following.{axis}")
        return (
            when(grid_offset == 0, start)
            .otherwise(start + (end - start) * (grid_offset / gap))
            .alias(axis)
        )

    return (
        readings.filter(first_offset <= max_offset)
        .withColumn("ahead", explode(sequence(first_offset, max_offset, lit(step))))
        .select(
            *SERIES,
            (col("ts") + grid_offset).alias("grid_ts"),
            "action",
            *map(interpolate, AXES),
        )
    )


def _running_sums_in_block(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **amounts: Column
) -> DataFrame:
    """Compute :func:`running_sums` within each block, reusing the existing partitioning."""
    running_window = (
        Window.partitionBy("block", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
    )


def body_acceleration(samples: DataFrame, reach: int = SECOND) -> DataFrame:
    """Remove gravity from acceleration, estimating it as the moving average within ``reach`` on either side.

    Time is bucketed into cells of width ``reach``; a sample's phase is its offset within its cell. Its window
    covers its own cell, the next cell up to the same phase, and the previous cell from that phase on. Two running
    sums, in ascending and descending phase order, compute this in linear time and avoid the rounding errors of
    subtracting large prefix sums. If a block is skewed, the sums are distributed across the cluster.
    """
    readings = select_keyed_samples(filter_accelerometers(samples), *AXES)
    running_sums_fn = running_sums
    if is_deduplicated(readings):
        readings = readings.withColumn("own", lit(True))
    else:
        blocks = assign_blocks(readings, "ts", reach, reach)
        # Each sample is replicated to three cells and sorted once for each of the two sums, hence a weight of 6.
        readings = deduplicate_samples(blocks, ["block", *SERIES], ["offset"], weight=6)
        running_sums_fn = _running_sums_in_block
    shift = col("shift")
    phase = pmod("ts", lit(reach))
    cell_columns = {
        "cell": floor_divide("ts", reach) + shift,
        "up": phase,
        "down": -phase,
        "at_home": shift == 0,
    }
    rows = readings.withColumn("shift", explode(lit([-1, 0, 1]))).withColumns(
        {**cell_columns, "one": lit(1.0)}
    )
    for direction, is_included in (("up", shift <= 0), ("down", shift >= 0)):
        amounts = {
            f"{direction}_{name}": when(is_included, col(name)).otherwise(0.0)
            for name in ("one", *AXES)
        }
        rows = running_sums_fn(
            rows, [*SERIES, "cell"], [direction, "at_home"], **amounts
        )
    body_columns = {
        f"body_{axis}": expr(
            f"{axis} - (up_{axis} - {axis} + down_{axis}) / (up_one - 1 + down_one)"
        )
        for axis in AXES
    }
    body_readings = rows.filter("at_home AND own").withColumns(body_columns)
    return body_readings.select(
        *SAMPLE, *body_columns, magnitude(*body_columns).alias("body_magnitude")
    )


def steps(
    samples: DataFrame, threshold: float = 11.0, min_interval: int = 3 * SECOND // 10
) -> DataFrame:
    """Count samples, peaks and steps per series and activity.

    A peak is a local maximum of magnitude above ``threshold``. It counts as a step unless it occurs less than
    ``min_interval`` after the previous step.
    """
    readings, block_bits = sample_blocks(
        filter_accelerometers(samples), "action", "magnitude"
    )
    debounce = spaced_events if block_bits == BLOCK_BITS else spaced_dense_events
    magnitude_col = col("magnitude")
    is_peak = (
        (magnitude_col > threshold)
        & (magnitude_col > col("previous"))
        & (magnitude_col >= col("following"))
    )
    # Keep peaks and block boundary samples as individual rows. Aggregate all other samples into counts.
    candidate_struct = when(
        is_peak | at_block_edge(), struct("ts", "magnitude", "previous", "following")
    )
    sample_counts = materialize(
        neighbours_in_block(readings, SERIES, "ts", "magnitude")
        .groupBy("block", *SERIES, "action", candidate_struct.alias("single"))
        .agg(count("*").alias("samples"))
    )
    candidates = sample_counts.filter("single IS NOT NULL").select(
        *SERIES, "action", "single.*"
    )
    peaks = (
        neighbours_across_blocks(candidates, SERIES, "ts", "magnitude", block_bits)
        .filter(is_peak)
        .select(*SAMPLE, "action")
    )
    return (
        union_by_name([sample_counts, debounce(peaks, SERIES, "ts", min_interval)])
        .groupBy(*SERIES, "action")
        .agg(
            F.sum("samples").alias("samples"),
            count("accepted").alias("peaks"),
            count_if("accepted").alias("step_count"),
        )
    )
