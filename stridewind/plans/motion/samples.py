"""Sample filtering and deduplication shared by the motion analyses.

A series is one sensor of one wearer, ordered by device time ``ts``, in nanoseconds. A sample can be
delivered more than once, sometimes with different values; the row with the lowest ``msg_id`` is kept.
Deduplication reuses the shuffle and sort that the analysis needs for its blocks or frames.

A faulty device can put an unbounded number of rows into one block. Every analysis therefore has a fallback plan
for skewed input, which takes more shuffles, gives the same result, and distributes any block across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, struct

from stridewind.functions.numbers import floor_divide
from stridewind.functions.signal import magnitude
from stridewind.operators.series import (
    BLOCK_BITS,
    NARROW_BLOCK_BITS,
    block_window,
    assign_blocks,
    with_neighbours,
)
from stridewind.operators.sizing import repartition_if_large
from stridewind.operators.winners import lowest_per_key
from stridewind.schemas import ACCELEROMETERS, AXES

SECOND = 1_000_000_000
SERIES = ["sensor", "usid"]
SAMPLE = [*SERIES, "ts"]
ACTIVITY = ["sensor", "action"]

# A typical block holds about 1,400 samples. Above this row count it is skewed by duplicates or a faulty clock.
_FLOODED_ROWS = 30_000
_PROBED_SHARE = 0.001


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def filter_accelerometers(samples: DataFrame) -> DataFrame:
    """Keep only phone and watch accelerometer rows."""
    return samples.filter(col("sensor").isin(*ACCELEROMETERS))


def filter_complete_samples(samples: DataFrame) -> DataFrame:
    """Keep samples that have all three axes and add their ``magnitude``."""
    return drop_nulls(samples, *AXES).withColumn("magnitude", magnitude())


def _has_flooded_block(rows: DataFrame) -> bool:
    """Estimate whether any block is skewed, using a small random sample of the key columns.

    The estimate only selects between two plans, which both use all rows and give the same result.
    """
    block_counts = (
        assign_blocks(rows.select(*SAMPLE).sample(_PROBED_SHARE, seed=1), "ts")
        .groupBy(*SERIES, "block")
        .count()
    )
    return not block_counts.filter(
        col("count") > _FLOODED_ROWS * _PROBED_SHARE
    ).isEmpty()


def select_keyed_samples(
    samples: DataFrame, *columns: str, need_axes: bool = True
) -> DataFrame:
    """Select rows with a sensor, wearer and timestamp, as input for :func:`deduplicate_samples`.

    ``columns`` may include ``magnitude``. A device with a stuck clock can put a large share of all rows into one
    block. In that case rows are deduplicated here, map-side, at the cost of an extra shuffle, and ``msg_id``
    is dropped.
    """
    keyed = drop_nulls(samples, *SAMPLE)
    with_magnitude = (
        filter_complete_samples(keyed)
        if need_axes
        else keyed.withColumn("magnitude", magnitude())
    )
    rows = with_magnitude.select(*SAMPLE, "msg_id", *columns)
    return (
        lowest_per_key(rows, SAMPLE, "msg_id").drop("msg_id")
        if _has_flooded_block(keyed)
        else rows
    )


def is_deduplicated(rows: DataFrame) -> bool:
    """Return whether :func:`select_keyed_samples` detected skew and has already deduplicated the rows."""
    return "msg_id" not in rows.columns


def deduplicate_samples(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], weight: int = 1
) -> DataFrame:
    """Deduplicate on the ``group`` and ``order`` columns, keeping the row with the lowest ``msg_id``.

    :func:`repartition_if_large` sizes the partitions for an analysis that sorts ``weight`` rows per input row.
    """
    if is_deduplicated(rows):
        return rows
    rows = repartition_if_large(rows, group, weight)
    window = Window.partitionBy(*group).orderBy(*order, "msg_id")
    lag_columns = {f"_earlier_{name}": lag(name).over(window) for name in order}
    is_duplicate = " AND ".join(f"{name} <=> _earlier_{name}" for name in order)
    return (
        rows.withColumns(lag_columns)
        .filter(f"NOT ({is_duplicate})")
        .drop("msg_id", *lag_columns)
    )


def sample_blocks(
    samples: DataFrame, *columns: str, need_axes: bool = True
) -> tuple[DataFrame, int]:
    """Return deduplicated keyed samples in task-sized blocks per series, and the block width in bits."""
    rows = select_keyed_samples(samples, *columns, need_axes=need_axes)
    block_bits = NARROW_BLOCK_BITS if is_deduplicated(rows) else BLOCK_BITS
    return (
        deduplicate_samples(
            assign_blocks(rows, "ts", block_bits=block_bits), ["block", *SERIES], ["ts"]
        ),
        block_bits,
    )


def with_adjacent_samples(
    rows: DataFrame, before: int = 0, after: int = 0, only: Column | str = "true"
) -> DataFrame:
    """Keep the samples matching ``only`` and add the ``previous`` and ``following`` matching sample to each.

    ``rows`` must come from :func:`select_keyed_samples`. The added structs hold the adjacent sample's ``ts`` and
    values, and are null if it is further away than ``before`` or ``after``, respectively.
    """
    if not before and not after:
        raise ValueError("give a reach to at least one side")
    value_columns = [name for name in rows.columns if name not in (*SERIES, "msg_id")]
    if is_deduplicated(rows):
        blocks = assign_blocks(
            rows.filter(only).withColumn("item", struct(*value_columns)),
            "ts",
            block_bits=NARROW_BLOCK_BITS,
        )
        with_adjacent = with_neighbours(blocks, SERIES, "ts", "item", NARROW_BLOCK_BITS)
    else:
        blocks = deduplicate_samples(
            assign_blocks(rows, "ts", before, after), ["block", *SERIES], ["offset"]
        ).filter(only)
        sample_struct = struct(*value_columns)
        window = block_window(SERIES)
        adjacent_columns = {
            "previous": lag(sample_struct).over(window),
            "following": lead(sample_struct).over(window),
        }
        with_adjacent = blocks.withColumns(adjacent_columns).filter("own")
    return with_adjacent.selectExpr(
        *SERIES,
        *value_columns,
        f"if(try_subtract(ts, previous.ts) <= {before}, previous, NULL) AS previous",
        f"if(try_subtract(following.ts, ts) <= {after}, following, NULL) AS following",
    )


def assign_frames(rows: DataFrame, length: int) -> DataFrame:
    """Deduplicate :func:`select_keyed_samples` rows and add ``frame_no``, using frames of ``length`` nanoseconds."""
    return deduplicate_samples(
        rows.withColumn("frame_no", floor_divide("ts", length)),
        ["frame_no", *SERIES],
        ["ts"],
    )
