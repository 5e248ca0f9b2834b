"""Row numbers and running sums, counts, minima and maxima over groups that are too large for one task.

Rows are range-partitioned into evenly sized partitions (slices), so a skewed group spans many of them.
Each slice aggregates its own rows, then combines the result with its group's aggregate from preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from stridewind.operators.joins import null_safe_join, prepare_lookup
from stridewind.storage import materialize


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *prefix_aggs: Column
) -> DataFrame:
    """Range-partition the rows, adding ``_slice``, ``_row`` and the ``prefix_aggs`` of their slice and group.

    Range boundaries are sampled, so the slices are checkpointed to keep them identical on both sides of the join.
    """
    sorted_rows = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    id_cols = {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    partitioned = materialize(sorted_rows.withColumns(id_cols))
    return null_safe_join(
        partitioned,
        prepare_lookup(partitioned.groupBy("_slice", *keys).agg(*prefix_aggs)),
        ["_slice", *keys],
    )


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over preceding slices. It holds one row per slice, so at most one per shuffle partition."""
    return (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_slice_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy("_slice", *keys)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _preceding_slices_sum(amount: Column, keys: Sequence[str]) -> Column:
    return coalesce(F.sum(F.sum(amount)).over(_preceding_slices_window(keys)), lit(0))


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based ``bigint`` row number within each group. ``keys`` may be empty."""
    offset = _preceding_slices_sum(lit(1), keys) + 1 - F.min("_row")
    partitioned = _range_partition(rows, keys, order, offset.alias("_shift"))
    return partitioned.select(
        *rows.columns, (col("_row") + col("_shift")).alias(output_col)
    )


def running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a per-group cumulative sum of each non-null amount, including the current row."""
    prefix_aggs = (
        _preceding_slices_sum(amount, keys).alias(f"_carried_{name}")
        for name, amount in amounts.items()
    )
    window = _running_slice_window(keys)
    sums = (
        (col(f"_carried_{name}") + F.sum(amount).over(window)).alias(name)
        for name, amount in amounts.items()
    )
    return _range_partition(rows, keys, order, *prefix_aggs).select(
        *rows.columns, *sums
    )


def running_maximum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    output_col: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add the per-group running maximum of ``value``, including the current row if ``inclusive``."""
    partitioned = _range_partition(
        rows,
        keys,
        order,
        F.max(F.max(value)).over(_preceding_slices_window(keys)).alias("_carried"),
    )
    window = _running_slice_window(keys).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    return partitioned.select(
        *rows.columns, greatest("_carried", F.max(value).over(window)).alias(output_col)
    )


def running_extent(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Replace ``value`` with a struct of its per-group running ``count``, ``min`` and ``max``, ignoring nulls."""
    preceding_window = _preceding_slices_window(keys)
    window = _running_slice_window(keys)
    prefix_aggs = (
        _preceding_slices_sum(isnotnull(value).cast("int"), keys).alias("_count"),
        F.min(F.min(value)).over(preceding_window).alias("_min"),
        F.max(F.max(value)).over(preceding_window).alias("_max"),
    )
    running_stats = struct(
        (col("_count") + count(value).over(window)).alias("count"),
        least("_min", F.min(value).over(window)).alias("min"),
        greatest("_max", F.max(value).over(window)).alias("max"),
    )
    return (
        _range_partition(rows, keys, order, *prefix_aggs)
        .withColumn(value, running_stats)
        .select(*rows.columns)
    )
