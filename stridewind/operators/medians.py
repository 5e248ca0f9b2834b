"""Exact medians for groups of any size.

Spark's built-in ``median`` holds all values of a group in one aggregation buffer. Here, histograms first
narrow a large group to a range that contains its median and few other rows. Clamping the group's values
to that range preserves the median and leaves few distinct values to count and sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    when,
)

from stridewind.operators.joins import null_safe_join, prepare_lookup_with_metrics

MAX_SORT_ROWS = 50_000
_NUM_BINS = 4096


def _find_median_rows(
    histogram: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the one or two histogram rows per group that contain the midpoint of its cumulative weight."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    cumulative_weight = F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_weight = F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram.withColumns(
        {"_through": cumulative_weight, "_total": total_weight}
    ).filter("2 * _through >= _total AND 2 * (_through - _weight) <= _total")


def _clamp_to_ranges(
    values: DataFrame, ranges: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return null_safe_join(values, ranges, keys, how).withColumn(
        "_value", least(greatest("_value", "_low"), "_high")
    )


def _narrow_ranges(
    values: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Narrow each range to its median bin. Each endpoint has its own bin, so the range always shrinks."""
    value = col("_value")
    low = col("_low")
    high = col("_high")
    bin_idx = when(value == low, -1).when(value == high, _NUM_BINS + 1)
    bin_idx = bin_idx.otherwise(
        floor(nanvl((value - low) / (high - low), lit(0.0)) * _NUM_BINS)
    )
    rows_to_sort = when(F.min(value) < F.max(value), count("*")).otherwise(0)
    bins = (
        _clamp_to_ranges(values, ranges, keys, "inner")
        .groupBy(*keys, bin_idx.alias("_bin"))
        .agg(
            F.sum("_weight").alias("_weight"),
            *_min_max_aggregates(),
            rows_to_sort.alias("_unsorted"),
        )
    )
    # If the two middle values fall in different bins, they are the lower bin's max and the upper bin's min.
    inner_bounds = F.min("_high"), F.max("_low")
    return (
        _find_median_rows(bins, keys, "_bin")
        .groupBy(*keys)
        .agg(
            least(*inner_bounds).alias("_low"),
            greatest(*inner_bounds).alias("_high"),
            when(count("*") == 1, F.max("_unsorted")).otherwise(0).alias("_unsorted"),
        )
    )


def _min_max_aggregates() -> list[Column]:
    return [F.min("_value").alias("_low"), F.max("_value").alias("_high")]


def grouped_median(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str | None = None,
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Compute each group's ``lower`` and ``upper`` middle values, their mean ``median``, and the group ``size``.

    Null values are ignored, null keys form groups, and each row counts ``weight`` times. No task sorts
    more than ``max_sort_rows`` values of a group. ``rows`` is scanned twice, plus once for every 4096-fold
    narrowing that the largest group needs, so materialize it first if it is expensive to compute.
    """
    row_weight = col(weight) if weight else lit(1)
    values = rows.select(
        *keys, col(value_col).alias("_value"), row_weight.alias("_weight")
    ).dropna(subset="_value")
    num_oversized = count_if(col("_unsorted") > max_sort_rows)
    # Once any group needs a narrowing pass, medium-sized groups can be narrowed at no extra cost.
    bounds = values.groupBy(*keys).agg(
        *_min_max_aggregates(), count("*").alias("_unsorted")
    )
    ranges, metrics = prepare_lookup_with_metrics(
        bounds.filter(col("_unsorted") > max_sort_rows // 50), crowded=num_oversized
    )
    if metrics["crowded"]:
        while metrics["crowded"]:
            ranges, metrics = prepare_lookup_with_metrics(
                _narrow_ranges(values, ranges, keys), crowded=num_oversized
            )
        values = (
            _clamp_to_ranges(values, ranges, keys, "left")
            .groupBy(*keys, "_value")
            .agg(F.sum("_weight").alias("_weight"))
        )
    return (
        _find_median_rows(values, keys, "_value")
        .groupBy(*keys)
        .agg(
            F.min("_value").alias("lower"),
            F.max("_value").alias("upper"),
            avg("_value").alias("median"),
            F.max("_total").alias("size"),
        )
    )
