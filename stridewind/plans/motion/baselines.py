"""Outlier-robust magnitude baselines per sensor and activity.

Both methods take several passes. Each uses map-side aggregation, so a skewed activity is spread across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    stddev_pop,
    try_divide,
)

from stridewind.operators.joins import (
    null_safe_join,
    prepare_lookup,
    prepare_lookup_with_metrics,
    union_by_name,
)
from stridewind.operators.medians import grouped_median
from stridewind.plans.motion.samples import ACTIVITY, filter_complete_samples
from stridewind.storage import materialize, materialize_step

# The median absolute deviation of a standard normal distribution.
_NORMAL_MAD = 0.6745
# Prevents floating-point error from clipping a value that lies exactly on the threshold.
_CLIP_TOLERANCE = 1e-9


def find_outliers(samples: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return samples whose absolute modified z-score exceeds ``threshold``, using the exact group median and MAD."""

    def with_median(df: DataFrame, value: Column, output_col: str) -> DataFrame:
        medians = grouped_median(df.withColumn("value", value), ACTIVITY, "value")
        return null_safe_join(
            df,
            prepare_lookup(medians.select(*ACTIVITY, col("median").alias(output_col))),
            ACTIVITY,
        )

    deviation = col("magnitude") - col("median_magnitude")
    return (
        materialize_step(
            filter_complete_samples(samples).select(
                "msg_id", *ACTIVITY, "usid", "magnitude"
            )
        )
        .transform(with_median, col("magnitude"), "median_magnitude")
        .transform(with_median, F.abs(deviation), "mad")
        .withColumn("score", try_divide(_NORMAL_MAD * deviation, "mad"))
        .filter(F.abs("score") > threshold)
    )


def _index_magnitude_groups(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a ``group_no`` surrogate key per sensor and activity, and the checkpointed magnitudes keyed by it."""
    complete_samples = filter_complete_samples(samples)
    groups = prepare_lookup(
        complete_samples.select(*ACTIVITY)
        .distinct()
        .withColumn("group_no", monotonically_increasing_id())
    )
    return groups, materialize(
        null_safe_join(complete_samples, groups, ACTIVITY).select(
            "group_no", "magnitude"
        )
    )


def clipped_baselines(
    samples: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute the mean and standard deviation of magnitude after iterative sigma clipping.

    A group's retained magnitudes always form an interval, so each iteration carries forward only the two
    bounds, and aggregates only the groups that have not converged.
    """
    magnitude = col("magnitude")
    mean = col("baseline_mean")
    lower_bound = col("lowest")
    upper_bound = col("highest")
    max_deviation = num_stddevs * col("baseline_std") + _CLIP_TOLERANCE
    needs_clipping = (
        greatest(upper_bound - mean, mean - lower_bound) > max_deviation
    ) & (col("rounds") < max_iterations)
    is_inlier = magnitude.between(lower_bound, upper_bound) & (
        F.abs(magnitude - mean) <= max_deviation
    )
    aggregates = [
        count("*").alias("kept"),
        (F.max("rounds") + 1).alias("rounds"),
        avg(magnitude).alias("baseline_mean"),
        stddev_pop(magnitude).alias("baseline_std"),
        F.min(magnitude).alias("lowest"),
        F.max(magnitude).alias("highest"),
    ]

    groups, magnitudes = _index_magnitude_groups(samples)
    inliers = magnitudes.withColumn("rounds", lit(-1))
    iteration_stats = []
    while True:
        stats, metrics = prepare_lookup_with_metrics(
            inliers.groupBy("group_no").agg(*aggregates),
            clipping=count_if(needs_clipping),
        )
        iteration_stats.append(stats)
        if not metrics["clipping"]:
            break
        inliers = magnitudes.join(stats.filter(needs_clipping), "group_no").filter(
            is_inlier
        )
    final_stats = (
        max_by(name, "rounds").alias(name)
        for name in ("kept", "rounds", "baseline_mean", "baseline_std")
    )
    baselines = (
        union_by_name(iteration_stats)
        .groupBy("group_no")
        .agg(F.max("kept").alias("samples"), *final_stats)
    )
    return groups.join(baselines, "group_no").drop("group_no")
