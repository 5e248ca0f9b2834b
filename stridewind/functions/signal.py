"""Metrics for three-axis sensor readings, and pooled statistics that combine partial aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def magnitude(x: str = "x", y: str = "y", z: str = "z") -> Column:
    """Return the Euclidean norm of three columns; null if any is null."""
    return expr(f"sqrt({x} * {x} + {y} * {y} + {z} * {z})")


def magnitude_area() -> Column:
    """Return the mean absolute value of the axes. Its average is the signal magnitude area (SMA)."""
    return expr("(abs(x) + abs(y) + abs(z)) / 3")


def pooled_mean(count: str, mean: str) -> Column:
    """Aggregate subgroup counts and means into the overall mean."""
    return expr(f"try_divide(sum({count} * {mean}), sum({count}))")


def pooled_stddev(count: str, mean: str, variance: str) -> Column:
    """Aggregate subgroup counts, means and variances into the overall population standard deviation.

    The between-group term uses Spark's centred covariances rather than raw sums of squares, which would
    suffer catastrophic cancellation for readings with a large mean and a small variance.
    """
    grand_mean = f"try_divide(sum({count} * {mean}), sum({count}))"
    ss_within = f"sum({count} * {variance})"
    ss_between = f"count({mean}) * (covar_pop({count} * {mean}, {mean}) - {grand_mean} * covar_pop({count}, {mean}))"
    return expr(
        f"sqrt(try_divide({ss_within} + greatest({ss_between}, 0), sum({count})))"
    )
