"""Shuffle sizing that scales the number of tasks with the input, keeping task size constant.

Spark starts with a fixed number of shuffle partitions and coalesces them by compressed size. Neither reflects
the memory needed to sort their rows, especially when the rows are exploded after the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

TASK_ROWS = 400_000


def estimate_task_count(rows: int) -> int:
    """Return the number of tasks needed to average at most ``TASK_ROWS`` rows per task."""
    return math.ceil(rows / TASK_ROWS)


def repartition_if_large(
    rows: DataFrame, keys: Sequence[str], weight: int = 1
) -> DataFrame:
    """Repartition by ``keys`` for downstream windows if the row count times ``weight`` exceeds ``TASK_ROWS``."""
    num_tasks = estimate_task_count(weight * rows.count())
    if num_tasks <= 1:
        return rows
    return rows.repartition(
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )
