"""Deduplicate to one full row per key by a non-null rank column. Rows with the same key and rank must be identical.

Each task deduplicates locally before the shuffle, so a skewed key shuffles only one row per task.
Fixed-width rows use a hash aggregation. Spark would fall back to sorting for variable-width rows
anyway, so for those a window limited to its first row is cheaper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, desc, max_by, min_by, row_number, xxhash64

from stridewind.operators.projection import variable_width_columns


def _deduplicate_by_rank(
    rows: DataFrame, keys: Sequence[str], rank: str, highest: bool
) -> DataFrame:
    if set(variable_width_columns(rows)) <= set(keys):
        agg_func = max_by if highest else min_by
        agg_exprs = (
            agg_func(name, rank).alias(name)
            for name in rows.columns
            if name not in keys
        )
        return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)
    # Put the hash first so that the sort rarely has to compare the keys themselves.
    rank_window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(
        desc(rank) if highest else asc(rank)
    )
    return (
        rows.withColumn("_place", row_number().over(rank_window))
        .filter("_place = 1")
        .drop("_place")
    )


def lowest_per_key(rows: DataFrame, keys: Sequence[str], rank: str) -> DataFrame:
    """Return the row with the lowest ``rank`` value for each key."""
    return _deduplicate_by_rank(rows, keys, rank, highest=False)


def highest_per_key(rows: DataFrame, keys: Sequence[str], rank: str) -> DataFrame:
    """Return the row with the highest ``rank`` value for each key."""
    return _deduplicate_by_rank(rows, keys, rank, highest=True)
